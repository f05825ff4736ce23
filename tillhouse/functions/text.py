"""String normalization, validation predicates and conditional labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase. Tabs and non-breaking spaces are not trimmed."""
    return F.lower(F.trim(text))


def normalize_word(text: Column, words: Iterable[str]) -> Column:
    """Apply ``normalize``, skipping the string copy in the common case of an already normalized value in ``words``."""
    normalized_words = [
        word for word in words if word.isascii() and word == word.strip().lower()
    ]
    return F.when(text.isin(normalized_words), text).otherwise(normalize(text))


def is_positive(number: Column) -> Column:
    """Return true for values above zero and for NaN, which Spark orders above every number; false for null."""
    return number.isNotNull() & (number > 0)


def is_one_of(text: Column, words: Iterable[str]) -> Column:
    """Return true if the normalized text is in ``words``; false for null."""
    words = list(words)
    return text.isNotNull() & normalize_word(text, words).isin(*words)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(*_label_expressions(conditions), F.lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return all labels whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(",", *_label_expressions(conditions))


def _label_expressions(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, F.lit(label)) for label, condition in conditions.items()]
