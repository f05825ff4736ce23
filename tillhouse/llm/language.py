"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, after lowercasing and treating each run of
non-letters as one space. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_lengths, run_starts, text_slices
from tillhouse.llm.corpus import map_texts

UNDETERMINED = "und"

# Each n-gram is encoded by bit-packing its code points into one integer, so there are no collisions.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_COUNT_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks, with a row per entry of the sorted ``grams`` and a column per language; -1 means not in the profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_possible_distance``."""
        ngrams, counts = _count_ngrams(text or "")
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_indices = np.searchsorted(self.grams, profile) % len(self.grams)
        ranks = self.ranks[ngram_indices]
        in_profile = (self.grams[ngram_indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(profile) * self.size
        )


def fit_language_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, breaking ties by lowest code points.

    Duplicate rows are counted. Rows with a null language or no letters are ignored.
    """
    labeled_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    partial_counts = labeled_docs.select(
        F.col("lang").cast("string"), "text"
    ).mapInArrow(_count_ngrams_by_language, "lang string, gram bigint, count bigint")
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = (
        total_counts.withColumn("place", rank).filter(F.col("place") <= size).toArrow()
    )

    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score`` (0 to 1), based only on each row's full ``text``.

    Ties between languages are broken alphabetically. A text that is null or has no letters gets ``und`` with a score
    of 0, as does every text when ``profiles`` has no languages. Duplicate rows and null IDs are preserved, and empty
    input returns no rows.
    """
    result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])
    prediction = map_texts(
        lambda texts: pa.array(map(profiles.identify, texts.to_pylist()), result_type),
        "language string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, with their counts. N-grams never span multiple words."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    ngrams.sort()
    group_starts = run_starts(ngrams)
    return ngrams[group_starts], run_lengths(group_starts, len(ngrams))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("lang")
        for row_slice in text_slices(batch["text"], _COUNT_SLICE_BYTES):
            for group in (
                pa.table(batch[row_slice])
                .group_by("lang")
                .aggregate([("text", "list")])
                .to_pylist()
            ):
                ngrams, counts = _count_ngrams(" ".join(group["text_list"]))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
