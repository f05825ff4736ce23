"""Term counting and selection. A term is a lowercase word or a word prefix, written like ``idio*``."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TextBuffer,
    to_list_array,
    run_lengths,
    run_starts,
    text_slices,
)
from tillhouse.llm.corpus import map_texts

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
# Non-ASCII spaces, quotes, dashes and other marks: the Latin-1, general and CJK punctuation blocks.
_WIDE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_STEM_LENGTHS = (4, 5, 6, 7)
_COUNT_CHUNK_BYTES = 1 << 21

# The cap on a term's occurrences counted per text, and the minimum excess of a discriminative term's positive rate
# over the base rate, as a fraction of the gap between the base rate and 1.
_USES_PER_TEXT, _LEAST_EXCESS = 20, 0.2


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, values, len(self.n_words))


def count_terms(
    batch: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[TermCounts, pa.Array]:
    """Count the terms in ``vocabulary``, or all terms if it is None. Return the counts and the vocabulary used."""
    words = TextBuffer.of(
        pc.replace_substring_regex(pc.utf8_lower(batch), _WIDE_SEPARATORS, " ")
    ).words(_SEPARATORS)
    encoded = words.spellings().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    lengths = pc.utf8_length(distinct_words)
    forms = [distinct_words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    forms = pa.concat_arrays(forms)
    if vocabulary is None:
        vocabulary = forms.drop_null().unique()

    keys = []
    for word_to_term in (
        pc.index_in(forms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
    ):
        term_ids = word_to_term[encoded.indices.to_numpy()]
        keys.append(words.owners[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    return (
        TermCounts(
            *np.divmod(keys[starts], 1 << 32),
            run_lengths(starts, len(keys)),
            words.per_text,
        ),
        vocabulary,
    )


def select_discriminative_terms(sample: DataFrame, limit: int) -> list[str]:
    """Return the terms most associated with a high ``label`` (0 to 1), ranked by binomial likelihood ratio.

    Repeated occurrences within a text add evidence, but a term must appear in at least two high-label texts.
    """

    def aggregate_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _COUNT_CHUNK_BYTES):
                matrix, terms = count_terms(batch["text"][chunk])
                labels, counts = batch["marks"][chunk].to_numpy()[
                    matrix.texts
                ], np.minimum(matrix.counts, _USES_PER_TEXT)
                sums = [
                    np.bincount(matrix.terms, values).astype(np.int64)
                    for values in (labels, counts, labels * counts)
                ]
                yield pa.record_batch(
                    [terms, *sums], ["term", "marks", "uses", "marked_uses"]
                )

    # Sum labels as integer thousandths so that rounding doesn't depend on row order.
    scaled = sample.select(
        "text", F.round(F.col("label") * 1000).cast("long").alias("marks")
    )
    base_rate = min(max(scaled.agg(F.avg("marks")).first()[0] or 0, 1), 999) / 1000
    by_term = scaled.mapInArrow(
        aggregate_term_stats,
        "term string, marks bigint, uses bigint, marked_uses bigint",
    ).groupBy("term")
    rate = F.sum("marked_uses") / F.sum("uses") / 1000
    score = F.sum("uses") * (
        _relative_entropy_term(rate, base_rate)
        + _relative_entropy_term(1 - rate, 1 - base_rate)
    )
    is_candidate = (rate >= base_rate + _LEAST_EXCESS * (1 - base_rate)) & (
        F.sum("marks") > 1500
    )
    ranked = (
        by_term.agg(F.when(is_candidate, score).alias("evidence"))
        .dropna()
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked.select("term").limit(limit).collect()]


def _relative_entropy_term(observed: Column, expected: float) -> Column:
    return F.zeroifnull(observed * F.log(observed / expected))


def collect_term_counts(
    sample: DataFrame, vocabulary: Sequence[str]
) -> tuple[TermCounts, np.ndarray]:
    """Collect a bounded sample's ``vocabulary`` term counts and labels to the driver, both ordered by ``doc_id``."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def vectorize(batch: pa.Array) -> pa.Array:
        matrix, _ = count_terms(batch, vocabulary_array)
        lists = [
            to_list_array(values, matrix.texts, len(batch))
            for values in (matrix.terms, matrix.counts)
        ]
        return pa.StructArray.from_arrays(
            [*lists, matrix.n_words], ["terms", "counts", "n_words"]
        )

    features = map_texts(
        vectorize, "terms array<bigint>, counts array<bigint>, n_words bigint"
    ).alias("found")
    table = (
        sample.select("doc_id", "label", features)
        .select("doc_id", "label", "found.*")
        .toArrow()
        .sort_by("doc_id")
    )
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    columns = (
        terms.value_parent_indices(),
        terms.flatten(),
        counts.flatten(),
        table["n_words"],
    )
    return (
        TermCounts(*(column.to_numpy() for column in columns)),
        table["label"].to_numpy(),
    )
