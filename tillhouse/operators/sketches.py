"""Probabilistic sketches for approximate distinct counts and set membership."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# 16 filter bits per key and 6 hash functions give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BLOOM_HASH_COUNT = 6


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Hashing first supports any type, and empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def bloom_size(num_keys: int) -> int:
    """Return the Bloom filter size, in 64-bit words, for the given number of distinct keys."""
    return num_keys // _KEYS_PER_WORD + 64


def build_bloom_filter(df: DataFrame, column: str, words: int) -> DataFrame:
    """Build a blocked Bloom filter over a column, as a DataFrame of ``word`` and ``bits``.

    All bits for a key fall in one word, so the filter can be built with a ``groupBy`` and probed with a join,
    and doesn't need to fit on a single machine.
    """
    word_index, mask = _bloom_word_and_mask(column, words)
    return (
        df.filter(F.isnotnull(column))
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
    )


def filter_bloom_misses(
    df: DataFrame, column: str, bloom_filter: DataFrame, words: int
) -> DataFrame:
    """Return the rows whose non-null value is definitely not in the filter. The column must have the filter's key type."""
    word_index, mask = _bloom_word_and_mask(column, words)
    joined = lookup_join(
        df.filter(F.isnotnull(column)).withColumn("word", word_index),
        bloom_filter,
        "word",
        "left",
    )
    return joined.filter(F.zeroifnull("bits").bitwiseAND(mask) != mask).select(
        *df.columns
    )


def _bloom_word_and_mask(column: str, words: int) -> tuple[Column, Column]:
    bit_hash = F.xxhash64(F.lit("bits"), column)
    positions = [
        F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BLOOM_HASH_COUNT)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return F.pmod(F.xxhash64(column), F.lit(words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
