"""Membership tests against a large key set without shuffling the input rows.

Integer keys are packed into an exact bitmap, with one row for each non-empty block of 512 consecutive values.
The bitmap is materialized in scratch storage and counted, and is broadcast only below a fixed size. Key sets that are
too large, too sparse or non-integer fall back to a regular join. Both paths return the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.frames import quoted
from tillhouse.operators.joins import flag_orphans, filter_with_parent, find_orphans
from tillhouse.sources.scratch import materialize

# Maximum number of bitmap blocks to broadcast, at 72 bytes per block.
BROADCAST_BLOCKS = 1_000_000

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class KeySet:
    """A single-column DataFrame of ``keys``, with a ``bitmap`` if ``build_key_set`` built one. Null is never a member."""

    keys: DataFrame
    bitmap: DataFrame | None = None

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the set (semi join)."""
        if self.bitmap is None:
            return filter_with_parent(df, self.keys, column, self.keys.columns[0])
        return join_bitmap(df, self.bitmap, quoted(column), "left_semi")

    def drop(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is not in the set (anti join)."""
        if self.bitmap is None:
            return find_orphans(df, self.keys, column, self.keys.columns[0])
        return join_bitmap(df, self.bitmap, quoted(column), "left_anti")

    def flag_absent(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add ``flag_column``, which is true where ``column`` is not in the set. The keys must be unique."""
        if self.bitmap is None:
            return flag_orphans(
                df, self.keys, column, flag_column, self.keys.columns[0]
            )
        joined = join_bitmap(df, self.bitmap, quoted(column), "left")
        return joined.withColumn(flag_column, F.isnull("_block")).drop(
            "_block", *_WORD_COLUMNS
        )


def join_bitmap(df: DataFrame, bitmap: DataFrame, key_expr: str, how: str) -> DataFrame:
    """Broadcast join each row to the bitmap block that contains the value of a SQL expression, if any."""
    key = f"try_cast({key_expr} AS bigint)"
    when_clauses = " ".join(
        f"WHEN {index} THEN {word}" for index, word in enumerate(_WORD_COLUMNS)
    )
    bit = f"bit_get(CASE shiftright({key}, 6) & 7 {when_clauses} END, int({key} & 63))"
    return df.join(
        F.broadcast(bitmap), F.expr(f"shiftright({key}, 9) = _block AND {bit} = 1"), how
    )


def should_use_bitmap(df: DataFrame, key: str) -> bool:
    """Return whether the key is an integer, auto-broadcast is enabled, and ``df`` exceeds the broadcast threshold."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        return False
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        0 <= threshold < df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def build_key_set(keys: DataFrame) -> KeySet:
    """Build a key set from a single-column DataFrame, eagerly computing a bitmap if that avoids a shuffle."""
    # Without a bitmap, keys are joined with a flag column. If that made them too large to broadcast, all rows would shuffle.
    flagged_keys = keys.select("*", F.lit(False))
    return KeySet(
        keys,
        to_bitmap(keys) if should_use_bitmap(flagged_keys, *keys.columns) else None,
    )


def to_bitmap(keys: DataFrame) -> DataFrame | None:
    """Materialize a bitmap from a single-column DataFrame of integers. Return None if it is too large to broadcast."""
    value = f"bigint({quoted(*keys.columns)})"
    words = [
        F.expr(
            f"bit_or(if(shiftright({value}, 6) & 7 = {index}, shiftleft(1L, int({value} & 63)), 0L)) AS {word}"
        )
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    blocks = (
        keys.dropna().groupBy(F.expr(f"shiftright({value}, 9) AS _block")).agg(*words)
    )
    bitmap = materialize(blocks, "key-bitmap")
    return bitmap if bitmap.count() <= BROADCAST_BLOCKS else None


def key_bit(key: str) -> Column:
    """Return the bit mask for an integer key within its 64-bit word."""
    return F.expr(f"shiftleft(1L, int({quoted(key)} & 63))")


def find_candidate_duplicate_keys(df: DataFrame, key: str) -> KeySet:
    """Return all duplicate integer keys, plus any keys that share a bucket with one that occurs more than twice.

    Keys are aggregated in buckets of 16 consecutive values. Those that are present but cancel out under XOR occur
    at least twice; if that doesn't account for all rows, any key in the bucket may be a duplicate.
    """
    buckets = df.filter(F.isnotnull(key)).groupBy(
        F.shiftright(F.col(key).cast("bigint"), 4).alias("near")
    )
    present_mask = F.bit_or(key_bit(key))
    odd_mask = F.bit_xor(key_bit(key))
    even_mask = present_mask.bitwiseXOR(odd_mask)
    counts_match = F.count("*") == F.bit_count(present_mask) + F.bit_count(even_mask)
    candidates = buckets.agg(
        F.when(counts_match, even_mask).otherwise(present_mask).alias("bits")
    ).filter("bits != 0")
    offsets = candidates.withColumn("place", F.explode(F.lit(list(range(16)))))
    keys = offsets.withColumn(key, F.shiftleft("near", 4) + F.col("place"))
    keys = keys.filter(F.col("bits").bitwiseAND(key_bit(key)) != 0).select(key)
    return KeySet(keys, to_bitmap(keys))
