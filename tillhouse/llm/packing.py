"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly full
bins are finalized. The rest become the items of the next round, which merges neighbouring groups, and so on up the
tree. The rounds process only lengths and ids; the tokens are joined once, at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import materialize_and_clean_shuffles
from tillhouse.sources.scratch import scratch_scope

# A bin id encodes the round, the group and the bin's index within the group.
_GROUP_BITS, _NUMBER_BITS = 32, 24


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.998,
    group_size: int = 1 << 17,
) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity`` tokens, adding or replacing ``sequence_id`` and ``offset``.

    ``pieces`` are keyed by ``doc_id`` and ``piece``, and have a ``length`` from 1 to ``capacity``. A bin is finalized
    once its fill ratio reaches ``fill_threshold``, and a task packs about ``group_size`` items at a time. Sequences
    have no gaps. Ties are broken by the smaller id, so the result doesn't depend on row order or on the cluster.
    Other columns are preserved, and empty input produces no sequences.
    """
    if not 1 <= group_size <= 1 << (_NUMBER_BITS - 2):
        raise ValueError(f"group_size must be from 1 to {1 << (_NUMBER_BITS - 2)}")
    pieces = materialize_and_clean_shuffles(
        pieces.drop("sequence_id", "offset"), "pieces"
    )
    with scratch_scope(pieces.sparkSession):
        num_groups = pieces.count() // group_size + 1
        items = pieces.select(
            F.struct("doc_id", "piece").alias("item"), F.col("length").cast("long")
        )
        rounds = [
            _pack_round(
                items.withColumn(
                    "group", F.pmod(F.xxhash64("item"), F.lit(num_groups))
                ),
                0,
                capacity,
            )
        ]
        while num_groups > 1:
            underfull = rounds[-1].filter(
                (F.col("offset") == 0) & (F.col("fill") < fill_threshold * capacity)
            )
            num_underfull, min_fill = underfull.agg(F.count("*"), F.min("fill")).first()
            if num_underfull < 2 or 2 * min_fill > capacity:
                break
            # A bin too full to combine with the emptiest bin can't be merged any further.
            underfull = underfull.filter(F.col("fill") <= capacity - min_fill)
            num_parent_groups = underfull.count() // group_size + 1
            if num_parent_groups >= num_groups:
                break
            parent_group = F.floor(
                F.col("group") * num_parent_groups / num_groups
            ).alias("group")
            items = underfull.select(
                F.col("bin").alias("item"), F.col("fill").alias("length"), parent_group
            )
            rounds.append(_pack_round(items, len(rounds), capacity))
            num_groups = num_parent_groups
        placements = _resolve_placements(rounds).select(
            "item.*", F.col("bin").alias("sequence_id"), "offset"
        )
        placements = materialize_and_clean_shuffles(placements, "places", lasting=True)
    return pieces.join(placements.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits. Return item bins, item offsets and bin fill levels."""
    bins, offsets, fills = [], [], []
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens can't go into a sequence of {capacity}"
            )
        fit_index = bisect_left(free_capacities, length)
        if fit_index == len(free_capacities):
            bin_index = len(fills)
            fills.append(0)
        else:
            bin_index = bins_by_free_capacity[free_capacities[fit_index]].pop()
            if not bins_by_free_capacity[free_capacities[fit_index]]:
                del free_capacities[fit_index]
        bins.append(bin_index)
        offsets.append(fills[bin_index])
        fills[bin_index] += length
        if free_capacity := capacity - fills[bin_index]:
            if not bins_by_free_capacity[free_capacity]:
                insort(free_capacities, free_capacity)
            bins_by_free_capacity[free_capacity].append(bin_index)
    return bins, offsets, fills


def _pack_round(items: DataFrame, round_index: int, capacity: int) -> DataFrame:
    """Pack each group, returning every ``item`` with its ``group``, ``bin``, ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets, fills = map(
            np.array, best_fit(group["length"].to_numpy().tolist(), capacity)
        )
        first_bin_id = (
            round_index << _GROUP_BITS | group["group"][0].as_py()
        ) << _NUMBER_BITS
        placements = {
            "bin": first_bin_id + bins,
            "offset": offsets,
            "fill": fills[bins],
        }
        return pa.table({"item": group["item"], "group": group["group"], **placements})

    schema = f"{items.select('item').schema.toDDL()}, group bigint, bin bigint, offset bigint, fill bigint"
    return materialize_and_clean_shuffles(
        items.groupBy("group").applyInArrow(pack_group, schema), "round"
    )


def _resolve_placements(rounds: Sequence[DataFrame]) -> DataFrame:
    """Resolve the final bin and offset of each first-round item by joining the rounds from last to first."""
    placements = rounds[-1]
    for previous_round in reversed(rounds[:-1]):
        bin_mapping = placements.select("item", "bin", "offset").toDF(
            "bin", "moved_to", "shift"
        )
        placements = previous_round.join(bin_mapping, "bin", "left").withColumns(
            {
                "bin": F.coalesce("moved_to", "bin"),
                "offset": F.col("offset") + F.zeroifnull("shift"),
            }
        )
    return placements
