"""Exact Jaccard similarity self-join and clustering of documents on their sets of word n-grams (*shingles*).

1. Order shingles globally by ascending frequency. Shingles unique to one set are only counted, and sets with too many
   of them are pruned because they cannot match. Identical sets are deduplicated to one representative.
2. Apply prefix filtering: two similar sets must share a shingle in their prefixes. Each shingle's partition key,
   ``home``, is the lowest ``doc_id`` containing it. A set is replicated to the home partitions of its prefix shingles,
   which usually map to only a few.
3. Index the sets of each partition in a prefix tree. The smaller set of a pair must have the shared shingle in an even
   shorter prefix, so only those sets probe the tree, and pages that share only a template are never compared. Large
   partitions split their indexed sets into ``blocks`` and their probes into probe groups (``parties``). Each task
   processes a *tile*: one block paired with one probe group.
4. Emit a spanning forest and link counts from each task instead of all pairs, then merge the forests into connected
   components.

Shingles are compared by 64-bit hash; the collision probability for two texts of a million words each is below 1e-7.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    span_hashes,
)
from tillhouse.llm.corpus import (
    WHITE_SPACE,
    deduplicate_by_doc_id,
    map_texts,
    materialize_and_clean_shuffles,
)
from tillhouse.llm.prefix_tree import PrefixTree, TokenSet
from tillhouse.llm.repeats import repeated_keys
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import scratch_scope

# Minimum load per set, so the block size limit bounds the number of pairs as well as the number of shingles.
_MIN_LOAD = 1000


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_load: int = 500_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words is a single
    shingle. A text that is null or has no words has no shingles and matches nothing. ``block_load`` sets the number of
    shingles per block or probe group and does not affect the result. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.

    Returns one row per non-null ``doc_id`` (using its maximum ``text``), with ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` in its connected component. ``count_links`` adds ``n_links``. Counting visits every link, so
    it is quadratic in the size of a large near-duplicate cluster, whereas finding the component alone is linear.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 1 to 100 percent"
        )
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    with scratch_scope(docs.sparkSession):
        members = _group_equal_sets(texts, words)
        total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
        shared_shingles = materialize_and_clean_shuffles(
            repeated_keys(
                texts, partial(_compute_shingles, words=words), total_shingles
            ),
            "shingles",
        )
        sets = members.filter("doc_id = set_id").select(
            "doc_id", "n_shingles", "copies"
        )
        partitioned_sets = _assign_home_partitions(
            _build_ordered_sets(sets, shared_shingles, percent), percent
        )
        tiled_sets = _assign_tiles(
            partitioned_sets, F.col("may_probe"), F.lit(True), block_load
        )

        columns = ["doc_id", "n_shingles", "component_id"]
        if count_links:
            edges = _compare(tiled_sets, percent, F.col("n_shingles"))
            link_counts = edges.groupBy(F.col("doc_id").alias("set_id")).agg(
                F.sum("links").alias("links")
            )
            members = lookup_join(members, link_counts, "set_id", "left")
            columns.append(
                (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
            )
        else:
            edges = _find_connecting_edges(tiled_sets, percent, block_load)
        return materialize_and_clean_shuffles(
            _with_components(members, edges).select(columns), "classes", lasting=True
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the document with the smallest ``doc_id`` in each ``jaccard_join`` component, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        jaccard_join(docs, **options).filter("doc_id > component_id").select("doc_id")
    )
    return lookup_join(docs, duplicate_ids, "doc_id", "left_anti")


def _compute_shingles(batch: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and hashes, sorted within each text."""
    word_spans = TextBuffer.of(pc.ascii_lower(batch)).words(WHITE_SPACE)
    widths = np.minimum(word_spans.per_text, words)
    counts = np.where(widths > 0, word_spans.per_text - widths + 1, 0)
    starts = concat_ranges(word_spans.offsets[:-1], counts)
    hashes = span_hashes(word_spans.hashes(), starts, starts + widths.repeat(counts))
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_starts(hashes)] = is_first[offsets] = True
    return np.arange(len(batch)).repeat(counts)[is_first[:-1]], hashes[is_first[:-1]]


def _group_equal_sets(texts: DataFrame, words: int) -> DataFrame:
    """Group identical sets, returning ``doc_id``, ``n_shingles``, ``set_id`` (lowest ID) and ``copies`` (group size)."""

    def summarize_sets(batch: pa.Array) -> pa.Array:
        text_indices, hashes = _compute_shingles(batch, words)
        sizes = np.bincount(text_indices, minlength=len(batch))
        digests = [
            hashlib.sha256(text_hashes).digest()[:16]
            for text_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        ]
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests)], ["n_shingles", "digest"]
        )

    summaries = texts.select(
        "doc_id",
        map_texts(summarize_sets, "n_shingles bigint, digest binary").alias("set"),
    )
    summaries = materialize_and_clean_shuffles(
        summaries.select(F.col("doc_id").cast("long"), "set.*"), "sets"
    )
    duplicate_groups = summaries.filter("n_shingles > 0").groupBy("digest")
    duplicate_groups = duplicate_groups.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    members = lookup_join(summaries, duplicate_groups, "digest", "left").drop("digest")
    singleton_defaults = {
        "set_id": F.coalesce("set_id", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return materialize_and_clean_shuffles(
        members.withColumns(singleton_defaults), "members"
    )


def _build_ordered_sets(
    sets: DataFrame, shared_shingles: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with enough shared shingles to match, and add those shingles as ``tokens`` in global order."""

    def meets_threshold(count: Column) -> Column:
        return 100 * count >= percent * F.col("n_shingles")

    candidates = sets.join(shared_shingles.groupBy("doc_id").count(), "doc_id").filter(
        meets_threshold(F.col("count"))
    )
    shared_shingles = materialize_and_clean_shuffles(
        shared_shingles.join(candidates.hint("shuffle_hash"), "doc_id", "left_semi"),
        "shingles",
    )
    shingle_stats = shared_shingles.groupBy("key").agg(
        F.count("*").alias("frequency"), F.min("doc_id").alias("home")
    )
    ranked = (
        lookup_join(shared_shingles, shingle_stats.filter("frequency > 1"), "key")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("frequency", "home", "key"))).alias(
            "tokens"
        )
    )
    return sets.join(ranked, "doc_id").filter(meets_threshold(F.size("tokens")))


def _assign_home_partitions(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and ``home`` partition, with ``may_probe`` marking whether the set can probe there."""

    def get_prefix_partitions(numerator: int, denominator: int) -> Column:
        """Return the distinct ``home`` keys in the prefix for a minimum overlap ratio of ``numerator / denominator``."""
        prefix_length = (
            F.size("tokens")
            - F.expr(
                f"({numerator} * n_shingles + {denominator - 1}) DIV {denominator}"
            )
            + 1
        )
        return F.array_distinct(
            F.slice("tokens.home", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
        )

    partition_columns = {
        "homes": get_prefix_partitions(percent, 100),
        "probed_homes": F.size(get_prefix_partitions(2 * percent, 100 + percent)),
        "load": F.greatest(F.size("tokens"), F.lit(_MIN_LOAD)),
    }
    sets = materialize_and_clean_shuffles(
        sets.withColumns(partition_columns).withColumnRenamed("doc_id", "set_id"),
        "ordered",
    )
    partitioned_sets = sets.select("*", F.posexplode("homes").alias("number", "home"))
    return partitioned_sets.withColumn(
        "may_probe", F.col("number") < F.col("probed_homes")
    ).drop("homes")


def _assign_tiles(
    partitioned_sets: DataFrame, probes: Column, stored: Column, block_load: int
) -> DataFrame:
    """Within each partition, hash probing sets to a probe group (``party``) and indexed sets to a ``block``."""

    def count_buckets(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("load"))) / block_load),
            F.count_if(condition),
        )

    partitioned_sets = partitioned_sets.filter(probes | stored).drop(
        "parties", "blocks"
    )
    agg_exprs = (
        count_buckets(probes).alias("parties"),
        count_buckets(stored).alias("blocks"),
        F.count("*").alias("count"),
    )
    bucket_counts = (
        partitioned_sets.groupBy("home")
        .agg(*agg_exprs)
        .filter("parties > 0 AND blocks > 0 AND count > 1")
        .drop("count")
    )
    bucket_hash = F.xxhash64("set_id", "home")
    bucket_columns = {
        "party": F.when(probes, F.pmod(bucket_hash, "parties")),
        "block": F.when(stored, F.pmod(bucket_hash, "blocks")),
    }
    return lookup_join(partitioned_sets, bucket_counts, "home").withColumns(
        bucket_columns
    )


def _find_connecting_edges(
    dealt: DataFrame, percent: int, block_load: int
) -> DataFrame:
    """Return edges that produce the same connected components as the full similarity graph.

    The first pass runs one probe group per partition, which connects nearly all sets in a large near-duplicate cluster.
    The remaining probe groups only need to check pairs with a set outside their partition's largest component.
    """
    role_rank = F.col("stored").cast("int") - F.col("probes").cast("int")
    first_pass_sets = dealt.withColumns(
        {"parties": F.lit(1), "party": F.when(F.col("party") == 0, F.col("party"))}
    )
    edges = _compare(first_pass_sets, percent, role_rank)
    if dealt.filter("parties > 1").isEmpty():
        return edges

    partitioned_sets = materialize_and_clean_shuffles(
        _with_components(dealt.filter("parties > 1"), edges), "guests"
    )
    component_sizes = (
        partitioned_sets.groupBy("home", "component_id").count().groupBy("home")
    )
    largest_components = component_sizes.agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    partitioned_sets = materialize_and_clean_shuffles(
        lookup_join(partitioned_sets, largest_components, "home"), "guests"
    )
    is_pending = F.col("party") > 0
    is_outside_largest = F.col("component_id") != F.col("largest")
    for probes, stored in [
        (is_pending & is_outside_largest, F.lit(True)),
        (is_pending & ~is_outside_largest, is_outside_largest),
    ]:
        edges = edges.union(
            _compare(
                _assign_tiles(partitioned_sets, probes, stored, block_load),
                percent,
                role_rank,
            )
        )
    return edges


def _compare(dealt: DataFrame, percent: int, rank: Column) -> DataFrame:
    """Compare each probe group with every block in its partition. Probes only check sets with a higher (``rank``, ID).

    Returns the matched sets of each tile, with ``links`` (documents matched in that tile) and their component ``root``.
    """
    probe_group = F.col("party")
    block = F.col("block")
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda block_id: F.array(probe_group, block_id),
    )
    index_tiles = F.transform(
        F.sequence(F.lit(0), F.col("parties") - 1),
        lambda group_id: F.array(group_id, block),
    )
    tiles = (
        F.when(probe_group.isNull(), index_tiles)
        .when(block.isNull(), probe_tiles)
        .otherwise(F.array_union(probe_tiles, index_tiles))
    )
    role_flags = {
        "probes": F.col("tile")[0].eqNullSafe(probe_group),
        "stored": F.col("tile")[1].eqNullSafe(block),
    }
    tile_rows = dealt.withColumn("tile", F.explode(tiles)).withColumns(role_flags)
    tile_rows = tile_rows.select(
        "home",
        "tile",
        "set_id",
        "n_shingles",
        "copies",
        "tokens",
        *role_flags,
        rank.alias("rank"),
    )
    schema = "doc_id bigint, root bigint, links bigint"
    return materialize_and_clean_shuffles(
        tile_rows.groupBy("home", "tile").applyInArrow(
            lambda tile: _join_tile(tile, percent), schema
        ),
        "links",
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by([("rank", "ascending"), ("set_id", "ascending")])
    token_lists = tile["tokens"].combine_chunks()
    frequencies, partition_keys, hashes = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )
    _, first_indices, token_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    order = np.lexsort((partition_keys[first_indices], frequencies[first_indices]))
    ranks = np.split(np.argsort(order)[token_ids], token_lists.offsets.to_numpy()[1:-1])
    sets = [
        TokenSet(size, tokens)
        for size, tokens in zip(tile["n_shingles"].to_pylist(), ranks)
    ]

    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    tree = PrefixTree(sets, np.flatnonzero(tile["stored"]).tolist())
    in_partition = partition_keys[first_indices[order]] == tile["home"][0].as_py()
    for stored_index, probe_indices in tree.similar(
        np.flatnonzero(tile["probes"]), percent, in_partition
    ):
        link_counts[stored_index] += copies[probe_indices].sum()
        link_counts[probe_indices] += copies[stored_index]
        if (roots[probe_indices] != roots[stored_index]).any():
            roots[np.isin(roots, roots[probe_indices])] = roots[stored_index]
    min_ids = set_ids.copy()
    np.minimum.at(min_ids, roots, set_ids)
    return pa.table(
        {
            "doc_id": set_ids[link_counts > 0],
            "root": min_ids[roots[link_counts > 0]],
            "links": link_counts[link_counts > 0],
        }
    )


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``set_id``."""
    components = connected_components(edges, "doc_id", "root").toDF(
        "set_id", "component_id"
    )
    return lookup_join(df, components, "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )
