"""Exact frequent itemset mining for baskets of any size.

All public functions take ``basket_items``: distinct ``(basket, item)`` rows that are cheap to rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.checks import value_counts
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Maximum number of items from one basket to pair within a single row or join key.
BLOCK_SIZE = 256

# Spark only pushes a window rank limit below the shuffle up to this threshold.
_MAX_DEFERRED = 1000


def count_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return every pair ``item_a < item_b`` in at least ``min_support`` baskets, with its count as ``together``.

    A basket of up to ``block_size`` items yields fewer than ``block_size / 2`` pairs per item, which are
    pre-aggregated before the shuffle. Larger baskets use prefix filtering: a pair that shares n baskets still
    shares one after each item's n - 1 largest baskets are deferred. Deferred baskets therefore generate no
    candidates and only verify those found elsewhere, so one huge order costs a lookup per candidate rather
    than quadratic work. No basket or pair is omitted.
    """
    large_baskets = value_counts(basket_items, "basket", "size").filter(
        F.col("size") > block_size
    )
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(basket_items)).filter(
            F.col("together") >= min_support
        )

    large_baskets = materialize(large_baskets, "large-baskets")
    large_basket_items = materialize(
        lookup_join(basket_items, large_baskets, "basket"), "large-members"
    )
    rank_limit = min(min_support - 1, _MAX_DEFERRED)
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_basket_items.select(
        "basket", "item", F.row_number().over(size_window).alias("rank")
    )
    deferred_items = materialize(
        ranked.filter(F.col("rank") <= rank_limit), "set-aside"
    )
    prefix_items = lookup_join(
        large_basket_items, deferred_items, ["basket", "item"], "left_anti"
    ).select("basket", "item")

    small_basket_items = lookup_join(basket_items, large_baskets, "basket", "left_anti")
    pair_counts = _count_pairs(
        _generate_small_basket_pairs(small_basket_items).unionByName(
            _generate_blocked_pairs(prefix_items, block_size)
        )
    )
    max_deferred = deferred_items.agg(F.zeroifnull(F.max("rank"))).first()[0]
    candidates = materialize(
        pair_counts.filter(F.col("together") + max_deferred >= min_support),
        "candidates",
    )

    deferred_counts = [
        _count_deferred_pairs(
            candidates, deferred_items, "item_a", large_basket_items, "item_b"
        ),
        _count_deferred_pairs(
            candidates, deferred_items, "item_b", prefix_items, "item_a"
        ),
    ]
    totals = (
        union_by_name([candidates, *deferred_counts])
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
    return totals.filter(F.col("together") >= min_support)


def filter_frequent_items(
    basket_items: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose item is in at least ``min_support`` baskets, and each such ``item`` with its ``support``.

    An itemset's support never exceeds that of its rarest item, so pruning infrequent items before pairing is safe.
    """
    support = value_counts(basket_items, "item", "support").filter(
        F.col("support") >= min_support
    )
    support = materialize(support, "frequent-items")
    return lookup_join(basket_items, support, "item", "left_semi"), support


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "item_a"))
    return exploded.select(
        "item_a",
        F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias(
            "item_b"
        ),
    )


def _generate_blocked_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs with a blocked self-join, so that each large basket is spread over many tasks."""
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    basket_items = lookup_join(basket_items, block_counts, "basket")
    hashed = basket_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), "blocks").alias("block"),
        F.col("item").alias("item_b"),
    )
    replicated = basket_items.repartition("basket", "item").select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("item").alias("item_a"),
    )
    return (
        replicated.join(hashed, ["basket", "block"])
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )


def _count_deferred_pairs(
    candidates: DataFrame,
    deferred_items: DataFrame,
    item_column: str,
    basket_items: DataFrame,
    other_column: str,
) -> DataFrame:
    """Count, per pair, the baskets deferred for ``item_column`` that contain the other item in ``basket_items``."""
    probes = lookup_join(
        candidates.select("item_a", "item_b"),
        deferred_items.select("basket", F.col("item").alias(item_column)),
        item_column,
    )
    return _count_pairs(
        lookup_join(
            probes,
            basket_items.withColumnRenamed("item", other_column),
            ["basket", other_column],
            "left_semi",
        )
    )


def frequent_sets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items in at least ``min_support`` baskets: sorted ``items``, ``baskets``.

    Itemsets grow one item at a time (Apriori). A basket is only probed for extensions whose subsets are
    frequent, so its own subsets are never enumerated. Items within an itemset are ordered by ascending support:
    the search starts from the few baskets of the rarest item, and a very frequent item is only ever looked up.
    """
    basket_items, support = filter_frequent_items(basket_items, min_support)
    basket_items = materialize(basket_items, "frequent-members")
    pairs = materialize(
        _order_items_by_support(
            count_frequent_pairs(basket_items, min_support, block_size), support
        ),
        "frequent-pairs",
    )

    levels = [pairs]
    occurrences = _extend_itemsets(
        basket_items.withColumnRenamed("item", "item_1"), pairs, basket_items, 2
    )
    for size in range(3, max_size + 1):
        if levels[-1].isEmpty():
            break
        occurrences = materialize(
            _extend_itemsets(
                occurrences,
                _generate_candidates(levels[-1], pairs, size),
                basket_items,
                size,
            ),
            "holders",
        )
        itemset_counts = occurrences.groupBy(*_item_column_names(size)).agg(
            F.count("*").alias("baskets")
        )
        levels.append(
            materialize(
                itemset_counts.filter(F.col("baskets") >= min_support), "frequent-sets"
            )
        )
    return union_by_name(
        level.select(
            F.sort_array(F.array(*_item_column_names(size))).alias("items"), "baskets"
        )
        for size, level in enumerate(levels, start=2)
    )


def _item_column_names(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _order_items_by_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"item_{side}", f"support_{side}"), f"item_{side}"
        )
    in_order = F.col("support_a") <= F.col("support_b")
    return pairs.select(
        F.when(in_order, F.col("item_a")).otherwise(F.col("item_b")).alias("item_1"),
        F.when(in_order, F.col("item_b")).otherwise(F.col("item_a")).alias("item_2"),
        F.col("together").alias("baskets"),
    )


def _generate_candidates(
    previous_level: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    """Generate candidate itemsets whose prefix, suffix and (first, last) item pair are all frequent."""
    item_columns = _item_column_names(size)
    prefixes = previous_level.select(*item_columns[:-1])
    end_columns = [item_columns[0], item_columns[-1]]
    candidates = lookup_join(
        prefixes, prefixes.toDF(*item_columns[1:]), item_columns[1:-1]
    )
    return lookup_join(
        candidates,
        pairs.select("item_1", "item_2").toDF(*end_columns),
        end_columns,
        "left_semi",
    )


def _extend_itemsets(
    occurrences: DataFrame, candidates: DataFrame, basket_items: DataFrame, size: int
) -> DataFrame:
    """Filter the baskets that contain a candidate's prefix to those that also contain its last item."""
    *prefix_columns, last_column = _item_column_names(size)
    probes = lookup_join(
        occurrences, candidates.select(*prefix_columns, last_column), prefix_columns
    )
    return lookup_join(
        probes,
        basket_items.withColumnRenamed("item", last_column),
        ["basket", last_column],
        "left_semi",
    )
