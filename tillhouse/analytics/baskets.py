"""Market basket analysis.

A basket is the set of distinct products in an order. Baskets of all sizes are included; see
``tillhouse.operators.itemsets`` for how very large ones are processed efficiently.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import ORDER_ITEMS
from tillhouse.functions.money import safe_divide
from tillhouse.operators.checks import value_counts
from tillhouse.operators.graph import symmetrize_edges, connected_components, page_rank
from tillhouse.operators.itemsets import (
    frequent_sets,
    count_frequent_pairs,
    filter_frequent_items,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct ``(basket, item)`` pairs in the order lines, materialized for reuse."""
    return materialize(
        order_lines.select("order_id", "product_id").toDF("basket", "item").distinct(),
        "baskets",
    )


def _load_basket_items(spark: SparkSession, source: Source) -> DataFrame:
    return get_basket_items(open_shop(spark, source).silver(ORDER_ITEMS))


def _pairs_with_support(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pair counts with each item's support count as ``baskets_a`` and ``baskets_b``."""
    basket_items, support = filter_frequent_items(basket_items, min_baskets)
    pairs = count_frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs


def basket_pair_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in each direction."""
    basket_items = _load_basket_items(spark, source)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    return _pairs_with_support(basket_items, min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "together",
        "baskets_a",
        "baskets_b",
        safe_divide("together", "baskets_a").alias("confidence_ab"),
        safe_divide("together", "baskets_b").alias("confidence_ba"),
        (
            safe_divide("together", "baskets_a")
            / safe_divide("baskets_b", basket_count)
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    basket_items = _load_basket_items(spark, source)
    basket_count = basket_items.agg(F.count_distinct("basket")).first()[0]
    return frequent_sets(
        basket_items, max(min_baskets, math.ceil(basket_count * min_support)), max_size
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def product_families(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 3,
    min_overlap: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Group sold products into families, the connected components of the co-purchase graph.

    An edge requires a Jaccard similarity of at least ``min_overlap`` between the two products' baskets, which
    prevents a best seller from merging all components. The family ID is the component's smallest product ID.
    """
    basket_items = _load_basket_items(spark, source)
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    meets_min_overlap = (
        F.col("together") * min_overlap.denominator
        >= union_size * min_overlap.numerator
    )
    edges = materialize(
        _pairs_with_support(basket_items, min_baskets)
        .filter(meets_min_overlap)
        .select("item_a", "item_b"),
        "strong",
    )

    components = connected_components(edges, "item_a", "item_b")
    components_with_size = lookup_join(
        components, value_counts(components, "component", "size"), "component"
    )
    connected_nodes = components_with_size.join(
        value_counts(symmetrize_edges(edges, "item_a", "item_b"), "node", "links"),
        "node",
    )
    sold_products = basket_items.select(F.col("item").alias("node")).distinct()
    return sold_products.join(connected_nodes, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
        F.zeroifnull("links").alias("links"),
    )


def product_centrality(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 2,
    iterations: int = 15,
    damping: float = 0.85,
) -> DataFrame:
    """Compute product PageRank with edges weighted by co-purchase count. High scores indicate anchor products."""
    basket_items, _ = filter_frequent_items(
        _load_basket_items(spark, source), min_baskets
    )
    edges = count_frequent_pairs(basket_items, min_baskets)
    return page_rank(
        edges, "item_a", "item_b", "together", iterations, damping
    ).withColumnRenamed("node", "product_id")
