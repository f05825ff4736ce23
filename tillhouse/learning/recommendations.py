"""Product recommendations that combine association rules with a popularity baseline.

A product's score for a customer is the fraction of all customers who bought it, plus the mean rule confidence
over the customer's purchased products. Only rule consequents and the most popular unpurchased products can make
the top N, so only these candidates are scored. The result matches scoring the full customer-product cross join,
at a cost that is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import get_basket_items
from tillhouse.feeds import STAR_FEEDS
from tillhouse.functions.money import safe_divide
from tillhouse.operators.checks import value_counts
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.graph import symmetrize_edges
from tillhouse.operators.itemsets import count_frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.parallel import run_concurrently
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

RULES_TABLE = "model_product_rules"
POPULARITY_TABLE = "model_product_popularity"

_RANKS_PER_ROW = 1000

# Candidates fan out from far fewer input rows, so Spark can't size these tasks from the input bytes.
CANDIDATES_PER_TASK = 500_000

# Every customer joins to the top ranks, so broadcast this many. Only those who bought about as many products need more.
COMMON_RANKS = 10_000


def fit_recommender(
    warehouse: Warehouse,
    order_lines: DataFrame,
    min_baskets: int = 3,
    min_confidence: float = 0.02,
) -> None:
    """Compute co-purchase association rules and product popularity from fact rows, and store both.

    The confidences of a product's rules sum to at most the mean number of other products in its baskets, so
    ``min_confidence`` also bounds the number of rules per product.
    """

    def write_rules() -> None:
        basket_items = get_basket_items(order_lines)
        pairs = symmetrize_edges(
            count_frequent_pairs(basket_items, min_baskets), "item_a", "item_b"
        )
        rules = lookup_join(
            pairs, value_counts(basket_items, "item").toDF("node", "baskets"), "node"
        ).select(
            F.col("node").alias("product_id"),
            F.col("neighbour").alias("implied_id"),
            safe_divide("together", "baskets").alias("confidence"),
        )
        warehouse.replace(
            RULES_TABLE, rules.filter(F.col("confidence") >= min_confidence)
        )

    def write_popularity() -> None:
        customer_count = order_lines.agg(F.count_distinct("customer_id")).scalar()
        buyer_counts = order_lines.groupBy("product_id").agg(
            F.count_distinct("customer_id").alias("buyers")
        )
        ranked = add_preceding_aggregates(
            buyer_counts, [F.desc("buyers"), "product_id"], {"rank": F.lit(1)}
        )
        warehouse.replace(
            POPULARITY_TABLE,
            ranked.select(
                "product_id",
                "rank",
                safe_divide("buyers", customer_count).alias("reach"),
            ),
        )

    run_concurrently(warehouse.spark, [write_rules, write_popularity])


def recommend(
    warehouse: Warehouse,
    order_lines: DataFrame,
    top: int = 10,
    common_ranks: int = COMMON_RANKS,
) -> DataFrame:
    """Return the stored model's ``top`` products per customer, excluding their purchases in ``order_lines``."""
    popularity = warehouse.read(POPULARITY_TABLE)
    purchases = materialize(
        order_lines.select("customer_id", "product_id").distinct(), "bought"
    )
    purchase_counts = value_counts(purchases, "customer_id", "owned")

    product_reach = popularity.select(F.col("product_id").alias("implied_id"), "reach")
    rules = lookup_join(warehouse.read(RULES_TABLE), product_reach, "implied_id")
    weighted_confidence = (F.col("confidence") / F.col("owned")).alias("pull")
    rule_candidates = lookup_join(
        lookup_join(purchases, purchase_counts, "customer_id"), rules, "product_id"
    )
    rule_candidates = rule_candidates.select(
        "customer_id",
        F.col("implied_id").alias("product_id"),
        "reach",
        weighted_confidence,
    )

    num_partitions = (
        _max_candidate_count(purchase_counts, rule_candidates, top)
        // CANDIDATES_PER_TASK
        + 1
    )
    candidate_ranks = _top_popularity_ranks(purchase_counts, top, num_partitions)
    is_head = F.col("rank") < common_ranks
    head_candidates = candidate_ranks.join(
        F.broadcast(popularity.filter(is_head)), "rank"
    )
    tail_candidates = lookup_join(
        candidate_ranks.filter(~is_head), popularity.filter(~is_head), "rank"
    )
    candidates = (
        union_by_name(
            [
                rule_candidates,
                head_candidates,
                tail_candidates,
                purchases.withColumn("has_it", F.lit(True)),
            ],
            fill=True,
        )
        .repartition(num_partitions, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(
            (F.zeroifnull(F.sum("pull")) + F.max("reach")).alias("score"),
            F.count("has_it").alias("has_it"),
        )
        .filter(F.col("has_it") == 0)
    )

    # Round so that floating-point summation order doesn't affect tie-breaking.
    scored = candidates.withColumn("score", F.round("score", 12))
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.select(
        "customer_id", position.alias("position"), "product_id", "score"
    )
    return ranked.filter(F.col("position") <= top)


def _max_candidate_count(
    purchase_counts: DataFrame, rule_candidates: DataFrame, top: int
) -> int:
    """Return an upper bound on the rows to score: purchases, popularity candidates and rule candidates."""
    row_counts = purchase_counts.select((2 * F.col("owned") + top).alias("rows")).union(
        rule_candidates.select(F.lit(1))
    )
    return row_counts.agg(F.zeroifnull(F.sum("rows"))).first()[0]


def _top_popularity_ranks(
    purchase_counts: DataFrame, top: int, num_partitions: int
) -> DataFrame:
    """Generate enough popularity ranks per customer to cover ``top`` products they haven't purchased.

    Ranks are exploded in chunks to avoid building a huge array for a customer who bought most of the catalogue.
    """
    max_rank = F.col("owned") + top - 1
    chunks = purchase_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.repartition(num_partitions, "customer_id", "first").select(
        "customer_id", F.explode(ranks).alias("rank")
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date = date(2020, 1, 1),
    end: date = date(2022, 12, 31),
    top: int = 10,
) -> DataFrame:
    """Train on a period's sales, store the model under ``target``, and recommend products to that period's buyers."""
    warehouse = Warehouse(spark, target)
    order_lines = (
        open_shop(spark, source, in_place=STAR_FEEDS)
        .fact()
        .filter(F.col("order_date").between(start, end))
    )
    order_lines = materialize(
        order_lines.select("customer_id", "order_id", "product_id"), "purchases"
    )
    fit_recommender(warehouse, order_lines)
    return recommend(warehouse, order_lines, top)
