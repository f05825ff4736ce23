"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_customer_rfm
from tillhouse.feeds import STAR_FEEDS
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

MODEL_TABLE = "model_customer_segments"
RFM_COLUMNS = ("recency_days", "frequency", "spend")

_BUYERS_PER_TASK = 500_000
_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, spreads array<double>"
)


def fit_segments(
    warehouse: Warehouse, rfm_df: DataFrame, segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and store the scaling parameters and one centroid per segment.

    RFM metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    row_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*[F.avg(feature) for feature in log_features]),
        F.array(
            *[
                F.when(
                    F.min(feature) < F.max(feature), F.stddev_pop(feature)
                ).otherwise(0.0)
                for feature in log_features
            ]
        ),
    ).first()
    centroids = []
    if row_count:
        # K-means initialisation samples by partition and row position, so both must be deterministic for the data.
        partitioned = rfm_df.repartition(
            row_count // _BUYERS_PER_TASK + 1, "customer_id"
        )
        features = array_to_vector(F.array(*_standardize_features(means, stddevs)))
        train_df = partitioned.sortWithinPartitions("customer_id").select(
            features.alias("features")
        )
        centroids = (
            KMeans(k=segments, seed=seed, maxIter=60, tol=1e-3)
            .fit(train_df)
            .clusterCenters()
        )
    model_rows = [
        {"segment": segment, "centre": centroid, "means": means, "spreads": stddevs}
        for segment, centroid in enumerate(
            sorted(
                (centroid.tolist() for centroid in centroids),
                key=lambda coords: coords[::-1],
            )
        )
    ]
    warehouse.replace(
        MODEL_TABLE,
        create_local_dataframe(warehouse.spark, model_rows, _MODEL_SCHEMA).coalesce(1),
    )


def assign_segments(warehouse: Warehouse, rfm_df: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest stored centroid. Segments are numbered in ascending order of spend."""
    distances = []
    for row in warehouse.read(MODEL_TABLE).collect():
        squared_distance = sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(
                _standardize_features(row.means, row.spreads), row.centre
            )
        )
        distances.append(
            F.struct(squared_distance.alias("gap"), F.lit(row.segment).alias("segment"))
        )
    nearest_segment = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return rfm_df.withColumn("segment", nearest_segment)


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(RFM_COLUMNS, means, stddevs)
    ]


def customer_segments(
    spark: SparkSession, source: Source, target: str | None = None, segments: int = 5
) -> DataFrame:
    """Fit segments on all buyers, store the model under ``target``, and return each buyer's segment."""
    warehouse = Warehouse(spark, target)
    rfm_df = materialize(
        compute_customer_rfm(open_shop(spark, source, in_place=STAR_FEEDS)), "buyers"
    )
    fit_segments(warehouse, rfm_df, segments)
    return assign_segments(warehouse, rfm_df)
