"""Track parcel state from status events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import LOAD_TIME, SHIPMENTS
from tillhouse.operators.cleanse import normalize_values, passes_rules
from tillhouse.sources.upsert import upsert
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import foreach_batch_writer, split_load_history, replay

PARCEL_STATES = "parcel_states"

# Tie-breaker for events with the same load time: statuses later in this list take precedence.
_STATUS_ORDER = ["shipped", "late", "delivered"]


def track_parcels(warehouse: Warehouse, shipments: DataFrame) -> DataStreamWriter:
    """Upsert one row per parcel into ``parcel_states``, ignoring rows without a valid status.

    Every aggregate is a minimum or maximum, so out-of-order and duplicate events do not affect the result.
    """
    events_df = normalize_values(shipments.filter(passes_rules(SHIPMENTS)), SHIPMENTS)
    status = F.col("status")
    load_time = F.col(LOAD_TIME)
    latest_status_times = [
        F.max(F.when(status == status_name, load_time)) for status_name in _STATUS_ORDER
    ]
    status_candidates = [
        F.when(latest_time == F.max(load_time), status_name)
        for status_name, latest_time in zip(_STATUS_ORDER, latest_status_times)
    ]
    states_df = events_df.groupBy(SHIPMENTS.key).agg(
        F.coalesce(*reversed(status_candidates)).alias("status"),
        F.max(load_time).alias("last_report_at"),
        F.min(F.when(status == "shipped", load_time)).alias("shipped_at"),
        F.min(F.when(status == "delivered", load_time)).alias("delivered_at"),
        F.bool_or(status == "late").alias("ever_late"),
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        upsert(warehouse, PARCEL_STATES, updates_df.select(SHIPMENTS.key), updates_df)

    return foreach_batch_writer(
        states_df, warehouse, "track_parcels", write_batch, "update"
    )


def parcel_states(warehouse: Warehouse, max_inactive_days: int = 14) -> DataFrame:
    """Return tracked parcels, flagging undelivered ones inactive for over ``max_inactive_days`` as ``stalled``.

    Inactivity is measured against the latest event across all parcels. The flag is computed at read time because
    any batch can change it, even for parcels that are not in that batch.
    """
    parcels_df = warehouse.read(PARCEL_STATES)
    inactive_duration = parcels_df.agg(F.max("last_report_at")).scalar() - F.col(
        "last_report_at"
    )
    return parcels_df.withColumn(
        "stalled",
        F.isnull("delivered_at")
        & (inactive_duration > F.make_dt_interval(F.lit(max_inactive_days))),
    )


def stream_shipment_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Replay all shipment events through ``track_parcels`` and return each parcel's state."""
    return parcel_states(
        replay(track_parcels, split_load_history(spark, source, SHIPMENTS))
    )
