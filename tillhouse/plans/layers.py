"""Build a layer's tables with per-table failure isolation, and report the outcomes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, MONEY_TOTAL, sum_money
from tillhouse.operators.checks import DataQualityError
from tillhouse.operators.frames import (
    prepend_literal_columns,
    create_local_dataframe,
    union_by_name,
)
from tillhouse.sources.store import MissingTableError, TableStore

log = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
NOT_RUN = "not_run"

# A step builds one table and returns the number of rows written, or None if unknown.
Step = Callable[[], int | None]


@dataclass(frozen=True)
class TableOutcome:
    """The result of one attempt to build a table. Timestamps are in UTC.

    Attributes:
        error: a stable error code; ``message`` has the details.
        culprit: the columns that failed validation, or the missing parents of a skipped table.
        expected_rows, actual_rows: equal on success; the two compared counts if a row count check failed.
    """

    layer: str
    table_name: str
    status: str
    error: str | None = None
    culprit: str | None = None
    message: str | None = None
    expected_rows: int | None = None
    actual_rows: int | None = None
    started_at: datetime | None = None
    ended_at: datetime | None = None

    @property
    def stored_name(self) -> str:
        return (
            self.table_name
            if self.layer == "gold"
            else f"{self.layer}_{self.table_name}"
        )


OUTCOME_SCHEMA = (
    "layer string, table_name string, status string, error string, culprit string, message string, "
    "expected_rows bigint, actual_rows bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
)


class RunFailedError(RuntimeError):
    """Raised when any table isn't built. ``outcomes`` covers every table in the run, including successful ones."""

    def __init__(self, outcomes: Sequence[TableOutcome]):
        self.outcomes = list(outcomes)
        errors = [
            f"{outcome.stored_name}: {outcome.message}"
            for outcome in outcomes
            if outcome.status in (FAILED, SKIPPED)
        ]
        super().__init__("tables were not built; " + "; ".join(errors))


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_layer(
    spark: SparkSession,
    layer: str,
    steps: Mapping[str, Step],
    parents: Mapping[str, Iterable[str]] | None = None,
) -> list[TableOutcome]:
    """Attempt every step, then raise ``RunFailedError`` unless all succeeded.

    Steps submit their Spark jobs concurrently. A step waits for its parents, which must precede it in ``steps``,
    and is skipped unless they all succeeded in the same call.
    """
    futures: dict[str, Future[TableOutcome]] = {}
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for name, step in steps.items():
            parent_futures = {
                parent: futures.get(parent) for parent in (parents or {}).get(name, ())
            }
            thread_target = inheritable_thread_target(spark)(_run_step)
            futures[name] = pool.submit(
                copy_context().run, thread_target, layer, name, step, parent_futures
            )
    outcomes = [future.result() for future in futures.values()]
    if any(outcome.status != OK for outcome in outcomes):
        raise RunFailedError(outcomes)
    return outcomes


def _run_step(
    layer: str,
    name: str,
    step: Step,
    parents: Mapping[str, Future[TableOutcome] | None],
) -> TableOutcome:
    missing_parents = ",".join(
        parent
        for parent, future in parents.items()
        if not future or future.result().status != OK
    )
    make_outcome = partial(TableOutcome, layer, name, started_at=utc_now())
    if missing_parents:
        log.warning(
            "%s %s is skipped because %s was not built", layer, name, missing_parents
        )
        return make_outcome(
            SKIPPED,
            "missing_parent",
            missing_parents,
            f"needs {missing_parents}",
            ended_at=utc_now(),
        )
    try:
        row_count = step()
    except DataQualityError as exc:
        log.error("%s %s is refused: %s", layer, name, exc)
        counts = exc.expected_rows, exc.actual_rows
        return make_outcome(
            FAILED,
            exc.kind,
            ",".join(exc.columns) or None,
            str(exc),
            *counts,
            ended_at=utc_now(),
        )
    except MissingTableError as exc:
        log.error("%s %s lacks its input: %s", layer, name, exc)
        return make_outcome(
            FAILED, "missing_table", message=str(exc), ended_at=utc_now()
        )
    except Exception as exc:
        log.exception("%s %s broke down", layer, name)
        return make_outcome(
            FAILED,
            "unexpected",
            message=f"{type(exc).__name__}: {exc}",
            ended_at=utc_now(),
        )
    log.info(
        "%s %s is stored%s",
        layer,
        name,
        "" if row_count is None else f" with {row_count} rows",
    )
    return make_outcome(
        OK, expected_rows=row_count, actual_rows=row_count, ended_at=utc_now()
    )


def collect_outcomes(
    job: Callable[..., list[TableOutcome]], *args, **kwargs
) -> list[TableOutcome]:
    """Run a job and return its outcomes, even if it raises ``RunFailedError``."""
    try:
        return job(*args, **kwargs)
    except RunFailedError as exc:
        return exc.outcomes


def run_report(
    store: TableStore,
    outcomes: Sequence[TableOutcome],
    compute_metrics: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per outcome, with metrics computed from the table's current contents.

    ``compute_metrics`` aggregates a table into one row, which must include ``row_count``. The default also
    computes ``money_total`` from the last money column. Metrics are null unless this run built the table,
    except for ``stored_rows``, which also counts rows left by a previous run.
    """
    table_metrics = []
    for outcome in outcomes:
        table_exists = store.exists(outcome.stored_name)
        table = (
            store.read(outcome.stored_name) if table_exists else store.spark.range(0)
        )
        table_metrics.append(
            prepend_literal_columns(
                (compute_metrics or _compute_totals)(table),
                layer=outcome.layer,
                table_name=outcome.table_name,
            )
        )
    metrics_df = union_by_name(table_metrics)
    masked_metrics = {
        name: F.when(F.col("status") == OK, F.col(name))
        for name in metrics_df.columns[2:]
    }
    return (
        create_local_dataframe(store.spark, map(asdict, outcomes), OUTCOME_SCHEMA)
        .join(metrics_df, ["layer", "table_name"])
        .withColumns({**masked_metrics, "stored_rows": F.col("row_count")})
    )


def money_total(table: DataFrame) -> Column:
    """Return an aggregate expression that sums the table's last money column, or null if it has none."""
    money_columns = [name for name, dtype in table.dtypes if dtype == MONEY]
    return (
        sum_money(money_columns[-1]) if money_columns else F.lit(None).cast(MONEY_TOTAL)
    ).alias("money_total")


def _compute_totals(table: DataFrame) -> DataFrame:
    return table.agg(F.count("*").alias("row_count"), money_total(table))
