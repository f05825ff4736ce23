"""Full refresh pipeline: load seven CSV feeds through bronze and silver into the star schema."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.feeds import FEEDS
from tillhouse.plans.bronze import build_bronze
from tillhouse.plans.gold import DEFAULT_CALENDAR, GOLD_TABLES, build_gold
from tillhouse.plans.layers import NOT_RUN, OK, TableOutcome, RunFailedError, utc_now
from tillhouse.plans.run_log import Attempt, last_run_id, next_attempt
from tillhouse.plans.silver import build_silver
from tillhouse.sources.csv_feeds import CsvFeeds
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse

LAYER_TABLES = {"bronze": tuple(FEEDS), "silver": tuple(FEEDS), "gold": GOLD_TABLES}


def full_refresh(
    spark: SparkSession,
    source: str | CsvFeeds,
    target: str | TableStore,
    load_time: datetime | None = None,
    *,
    resume: bool = False,
    strict: bool = False,
    quarantine: bool = False,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> list[TableOutcome]:
    """Rebuild all 18 tables, each layer from the stored upstream layer, and return their outcomes.

    Each layer's outcomes are written to the run log. If a layer fails, the job stops and raises
    ``RunFailedError``, with the tables in downstream layers marked ``not_run``.

    Args:
        source: the directory containing the CSV feeds.
        target: a warehouse root path, or any other table store.
        load_time: the load timestamp for all bronze rows; defaults to the current UTC time.
        resume: continue the last run from its first incomplete layer, provided it is unfinished and ``load_time``
            is omitted or matches. A warehouse target also reuses the silver tables already completed.
        strict, quarantine: see ``build_silver``.
        calendar: first and last day of the date dimension.
    """
    files = source if isinstance(source, CsvFeeds) else CsvFeeds(source)
    store = Warehouse(spark, target) if isinstance(target, str) else target
    attempt = _start_attempt(store, load_time, resume)
    silver_options = {
        "strict": strict,
        "quarantine": quarantine,
        "run_id": attempt.run_id,
        "resume": attempt.number > 1,
    }
    jobs = {
        "bronze": partial(build_bronze, store, files, attempt.load_time),
        "silver": partial(build_silver, store, **silver_options),
        "gold": partial(build_gold, store, calendar),
    }
    outcomes: list[TableOutcome] = []
    for position, (layer, job) in enumerate(jobs.items(), start=1):
        try:
            outcomes += _get_completed_outcomes(attempt, layer) or attempt.run(job)
        except RunFailedError as exc:
            not_run = [
                TableOutcome(downstream, name, NOT_RUN)
                for downstream in list(jobs)[position:]
                for name in LAYER_TABLES[downstream]
            ]
            raise RunFailedError(outcomes + exc.outcomes + not_run) from None
    return outcomes


def _start_attempt(
    store: TableStore, load_time: datetime | None, resume: bool
) -> Attempt:
    run_id = last_run_id(store)
    if resume and run_id:
        retry = next_attempt(store, run_id)
        if (
            retry.load_time
            and load_time in (None, retry.load_time)
            and not _get_completed_outcomes(retry, "gold")
        ):
            return retry
    attempt = Attempt(store, run_id + 1, load_time=load_time or utc_now())
    # Log the start before modifying any table, so an older incomplete run can no longer be resumed.
    attempt.mark("refresh", "started")
    return attempt


def _get_completed_outcomes(attempt: Attempt, layer: str) -> list[TableOutcome]:
    """Return the layer's outcomes if a previous attempt built all its tables, otherwise an empty list."""
    latest_outcomes = {
        outcome.table_name: outcome
        for outcome in attempt.earlier
        if outcome.layer == layer
    }
    is_complete = all(
        name in latest_outcomes and latest_outcomes[name].status == OK
        for name in LAYER_TABLES[layer]
    )
    return (
        [latest_outcomes[name] for name in LAYER_TABLES[layer]] if is_complete else []
    )
