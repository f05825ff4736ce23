"""Command-line interface; see ``python -m tillhouse --help``. Exits with 1 if any table wasn't built or is stale."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.directory import discover_queries, parse_query_arguments
from tillhouse.feeds import FEEDS
from tillhouse.plans.bronze import build_bronze
from tillhouse.plans.gold import DEFAULT_CALENDAR, build_gold
from tillhouse.plans.layers import OK, TableOutcome, collect_outcomes
from tillhouse.plans.nightly import nightly_load
from tillhouse.plans.refresh import full_refresh
from tillhouse.plans.rollback import roll_back_loads
from tillhouse.plans.run_log import read_log
from tillhouse.plans.silver import build_silver
from tillhouse.plans.star_sql import query_store
from tillhouse.quality.rebuild import audit_layers, stale_tables
from tillhouse.session import start_session
from tillhouse.sources.catalog import CatalogTables
from tillhouse.sources.csv_feeds import CsvFeeds
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import CATALOG_PREFIX, Warehouse, open_store
from tillhouse.streaming.inbox import JOBS, start_inbox_stream


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        settings=dict(options.conf)
    )
    with scratch_scope(spark):
        return options.command(spark, options) or 0


def _cmd_refresh(spark: SparkSession, options: Namespace) -> int:
    kwargs = {
        name: getattr(options, name)
        for name in ("resume", "strict", "quarantine", "calendar")
    }
    return _run_build_job(
        full_refresh,
        spark,
        _open_feeds(options),
        _store(spark, options),
        options.load_time,
        **kwargs,
    )


def _cmd_bronze(spark: SparkSession, options: Namespace) -> int:
    return _run_build_job(
        build_bronze, _store(spark, options), _open_feeds(options), options.load_time
    )


def _cmd_silver(spark: SparkSession, options: Namespace) -> int:
    return _run_build_job(
        build_silver,
        _store(spark, options),
        strict=options.strict,
        quarantine=options.quarantine,
    )


def _cmd_gold(spark: SparkSession, options: Namespace) -> int:
    return _run_build_job(build_gold, _store(spark, options), options.calendar)


def _cmd_nightly(spark: SparkSession, options: Namespace) -> int:
    warehouse = _open_warehouse(spark, options)
    feeds = CsvFeeds(options.source, multi_line=options.multi_line)
    return _run_build_job(
        nightly_load,
        warehouse,
        feeds,
        options.batch,
        options.load_time,
        options.calendar,
    )


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    silver_store = options.clean_tables and open_store(spark, options.clean_tables)
    start_inbox_stream(
        options.job, options.inbox, warehouse, silver_store, every=options.every
    ).awaitTermination()


def _cmd_verify(spark: SparkSession, options: Namespace) -> int:
    stale = stale_tables(_store(spark, options))
    print(
        f"a rebuild would change: {', '.join(stale)}"
        if stale
        else "all tables follow from their inputs"
    )
    return int(bool(stale))


def _cmd_audit(spark: SparkSession, options: Namespace) -> int:
    audit = materialize(audit_layers(_store(spark, options), options.calendar), "audit")
    _write_or_show(audit, options)
    return int(not audit.filter("NOT passed").isEmpty())


def _cmd_withdraw(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        roll_back_loads(_open_warehouse(spark, options), options.start, options.end),
        options,
    )


def _cmd_log(spark: SparkSession, options: Namespace) -> None:
    entries = read_log(_store(spark, options)).orderBy(F.desc("started_at"))
    output_cols = (
        "run_id",
        "attempt",
        "layer",
        "table_name",
        "status",
        "row_count",
        "started_at",
        "message",
    )
    _write_or_show(entries.select(*output_cols), options)


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(query_store(_store(spark, options), options.query), options)


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    query = discover_queries()[options.name]
    _write_or_show(
        query(spark, options.source, **parse_query_arguments(query, dict(options.set))),
        options,
    )


def _open_feeds(options: Namespace) -> CsvFeeds:
    return CsvFeeds(options.source, options.infer_types, options.multi_line)


def _store(spark: SparkSession, options: Namespace) -> TableStore:
    if options.target.startswith(CATALOG_PREFIX):
        return CatalogTables(
            spark, options.target.removeprefix(CATALOG_PREFIX), options.table_format
        )
    return _open_warehouse(spark, options)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.target.startswith(CATALOG_PREFIX):
        raise SystemExit(
            "this command needs a folder as its target; name its database with --database"
        )
    return Warehouse(spark, options.target, options.database)


def _run_build_job(job: Callable[..., list[TableOutcome]], *args, **choices) -> int:
    outcomes = collect_outcomes(job, *args, **choices)
    for outcome in outcomes:
        row_summary = (
            "" if outcome.actual_rows is None else f"{outcome.actual_rows} rows"
        )
        print(
            f"{outcome.stored_name:20} {outcome.status:8} {outcome.message or row_summary}"
        )
    return int(any(outcome.status != OK for outcome in outcomes))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


_ASSIGNMENT_OPTIONS = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

# Argument definitions for all subcommands.
_ARGUMENTS = {
    "source": {"help": "folder with the input; for reports also catalog:DATABASE"},
    "target": {
        "help": "root folder of the warehouse, or catalog:DATABASE for tables that a catalog manages"
    },
    "inbox": {"help": "folder in whose tables new Parquet files land"},
    "job": {"choices": JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a name that the list command prints",
    },
    "query": {"help": "a SELECT statement"},
    "start": {"type": datetime.fromisoformat, "help": "first load time to withdraw"},
    "end": {"type": datetime.fromisoformat, "help": "first load time to keep again"},
    "--batch": {
        "type": int,
        "required": True,
        "help": "number of this batch; give it again to retry",
    },
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": DEFAULT_CALENDAR,
        "metavar": ("FIRST", "LAST"),
        "help": "days of the date dimension",
    },
    "--clean-tables": {
        "metavar": "WAREHOUSE",
        "help": "where the job looks up silver rows (default: the target)",
    },
    "--conf": {**_ASSIGNMENT_OPTIONS, "help": "a Spark setting"},
    "--database": {
        "help": "the catalog database of a warehouse (default: named after its folder)"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes' (default: catch up once)",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "let Spark infer the types of all columns",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "stamp for the rows (default: now, in UTC)",
    },
    "--multi-line": {
        "action": "append",
        "default": [],
        "choices": FEEDS,
        "metavar": "FEED",
        "help": "a feed that may have line breaks inside quoted fields",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--quarantine": {
        "action": "store_true",
        "help": "keep rejected rows with their reasons",
    },
    "--resume": {
        "action": "store_true",
        "help": "go on with the last run if it is unfinished",
    },
    "--set": {
        **_ASSIGNMENT_OPTIONS,
        "help": "a parameter of the query, such as end=2024-06-30 or target=/data/models",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print without --output",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on dates and amounts that don't convert",
    },
    "--table-format": {
        "default": "parquet",
        "help": "format of the tables written to catalog:DATABASE",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="From retail feeds to a checked star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable | None, description: str, *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    feed_args = ("source", "--load-time", "--multi-line")
    warehouse_args = ("target", "--database")
    store_args = (*warehouse_args, "--table-format")
    bronze_args = (*feed_args, "--infer-types", *store_args)
    silver_args = ("--strict", "--quarantine")
    output_args = ("--output", "--show")
    add_command(
        "refresh",
        _cmd_refresh,
        "rebuild all three layers from CSV feeds",
        *bronze_args,
        *silver_args,
        "--calendar",
        "--resume",
    )
    add_command("bronze", _cmd_bronze, "check and load the CSV feeds", *bronze_args)
    add_command(
        "silver",
        _cmd_silver,
        "clean the stored bronze tables",
        *store_args,
        *silver_args,
    )
    add_command(
        "gold",
        _cmd_gold,
        "build the star schema from the stored silver tables",
        *store_args,
        "--calendar",
    )
    add_command(
        "nightly",
        _cmd_nightly,
        "merge new CSV rows into all three layers",
        *feed_args,
        *warehouse_args,
        "--batch",
        "--calendar",
    )
    add_command(
        "stream",
        _cmd_stream,
        "run a streaming job",
        "job",
        "inbox",
        *warehouse_args,
        "--clean-tables",
        "--every",
    )
    add_command(
        "verify", _cmd_verify, "compare silver and gold with a rebuild", *store_args
    )
    add_command(
        "audit",
        _cmd_audit,
        "count the rows that differ from a rebuild, table by table",
        *store_args,
        "--calendar",
        *output_args,
    )
    add_command(
        "withdraw",
        _cmd_withdraw,
        "take a period's loads out of all three layers",
        *warehouse_args,
        "start",
        "end",
        *output_args,
    )
    add_command(
        "log", _cmd_log, "show the run log, newest first", *store_args, *output_args
    )
    add_command(
        "sql",
        _cmd_sql,
        "run SQL over the star schema",
        *store_args,
        "query",
        *output_args,
    )
    add_command(
        "run",
        _cmd_run,
        "run a report, audit or model on a warehouse or load history",
        "name",
        "source",
        "--set",
        *output_args,
    )
    add_command("list", None, "list what the run command accepts")
    return parser
