"""Test data helpers. All data is synthetic, including the deliberately corrupted values and files."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.sources.raw import DELIVERY_SCHEMA

NAN, INF = float("nan"), float("inf")
EARLY = datetime(2022, 5, 1, 2)
LATE = datetime(2023, 5, 1, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -1.0,
    0.004,
    1.005,
    2.675,
    NAN,
    INF,
    -INF,
    99999999.994,
    99999999.995,
    6e7,
]
_EDGE_CASE_DATES = [
    *[
        None,
        "",
        "N/A",
        "03/15/2021",
        "2021-02-30",
        "0000-00-00",
        "+2021-03-05",
        "02021-03-05",
        "2021-03 x",
    ],
    *[
        "2023",
        "2023-3",
        "2023-3-5",
        " 2023-03-05\t",
        "2023-03-05T10:00:00",
        "1970-01-01",
        "2099-12-31",
        "1500-06-01",
    ],
    *["2019-12-31", "2020-01-01", "2024-01-31", "2024-02-01"],
]
_CITIES = [
    *[None, "", "Ava", "ava", " Ava ", "Zé", "Ze\u0301"],
    *['Up, "Town"', "two\r\nlines", "back\\", "\U0001f600", "\uffee"],
]
_STATUSES = [
    *["shipped", "delivered", "late", " Delivered ", "LATE", "Shipped "],
    *["\tlate", "late\u00a0", "lost", "", None],
]
_EDGE_CASE_CSV_VALUES = [
    *["", '""', "N/A", '"12,50"', "$9.99", "NULL"],
    *["2.0", "+7", " 7", "1e3", "NaN", "2147483648", "9" * 20, "true"],
]
_QUANTITIES = [None, 0, *[1, 2, 3] * 4]

_CSV_FEEDS = {
    "customers": "customer_id,city,signup_date\n1,Ava,2021-01-05\n2,Bel,02/03/2021\n",
    "products": "product_id,category_id,supplier_id,price\n1,1,1,2.00\n2,1,1,0\n",
    "orders": (
        "order_id,customer_id,store_id,order_date,promotion_id\n1,1,1,2023-03-15 10:00:00,\n2,404,1,2023-03-16,\n"
    ),
    "order_items": "order_item_id,order_id,product_id,qty,price\n1,1,1,3,1.005\n1,1,1,3,1.005\n2,1,2,1,5\n3,2,1,1,5\n",
    "payments": "payment_id,order_id,amount\n1,1,3.03\n",
    "shipments": "shipment_id,order_id,status\n1,1, Late \n2,1,lost\n",
    "returns": "return_id,order_item_id,refund\n1,1,1.01\n2,2,5\n",
}


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def split_into_random_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the rows into random batches, ignoring their ingestion timestamps."""
    table = df.toArrow()
    indices = random.Random(num_batches).sample(range(table.num_rows), table.num_rows)
    return [
        df.sparkSession.createDataFrame(
            table.take(indices[start::num_batches]), df.schema
        )
        for start in range(num_batches)
    ]


def write_csv(folder: Path, **texts: str | None) -> str:
    """Create a directory with one CSV file per feed, skipping feeds whose text is None."""
    folder.mkdir()
    for name, text in texts.items():
        if text is not None:
            (folder / f"{name}.csv").write_text(text)
    return str(folder)


def write_feeds(folder: Path, **overrides: str | None) -> str:
    """Write seven small CSV feeds with one valid order line. Each override replaces a file, or omits it if None."""
    return write_csv(folder, **(_CSV_FEEDS | overrides))


def write_source(
    folder: Path, feed_files: Sequence[tuple] = (), **loaded: Sequence[tuple]
) -> str:
    """Write raw Parquet tables from rows keyed by feed name. Unspecified tables are written empty."""
    tables = {
        f"raw_{name}": (feed.schema, loaded.get(name, ()))
        for name, feed in FEEDS.items()
    }
    for name, (ddl, rows) in {
        **tables,
        "feed_files": (DELIVERY_SCHEMA, feed_files),
    }.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def generate_dirty_history(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, with many duplicate keys, ties, orphans and invalid values.

    Keys are skewed, with one hot key making up a third of every ID column, and include the int64 minimum and maximum.
    """
    rng = random.Random(seed)
    load_times = [
        datetime(2022, 12, 20, 2) + timedelta(days=days)
        for days in (0, 2, 7, 9, 14, 28, 35, 200, 380, 420)
    ]
    load_times += [
        datetime(2023, 1, 1),
        datetime(2023, 11, 20),
        datetime(2024, 1, 1),
        datetime(2024, 2, 12),
    ]

    def random_key(cardinality: int) -> int:
        key = 1 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        return {2: 2**63 - 1, 3: -(2**63)}.get(key, key)

    def random_foreign_key(cardinality: int) -> int | None:
        return (
            rng.choice([None, 9999]) if rng.random() < 0.08 else random_key(cardinality)
        )

    def random_amount() -> float | None:
        return rng.choice(
            _EDGE_CASE_AMOUNTS if rng.random() < 0.2 else [5.0, 9.99, 10.0, 25.5]
        )

    def random_date() -> str | None:
        valid_date = str(date(2021, 6, 1) + timedelta(days=rng.randrange(990)))
        return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.3 else valid_date

    def random_lookup_id() -> int | None:
        return rng.choice([None, 1, 1, 2, 3])

    row_factories = {
        "customers": (
            120,
            lambda: (random_key(30), rng.choice(_CITIES), random_date()),
        ),
        "products": (
            80,
            lambda: (
                random_key(16),
                random_lookup_id(),
                random_lookup_id(),
                random_amount(),
            ),
        ),
        "orders": (
            500,
            lambda: (
                random_key(150),
                random_foreign_key(30),
                random_lookup_id(),
                random_date(),
                random_lookup_id(),
            ),
        ),
        "order_items": (
            3000,
            lambda: (
                random_key(1600),
                random_foreign_key(150),
                random_foreign_key(16),
                rng.choice(_QUANTITIES),
                random_amount(),
            ),
        ),
        "payments": (
            600,
            lambda: (random_key(300), random_foreign_key(150), random_amount()),
        ),
        "shipments": (
            700,
            lambda: (random_key(250), random_foreign_key(150), rng.choice(_STATUSES)),
        ),
        "returns": (
            700,
            lambda: (random_key(500), random_foreign_key(1600), random_amount()),
        ),
    }
    history = {
        name: [(*make_row(), rng.choice(load_times)) for _ in range(count)]
        for name, (count, make_row) in row_factories.items()
    }
    for rows in history.values():
        rows += rng.sample(rows, len(rows) // 10)

    contents = [("orders", ""), ("orders", "\n\r\n")]
    contents += [("Orders", "a,b\n1,2021-02-28 23:59:59\n"), ("gifts", "x,,x\nTRUE")]
    for name, (_, make_row) in row_factories.items():
        for _ in range(20):
            contents.append(
                (
                    name,
                    _generate_csv_text(
                        rng, FEEDS[name], [make_row() for _ in range(rng.randrange(25))]
                    ),
                )
            )
    feed_files = [
        (file_id, name, rng.choice(load_times), text)
        for file_id, (name, text) in enumerate(contents + contents[::9])
    ]
    return {**history, "feed_files": feed_files}


def _generate_csv_text(rng: random.Random, feed: Feed, rows: Sequence[tuple]) -> str:
    def format_field(value: object) -> str:
        if rng.random() < 0.04:
            return rng.choice(_EDGE_CASE_CSV_VALUES)
        text = "" if value is None else str(value).replace("\r\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    columns = list(feed.columns)
    header_variants = [
        columns[::-1],
        [*columns, "memo"],
        [*columns, columns[0]],
        columns[1:],
        columns[:-1],
        [columns[0].title(), *columns[1:]],
    ]
    header = rng.choice(header_variants) if rng.random() < 0.4 else columns
    lines = [[f'"{name}"' if rng.random() < 0.1 else name for name in header]]
    for row in rows:
        fields = [format_field(dict(zip(columns, row)).get(name)) for name in header]
        lines.append(
            rng.choice([[], fields[:-1], [*fields, "surplus"]])
            if rng.random() < 0.08
            else fields
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(map(",".join, lines)) + rng.choice(["", line_ending])
