"""Synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import create_df

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "count",
    "start",
    "key",
    "spans",
    "size",
    "label",
    "score",
    "others",
    "home",
    "a.b",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()


def generate_text(
    seed: int,
    words: int,
    words_per_line: int = 8,
    syllables: Iterable[str] = _SYLLABLES,
) -> str:
    """Generate lines of random words, varied enough that two texts share almost no word n-grams."""
    rng, syllables = random.Random(seed), list(syllables)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, words, words_per_line)
    )


def edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, min/max/null ids, and duplicate rows and ids."""
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (9001, " \n\t\n"),
        (9002, generate_text(9002, long_text_words)),
        (9003, "Nul\0 \U0001f600 ÉTÉ été\r\nİ"),
        (None, generate_text(9004, 30)),
        *[(9005, generate_text(9005, 30))] * 2,
        (9006, None),
        (9006, "a" + generate_text(9006, 30)),
        (9006, "b" + generate_text(9007, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns set to ``"extra"``."""
    docs = create_df(spark, "doc_id bigint, text string", *rows).repartition(3)
    return docs.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in dict.fromkeys([*CONFLICTING_COLUMNS, *extra_cols])
        ),
    )


def distinct_texts(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the greatest text for each non-null id, sorted by id. Null text is treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_extra_columns(records: Iterable[dict]) -> bool:
    return all(
        record[name] == "extra" for record in records for name in CONFLICTING_COLUMNS
    )
