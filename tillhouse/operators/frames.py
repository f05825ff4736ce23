"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With ``fill``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it isn't parsed as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def prepend_literal_columns(df: DataFrame, **literals: Any) -> DataFrame:
    """Prepend literal columns to identify each row's source after a union."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
