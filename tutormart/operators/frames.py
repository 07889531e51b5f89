"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    The rows are passed via Arrow, so no Python worker is started and Spark knows their size.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_unknown_member(df: DataFrame, member: Mapping[str, Any]) -> DataFrame:
    """Append the unknown member row that represents missing keys, using the schema of ``df``."""
    row = [member[column] for column in df.columns]
    return df.union(create_literal_df(df.sparkSession, [row], df.schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({c.name if c.name in existing_columns else 'NULL'} AS {c.dataType.simpleString()})"
            f" AS {c.name}"
            for c in schema
        ]
    )
