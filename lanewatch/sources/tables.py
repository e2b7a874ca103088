"""Reading the stored tables (Parquet folders or files under one base path)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table, whole or by column; values exactly as stored."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """A table of a database reached over JDBC, whole or by column.

    Column selection and filters applied later are pushed into the query.
    """
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*columns) if columns else df
