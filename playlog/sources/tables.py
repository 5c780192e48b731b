"""Read the input tables of a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of `tables_dir`, stored as `<name>.parquet`, with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])
