"""Readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proglens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    callers only ever select and filter on the returned DataFrame.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazily read input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
