"""Reading the bank's Parquet tables from a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerview.schemas import EXTRACT_TYPES, HISTORY_COLUMNS, added_columns


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A history table with its declared columns, or an extract with those and then the columns
    that the delivery adds. What a job doesn't use is pruned at the scan."""
    df = spark.read.parquet(table_path(root, name))
    if name in HISTORY_COLUMNS:
        return df.select(*[c for c, _ in HISTORY_COLUMNS[name]])
    if name in EXTRACT_TYPES:
        return df.select(*[c for c, _ in EXTRACT_TYPES[name]], *added_columns(df.columns, EXTRACT_TYPES[name]))
    return df
