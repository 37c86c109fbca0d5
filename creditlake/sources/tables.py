"""Read the named lending tables from a folder holding one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` against its declared schema (no inference).

    Only the columns a query later selects are read: the Parquet scan prunes
    columns and receives pushed-down filters from the plan above it.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
