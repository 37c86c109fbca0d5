"""Table storage under an environment root: ``<root>/<layer>/<name>``.

Tables are Parquet by default (any Spark file format can be named).  Writes
that replace a table go to the table's own folder in ``overwrite`` mode, which
replaces data and schema together.  A plan never overwrites a path it reads:
callers materialize first (``checkpoint``) when they must.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

DEFAULT_FORMAT = "parquet"


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


#: Partition columns that hold ids: text such as ``0105`` that type inference would change.
TEXT_PARTITIONS = ("_batch_id", "run_id")


def try_read_stored(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet.

    Only Spark looks at the path, so the answer is right on every file system.
    """
    try:
        stored = spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    guessed = [f.name for f in stored.schema if f.name in TEXT_PARTITIONS and f.dataType != StringType()]
    if not guessed:
        return stored
    fields = [StructField(f.name, StringType() if f.name in guessed else f.dataType) for f in stored.schema]
    return spark.read.format(fmt).schema(StructType(fields)).load(path)


def save_and_read(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write ``df`` and return the stored table, which also cuts the lineage."""
    write_table(df, path, mode=mode, fmt=fmt)
    return read_stored(df.sparkSession, path, fmt)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """A catalog name for a while; forgetting an external table leaves its files alone."""
    name = f"spark_catalog.default.creditlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Replace the Parquet files at ``path`` by ``df``, kept apart by hash of ``key`` for ``bucketed_runs``."""
    with _table_name(df.sparkSession) as name:
        df.write.format("parquet").mode("overwrite").bucketBy(buckets, key).option("path", path).saveAsTable(name)


@contextmanager
def bucketed_runs(spark: SparkSession, path: str, key: str, buckets: int, schema: StructType) -> Iterator[DataFrame]:
    """The table of all ``_run=<number>`` folders that ``write_bucketed`` filled at ``path``.

    Spark knows its buckets, so a join or grouping by ``key`` leaves the stored rows where they are and
    moves only the other side.  The table is readable within the ``with`` block.
    """
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    with _table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}, _run int) USING parquet PARTITIONED BY (_run) "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{escaped}'"
        )
        spark.catalog.recoverPartitions(name)
        yield spark.table(name)
