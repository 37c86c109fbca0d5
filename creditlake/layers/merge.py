"""Keyed tables merged batch by batch, where the newest row of a key wins.

Without a transactional table format, a keyed table is kept as Parquet
partitioned by ``_bucket`` (a hash of the key).  A merge touches only the
buckets its batch hits: those partitions are read (partition pruning), unioned
with the batch, reduced to the newest row per key, materialized with a reliable
``checkpoint`` so the plan no longer reads the table, and written back with
dynamic partition overwrite.  Because "newest wins" is associative and
commutative, merging batches in any order, or a batch twice, gives the same
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.layers.store import try_read_stored
from creditlake.operators.latest import latest_rows
from creditlake.workspace import shared_root

# Hash buckets of a keyed table; a merge rewrites only the buckets its batch touches.
DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_newest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
    tie_breakers: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    partition: Column | None = None,
) -> None:
    """Merge ``batch`` into the keyed table at ``path``; older rows never replace newer ones.

    By default rows are partitioned by a hash bucket of the key; the bucket
    count is fixed when the table is created and recorded beside it, since a
    key must always land in the same bucket.  ``partition`` replaces the hash by
    another function of the key, e.g. the day of a time window, so that a batch
    touching only recent keys rewrites only recent partitions.
    """
    shared_root(spark)
    if partition is None:
        partition = bucket_of(key, _bucket_count(spark, path, buckets))
    incoming = batch.withColumn("_bucket", partition.cast("string"))
    touched = [r["_bucket"] for r in incoming.select("_bucket").distinct().collect()]
    if not touched:
        return
    stored = try_read_stored(spark, path)
    combined = incoming
    if stored is not None:
        # Partition values come back typed by inference (numbers, dates); compare them as text.
        stored = stored.withColumn("_bucket", F.col("_bucket").cast("string"))
        combined = stored.filter(F.col("_bucket").isin(touched)).unionByName(incoming)
    newest = latest_rows(combined, [key], order=order, tie_breakers=[*tie_breakers, "_bucket"])
    newest = newest.repartition("_bucket").checkpoint(eager=True)
    (
        newest.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(path)
    )


def _bucket_count(spark: SparkSession, path: str, requested: int) -> int:
    marker = f"{path}/_buckets"
    try:
        return int(spark.read.text(marker).first()[0])
    except AnalysisException:
        spark.createDataFrame([(str(requested),)], "value string").coalesce(1).write.text(marker)
        return requested


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_bucket")
