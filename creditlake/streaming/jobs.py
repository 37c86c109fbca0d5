"""Streaming jobs: quote ingestion, hourly prices, latest quotes, loan extracts, completeness.

Each ``start_*`` function starts a query and returns the ``StreamingQuery``;
pass ``available_now=True`` to process what has landed and stop (a scheduled
run), or leave it running with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake.functions import utc_date
from creditlake.layers.merge import merge_newest, read_keyed
from creditlake.operators.quality import Rule
from creditlake.schemas import LOANS, QUOTES

# Quotes arriving more than this after their event time are not accepted for prices.
LATE_QUOTE_LIMIT = "2 hours"
# Quotes dated further ahead of their arrival do not move the clock that closes windows.
AHEAD_LIMIT = "1 hour"
# No accepted quote that moves the clock is further behind another one.
WINDOW_DELAY = "3 hours"
ACCEPTED = "market_id string, asset_name string, price decimal(18,2), timestamp timestamp, ahead boolean"


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_quotes_to_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every delivery of the quote feed to Bronze, however late it comes.

    Re-sent quotes are stored as delivered; ``read_bronze_quotes`` gives each
    quote once.  So no state is kept, and none has to be bounded by dropping rows.
    """
    quotes = _source(spark, source, QUOTES, files_per_batch)
    out = quotes.select(
        *QUOTES.names,
        F.lit("quotes").alias("_dataset_name"),
        F.current_timestamp().alias("_ingestion_ts"),
        F.col("_metadata.file_path").alias("_source_file"),
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(bronze)


def read_bronze_quotes(spark: SparkSession, bronze: str) -> DataFrame:
    """The quotes in Bronze without re-sends; those without a market_id are told apart by all their columns."""
    quotes = spark.read.parquet(bronze)
    unnamed = F.when(F.col("market_id").isNull(), F.struct(*QUOTES.names))
    return quotes.withColumn("_unnamed", unnamed).dropDuplicates(["market_id", "_unnamed"]).drop("_unnamed")


def start_accepted_quotes(
    spark: SparkSession,
    source: str,
    accepted: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """First stage of hourly prices: priced, on-time, de-duplicated quotes.

    A quote is accepted when its price is set and it arrived at most two hours
    after its event time.  Re-sends are dropped with state keyed by market_id
    and bounded by a two-hour watermark on the arrival time, in whose order the
    feed comes.  So a quote with a wrong date far ahead makes no other one late;
    it is marked ``ahead``.
    """
    quotes = _source(spark, source, QUOTES, files_per_batch)
    on_time = quotes.filter(
        F.col("price").isNotNull()
        & (F.col("received_ts") <= F.col("timestamp") + F.expr(f"INTERVAL {LATE_QUOTE_LIMIT}"))
    )
    unique = on_time.withWatermark("received_ts", LATE_QUOTE_LIMIT).dropDuplicatesWithinWatermark(["market_id"])
    ahead = F.col("timestamp") > F.col("received_ts") + F.expr(f"INTERVAL {AHEAD_LIMIT}")
    writer = (
        unique.select("market_id", "asset_name", "price", "timestamp", ahead.alias("ahead"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(accepted)


def _hourly_columns() -> list[Column]:
    # Prices are summed exactly: a mean of doubles would depend on the order in which tasks deliver them.
    return [
        F.count(F.lit(1)).alias("quotes"), (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    ]


def start_hourly_prices(
    spark: SparkSession,
    accepted: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Second stage: hourly count, mean, min and max price per instrument.

    Window state is bounded by a watermark, so a window is dropped from state
    once no accepted quote can reach it any more.  Quotes marked ``ahead`` are
    left to ``read_hourly_prices``.  Each
    micro-batch's changed windows are merged into a table keyed by
    (asset_name, window_start) and partitioned by the window's day; the latest
    batch's value of a window wins, and a batch rewrites only the days it
    touches (at most the current and the previous one).

    A micro-batch takes every file there is: those of one write of the first
    stage hold the same hours, and reading some of them first would move the
    watermark past the others' rows.
    """
    quotes = spark.readStream.format("parquet").schema(ACCEPTED).load(accepted).filter("not ahead")
    hourly = (
        quotes.withWatermark("timestamp", WINDOW_DELAY)
        .groupBy("asset_name", F.window("timestamp", "1 hour").alias("w"))
        .agg(*_hourly_columns())
        .select(
            F.concat_ws("|", "asset_name", F.col("w.start").cast("string")).alias("_key"),
            "asset_name", F.col("w.start").alias("window_start"),
            "quotes", "avg_price", "min_price", "max_price",
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_newest(
            batch.sparkSession, table, batch.withColumn("_batch", F.lit(batch_id)), "_key", ["_batch"],
            partition=utc_date("window_start"),
        )

    writer = hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def read_hourly_prices(spark: SparkSession, table: str, accepted: str) -> DataFrame:
    """Hourly prices with the quotes dated ahead of their arrival, which are few and have no place in the stream's clock."""
    stored = read_keyed(spark, table).select("asset_name", "window_start", "quotes", "avg_price", "min_price", "max_price")
    ahead = spark.read.schema(ACCEPTED).parquet(accepted).filter("ahead").groupBy("asset_name", F.window("timestamp", "1 hour")["start"].alias("window_start"))
    both = stored.union(ahead.agg(*_hourly_columns())).groupBy("asset_name", "window_start")
    mean = F.when(F.count("*") == 1, F.max("avg_price")).otherwise(F.sum(F.col("avg_price") * F.col("quotes")) / F.sum("quotes"))
    return both.agg(F.sum("quotes").alias("quotes"), mean.alias("avg_price"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


def start_final_hourly_prices(
    spark: SparkSession,
    accepted: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Hourly prices emitted once per window, when the window can no longer change.

    Append mode writes a window after the watermark has passed its end, so
    every row of this table is final, but for quotes marked ``ahead``; windows still open are only in
    the keyed table of ``start_hourly_prices``, which also says why a
    micro-batch takes every file there is.  The file sink commits each
    micro-batch exactly once across restarts.
    """
    quotes = spark.readStream.format("parquet").schema(ACCEPTED).load(accepted).filter("not ahead")
    final = (
        quotes.withWatermark("timestamp", WINDOW_DELAY)
        .groupBy("asset_name", F.window("timestamp", "1 hour").alias("w"))
        .agg(*_hourly_columns())
        .select("asset_name", F.col("w.start").alias("window_start"), "quotes", "avg_price", "min_price", "max_price")
    )
    writer = final.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def start_latest_quotes(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the latest priced quote per instrument, merging every micro-batch by key.

    A quote replaces the stored one only with a later timestamp, or an equal
    one and a greater market_id, so late quotes never overwrite newer prices
    and re-processing a batch after a restart changes nothing.
    """
    quotes = _source(spark, source, QUOTES, files_per_batch).filter(F.col("price").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("asset_name", "market_id", "price", "currency", "timestamp")
        merge_newest(batch.sparkSession, table, rows, "asset_name", ["timestamp", "market_id"], buckets=16)

    writer = quotes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def start_loan_extracts(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    files_per_batch: int = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every landed loan extract file to Bronze exactly once.

    The file source records every file it has read in the checkpoint, and the
    file sink commits each micro-batch once, so a restart neither skips nor
    re-reads a file.
    """
    loans = _source(spark, landing, LOANS, files_per_batch)
    out = loans.select(
        *LOANS.names, F.col("_metadata.file_path").alias("_source_file"), F.lit("loans").alias("_dataset_name")
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(bronze)


def start_completeness_counts(
    spark: SparkSession,
    landing: str,
    rules: Sequence[Rule],
    table: str,
    checkpoint: str,
    files_per_batch: int = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running row and NULL counts for completeness rules while rows stream in.

    The state is one row of counters, whatever the volume; every micro-batch
    replaces the small results table with the current counts and scores.
    """
    rules = [r for r in rules if r.rule == "completeness"]
    loans = _source(spark, landing, LOANS, files_per_batch)
    counts = loans.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(r.column).isNull()).alias(f"_c{i}") for i, r in enumerate(rules)]
    )
    n = F.col("_n")
    rows = F.array(*[
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.column).alias("column"),
            n.alias("total_count"), F.col(f"_c{i}").cast("bigint").alias("invalid_count"),
            F.when(n == 0, 1.0).otherwise(1.0 - F.col(f"_c{i}").cast("double") / n.cast("double")).alias("dq_score"),
        )
        for i, r in enumerate(rules)
    ])

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.inline(rows)).write.mode("overwrite").parquet(table)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return _trigger(writer, available_now, interval).start()
