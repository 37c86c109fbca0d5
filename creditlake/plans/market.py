"""Market-data reports over the quote feed.

Instruments are heavily skewed (a few names carry most quotes), so nothing here
partitions by instrument alone: latest prices and daily bars are hash
aggregates whose partial step collapses a hot instrument map-side, and the
price-jump report finds each quote's predecessor with hourly buckets.
Feed re-sends are identical in every column, so they change no maximum,
minimum or distinct count and need no separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import utc_date, utc_hour_start
from creditlake.operators.sequence import with_previous
from creditlake.plans.prepared import Prepared


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per asset: the priced quote with the latest timestamp (ties: greatest market_id)."""
    priced = quotes.filter(F.col("price").isNotNull())
    return priced.groupBy("asset_name").agg(
        F.max(F.struct("timestamp", "market_id", "price", "currency")).alias("_q"),
        F.count_distinct("market_id").alias("quotes"),
    ).select(
        "asset_name", "_q.market_id", "_q.price", "_q.currency", "_q.timestamp", "quotes"
    )


def latest_quote_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent usable price of every instrument."""
    return latest_quotes(Prepared(spark, tables_dir).raw("quotes"))


LATEST_QUOTE_PER_ASSET_SQL = """
WITH p AS (SELECT DISTINCT * FROM quotes WHERE price IS NOT NULL),
n AS (SELECT asset_name, count(DISTINCT market_id) AS quotes FROM p GROUP BY 1),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY timestamp DESC, market_id DESC) = 1)
SELECT l.asset_name, l.market_id, l.price, l.currency, l.timestamp, n.quotes
FROM l JOIN n ON l.asset_name = n.asset_name
"""


def daily_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low and close per instrument (UTC days)."""
    quotes = Prepared(spark, tables_dir).raw("quotes").filter(F.col("price").isNotNull())
    return quotes.groupBy("asset_name", utc_date("timestamp").alias("day")).agg(
        F.min(F.struct("timestamp", "market_id", "price")).alias("_open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct("timestamp", "market_id", "price")).alias("_close"),
        F.count_distinct("market_id").alias("quotes"),
    ).select(
        "asset_name", "day", F.col("_open.price").alias("open"), "high", "low",
        F.col("_close.price").alias("close"), "quotes",
    )


DAILY_PRICE_BARS_SQL = """
WITH p AS (SELECT DISTINCT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM quotes WHERE price IS NOT NULL)
SELECT asset_name, day, arg_min(price, (timestamp, market_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, market_id)) AS close, count(DISTINCT market_id) AS quotes
FROM p GROUP BY 1, 2
"""
# Prices are never NULL after the filter, so arg_min / arg_max see every row.

# A move of more than this share of the previous price counts as a jump.
JUMP_SHARE = 0.5


def quote_price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose price moves by more than half against the instrument's previous quote."""
    quotes = Prepared(spark, tables_dir).raw("quotes").filter(
        F.col("price").isNotNull() & (F.col("price") != 0)
    ).select("asset_name", "market_id", "timestamp", "price")
    ordered = with_previous(
        quotes, "asset_name", ["timestamp", "market_id"], ["price"], utc_hour_start("timestamp")
    )
    p, q = F.col("price"), F.col("previous_price")
    return ordered.filter(q.isNotNull() & (F.abs(p - q) > F.lit(JUMP_SHARE) * q)).select(
        "asset_name", "market_id", "timestamp", "previous_price", "price",
        ((p - q).cast("double") / q.cast("double")).alias("change"),
    )


QUOTE_PRICE_JUMPS_SQL = """
WITH p AS (SELECT DISTINCT asset_name, market_id, timestamp, price FROM quotes WHERE price IS NOT NULL AND price <> 0),
o AS (SELECT *, lag(price) OVER (PARTITION BY asset_name ORDER BY timestamp, market_id) AS previous_price FROM p)
SELECT asset_name, market_id, timestamp, previous_price, price,
       CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) AS change
FROM o WHERE previous_price IS NOT NULL AND abs(price - previous_price) > 0.5 * previous_price
"""
