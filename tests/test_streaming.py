import datetime as dt
import decimal
import glob
import os
import uuid

from creditlake.layers.merge import read_keyed
from creditlake.operators.quality import Rule
from creditlake.schemas import LOANS, QUOTES
from creditlake.streaming import jobs

D = decimal.Decimal


def ts(h, m=0):
    return dt.datetime(2024, 5, 1, h, m, tzinfo=dt.timezone.utc)


def land(spark, rows, schema, landing, tmp_path):
    """Write rows as one Parquet file into the watched folder."""
    staging = str(tmp_path / f"stage-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    for part in glob.glob(os.path.join(staging, "part-*.parquet")):
        os.replace(part, os.path.join(landing, f"{uuid.uuid4().hex}.parquet"))


def quote(mid, asset, price, event, received, currency="EUR"):
    return (mid, "stock", asset, price, currency, event, "vendor_feed", received)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


# Made-up quotes: re-sends across files, a late quote and a NULL price.
FIRST = [quote("M1", "X", D("5.00"), ts(10), ts(10, 1)), quote("M2", "Y", D("2.00"), ts(10), ts(10, 2)),
         quote("M3", "X", None, ts(10, 30), ts(10, 31))]
SECOND = [quote("M2", "Y", D("2.00"), ts(10), ts(10, 2)), quote("M4", "X", D("9.00"), ts(9), ts(11, 30)),
          quote("M5", "Y", D("3.00"), ts(11), ts(11, 40)), quote("M6", "X", D("7.00"), ts(6), ts(11, 50))]


def test_quotes_reach_bronze_once_across_restarts(spark, tmp_path):
    landing, bronze, ck = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "ck")
    land(spark, FIRST, QUOTES, landing, tmp_path)
    finish(jobs.start_quotes_to_bronze(spark, landing, bronze, ck))
    land(spark, SECOND, QUOTES, landing, tmp_path)
    finish(jobs.start_quotes_to_bronze(spark, landing, bronze, ck))
    finish(jobs.start_quotes_to_bronze(spark, landing, bronze, ck))
    rows = jobs.read_bronze_quotes(spark, bronze).collect()
    assert sorted(r.market_id for r in rows) == ["M1", "M2", "M3", "M4", "M5", "M6"]
    assert {r._dataset_name for r in rows} == {"quotes"}


def test_quotes_delivered_days_late_reach_bronze(spark, tmp_path):
    landing, bronze, ck = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "ck")
    # Made-up quotes: two without an id, and one held back by an outage of three days.
    outage = ts(10) - dt.timedelta(days=3)
    unnamed = [quote(None, "X", D(price), ts(10), ts(10, 1)) for price in ("1.00", "2.00")]
    for rows in (FIRST + unnamed, SECOND, [quote("M0", "X", D("4.00"), outage, outage), unnamed[0]]):
        land(spark, rows, QUOTES, landing, tmp_path)
        finish(jobs.start_quotes_to_bronze(spark, landing, bronze, ck))
    found = [r.market_id for r in jobs.read_bronze_quotes(spark, bronze).collect()]
    assert sorted(found, key=str) == ["M0", "M1", "M2", "M3", "M4", "M5", "M6", None, None]


def test_late_quotes_never_overwrite_newer_prices(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "latest"), str(tmp_path / "ck")
    land(spark, FIRST, QUOTES, landing, tmp_path)
    finish(jobs.start_latest_quotes(spark, landing, table, ck))
    land(spark, SECOND, QUOTES, landing, tmp_path)
    finish(jobs.start_latest_quotes(spark, landing, table, ck))
    got = {r.asset_name: (r.market_id, r.price) for r in read_keyed(spark, table).collect()}
    assert got == {"X": ("M1", D("5.00")), "Y": ("M5", D("3.00"))}


def test_hourly_prices_accept_two_hours_late_and_count_resends_once(spark, tmp_path):
    landing, accepted, table = str(tmp_path / "in"), str(tmp_path / "acc"), str(tmp_path / "hourly")
    for rows in (FIRST, SECOND):
        land(spark, rows, QUOTES, landing, tmp_path)
        finish(jobs.start_accepted_quotes(spark, landing, accepted, str(tmp_path / "ck1")))
        finish(jobs.start_hourly_prices(spark, accepted, table, str(tmp_path / "ck2")))
    got = {(r.asset_name, r.window_start.hour): (r.quotes, r.avg_price, r.min_price, r.max_price)
           for r in read_keyed(spark, table).collect()}
    # M6 arrived almost six hours late and M3 has no price; M4 arrived 2.5 hours late.
    assert got == {("X", 10): (1, 5.0, D("5.00"), D("5.00")), ("Y", 10): (1, 2.0, D("2.00"), D("2.00")),
                   ("Y", 11): (1, 3.0, D("3.00"), D("3.00"))}


def test_a_quote_dated_ahead_makes_no_other_quote_late(spark, tmp_path):
    """One made-up quote is dated two days ahead and comes first; 29 others follow."""
    landing, accepted, table = str(tmp_path / "in"), str(tmp_path / "acc"), str(tmp_path / "hourly")
    late = dt.timedelta(minutes=110)
    wrong = quote("M0", "X", D("9.00"), ts(10) + dt.timedelta(days=2), ts(10))
    others = [quote(f"M{k}", "X", D("2.00"), ts(10, k) - late * (k % 2), ts(10, k)) for k in range(1, 30)]
    for rows in ([wrong], others[:15], others[15:]):
        land(spark, rows, QUOTES, landing, tmp_path)
        finish(jobs.start_accepted_quotes(spark, landing, accepted, str(tmp_path / "ck1")))
        finish(jobs.start_hourly_prices(spark, accepted, table, str(tmp_path / "ck2")))
    found = jobs.read_hourly_prices(spark, table, accepted)
    assert sorted((r.window_start.day - ts(10).day, r.window_start.hour, r.quotes) for r in found.collect()) == [(0, 8, 15), (0, 10, 14), (2, 10, 1)]


def loan(cid, client, amount, file, day):
    return (cid, client, amount, "EUR", D("1.0000"), "01-01-2024", "01-01-2030", "active", D("1.00"), amount,
            file, dt.datetime(2024, 1, day, 5, tzinfo=dt.timezone.utc))


def test_loan_files_append_once_and_count_completeness(spark, tmp_path):
    landing, bronze = str(tmp_path / "in"), str(tmp_path / "bronze")
    files = [
        [loan("CR1", "C1", D("10.00"), "loans_20240101_s00.xlsx", 1), loan("CR1", "C1", D("10.00"), "loans_20240101_s00.xlsx", 1)],
        [loan("CR2", None, None, "loans_20240102_s00.xlsx", 2)],
        [loan("CR3", "C3", D("30.00"), "loans_20240103_s00.xlsx", 3)],
    ]
    rules = [Rule(6, "loans", "completeness", "client_id"), Rule(10, "loans", "completeness", "amount")]
    for rows in files:
        land(spark, rows, LOANS, landing, tmp_path)
        finish(jobs.start_loan_extracts(spark, landing, bronze, str(tmp_path / "ck1")))
        finish(jobs.start_completeness_counts(spark, landing, rules, str(tmp_path / "counts"), str(tmp_path / "ck2")))
    finish(jobs.start_loan_extracts(spark, landing, bronze, str(tmp_path / "ck1")))
    stored = spark.read.parquet(bronze)
    assert stored.count() == 4
    per_file = stored.groupBy("_source_file").agg({"extract_file": "count"}).count()
    assert per_file == 3
    assert stored.select("_source_file", "extract_file").distinct().count() == 3
    counts = {r.rule_id: (r.total_count, r.invalid_count, r.dq_score) for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    assert counts == {6: (4, 1, 0.75), 10: (4, 1, 0.75)}


def test_final_hourly_windows_are_written_once_and_only_when_closed(spark, tmp_path):
    landing, accepted = str(tmp_path / "in"), str(tmp_path / "acc")
    for rows in (FIRST, SECOND):
        land(spark, rows, QUOTES, landing, tmp_path)
        finish(jobs.start_accepted_quotes(spark, landing, accepted, str(tmp_path / "ck1")))
        finish(jobs.start_final_hourly_prices(spark, accepted, str(tmp_path / "final"), str(tmp_path / "ck3")))
    # Made-up quotes that move event time forward and close the earlier windows.
    later = [quote("M9", "X", D("6.00"), ts(16), ts(16, 1))]
    land(spark, later, QUOTES, landing, tmp_path)
    finish(jobs.start_accepted_quotes(spark, landing, accepted, str(tmp_path / "ck1")))
    for _ in range(2):
        finish(jobs.start_final_hourly_prices(spark, accepted, str(tmp_path / "final"), str(tmp_path / "ck3")))
    rows = spark.read.parquet(str(tmp_path / "final")).collect()
    got = sorted((r.asset_name, r.window_start.hour, r.quotes) for r in rows)
    assert got == [("X", 10, 1), ("Y", 10, 1), ("Y", 11, 1)]


def test_mean_price_does_not_depend_on_the_order_of_quotes(spark):
    prices = [(D("0.10"),), (D("0.20"),), (D("0.30"),)]
    means = [
        spark.createDataFrame(rows, "price decimal(18,2)").coalesce(1).agg(*jobs._hourly_columns()).first()["avg_price"]
        for rows in (prices, prices[::-1])
    ]
    assert means[0] == means[1] == 0.6 / 3
