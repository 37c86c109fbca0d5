import datetime as dt
import decimal
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from creditlake.operators.sequence import with_previous
from creditlake.plans import history


def test_text_dates(spark):
    from creditlake.functions import parse_text_date

    df = spark.createDataFrame(
        [("15-01-2024",), (" 2024-02-29 ",), ("31-02-2023",), ("00-01-2024",), ("n/a",), ("?",), ("",), (None,),
         ("5-1-2024",), ("2023-02-29",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_text_date("t")).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 2, 29)] + [None] * 8


def _ts(h, m=0, s=0):
    return dt.datetime(2024, 3, 1, h, m, s, tzinfo=dt.timezone.utc)


def test_price_jumps_across_hour_buckets(spark):
    # Made-up quotes: a hot instrument spanning several hours and a quiet one.
    D = decimal.Decimal
    rows = [
        ("HOT", "M01", _ts(9, 59, 59), D("10.00")), ("HOT", "M02", _ts(10, 0, 0), D("16.00")),
        ("HOT", "M03", _ts(10, 30), D("16.50")), ("HOT", "M04", _ts(13, 0), D("5.00")),
        ("HOT", "M05", _ts(13, 0), D("5.10")), ("HOT", "M06", _ts(13, 0), D("5.10")),
        ("QUIET", "M07", _ts(8), D("1.00")), ("QUIET", "M08", _ts(20), D("1.60")),
    ]
    df = spark.createDataFrame(rows, "asset_name string, market_id string, timestamp timestamp, price decimal(18,2)")
    out = with_previous(df, "asset_name", ["timestamp", "market_id"], ["price"],
                        F.date_trunc("hour", "timestamp"))
    prev = {r.market_id: r.previous_price for r in out.collect()}
    assert prev == {"M01": None, "M02": D("10.00"), "M03": D("16.00"), "M04": D("16.50"), "M05": D("5.00"),
                    "M06": D("5.10"), "M07": None, "M08": D("1.00")}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 300), st.integers(1, 50)), max_size=60))
def test_previous_row_matches_sorting(spark, events):
    rows = [(k, f"M{i:04d}", t, v) for i, (k, t, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "k string, id string, t int, v int")
    result = with_previous(df, "k", ["t", "id"], ["v"], F.floor(F.col("t") / 40), position="pos").collect()
    out = {r.id: (r.previous_v, r.pos) for r in result}
    expected = {}
    for key in "ABC":
        series = sorted((t, i, v) for k, i, t, v in rows if k == key)
        for j, (_, i, _) in enumerate(series):
            expected[i] = (series[j - 1][2] if j else None, j + 1)
    assert out == expected


def test_quarantine_tables_hold_every_row_once(spark, sf001):
    out = history.quarantine_invalid_loans(spark, sf001)
    loans = spark.read.parquet(f"{sf001}/loans.parquet")
    assert out.count() == loans.count()
    assert out.filter("quarantined <> (size(broken_rules) > 0)").count() == 0


def test_history_refresh_rebuilds_only_touched_clients(spark, sf001, tmp_path):
    from creditlake.functions import standardize_strings

    rows = standardize_strings(spark.read.parquet(f"{sf001}/borrowers.parquet"))
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    early, late = rows.filter(F.col("extract_ts") < cut), rows.filter(F.col("extract_ts") >= cut)
    path = str(tmp_path / "history")
    history.history_versions(early).withColumn("_bucket", F.pmod(F.xxhash64("client_id"), F.lit(64))).write.partitionBy(
        "_bucket").parquet(path)
    history.refresh_history_buckets(spark, path, rows, late)
    expected = history.history_versions(rows)
    got = spark.read.parquet(path).drop("_bucket").select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.integers(1, 120), st.integers(0, 3),
                          st.sampled_from(["NL", "DE", None])), min_size=1, max_size=30))
def test_history_versions_match_brute_force(spark, events):
    from creditlake.schemas import BORROWERS

    # Made-up extract rows: a client, a business day of 2024, an arrival hour and a country.
    base = dt.date(2024, 1, 1)
    rows = []
    for client, day, hour, country in events:
        d = base + dt.timedelta(days=day)
        file = f"raw/borrowers/{d:%Y/%m}/borrowers_{d:%Y%m%d}_s00.xlsx"
        ts = dt.datetime(d.year, d.month, d.day, 5 + hour, tzinfo=dt.timezone.utc)
        rows.append((client, "INDIVIDUAL", "A", "B", None, None, None, country, None, None, file, ts))
    df = spark.createDataFrame(rows, BORROWERS)
    got = sorted(
        (r.client_id, r.valid_from.replace(tzinfo=None), r.country or "",
         str(r.valid_to and r.valid_to.replace(tzinfo=None)), r.is_current)
        for r in history.history_versions(df).collect()
    )
    expected = []
    for client in ("C1", "C2"):
        mine = sorted({(f, t.replace(tzinfo=None), c) for cl, _, _, _, _, _, _, c, _, _, f, t in rows if cl == client},
                      key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or "")))
        versions = []
        for f, t, c in mine:
            if versions and versions[-1][0] == c:
                versions[-1][1] = min(versions[-1][1], t)
            else:
                versions.append([c, t])
        for i, (c, start) in enumerate(versions):
            last = i + 1 == len(versions)
            expected.append((client, start, c or "", str(None if last else versions[i + 1][1]), last))
    assert got == sorted(expected)
