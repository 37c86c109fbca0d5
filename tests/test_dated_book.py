import pytest
from pyspark.sql import functions as F

from creditlake.plans import cover, dated_book

from .conftest import data_dir
from .oracle import assert_matches

REPORTS = [
    (dated_book, "client_exposure_history"), (dated_book, "restated_exposures"), (dated_book, "loan_status_migration"),
    (cover, "exposure_in_reporting_currency"), (cover, "collateral_haircut_coverage"), (cover, "pledged_asset_cover"),
    (cover, "loan_payment_forecast"),
]


#: The reference SQL of the daily reports holds a row for every loan and day, so they run on the smallest tables.
CASES = [(*r, "sf0.001") for r in REPORTS] + [(*r, "odd") for r in REPORTS[2:]]


@pytest.mark.parametrize("module,name,scale", CASES, ids=[f"{c[1]}-{c[2]}" for c in CASES])
def test_report_matches_sql(spark, module, name, scale):
    tables = data_dir(scale)
    assert assert_matches(getattr(module, name)(spark, tables), tables, getattr(module, f"{name.upper()}_SQL"))


def test_business_days_are_listed_without_joining_every_day(spark, capsys):
    loans = spark.createDataFrame([(f"loans_202301{d:02d}_s00.xlsx",) for d in (6, 9, 10)], "extract_file string")
    spans = spark.sql("SELECT 'C1' AS client_id, DATE'2023-01-07' AS day, DATE'2023-01-10' AS next_day UNION ALL SELECT 'C2', DATE'2023-01-09', NULL")
    days = dated_book.on_business_days(spans, loans).select("client_id", F.dayofmonth("business_day"))
    assert sorted(map(tuple, days.collect())) == [("C1", 9), ("C2", 9), ("C2", 10)]
    capsys.readouterr()
    days.explain()
    assert "Join" not in capsys.readouterr().out
