import decimal

import pytest
from pyspark.sql import functions as F

from creditlake.operators.exposure import parent_pair_exposure
from creditlake.plans import exposure

from .oracle import assert_matches

REPORTS = [
    "client_credit_exposure", "client_exposure_and_collateral", "current_client_exposure",
    "exposure_by_country", "exposure_by_client_type", "exposure_rollup", "loan_book_by_currency_status",
    "top_clients_by_exposure", "pledge_value_by_type", "client_collateral_coverage", "loans_by_start_month",
    "maturity_profile",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_matches(getattr(exposure, name)(spark, sf001), sf001, getattr(exposure, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["client_credit_exposure", "exposure_rollup", "top_clients_by_exposure"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(exposure, name)(spark, odd), odd, getattr(exposure, name.upper() + "_SQL"))


def D(x):
    return None if x is None else decimal.Decimal(x)


def test_two_children_are_not_inflated(spark):
    clients = spark.createDataFrame(
        [("K1", "ANN"), ("K2", "BO"), ("K3", "CY"), ("K3", "CY"), ("K3", "CY"), ("K4", "DI"),
         ("K5", "GUS"), ("K6", "HAL"), (None, "ED"), (None, "FLO")],
        "client_id string, client_name string",
    )
    credits = spark.createDataFrame(
        [("L1", "K1", D("100.10")), ("L2", "K1", D("200.20")), ("L3", "K2", None), ("L4", "K3", D("50.00")),
         ("L5", "K9", D("70.00")), ("L6", None, D("30.00")), ("L7", "K5", D("-20.00"))],
        "credit_id string, client_id string, amount decimal(18,2)",
    )
    collaterals = spark.createDataFrame(
        [("G1", "K1", D("10.00")), ("G2", "K1", D("20.00")), ("G3", "K1", D("30.00")), ("G4", "K4", D("5.00"))],
        "collateral_id string, client_id string, value decimal(18,2)",
    )
    out = parent_pair_exposure(
        clients, "client_id", ["client_id", "client_name"],
        [(credits, "amount", "exposure"), (collaterals, "value", "collateral")],
    )
    got = {(r.client_id, r.client_name): (r.exposure, r.collateral) for r in out.collect()}
    assert got == {
        ("K1", "ANN"): (D("300.30"), D("60.00")),
        ("K2", "BO"): (None, None),
        ("K3", "CY"): (D("150.00"), None),
        ("K4", "DI"): (None, D("5.00")),
        ("K5", "GUS"): (D("-20.00"), None),
        ("K6", "HAL"): (None, None),
        (None, "ED"): (None, None),
        (None, "FLO"): (None, None),
    }
    assert dict(out.dtypes)["exposure"] == "decimal(28,2)"


def test_flagship_plan_aggregates_before_joining(spark, sf001):
    plan = exposure.client_credit_exposure(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "PythonUDF" not in plan and "ArrowEval" not in plan


def test_flagship_reads_only_needed_columns(spark, sf001):
    plan = exposure.client_credit_exposure(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    loans_scan = [line for line in plan.splitlines() if "loans.parquet" in line or "ReadSchema" in line]
    assert loans_scan
    assert "interest_rate" not in plan and "monthly_payment" not in plan


def test_top_clients_are_ranked_without_gaps(spark, sf001):
    rows = exposure.top_clients_by_exposure(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    amounts = [r["total_amount"] for r in rows]
    assert amounts == sorted(amounts, reverse=True)
    assert any(r["client_id"] == "C00000000001" for r in rows)


def test_rollup_levels_add_up(spark, sf001):
    rows = exposure.exposure_rollup(spark, sf001).collect()
    total = [r for r in rows if r["level"] == "total"]
    countries = [r for r in rows if r["level"] == "country"]
    assert len(total) == 1
    assert sum(r["loans"] for r in countries) == total[0]["loans"]
    for c in countries:
        detail = [r for r in rows if r["level"] == "detail" and r["country"] == c["country"]]
        assert sum(r["loans"] for r in detail) == c["loans"]


def test_coverage_is_null_for_zero_balance(spark):
    from creditlake.operators.exposure import sums_per_key

    df = spark.createDataFrame([("A", D("0.00")), ("A", D("0.00"))], "client_id string, balance decimal(18,2)")
    out = sums_per_key(df, "client_id", {"total": "balance"}).withColumn(
        "cov", F.when(F.col("total") != 0, F.lit(1.0) / F.col("total").cast("double"))
    )
    assert out.first()["cov"] is None


def test_configured_metrics_follow_pair_semantics(spark):
    from creditlake.operators.exposure import GoldMetric, gold_metrics

    # Made-up clients with a repeated parent row and children of both kinds.
    parents = spark.createDataFrame([("K1", "A"), ("K1", "A"), ("K2", "B")], "client_id string, client_name string")
    loans = spark.createDataFrame([("K1", 10), ("K1", 5), ("K9", 1)], "client_id string, amount int")
    pledges = spark.createDataFrame([("K1", 3), ("K2", 4), ("K2", 8)], "client_id string, value int")
    metrics = [GoldMetric("exposure", "loans", "amount"), GoldMetric("n_pledges", "pledges", "value", "count"),
               GoldMetric("top_pledge", "pledges", "value", "max")]
    out = gold_metrics(parents, "client_id", ["client_id", "client_name"], metrics,
                       {"loans": loans, "pledges": pledges})
    got = {r.client_id: (r.exposure, r.n_pledges, r.top_pledge) for r in out.collect()}
    assert got == {"K1": (30, 2, 3), "K2": (None, 2, 8)}
    with pytest.raises(ValueError):
        gold_metrics(parents, "client_id", ["client_id"], [GoldMetric("x", "loans", "amount", "median")],
                     {"loans": loans})
