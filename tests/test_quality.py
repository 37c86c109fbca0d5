import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlake.functions import standardize_strings
from creditlake.operators.quality import Rule, rule_metrics, status_expr, with_status
from creditlake.plans import quality

from .oracle import assert_matches

REPORTS = [
    "dq_completeness", "dq_uniqueness", "dq_validity", "dq_status", "dq_promotion_gate", "dq_not_null_gate",
    "dq_sql_null_check", "dq_threshold_filter", "dq_profile_all_columns", "dq_scores_by_extract",
    "dq_scores_by_branch",
]

RULES = [
    Rule(1, "clients", "completeness", "client_id", threshold=0.99, severity="FAIL"),
    Rule(2, "clients", "uniqueness", "client_id", threshold=0.98, severity="WARN"),
    Rule(3, "clients", "validity", "country_code", ("NL", "DE", "BE"), threshold=0.97, severity="CONTINUE"),
]


@pytest.fixture(scope="module")
def clients(spark):
    return spark.createDataFrame(
        [("K1", "ann", "NL"), ("K2", "bo", "nl"), ("K3", "cy", "FR"), ("K3", "cy", "FR"), ("K3", "cy", "FR"),
         ("K4", "di", None), ("K5", "gus", "US"), ("K6", "hal", "DE"), (None, "ed", "DE"), (None, "flo", "BE")],
        "client_id string, client_name string, country_code string",
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_matches(getattr(quality, name)(spark, sf001), sf001, getattr(quality, name.upper() + "_SQL"))


def test_suite_matches_sql_without_run_time(spark, odd):
    results = quality.suite_results(spark, odd, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert_matches(results.drop("execution_ts"), odd, quality.DQ_SUITE_RESULTS_SQL)


def test_edge_suite_on_standardized_rows(spark, clients):
    out = with_status(rule_metrics(standardize_strings(clients), RULES)).orderBy("rule_id").collect()
    assert [(r.total_count, r.invalid_count, r.status) for r in out] == [
        (10, 2, "FAIL"), (10, 3, "WARN"), (10, 4, "PASS")
    ]
    assert [r.dq_score for r in out] == [1.0 - 2 / 10, 7 / 10, 1.0 - 4 / 10]


def test_validity_before_standardization_is_case_sensitive(spark, clients):
    out = rule_metrics(clients, RULES[2:]).first()
    assert out.invalid_count == 5


def test_empty_table_scores_one_and_passes(spark, clients):
    out = with_status(rule_metrics(clients.limit(0), RULES)).collect()
    assert {(r.total_count, r.invalid_count, r.dq_score, r.status) for r in out} == {(0, 0, 1.0, "PASS")}


def test_exact_score_formula_misses_threshold(spark):
    df = spark.createDataFrame([(None if i < 7 else "x",) for i in range(100)], "c string")
    rule = Rule(1, "t", "completeness", "c", threshold=0.93, severity="FAIL")
    out = with_status(rule_metrics(df, [rule])).first()
    assert out.dq_score == 1.0 - 7 / 100 and out.dq_score < 0.93 and out.status == "FAIL"


def test_status_table(spark):
    df = spark.createDataFrame(
        [(0.9, 0.9, "FAIL"), (0.8, 0.9, "FAIL"), (0.8, 0.9, "WARN"), (0.8, 0.9, "CONTINUE")],
        "s double, t double, v string",
    )
    got = [r[0] for r in df.select(status_expr(F.col("s"), F.col("t"), F.col("v"))).collect()]
    assert got == ["PASS", "FAIL", "WARN", "PASS"]


def test_unknown_severity_is_an_error(spark):
    df = spark.createDataFrame([(0.8, 0.9, "SEVERE")], "s double, t double, v string")
    with pytest.raises(Exception, match="unknown severity"):
        df.select(status_expr(F.col("s"), F.col("t"), F.col("v"))).collect()


@pytest.mark.parametrize(
    "kwargs",
    [
        {"rule": "validity", "allowed_values": ()},
        {"rule": "validity", "allowed_values": ("NL", None)},
        {"rule": "completeness", "severity": "SEVERE"},
        {"rule": "freshness"},
    ],
)
def test_bad_rules_are_argument_errors(kwargs):
    with pytest.raises(ValueError):
        Rule(rule_id=1, dataset="t", column="c", **kwargs)


def test_threshold_filter_reads_only_score_and_dimension(spark, clients):
    results = with_status(rule_metrics(standardize_strings(clients), RULES))
    kept = quality.threshold_filter(results, {"COMPLETENESS": 0.8, "UNIQUENESS": 0.9})
    assert sorted(r.dimension for r in kept.collect()) == ["COMPLETENESS", "VALIDITY"]


def test_promotion_names_first_failing_rule(spark):
    results = spark.createDataFrame(
        [(5, "d", "validity", "c5", "FAIL"), (2, "d", "completeness", "c2", "FAIL"), (1, "d", "uniqueness", "c1", "WARN"),
         (3, "e", "completeness", "c3", "PASS")],
        "rule_id bigint, dataset string, rule string, column string, status string",
    )
    v = {r.dataset: r for r in quality.promotion_verdicts(results).collect()}
    assert v["d"].blocked and v["d"].first_rule_id == 2 and v["d"].first_column == "c2" and v["d"].fail_count == 2
    assert not v["e"].blocked and v["e"].first_rule_id is None
    with pytest.raises(quality.QualityGateError, match="dataset d, rule completeness"):
        quality.raise_first_block(quality.promotion_verdicts(results))


def test_standardize_is_idempotent_and_full_unicode(spark):
    df = spark.createDataFrame([("straße", " ab ", None, 3)], "a string, b string, c string, n int")
    once = standardize_strings(df)
    assert once.first().asDict() == {"a": "STRASSE", "b": " AB ", "c": None, "n": 3}
    assert standardize_strings(once).collect() == once.collect()
    assert once.dtypes == df.dtypes


def test_suite_scans_each_dataset_once(spark, sf001):
    results = quality.suite_results(spark, sf001)
    plan = results._jdf.queryExecution().executedPlan().toString()
    for name in ("borrowers", "loans", "pledges", "quotes"):
        assert plan.count(f"{name}.parquet") == 1, name
    assert "PythonUDF" not in plan


values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "b", "B ", "c", "ß"])), max_size=40)


@settings(max_examples=25, deadline=None)
@given(values)
def test_scores_match_brute_force(spark, rows):
    df = spark.createDataFrame([(v,) for v in rows], "c string")
    std = standardize_strings(df)
    rules = [
        Rule(1, "t", "completeness", "c"),
        Rule(2, "t", "uniqueness", "c"),
        Rule(3, "t", "validity", "c", ("A", "B")),
    ]
    got = {r.rule_id: (r.total_count, r.invalid_count, r.dq_score) for r in rule_metrics(std, rules).collect()}
    up = [None if v is None else v.upper() for v in rows]
    n = len(up)
    nulls = sum(v is None for v in up)
    distinct = len(set(up))
    invalid_v = sum(v is not None and v not in ("A", "B") for v in up)
    assert got[1] == (n, nulls, 1.0 if n == 0 else 1.0 - nulls / n)
    assert got[2] == (n, n - distinct, 1.0 if n == 0 else distinct / n)
    assert got[3] == (n, invalid_v, 1.0 if n == 0 else 1.0 - invalid_v / n)
    for r in got.values():
        assert 0.0 <= r[2] <= 1.0
    alone = {r.rule_id: (r.total_count, r.invalid_count) for rule in rules
             for r in rule_metrics(std, [rule]).collect()}
    assert alone == {k: v[:2] for k, v in got.items()}


def test_approximate_reports_are_within_bounds(spark, sf001):
    exact = {r.rule_id: r.dq_score for r in quality.dq_uniqueness(spark, sf001).collect()}
    for r in quality.approx_uniqueness_scores(spark, sf001).collect():
        assert abs(r.dq_score - exact[r.rule_id]) <= 0.01 * exact[r.rule_id]
    p = quality.Prepared(spark, sf001)
    for r in quality.approx_distinct_clients(spark, sf001).collect():
        true = p.raw(r.table_name).select(F.upper("client_id")).filter("upper(client_id) is not null").distinct().count()
        assert abs(r.approx_clients - true) <= 0.02 * true


def test_quantiles_are_within_rank_error(spark, sf001):
    import math

    from creditlake.functions import trimmed_upper

    loans = quality.Prepared(spark, sf001).current_loans().select(
        trimmed_upper("currency").alias("currency"), "amount"
    ).filter("currency is not null and amount is not null")
    by_currency = {}
    for r in loans.collect():
        by_currency.setdefault(r.currency, []).append(float(r.amount))
    for r in quality.approx_amount_quantiles(spark, sf001).collect():
        xs = sorted(by_currency[r.currency])
        n = len(xs)
        assert r.loans == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_sampled_suite_is_within_stated_error(spark, sf001):
    import math

    whole = {r.rule_id: r for r in quality.suite_results(spark, sf001).collect()}
    for r in quality.dq_sampled_suite(spark, sf001).collect():
        if r.rule == "uniqueness":
            continue
        w = whole[r.rule_id]
        p = w.invalid_count / w.total_count
        m = r.sample_rows
        assert abs(r.dq_score - w.dq_score) <= 3 * math.sqrt(p * (1 - p) / m) + 1 / m
    again = quality.dq_sampled_suite(spark, sf001).collect()
    assert sorted(again) == sorted(quality.dq_sampled_suite(spark, sf001).collect())


def test_branch_code_of_extract_files(spark):
    from creditlake.plans.quality import delivering_branch

    df = spark.createDataFrame(
        [("raw/loans/2024/03/loans_20240305_s02.xlsx",), ("raw/loans/2024/03/loans_20240305.xlsx",), (None,)], "extract_file string"
    )
    assert [r[0] for r in df.select(delivering_branch()).collect()] == ["S02", None, None]
