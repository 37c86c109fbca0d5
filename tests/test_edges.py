import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlake.functions import standardize_strings
from creditlake.operators.quality import QualityGateError, Rule, rule_metrics
from creditlake.plans import exposure, hygiene, quality
from creditlake.schemas import TABLE_SCHEMAS
from creditlake.sources.tables import read_table, table_path

from .conftest import data_dir

SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        if name == "rule_book":
            read_table(spark, SMALL, name).write.parquet(table_path(str(folder), name))
        else:
            spark.createDataFrame([], schema).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_empty_tables_score_one_and_pass(spark, empty_tables):
    rows = quality.suite_results(spark, empty_tables).collect()
    assert len(rows) == 16
    assert {(r.total_count, r.invalid_count, r.dq_score, r.status) for r in rows} == {(0, 0, 1.0, "PASS")}


def test_sql_null_check_gives_null_invalid_count_on_empty_tables(spark, empty_tables):
    rows = quality.dq_sql_null_check(spark, empty_tables).collect()
    assert rows and all(r.total_count == 0 and r.invalid_count is None for r in rows)


@pytest.mark.parametrize("name", ["client_credit_exposure", "current_client_exposure", "exposure_rollup"])
def test_reports_on_empty_tables(spark, empty_tables, name):
    rows = getattr(exposure, name)(spark, empty_tables).collect()
    if name == "exposure_rollup":
        assert [(r.level, r.loans, r.total_amount) for r in rows] == [("total", None, None)]
    else:
        assert rows == []


def test_hygiene_on_empty_tables(spark, empty_tables):
    assert hygiene.orphan_loans(spark, empty_tables).count() == 0
    assert quality.dq_profile_all_columns(spark, empty_tables).filter("total_count <> 0").count() == 0
    assert quality.dq_profile_all_columns(spark, empty_tables).filter("completeness <> 1.0").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), max_size=30), st.integers(1, 7))
def test_scores_do_not_depend_on_partitioning(spark, values, parts):
    df = standardize_strings(spark.createDataFrame([(v,) for v in values], "c string"))
    rules = [Rule(1, "t", "completeness", "c"), Rule(2, "t", "uniqueness", "c"), Rule(3, "t", "validity", "c", ("X",))]
    one = sorted(rule_metrics(df.coalesce(1), rules).collect())
    many = sorted(rule_metrics(df.repartition(parts), rules).collect())
    assert one == many
