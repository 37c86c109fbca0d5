import datetime as dt
import os

import pytest
from creditlake.layers.context import RunContext
from creditlake.layers.merge import merge_newest, read_keyed
from creditlake.operators.quality import QualityGateError, rules_from_table
from creditlake.plans.exposure import client_credit_exposure
from creditlake.schemas import SOURCE_DATASETS
from creditlake.sources.tables import read_table

from .conftest import data_dir

RUN_TS = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def rules(spark):
    return rules_from_table(read_table(spark, SMALL, "rule_book"))


def ctx_at(tmp_path, run_id="r1"):
    return RunContext(root=str(tmp_path / "env"), run_id=run_id, run_ts=RUN_TS)


def counts(spark):
    return {n: read_table(spark, SMALL, n).count() for n in SOURCE_DATASETS}


def test_merge_newest_ignores_older_rows_and_repeats(spark, tmp_path):
    path = str(tmp_path / "keyed")
    new = spark.createDataFrame([("K1", "b_20240102_s00", 2), ("K2", "b_20240102_s00", 5)], "k string, f string, v int")
    old = spark.createDataFrame([("K1", "b_20240101_s00", 1), ("K3", "b_20240101_s00", 7)], "k string, f string, v int")
    merge_newest(spark, path, new, "k", ["f"], buckets=4)
    merge_newest(spark, path, old, "k", ["f"], buckets=4)
    merge_newest(spark, path, new, "k", ["f"], buckets=4)
    got = {r.k: r.v for r in read_keyed(spark, path).collect()}
    assert got == {"K1": 2, "K2": 5, "K3": 7}
