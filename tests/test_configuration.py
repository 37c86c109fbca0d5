"""Runs described by a file, runs that stop part way, replays that the gate stops, and changing columns."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from creditlake import cli
from creditlake.layers.configuration import ConfigurationError, parse
from creditlake.operators.quality import QualityGateError
from creditlake.plans.exposure import client_credit_exposure
from creditlake.sources.tables import read_table

from .conftest import data_dir

SMALL = data_dir("sf0.001")
RUN_TS = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
YAML = """
datasets:
  borrowers: {{path: {tables}/borrowers.parquet, not_null: [client_id]}}
  loans:
    path: loans
    format: orc
    silver:
      steps: [standardize_strings]
      columns: {{start_date: [trim, {{date: [dd-MM-yyyy, yyyy-MM-dd]}}]}}
  pledges: {{path: {tables}/pledges.parquet}}
rule_book: {{path: {tables}/rule_book.parquet}}
gold:
  root: borrowers
  group_by: [client_id, client_name]
  per_root_row: true
  joins:
    - {{left: borrowers, right: loans, on: client_id}}
    - {{left: borrowers, right: pledges, on: [client_id, client_id]}}
  metrics:
    - {{name: total_credit_exposure, type: sum, table: loans, column: amount}}
"""


def test_a_configured_run_from_the_command_line(spark, tmp_path):
    read_table(spark, SMALL, "loans").write.orc(str(tmp_path / "loans"))
    (tmp_path / "run.yml").write_text(YAML.format(tables=SMALL))
    root = str(tmp_path / "environment")
    gold = cli.execute(["run", "--root", root, "--config", str(tmp_path / "run.yml"), "--run-id", "r"])
    expected = sorted(client_credit_exposure(spark, SMALL).collect(), key=repr)
    assert sorted(gold.drop("_gold_ts").collect(), key=repr) == expected
    loans = spark.read.parquet(f"{root}/silver/loans")
    assert dict(loans.dtypes)["start_date"] == "date"
    rejects = spark.read.parquet(f"{root}/rejects/loans")
    assert rejects.columns == ["column", "text", "key", "extract_file"]
    assert rejects.count() == loans.filter("size(rejected) > 0").count() > 0

    more = YAML.format(tables=SMALL) + "    - {name: pledged, table: pledges, column: value}\n"
    (tmp_path / "more.yml").write_text(more)
    wider = cli.execute(["run", "--root", root, "--config", str(tmp_path / "more.yml"), "--run-id", "r2"])
    assert wider.columns == ["client_id", "client_name", "total_credit_exposure", "pledged", "_gold_ts"]
    assert sorted(wider.select("client_id", "client_name", "total_credit_exposure").collect(), key=repr) == expected


@pytest.mark.parametrize(("change", "message"), [
    ({"gold": {"root": "loans", "group_by": ["client_id"], "metrics": [{"name": "x", "table": "pledges", "column": "value"}]}}, "no join leads"),
    ({"datasets": {"loans": {"path": "x", "silver": {"steps": ["shout"]}}}}, "unknown Silver transforms"),
    ({"datasets": {"notes": {"path": "x"}}}, "needs one"),
    ({"datasets": {"loans": {"format": "csv"}}}, "path missing"),
    ({"surprise": 1}, "unknown entries"),
])
def test_a_faulty_configuration_is_refused(spark, tmp_path, change, message):
    given = {"datasets": {"loans": {"path": "x"}}} | change
    with pytest.raises(ConfigurationError, match=message):
        parse(given, "/folder")
    (tmp_path / "c.json").write_text(json.dumps(given))
    assert cli.main(["run", "--root", str(tmp_path / "e"), "--config", str(tmp_path / "c.json")]) == 1
    assert not os.path.exists(tmp_path / "e")
