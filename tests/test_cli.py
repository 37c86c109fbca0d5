import os

from creditlake import cli
from creditlake.schemas import SOURCE_DATASETS

from .conftest import data_dir

SMALL = data_dir("sf0.001")


def test_cli_runs_then_refreshes_one_layer(spark, tmp_path):
    root = str(tmp_path / "env")
    assert cli.main(["run", "--root", root, "--tables", SMALL, "--run-id", "cli-run"]) == 0
    for name in SOURCE_DATASETS:
        assert os.path.isdir(os.path.join(root, "silver", name))
    gold = os.path.join(root, "gold", "risk_pipeline")
    before = sorted(os.listdir(gold))
    assert cli.main(["refresh", "--root", root, "--layer", "silver", "--dataset", "pledges", "--tables", SMALL]) == 0
    assert sorted(os.listdir(gold)) == before
    assert cli.main(["refresh", "--root", root, "--layer", "gold"]) == 0
    audit = spark.read.parquet(os.path.join(root, "audit", "control_metadata"))
    assert audit.filter("run_id = 'cli-run'").count() == 9
    assert audit.filter("layer = 'gold'").count() == 2


def test_cli_reports_a_blocked_run(spark, tmp_path):
    # A made-up rule book whose loans rule cannot pass on tables with NULL client ids.
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in SOURCE_DATASETS:
        os.symlink(os.path.join(SMALL, f"{name}.parquet"), tables / f"{name}.parquet")
    spark.createDataFrame(
        [(1, "loans", "completeness", "client_id", None, 1.0, "FAIL")],
        "rule_id bigint, dataset string, rule string, column_name string, allowed_values array<string>, "
        "threshold double, severity string",
    ).write.parquet(str(tables / "rule_book.parquet"))
    assert cli.main(["run", "--root", str(tmp_path / "env"), "--tables", str(tables)]) == 2
