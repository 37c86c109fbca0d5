"""Stored tables keep what was written, whatever the ids look like."""

from creditlake.layers.store import try_read_stored


def test_missing_table_is_none(spark, tmp_path):
    assert try_read_stored(spark, str(tmp_path / "nothing")) is None


def test_partition_ids_stay_text(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "0105"), (2, "0106"), (3, "0107")], "v int, _batch_id string")
    rows.write.partitionBy("_batch_id").parquet(path)
    stored = try_read_stored(spark, path)
    assert {tuple(r) for r in stored.select("v", "_batch_id").collect()} == {(1, "0105"), (2, "0106"), (3, "0107")}


def test_dates_as_ids_stay_text(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "2024-01-05")], "v int, run_id string").write.partitionBy("run_id").parquet(path)
    assert dict(try_read_stored(spark, path).dtypes)["run_id"] == "string"
