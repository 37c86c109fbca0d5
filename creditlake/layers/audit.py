"""Control records: rows in and out per run, dataset and layer, appended to the audit table.

Counts come from ``Observation`` metrics collected while a layer is written,
so recording them never re-reads a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditlake.layers.context import RunContext
from creditlake.layers.store import try_read_stored
from creditlake.schemas import RUN_AUDIT


@dataclass(frozen=True)
class ControlRecord:
    dataset: str
    layer: str
    input_row_count: int
    output_row_count: int


def records_frame(spark: SparkSession, ctx: RunContext, records: Iterable[ControlRecord]) -> DataFrame:
    rows = [
        (r.dataset, r.layer, int(r.input_row_count), int(r.output_row_count), ctx.run_id, ctx.run_ts)
        for r in records
    ]
    return spark.createDataFrame(rows, RUN_AUDIT)


def append_records(spark: SparkSession, ctx: RunContext, records: Iterable[ControlRecord]) -> DataFrame:
    """Append the run's records to ``audit/control_metadata`` and return the run's full set.

    The audit table is partitioned by ``run_id``.  Records already stored for
    this run are kept, a new record replaces one with the same (dataset,
    layer), and the run's partition is rewritten as a whole; so a resumed or
    repeated run never writes a record twice, and other runs are untouched.
    """
    merged = {(r.dataset, r.layer): r for r in recorded_list(spark, ctx)}
    merged.update({(r.dataset, r.layer): r for r in records})
    frame = records_frame(spark, ctx, merged.values())
    (
        frame.write.format(ctx.fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .save(ctx.audit_path)
    )
    return read_run(spark, ctx)


def read_run(spark: SparkSession, ctx: RunContext) -> DataFrame:
    stored = try_read_stored(spark, ctx.audit_path, ctx.fmt)
    return stored.filter(stored.run_id == ctx.run_id).select(*RUN_AUDIT.names)


def recorded_list(spark: SparkSession, ctx: RunContext) -> list[ControlRecord]:
    """The control records already stored for this run (a handful of rows)."""
    stored = try_read_stored(spark, ctx.audit_path, ctx.fmt)
    if stored is None:
        return []
    rows = stored.filter(stored.run_id == ctx.run_id).collect()
    return [ControlRecord(r["dataset"], r["layer"], r["input_row_count"], r["output_row_count"]) for r in rows]
