"""Loan Silver and client Gold kept up to date run by run, from newly arrived rows alone.

A run appends one partition ``_run`` to each of two tables and never rewrites an earlier one:
``silver/loans_changes`` gets the loans that it added or renewed, together with what each stood for
before, and ``gold/client_changes`` gets the new totals of the clients that those loans moved.  Totals
change by differences, so Gold never adds up the untouched loans of a client again.  The current state
is the newest row per key.  Both tables are stored in buckets of their key: a run looks up its own loans
and clients where the stored rows lie, and only what it brings is shuffled.

The run's figures are stored last, in ``audit/incremental_runs``, with the number of buckets, and mark it as complete.  A complete
run that is started again returns its figures and writes nothing; an interrupted one writes the same
partitions anew.  Runs on one root must follow each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from creditlake.layers.audit import ControlRecord, append_records
from creditlake.layers.context import RunContext
from creditlake.layers.store import bucketed_runs, try_read_stored, write_bucketed
from creditlake.operators.latest import LOAN_TIE_BREAKERS

#: What makes one row of a loan newer than another, most important first.
NEWER = ("extract_file", "extract_ts", *LOAN_TIE_BREAKERS, "client_id")
MONEY = ("amount", "balance")
#: Stored per client: its loans, their sums and how many of them have a value to sum.
TOTALS = ("loans", *MONEY, *[f"{c}_values" for c in MONEY])
FIGURES = ("rows_in", "inserted", "replaced", "unchanged", "clients_changed")
#: Least number of buckets of a new store; a session that shuffles into more partitions gets as many.
LEAST_BUCKETS = 64


def _write(df: DataFrame, path: str, run: int, key: str, buckets: int, **figures: Column) -> dict[str, int]:
    """Replaces the partition of ``run`` by the rows marked ``_changed`` and counts over all rows."""
    seen = Observation(uuid.uuid4().hex)
    counted = df.observe(seen, *[F.coalesce(x, F.lit(0)).cast("long").alias(k) for k, x in figures.items()])
    write_bucketed(counted.filter("_changed").drop("_changed"), f"{path}/_run={run}", key, buckets)
    return {k: int(seen.get[k]) for k in figures}


def _write_changes(
    spark: SparkSession, path: str, run: int, key: str, buckets: int, changes: Callable[[DataFrame | None], DataFrame], **figures: Column
) -> dict[str, int]:
    """Stores what ``changes`` makes of the rows of complete runs; an interrupted attempt at ``run`` itself is left out."""
    if run == 0:
        return _write(changes(None), path, run, key, buckets, **figures)
    with bucketed_runs(spark, path, key, buckets, changes(None).drop("_changed").schema) as stored:
        return _write(changes(stored.filter(F.col("_run") < run)), path, run, key, buckets, **figures)


def loan_changes(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The newest row per loan of ``batch``, the number of its rows and ``_before``, what is stored of it."""
    rest = [c for c in batch.columns if c not in NEWER and c != "credit_id"]
    arrived = batch.groupBy("credit_id").agg(F.count("*").alias("_rows"), F.max(F.struct(*NEWER, *rest)).alias("_new"))
    if stored is None:
        kept = F.lit(None).cast(batch.select(F.struct(*NEWER).alias("s")).schema["s"].dataType)
        joined = arrived.withColumn("_before", kept)
    else:
        touched = stored.join(batch.select("credit_id").distinct().hint("shuffle_hash"), "credit_id", "left_semi")
        joined = arrived.join(touched.groupBy("credit_id").agg(F.max(F.struct(*NEWER)).alias("_before")), "credit_id", "left")
    newer = F.col("_before").isNull() | (F.struct(*[F.col(f"_new.{c}") for c in NEWER]) > F.col("_before"))
    return joined.select("credit_id", "_new.*", "_before", "_rows", newer.alias("_changed"))


def client_moves(changes: DataFrame) -> DataFrame:
    """Differences of each client's totals: a changed loan joins its new client and leaves its old one."""
    sides = F.array(
        F.struct("client_id", *MONEY, F.lit(1).alias("sign")),
        F.struct(*[F.col(f"_before.{c}").alias(c) for c in ("client_id", *MONEY)], F.lit(-1).alias("sign")),
    )
    sums = {"loans": F.sum("sign")}
    for c in MONEY:
        sums[c] = F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))), F.lit(0)).cast("decimal(28,2)")
        sums[f"{c}_values"] = F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))), F.lit(0))
    return changes.select(F.inline(sides)).filter("client_id is not null").groupBy("client_id").agg(*[x.alias(c) for c, x in sums.items()])


def _newest_totals(stored: DataFrame) -> DataFrame:
    return stored.groupBy("client_id").agg(F.max_by(F.struct(*TOTALS), "_run").alias("_was"))


def _shown(totals: str) -> list[Column]:
    """The totals as Gold shows them: a sum is NULL while no loan has a value."""
    return [F.col(f"{totals}.loans"), *[F.when(F.col(f"{totals}.{c}_values") > 0, F.col(f"{totals}.{c}")).alias(c) for c in MONEY]]


def client_changes(moves: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New totals of the moved clients, ``_changed`` where any differs and ``_visible`` where Gold shows it."""
    types = {f.name: f.dataType for f in moves.schema}
    if stored is None:
        joined = moves.withColumn("_was", F.struct(*[F.lit(0).cast(types[c]).alias(c) for c in TOTALS]))
    else:
        touched = _newest_totals(stored.join(moves.select("client_id").hint("shuffle_hash"), "client_id", "left_semi"))
        nothing = F.struct(*[F.lit(0).cast(types[c]).alias(c) for c in TOTALS])
        joined = moves.join(touched, "client_id", "left").withColumn("_was", F.coalesce("_was", nothing))
    now = F.struct(*[(F.col(f"_was.{c}") + F.col(c)).cast(types[c]).alias(c) for c in TOTALS])
    compared = joined.select("client_id", "_was", now.alias("_now"))
    visible = ~F.struct(*_shown("_now")).eqNullSafe(F.struct(*_shown("_was")))
    return compared.select("client_id", "_now.*", (F.col("_now") != F.col("_was")).alias("_changed"), visible.alias("_visible"))


def merge_loans(spark: SparkSession, ctx: RunContext, batch: DataFrame) -> Row:
    """Merges the standardized loan rows that arrived for run ``ctx.run_id``; returns the run's figures."""
    log_path = ctx.path("audit", "incremental_runs")
    log = try_read_stored(spark, log_path)
    complete = [] if log is None else log.select("run", "run_id", "buckets", *FIGURES).collect()
    for done in complete:
        if done["run_id"] == ctx.run_id:
            return done
    run = len(complete)
    buckets = complete[0]["buckets"] if complete else max(LEAST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))

    silver, gold = ctx.path("silver", "loans_changes"), ctx.path("gold", "client_changes")
    new, changed = F.col("_before").isNull(), F.col("_changed")
    arrived = batch.repartition(buckets, "credit_id")
    figures = _write_changes(
        spark, silver, run, "credit_id", buckets, lambda stored: loan_changes(arrived, stored),
        rows_in=F.sum("_rows"), inserted=F.count_if(new), replaced=F.count_if(changed & ~new), unchanged=F.count_if(~changed),
    )
    written = spark.read.schema(loan_changes(batch, None).drop("_changed").schema).parquet(f"{silver}/_run={run}")
    moves = client_moves(written).repartition(buckets, "client_id")
    figures |= _write_changes(
        spark, gold, run, "client_id", buckets, lambda stored: client_changes(moves, stored), clients_changed=F.count_if("_visible")
    )

    changed_loans = figures["inserted"] + figures["replaced"]
    append_records(spark, ctx, [
        ControlRecord("loans", "silver", figures["rows_in"], changed_loans),
        ControlRecord("client_exposure", "gold", changed_loans, figures["clients_changed"]),
    ])
    done = {"run": run, "run_id": ctx.run_id, "buckets": buckets, **{c: figures[c] for c in FIGURES}}
    spark.range(1).select(*[F.lit(v).alias(c) for c, v in done.items()]).write.mode("append").parquet(log_path)
    return Row(**done)


def read_loans(spark: SparkSession, ctx: RunContext) -> DataFrame:
    """Current Silver: the newest row per loan."""
    stored = spark.read.parquet(ctx.path("silver", "loans_changes")).drop("_before", "_rows", "_run")
    rest = [c for c in stored.columns if c not in NEWER and c != "credit_id"]
    newest = stored.groupBy("credit_id").agg(F.max(F.struct(*NEWER, *rest)).alias("_new"))
    return newest.select("credit_id", "_new.*")


def read_clients(spark: SparkSession, ctx: RunContext) -> DataFrame:
    """Current Gold: ``client_id, loans, amount, balance`` of every client with loans."""
    totals = _newest_totals(spark.read.parquet(ctx.path("gold", "client_changes")))
    return totals.filter("_was.loans > 0").select("client_id", *_shown("_was"))
