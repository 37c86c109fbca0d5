"""Reports over stored control records (run_audit) and quality results (check_history).

Control records can be written twice by a retried append and runs can stop
part way, so every report first removes exact repeats and, where a (run,
dataset, layer) still has several records, keeps the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.operators.latest import latest_rows
from creditlake.operators.quality import status_expr
from creditlake.operators.sequence import with_previous
from creditlake.plans.prepared import Prepared
from creditlake.schemas import PIPELINE_NAME, SOURCE_DATASETS


def resolved_control_records(run_audit: DataFrame) -> DataFrame:
    """One record per (run_id, dataset, layer): latest processed_ts, then larger output."""
    return latest_rows(
        run_audit.distinct(), ["run_id", "dataset", "layer"],
        order=["processed_ts", "output_row_count"], tie_breakers=["input_row_count"],
    )


_RESOLVED_SQL = """
resolved AS (SELECT * FROM (SELECT DISTINCT * FROM run_audit)
             QUALIFY row_number() OVER (PARTITION BY run_id, dataset, layer
                                        ORDER BY processed_ts DESC, output_row_count DESC, input_row_count DESC) = 1)
"""


def audit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver and gold record's input against the previous layer's output of the same run."""
    records = resolved_control_records(Prepared(spark, tables_dir).raw("run_audit"))
    raw_out = records.filter("layer = 'raw'").select(
        "run_id", "dataset", F.col("output_row_count").alias("_raw_out")
    )
    silver_total = records.filter("layer = 'silver'").groupBy("run_id").agg(
        F.sum("output_row_count").alias("_silver_total")
    )
    silver = records.filter("layer = 'silver'").join(raw_out, ["run_id", "dataset"], "left").withColumn(
        "expected_count", F.col("_raw_out")
    )
    gold = records.filter("layer = 'gold'").join(silver_total, "run_id", "left").withColumn(
        "expected_count", F.col("_silver_total")
    )
    cols = ["run_id", "dataset", "layer", "expected_count", F.col("input_row_count").alias("actual_count")]
    both = silver.select(*cols).unionByName(gold.select(*cols))
    difference = F.col("actual_count") - F.col("expected_count")
    status = (
        F.when(F.col("expected_count").isNull(), "MISSING_UPSTREAM")
        .when(difference == 0, "MATCH")
        .otherwise("MISMATCH")
    )
    return both.select(
        "run_id", "dataset", "layer", F.col("expected_count").cast("bigint").alias("expected_count"),
        "actual_count", difference.cast("bigint").alias("difference"), status.alias("status"),
    )


AUDIT_RECONCILIATION_SQL = f"""
WITH {_RESOLVED_SQL},
raw AS (SELECT run_id, dataset, output_row_count AS o FROM resolved WHERE layer = 'raw'),
st AS (SELECT run_id, sum(output_row_count) AS o FROM resolved WHERE layer = 'silver' GROUP BY 1),
x AS (
  SELECT r.run_id, r.dataset, r.layer, raw.o AS expected_count, r.input_row_count AS actual_count
  FROM resolved r LEFT JOIN raw ON r.run_id = raw.run_id AND r.dataset = raw.dataset WHERE r.layer = 'silver'
  UNION ALL
  SELECT r.run_id, r.dataset, r.layer, st.o, r.input_row_count
  FROM resolved r LEFT JOIN st ON r.run_id = st.run_id WHERE r.layer = 'gold')
SELECT run_id, dataset, layer, CAST(expected_count AS BIGINT) AS expected_count, actual_count,
       CAST(actual_count - expected_count AS BIGINT) AS difference,
       CASE WHEN expected_count IS NULL THEN 'MISSING_UPSTREAM'
            WHEN actual_count = expected_count THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM x
"""


def audit_run_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source dataset: raw and silver counts, the run's Gold output, completeness."""
    records = resolved_control_records(Prepared(spark, tables_dir).raw("run_audit"))
    per_dataset = (
        records.filter(F.col("layer").isin("raw", "silver") & (F.col("dataset") != PIPELINE_NAME))
        .groupBy("run_id", "dataset")
        .pivot("layer", ["raw", "silver"])
        .agg(F.first("output_row_count"))
        .withColumnRenamed("raw", "raw_rows")
        .withColumnRenamed("silver", "silver_rows")
    )
    gold = records.filter("layer = 'gold'").groupBy("run_id").agg(F.max("output_row_count").alias("gold_rows"))
    required = F.array(*[F.lit(d) for d in SOURCE_DATASETS])
    done = records.groupBy("run_id").agg(
        F.collect_set(F.when(F.col("layer") == "raw", F.col("dataset"))).alias("_raw"),
        F.collect_set(F.when(F.col("layer") == "silver", F.col("dataset"))).alias("_silver"),
    ).select(
        "run_id",
        (F.size(F.array_except(required, "_raw")) == 0).alias("_all_raw"),
        (F.size(F.array_except(required, "_silver")) == 0).alias("_all_silver"),
    )
    out = per_dataset.join(gold, "run_id", "left").join(done, "run_id", "left")
    complete = F.col("_all_raw") & F.col("_all_silver") & F.col("gold_rows").isNotNull()
    return out.select(
        "run_id", "dataset", F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"), F.col("gold_rows").cast("bigint").alias("gold_rows"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


AUDIT_RUN_LINEAGE_SQL = f"""
WITH {_RESOLVED_SQL},
g AS (SELECT run_id, max(output_row_count) AS gold_rows FROM resolved WHERE layer = 'gold' GROUP BY 1),
c AS (SELECT run_id,
             count(DISTINCT CASE WHEN layer = 'raw' AND dataset IN ('borrowers','loans','pledges','quotes') THEN dataset END) = 4
             AND count(DISTINCT CASE WHEN layer = 'silver' AND dataset IN ('borrowers','loans','pledges','quotes') THEN dataset END) = 4
             AS all_in
      FROM resolved GROUP BY 1)
SELECT r.run_id, r.dataset,
       max(CASE WHEN r.layer = 'raw' THEN r.output_row_count END) AS raw_rows,
       max(CASE WHEN r.layer = 'silver' THEN r.output_row_count END) AS silver_rows,
       any_value(g.gold_rows) AS gold_rows,
       coalesce(any_value(c.all_in) AND any_value(g.gold_rows) IS NOT NULL, false) AS complete
FROM resolved r LEFT JOIN g ON r.run_id = g.run_id LEFT JOIN c ON r.run_id = c.run_id
WHERE r.layer IN ('raw', 'silver') AND r.dataset <> 'risk_pipeline'
GROUP BY r.run_id, r.dataset
"""


def audit_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control records written more than once, with their number of copies."""
    audit = Prepared(spark, tables_dir).raw("run_audit")
    cols = ["run_id", "dataset", "layer", "input_row_count", "output_row_count", "processed_ts"]
    return audit.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


AUDIT_DUPLICATE_RECORDS_SQL = """
SELECT run_id, dataset, layer, input_row_count, output_row_count, processed_ts, count(*) AS copies
FROM run_audit GROUP BY ALL HAVING count(*) > 1
"""


def _history_status() -> F.Column:
    return status_expr(F.col("dq_score"), F.col("threshold"), F.col("severity"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each past run: time span, layers recorded, Gold reached, and its quality verdict counts."""
    p = Prepared(spark, tables_dir)
    audit = p.raw("run_audit").distinct()
    checks = p.raw("check_history").distinct().withColumn("_status", _history_status())
    spans = audit.groupBy("run_id").agg(
        F.min("processed_ts").alias("started_ts"),
        F.max("processed_ts").alias("finished_ts"),
        F.count_distinct("dataset", "layer").alias("records"),
        F.bool_or(F.col("layer") == "gold").alias("has_gold"),
    )
    verdicts = checks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("_status") == "FAIL").alias("fails"),
        F.count_if(F.col("_status") == "WARN").alias("warns"),
    )
    out = spans.join(verdicts, "run_id", "full")
    return out.select(
        "run_id", "started_ts", "finished_ts",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("has_gold", F.lit(False)).alias("has_gold"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("checks", "fails", "warns")],
    )


_STATUS_SQL = (
    "CASE WHEN dq_score >= threshold THEN 'PASS' WHEN severity = 'FAIL' THEN 'FAIL' "
    "WHEN severity = 'WARN' THEN 'WARN' ELSE 'PASS' END"
)

RUN_SUMMARY_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM run_audit), h AS (SELECT DISTINCT *, {_STATUS_SQL} AS status FROM check_history),
s AS (SELECT run_id, min(processed_ts) AS started_ts, max(processed_ts) AS finished_ts,
             count(DISTINCT (dataset, layer)) AS records, bool_or(layer = 'gold') AS has_gold FROM a GROUP BY 1),
v AS (SELECT run_id, count(*) AS checks, count_if(status = 'FAIL') AS fails, count_if(status = 'WARN') AS warns
      FROM h GROUP BY 1),
r AS (SELECT run_id FROM s UNION SELECT run_id FROM v)
SELECT r.run_id, s.started_ts, s.finished_ts, CAST(coalesce(s.records, 0) AS BIGINT) AS records,
       coalesce(s.has_gold, false) AS has_gold, CAST(coalesce(v.checks, 0) AS BIGINT) AS checks,
       CAST(coalesce(v.fails, 0) AS BIGINT) AS fails, CAST(coalesce(v.warns, 0) AS BIGINT) AS warns
FROM r LEFT JOIN s ON r.run_id = s.run_id LEFT JOIN v ON r.run_id = v.run_id
"""


def gate_breach_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that wrote Gold although one of their stored results was a blocking FAIL."""
    p = Prepared(spark, tables_dir)
    failing = p.raw("check_history").filter(
        (F.col("dq_score") < F.col("threshold")) & (F.col("severity") == "FAIL")
    ).distinct()
    per_run = failing.groupBy("run_id").agg(
        F.min(F.struct("execution_ts", "dataset", "column_name", "rule")).alias("_first"),
        F.count(F.lit(1)).alias("fail_count"),
    )
    gold_runs = p.raw("run_audit").filter("layer = 'gold'").select("run_id").distinct()
    return per_run.join(gold_runs, "run_id", "left_semi").select(
        "run_id",
        F.col("_first.dataset").alias("first_dataset"),
        F.col("_first.rule").alias("first_rule"),
        F.col("_first.column_name").alias("first_column"),
        "fail_count",
    )


GATE_BREACH_RUNS_SQL = """
WITH f AS (SELECT DISTINCT * FROM check_history WHERE dq_score < threshold AND severity = 'FAIL')
SELECT run_id, arg_min(dataset, (execution_ts, dataset, column_name, rule)) AS first_dataset,
       arg_min(rule, (execution_ts, dataset, column_name, rule)) AS first_rule,
       arg_min(column_name, (execution_ts, dataset, column_name, rule)) AS first_column,
       count(*) AS fail_count
FROM f WHERE run_id IN (SELECT run_id FROM run_audit WHERE layer = 'gold')
GROUP BY 1
"""


def dq_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's score across runs in time order, with the change from the previous run.

    The previous score and the run's position in its series come from the
    bucketed previous-row operator (buckets are months of execution time), so a
    long series is never ordered in one task.
    """
    history = Prepared(spark, tables_dir).raw("check_history").distinct()
    series = history.withColumn("_series", F.struct("dataset", "rule", "column_name"))
    month = F.date_trunc("month", F.col("execution_ts"))
    ordered = with_previous(
        series, "_series", ["execution_ts", "run_id"], ["dq_score"], month, position="run_index"
    )
    return ordered.select(
        "dataset", "rule", "column_name", "run_id", "execution_ts", "run_index",
        "dq_score", F.col("previous_dq_score").alias("previous_score"),
        (F.col("dq_score") - F.col("previous_dq_score")).alias("delta"),
    )


DQ_SCORE_TREND_SQL = """
WITH h AS (SELECT DISTINCT * FROM check_history)
SELECT dataset, rule, column_name, run_id, execution_ts,
       row_number() OVER w AS run_index, dq_score, lag(dq_score) OVER w AS previous_score,
       dq_score - lag(dq_score) OVER w AS delta
FROM h WINDOW w AS (PARTITION BY dataset, rule, column_name ORDER BY execution_ts, run_id)
"""


def rule_threshold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each rule's threshold moved across past runs, against the rule book in force.

    Stored results keep the threshold of their time.  One row per (dataset,
    rule, column_name) seen in the history or the rule book: the distinct
    thresholds used, the first and last execution time, the threshold of the
    latest stored result, the current rule-book threshold, and whether they
    differ.  A series holds one row per run, so grouping it stays small.
    """
    p = Prepared(spark, tables_dir)
    history = p.raw("check_history").groupBy("dataset", "rule", "column_name").agg(
        F.sort_array(F.collect_set("threshold")).alias("thresholds_used"),
        F.min("execution_ts").alias("first_seen"),
        F.max("execution_ts").alias("last_seen"),
        F.max_by("threshold", F.struct("execution_ts", "threshold")).alias("last_threshold"),
    )
    book = p.raw("rule_book").select(
        "dataset", "rule", "column_name", F.col("threshold").alias("current_threshold")
    )
    out = history.join(book, ["dataset", "rule", "column_name"], "full")
    changed = ~F.col("last_threshold").eqNullSafe(F.col("current_threshold"))
    return out.select(
        "dataset", "rule", "column_name", "thresholds_used", "first_seen", "last_seen",
        "last_threshold", "current_threshold", changed.alias("changed"),
    )


RULE_THRESHOLD_HISTORY_SQL = """
WITH h AS (SELECT dataset, rule, column_name, list_sort(list(DISTINCT threshold)) AS thresholds_used,
                  min(execution_ts) AS first_seen, max(execution_ts) AS last_seen,
                  arg_max(threshold, (execution_ts, threshold)) AS last_threshold
           FROM check_history GROUP BY 1, 2, 3),
b AS (SELECT dataset, rule, column_name, threshold AS current_threshold FROM rule_book)
SELECT coalesce(h.dataset, b.dataset) AS dataset, coalesce(h.rule, b.rule) AS rule,
       coalesce(h.column_name, b.column_name) AS column_name, h.thresholds_used, h.first_seen, h.last_seen,
       h.last_threshold, b.current_threshold, h.last_threshold IS DISTINCT FROM b.current_threshold AS changed
FROM h FULL JOIN b ON h.dataset = b.dataset AND h.rule = b.rule AND h.column_name = b.column_name
"""
