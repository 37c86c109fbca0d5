"""Quality reports: the rule book scored on the standardized source tables.

Each dataset is scanned once per report, whatever the number of its rules
(see ``creditlake.operators.quality``).  Gates write their verdict table before
they raise, so a blocked run still leaves its evidence behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions import distinct_key, trimmed_upper
from creditlake.layers.store import save_and_read
from creditlake.operators.quality import (
    QualityGateError,
    Rule,
    rule_metrics,
    rules_for,
    rules_from_table,
    score_datasets,
    status_expr,
    with_status,
)
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared
from creditlake.schemas import SOURCE_DATASETS
from creditlake.workspace import new_work_dir

_METRIC_COLUMNS = ["rule_id", "dataset", "dimension", "column", "total_count", "invalid_count", "dq_score"]


def load_rules(p: Prepared) -> list[Rule]:
    return rules_from_table(p.raw("rule_book"))


def standardized_sources(p: Prepared, names: Sequence[str] = SOURCE_DATASETS) -> dict[str, DataFrame]:
    return {name: p.standardized(name) for name in names}


def _scores_of_kind(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    p = Prepared(spark, tables_dir)
    rules = [r for r in load_rules(p) if r.rule == kind]
    datasets = standardized_sources(p, sorted({r.dataset for r in rules}))
    return score_datasets(datasets, rules).select(*_METRIC_COLUMNS)


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completeness rule: NULL count, row count and score."""
    return _scores_of_kind(spark, tables_dir, "completeness")


def dq_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uniqueness rule: surplus rows over distinct standardized values (NULL is one value)."""
    return _scores_of_kind(spark, tables_dir, "uniqueness")


def dq_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validity rule: non-NULL standardized values outside the allowed set."""
    return _scores_of_kind(spark, tables_dir, "validity")


# Reference SQL for the rule scores: every source table unpivoted to
# (dataset, column_name, value) and joined to the rule book, so the same SQL
# follows whatever rules the book holds.
_CAST_SOURCES = ", ".join(
    f"{name}_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({q.standardized(name)}))"
    for name in SOURCE_DATASETS
)
_LONG_SOURCES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, column_name, value FROM {name}_text "
    f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"
    for name in SOURCE_DATASETS
)

RULE_SCORES_SQL = f"""
WITH {_CAST_SOURCES}, long AS ({_LONG_SOURCES}),
m AS (
  SELECT r.rule_id, r.dataset, r.rule, upper(r.rule) AS dimension, r.column_name AS "column",
         r.threshold, r.severity, count(*) AS n,
         CASE r.rule
           WHEN 'completeness' THEN count_if(l.value IS NULL)
           WHEN 'validity' THEN count_if(l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value))
           ELSE count(*) - count(DISTINCT l.value) - max(CASE WHEN l.value IS NULL THEN 1 ELSE 0 END)
         END AS invalid
  FROM rule_book r JOIN long l ON l.dataset = r.dataset AND l.column_name = r.column_name
  GROUP BY r.rule_id, r.dataset, r.rule, r.column_name, r.threshold, r.severity
)
SELECT rule_id, dataset, rule, dimension, "column", threshold, severity,
       CAST(n AS BIGINT) AS total_count, CAST(invalid AS BIGINT) AS invalid_count,
       CASE WHEN n = 0 THEN 1.0
            WHEN rule = 'uniqueness' THEN CAST(n - invalid AS DOUBLE) / CAST(n AS DOUBLE)
            ELSE 1.0 - CAST(invalid AS DOUBLE) / CAST(n AS DOUBLE) END AS dq_score
FROM m
"""


def _kind_sql(kind: str) -> str:
    return (
        "SELECT rule_id, dataset, dimension, \"column\", total_count, invalid_count, dq_score "
        f"FROM ({RULE_SCORES_SQL}) WHERE rule = '{kind}'"
    )


DQ_COMPLETENESS_SQL = _kind_sql("completeness")
DQ_UNIQUENESS_SQL = _kind_sql("uniqueness")
DQ_VALIDITY_SQL = _kind_sql("validity")

_STATUS_OF_RESULT = (
    "CASE WHEN dq_score >= threshold THEN 'PASS' WHEN severity = 'FAIL' THEN 'FAIL' "
    "WHEN severity = 'WARN' THEN 'WARN' ELSE 'PASS' END"
)

# The suite without its execution time, which is a run parameter.
DQ_SUITE_RESULTS_SQL = f"""
SELECT rule_id, dataset, rule, dimension, "column", dq_score, threshold, severity,
       {_STATUS_OF_RESULT} AS status, invalid_count, total_count
FROM ({RULE_SCORES_SQL})
"""

DQ_PROMOTION_GATE_SQL = f"""
WITH s AS ({DQ_SUITE_RESULTS_SQL}),
f AS (SELECT dataset, min(rule_id) AS first_rule_id FROM s WHERE status = 'FAIL' GROUP BY 1)
SELECT s.dataset, bool_or(s.status = 'FAIL') AS blocked, any_value(f.first_rule_id) AS first_rule_id,
       max(CASE WHEN s.rule_id = f.first_rule_id THEN s.rule END) AS first_rule,
       max(CASE WHEN s.rule_id = f.first_rule_id THEN s."column" END) AS first_column,
       CAST(count_if(s.status = 'FAIL') AS BIGINT) AS fail_count
FROM s LEFT JOIN f ON s.dataset = f.dataset GROUP BY s.dataset
"""

DQ_SQL_NULL_CHECK_SQL = f"""
SELECT dataset, rule, "column", total_count,
       CASE WHEN total_count = 0 THEN NULL ELSE invalid_count END AS invalid_count
FROM ({RULE_SCORES_SQL}) WHERE rule = 'completeness'
"""

DQ_SCORES_BY_EXTRACT_SQL = f"""
WITH l AS ({q.standardized('loans')}),
lt AS (SELECT extract_file AS ef, CAST(COLUMNS(*) AS VARCHAR) FROM l),
long AS (SELECT ef AS extract_file, column_name, value FROM lt
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ef))))),
m AS (
  SELECT l.extract_file, r.rule_id, r.rule, r.threshold, r.severity, count(*) AS n,
         CASE r.rule
           WHEN 'completeness' THEN count_if(l.value IS NULL)
           WHEN 'validity' THEN count_if(l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value))
           ELSE count(*) - count(DISTINCT l.value) - max(CASE WHEN l.value IS NULL THEN 1 ELSE 0 END)
         END AS invalid
  FROM rule_book r JOIN long l ON r.dataset = 'loans' AND l.column_name = r.column_name
  GROUP BY l.extract_file, r.rule_id, r.rule, r.threshold, r.severity
),
s AS (SELECT *, CASE WHEN rule = 'uniqueness' THEN CAST(n - invalid AS DOUBLE) / CAST(n AS DOUBLE)
                     ELSE 1.0 - CAST(invalid AS DOUBLE) / CAST(n AS DOUBLE) END AS dq_score FROM m)
SELECT extract_file, rule_id, CAST(n AS BIGINT) AS total_count, CAST(invalid AS BIGINT) AS invalid_count,
       dq_score, {_STATUS_OF_RESULT} AS status
FROM s
"""

DQ_PROFILE_ALL_COLUMNS_SQL = "WITH " + ", ".join(
    f"{name}_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name})" for name in SOURCE_DATASETS
) + " " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, CAST(count(*) AS BIGINT) AS total_count,
       CAST(count_if(value IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count,
       1.0 - CAST(count_if(value IS NULL) AS DOUBLE) / count(*) AS completeness,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS uniqueness
FROM {name}_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""
    for name in SOURCE_DATASETS
)


def suite_results(
    spark: SparkSession, tables_dir: str, execution_ts: dt.datetime | None = None
) -> DataFrame:
    """Lazy suite results: one row per rule with threshold, severity and status."""
    p = Prepared(spark, tables_dir)
    rules = load_rules(p)
    datasets = standardized_sources(p, sorted({r.dataset for r in rules}))
    ts = execution_ts or dt.datetime.now(dt.timezone.utc)
    return with_status(score_datasets(datasets, rules), F.lit(ts).cast("timestamp")).select(
        "rule_id", "dataset", "rule", "dimension", "column", "dq_score", "threshold",
        "severity", "status", "invalid_count", "total_count", "execution_ts",
    )


def dq_suite(
    spark: SparkSession,
    tables_dir: str,
    execution_ts: dt.datetime | None = None,
    results_path: str | None = None,
) -> DataFrame:
    """Evaluate the whole rule book and store the results as a table.

    A FAIL does not stop later rules: every rule is scored in the same pass.
    Returns the stored results table.
    """
    path = results_path or f"{new_work_dir(spark, 'dq-suite')}/dq_results"
    return save_and_read(suite_results(spark, tables_dir, execution_ts), path)


def promotion_verdicts(results: DataFrame) -> DataFrame:
    """Per dataset: blocked when any rule FAILs, and the first failing rule in rule order."""
    failed = F.col("status") == "FAIL"
    first = F.min(F.when(failed, F.struct("rule_id", "rule", "column")))
    return results.groupBy("dataset").agg(
        F.bool_or(failed).alias("blocked"),
        first.alias("_first"),
        F.count_if(failed).alias("fail_count"),
    ).select(
        "dataset", "blocked",
        F.col("_first.rule_id").alias("first_rule_id"),
        F.col("_first.rule").alias("first_rule"),
        F.col("_first.column").alias("first_column"),
        "fail_count",
    )


def raise_first_block(verdicts: DataFrame, what: str = "promotion") -> None:
    """Raise QualityGateError naming the first blocked dataset (by first failing rule_id)."""
    blocked = verdicts.filter("blocked").orderBy("first_rule_id").limit(1).collect()
    if blocked:
        b = blocked[0]
        raise QualityGateError(
            f"{what} blocked: dataset {b['dataset']}, rule {b['first_rule']} "
            f"(rule_id {b['first_rule_id']}), column {b['first_column']}",
            verdicts,
        )


def dq_promotion_gate(
    spark: SparkSession,
    tables_dir: str,
    verdicts_path: str | None = None,
    raise_on_block: bool = False,
) -> DataFrame:
    """Store the per-dataset promotion verdicts; optionally raise on the first block.

    Pipelines call it with ``raise_on_block=True`` so that a FAIL stops them
    after the verdict table is stored; reporting calls return the table.
    """
    path = verdicts_path or f"{new_work_dir(spark, 'promotion-gate')}/verdicts"
    verdicts = save_and_read(promotion_verdicts(suite_results(spark, tables_dir)), path)
    if raise_on_block:
        raise_first_block(verdicts)
    return verdicts


# Datasets and columns under the configured not-null gate, in checking order.
NOT_NULL_CHECKS = (("borrowers", ("client_id",)), ("loans", ("client_id",)), ("pledges", ("client_id",)))


def not_null_verdicts(datasets: Mapping[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """NULL counts of the guarded columns, one aggregate (one pass) per dataset."""
    parts = []
    for order, (name, columns) in enumerate(checks):
        counts = datasets[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = [
            F.struct(
                F.lit(order * 1000 + i).alias("_order"), F.lit(name).alias("dataset"),
                F.lit(c).alias("column"), F.col(c).cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    verdict = F.when(F.col("null_count") == 0, "PASS").otherwise("FAIL")
    return out.select("_order", "dataset", "column", "null_count", verdict.alias("verdict"))


def dq_not_null_gate(
    spark: SparkSession, tables_dir: str, raise_on_fail: bool = False
) -> DataFrame:
    """NULL check of client_id in borrowers, loans and pledges; optionally stop on the first FAIL."""
    p = Prepared(spark, tables_dir)
    names = [name for name, _ in NOT_NULL_CHECKS]
    verdicts = not_null_verdicts({n: p.raw(n) for n in names})
    if raise_on_fail:
        first = verdicts.filter("verdict = 'FAIL'").orderBy("_order").limit(1).collect()
        if first:
            raise QualityGateError(
                f"not-null gate failed: dataset {first[0]['dataset']}, column {first[0]['column']}"
            )
    return verdicts.drop("_order")


DQ_NOT_NULL_GATE_SQL = """
SELECT 'borrowers' AS dataset, 'client_id' AS "column", CAST(count_if(client_id IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count_if(client_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict FROM borrowers
UNION ALL
SELECT 'loans', 'client_id', CAST(count_if(client_id IS NULL) AS BIGINT),
       CASE WHEN count_if(client_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END FROM loans
UNION ALL
SELECT 'pledges', 'client_id', CAST(count_if(client_id IS NULL) AS BIGINT),
       CASE WHEN count_if(client_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END FROM pledges
"""

# The SQL form of the null check, one statement per dataset: row count and, per
# column, the NULL count (a SUM, so NULL on an empty table).
NULL_CHECK_TEMPLATE = """
SELECT {columns}
FROM {{table}}
"""


def dq_sql_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the SQL-form null check for every completeness rule.

    Table and column names are bound as parameters through ``IDENTIFIER``, so
    the rule book cannot inject SQL; all columns of one table share one scan.
    """
    p = Prepared(spark, tables_dir)
    rules = [r for r in load_rules(p) if r.rule == "completeness"]
    parts = []
    for name in dict.fromkeys(r.dataset for r in rules):
        mine = rules_for(rules, name, ("completeness",))
        args = {f"c{i}": r.column for i, r in enumerate(mine)}
        select = ", ".join(
            ["COUNT(*) AS total_count"]
            + [
                f"SUM(CASE WHEN IDENTIFIER(:c{i}) IS NULL THEN 1 ELSE 0 END) AS invalid_{i}"
                for i in range(len(mine))
            ]
        )
        # Upper-casing never changes whether a value is NULL, so the raw table is checked.
        counts = spark.sql(NULL_CHECK_TEMPLATE.format(columns=select), args=args, table=p.raw(name))
        rows = [
            F.struct(
                F.lit(r.dataset).alias("dataset"), F.lit(r.rule).alias("rule"),
                F.lit(r.column).alias("column"), F.col("total_count").cast("bigint").alias("total_count"),
                F.col(f"invalid_{i}").cast("bigint").alias("invalid_count"),
            )
            for i, r in enumerate(mine)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dq_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quality results with their PASS / WARN / FAIL status."""
    history = Prepared(spark, tables_dir).raw("check_history")
    return history.withColumn(
        "status", status_expr(F.col("dq_score"), F.col("threshold"), F.col("severity"))
    )


_STATUS_SQL = (
    "CASE WHEN dq_score >= threshold THEN 'PASS' WHEN severity = 'FAIL' THEN 'FAIL' "
    "WHEN severity = 'WARN' THEN 'WARN' ELSE 'PASS' END"
)

DQ_STATUS_SQL = f"SELECT *, {_STATUS_SQL} AS status FROM check_history"

# Score floors per dimension used by the threshold report; unlisted dimensions have floor 0.0.
DEFAULT_FLOORS = {"COMPLETENESS": 0.99, "UNIQUENESS": 0.95}


def threshold_filter(results: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    """Keep result rows whose score reaches the floor of their dimension."""
    if floors:
        lookup = F.create_map(*[x for k, v in floors.items() for x in (F.lit(k), F.lit(float(v)))])
        floor = F.coalesce(F.try_element_at(lookup, F.col("dimension")), F.lit(0.0))
    else:
        floor = F.lit(0.0)
    return results.filter(F.col("dq_score") >= floor)


def dq_threshold_filter(
    spark: SparkSession, tables_dir: str, floors: Mapping[str, float] = DEFAULT_FLOORS
) -> DataFrame:
    """Stored quality results whose score reaches the floor configured for their dimension."""
    return threshold_filter(Prepared(spark, tables_dir).raw("check_history"), floors)


DQ_THRESHOLD_FILTER_SQL = """
SELECT * FROM check_history
WHERE dq_score >= CASE dimension WHEN 'COMPLETENESS' THEN 0.99 WHEN 'UNIQUENESS' THEN 0.95 ELSE 0.0 END
"""


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        # Instants as epoch microseconds: local text can repeat an hour at a DST change.
        return F.unix_micros(c).cast("string")
    return distinct_key(c.cast("string"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct counts of every column of every table (values as stored).

    All tables are unpivoted (an ``Expand``, code-generated) into one stream of
    (table, column, value) and aggregated twice: first per value (partial aggregation collapses repeats
    map-side), then per column.  NULL is one of the values, so it counts once
    among the distinct values.  Long text travels as a fingerprint
    (``distinct_key``), not whole.  A zero-count row per column from the schema
    keeps columns of empty tables in the result.
    """
    parts = []
    for name, df in tables.items():
        typed = df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields])
        long = typed.unpivot([], typed.columns, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "value"))
    pairs = reduce(DataFrame.unionByName, parts)
    per_value = pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spark = parts[0].sparkSession
    catalog = spark.createDataFrame(
        [(name, c, None, 0) for name, df in tables.items() for c in df.columns],
        "table_name string, column_name string, value string, n bigint",
    )
    per_column = per_value.unionByName(catalog).groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("total_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count_if(F.col("n") > 0).alias("distinct_count"),
    )
    total, nulls, distinct = F.col("total_count"), F.col("null_count"), F.col("distinct_count")
    return per_column.select(
        "table_name", "column_name", "total_count", "null_count", "distinct_count",
        F.when(total == 0, 1.0).otherwise(1.0 - nulls.cast("double") / total.cast("double")).alias("completeness"),
        F.when(total == 0, 1.0).otherwise(distinct.cast("double") / total.cast("double")).alias("uniqueness"),
    )


def dq_profile_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the four source tables in one pass over each."""
    p = Prepared(spark, tables_dir)
    return profile_tables({name: p.raw(name) for name in SOURCE_DATASETS})


def dq_scores_by_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans rules scored separately on the rows of every extract file."""
    p = Prepared(spark, tables_dir)
    rules = rules_for(load_rules(p), "loans")
    scored = rule_metrics(p.standardized("loans"), rules, group_by=["extract_file"])
    return with_status(scored).select(
        "extract_file", "rule_id", "total_count", "invalid_count", "dq_score", "status"
    )


def delivering_branch(extract_file: str = "extract_file") -> Column:
    """Branch code of an extract file: the ``sNN`` after the business date (``loans_20240305_s02.xlsx``)."""
    return F.nullif(F.regexp_extract(F.upper(F.col(extract_file)), r"_[0-9]{8}_(S[0-9]+)\.[^./]*$", 1), F.lit(""))


BRANCH_DATASETS = ("loans", "pledges")


def dq_scores_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans and pledges rules scored per delivering branch, to route data fixes.

    Rows of every extract a branch delivered are scored together, as the suite
    scores a whole table; one aggregate per dataset, grouped by branch.
    """
    p = Prepared(spark, tables_dir)
    rules = load_rules(p)
    parts = []
    for name in BRANCH_DATASETS:
        mine = rules_for(rules, name)
        if mine:
            df = p.standardized(name).withColumn("branch", delivering_branch())
            parts.append(rule_metrics(df, mine, group_by=["branch"]))
    return with_status(reduce(DataFrame.unionByName, parts)).select(
        "branch", "dataset", "rule_id", "total_count", "invalid_count", "dq_score", "status"
    )


DQ_SCORES_BY_BRANCH_SQL = " UNION ALL ".join(
    f"""SELECT branch, '{name}' AS dataset, rule_id, CAST(n AS BIGINT) AS total_count,
       CAST(invalid AS BIGINT) AS invalid_count, dq_score, {_STATUS_OF_RESULT} AS status
FROM (SELECT *, CASE WHEN rule = 'uniqueness' THEN CAST(n - invalid AS DOUBLE) / CAST(n AS DOUBLE)
                     ELSE 1.0 - CAST(invalid AS DOUBLE) / CAST(n AS DOUBLE) END AS dq_score
      FROM (SELECT l.branch, r.rule_id, r.rule, r.threshold, r.severity, count(*) AS n,
                   CASE r.rule
                     WHEN 'completeness' THEN count_if(l.value IS NULL)
                     WHEN 'validity' THEN count_if(l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value))
                     ELSE count(*) - count(DISTINCT l.value) - max(CASE WHEN l.value IS NULL THEN 1 ELSE 0 END)
                   END AS invalid
            FROM rule_book r JOIN (
                SELECT br AS branch, column_name, value FROM (
                    SELECT nullif(regexp_extract(upper(extract_file), '_[0-9]{{8}}_(S[0-9]+)[.][^./]*$', 1), '') AS br,
                           CAST(COLUMNS(*) AS VARCHAR) FROM ({q.standardized(name)}))
                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (br))))) l
              ON r.dataset = '{name}' AND l.column_name = r.column_name
            GROUP BY l.branch, r.rule_id, r.rule, r.threshold, r.severity))"""
    for name in BRANCH_DATASETS
)


# Size of the HyperLogLog sketches behind the approximate counts (2^18 buckets):
# relative standard error about 1.04 / 2^9 = 0.2%, so a 1% bound sits at five
# standard errors.  The sketch is a fixed-size object per group, merged
# map-side, independent of the number of rows.
SKETCH_LG_K = 18


def approx_distinct(col: Column) -> Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_uniqueness_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness scores from HyperLogLog distinct estimates (one pass, no distinct shuffle)."""
    p = Prepared(spark, tables_dir)
    rules = [r for r in load_rules(p) if r.rule == "uniqueness"]
    parts = []
    for name in dict.fromkeys(r.dataset for r in rules):
        mine = rules_for(rules, name, ("uniqueness",))
        df = p.standardized(name)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, r in enumerate(mine):
            c = F.col(f"`{r.column}`")
            aggs.append(approx_distinct(c).alias(f"_d{i}"))
            aggs.append(F.max(F.when(c.isNull(), 1).otherwise(0)).alias(f"_z{i}"))
        counts = df.agg(*aggs)
        n = F.col("_n")
        rows = []
        for i, r in enumerate(mine):
            distinct = F.col(f"_d{i}") + F.coalesce(F.col(f"_z{i}"), F.lit(0))
            score = F.when(n == 0, 1.0).otherwise(F.least(distinct.cast("double") / n.cast("double"), F.lit(1.0)))
            rows.append(F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.dataset).alias("dataset"),
                F.lit(r.column).alias("column"), n.cast("bigint").alias("total_count"),
                score.alias("dq_score"),
                status_expr(score, F.lit(r.threshold), F.lit(r.severity)).alias("status"),
            ))
        parts.append(counts.select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def dq_sampled_suite(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """The whole rule book scored on a Bernoulli sample of each dataset.

    Every row is kept independently with probability ``fraction``; the same
    seed over the same input files gives the same sample.
    """
    p = Prepared(spark, tables_dir)
    rules = load_rules(p)
    datasets = {
        name: p.standardized(name).sample(withReplacement=False, fraction=fraction, seed=seed)
        for name in sorted({r.dataset for r in rules})
    }
    return score_datasets(datasets, rules).select(
        "rule_id", "dataset", "rule", F.col("total_count").alias("sample_rows"), "dq_score"
    )


DISTINCT_CLIENT_TABLES = ("borrowers", "loans", "pledges")


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct upper-cased client ids per table, with the exact row count."""
    p = Prepared(spark, tables_dir)
    out = None
    for name in DISTINCT_CLIENT_TABLES:
        part = p.raw(name).agg(
            F.lit(name).alias("table_name"),
            approx_distinct(F.upper("client_id")).cast("double").alias("approx_clients"),
            F.count(F.lit(1)).alias("exact_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of current loan amounts per currency."""
    loans = Prepared(spark, tables_dir).current_loans()
    loans = loans.select(trimmed_upper("currency").alias("currency"), "amount").filter(
        F.col("currency").isNotNull() & F.col("amount").isNotNull()
    )
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return loans.groupBy("currency").agg(F.count(F.lit(1)).alias("loans"), qs.alias("_q")).select(
        "currency", "loans",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def standardize_strings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borrowers extract with every string value upper-cased (nothing else changed)."""
    return Prepared(spark, tables_dir).standardized("borrowers")


STANDARDIZE_STRINGS_SQL = q.standardized("borrowers")
