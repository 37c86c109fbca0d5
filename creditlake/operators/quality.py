"""Data-quality rules and their scoring.

A rule scores one column of one dataset:

* completeness: invalid rows are those whose value is NULL; score ``1 - invalid/n``;
* uniqueness: invalid rows are the surplus over distinct values, all NULLs
  counting as one value; score ``distinct/n``;
* validity: invalid rows hold a non-NULL value outside the allowed set; score
  ``1 - invalid/n``.

``n`` counts every row, repeats included, and every score is 1.0 on an empty
table.  The formulas are kept exactly as written (no rounding), so a score of
``1 - 7/100`` misses a threshold of 0.93 while ``93/100`` meets it.

All rules of a dataset are evaluated in **one aggregate over one scan**; the
per-rule rows are then produced with ``inline`` over an array of structs.  Only
the rule book (configuration, a handful of rows) is read on the driver, because
the shape of the aggregate depends on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_KINDS = ("completeness", "uniqueness", "validity")
SEVERITIES = ("FAIL", "WARN", "CONTINUE")


class QualityGateError(RuntimeError):
    """A gate found a blocking result; ``verdicts`` holds the stored verdict table, if any."""

    def __init__(self, message: str, verdicts: DataFrame | None = None):
        super().__init__(message)
        self.verdicts = verdicts


@dataclass(frozen=True)
class Rule:
    """One quality rule; ``rule_id`` is also the evaluation order."""

    rule_id: int
    dataset: str
    rule: str
    column: str
    allowed_values: tuple[str, ...] | None = None
    threshold: float = 0.0
    severity: str = "FAIL"

    def __post_init__(self) -> None:
        if self.rule not in RULE_KINDS:
            raise ValueError(f"rule {self.rule_id}: unknown rule {self.rule!r}")
        if self.severity not in SEVERITIES:
            raise ValueError(f"rule {self.rule_id}: unknown severity {self.severity!r}")
        if self.rule == "validity":
            if not self.allowed_values:
                raise ValueError(f"rule {self.rule_id}: validity needs a non-empty allowed set")
            if any(v is None for v in self.allowed_values):
                raise ValueError(f"rule {self.rule_id}: the allowed set may not hold NULL")

    @property
    def dimension(self) -> str:
        return self.rule.upper()

    @staticmethod
    def from_dict(d: dict) -> Rule:
        allowed = d.get("allowed_values")
        return Rule(
            rule_id=int(d["rule_id"]),
            dataset=d["dataset"],
            rule=d["rule"],
            column=d.get("column_name") or d["column"],
            allowed_values=tuple(allowed) if allowed is not None else None,
            threshold=float(d["threshold"]) if d.get("threshold") is not None else 0.0,
            severity=d.get("severity") or "FAIL",
        )


def rules_from_table(rule_book: DataFrame) -> list[Rule]:
    """Read a rule-book table into validated rules, ordered by rule_id."""
    rows = rule_book.orderBy("rule_id").collect()
    rules = [Rule.from_dict(r.asDict()) for r in rows]
    ids = [r.rule_id for r in rules]
    if len(set(ids)) != len(ids):
        raise ValueError("rule_id values must be unique")
    return rules


def rules_for(rules: Iterable[Rule], dataset: str, kinds: Sequence[str] = RULE_KINDS) -> list[Rule]:
    return [r for r in rules if r.dataset == dataset and r.rule in kinds]


def status_expr(score: Column, threshold: Column, severity: Column) -> Column:
    """PASS at or above the threshold; below it FAIL, WARN, or PASS for CONTINUE."""
    return (
        F.when(~severity.isin(*SEVERITIES) | severity.isNull(),
               F.raise_error(F.concat(F.lit("unknown severity: "), F.coalesce(severity, F.lit("NULL")))))
        .when(score >= threshold, F.lit("PASS"))
        .when(severity == "FAIL", F.lit("FAIL"))
        .when(severity == "WARN", F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )


def _score(kind: str, invalid: Column, n: Column) -> Column:
    if kind == "uniqueness":
        ratio = (n - invalid).cast("double") / n.cast("double")
    else:
        ratio = F.lit(1.0) - invalid.cast("double") / n.cast("double")
    return F.when(n == 0, F.lit(1.0)).otherwise(ratio)


def _invalid_agg(rule: Rule, n: Column) -> Column:
    c = F.col(f"`{rule.column}`")
    if rule.rule == "completeness":
        return F.count_if(c.isNull())
    if rule.rule == "validity":
        return F.count_if(c.isNotNull() & ~c.isin(*rule.allowed_values))
    distinct = F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
    return n - F.coalesce(distinct, F.lit(0))


def rule_metrics(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """Score ``rules`` (all on the dataset ``df``) in one aggregate.

    Returns one row per rule (and per group when ``group_by`` is given) with
    ``group_by..., rule_id, dataset, rule, dimension, column, threshold,
    severity, total_count, invalid_count, dq_score``.
    """
    if not rules:
        raise ValueError("no rules to score")
    missing = sorted({r.column for r in rules} - set(df.columns))
    if missing:
        raise ValueError(f"columns not in dataset {rules[0].dataset}: {missing}")
    n = F.count(F.lit(1))
    aggs = [n.alias("_n")] + [_invalid_agg(r, n).alias(f"_inv{i}") for i, r in enumerate(rules)]
    grouped = df.groupBy(*group_by).agg(*aggs)
    total = F.col("_n")
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.dataset).alias("dataset"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.dimension).alias("dimension"),
            F.lit(r.column).alias("column"),
            F.lit(r.threshold).cast("double").alias("threshold"),
            F.lit(r.severity).alias("severity"),
            total.alias("total_count"),
            F.col(f"_inv{i}").cast("bigint").alias("invalid_count"),
            _score(r.rule, F.col(f"_inv{i}"), total).alias("dq_score"),
        )
        for i, r in enumerate(rules)
    ]
    return grouped.select(*group_by, F.inline(F.array(*structs)))


def score_datasets(datasets: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Score every rule on its (already standardized) dataset; one row per rule."""
    parts = []
    for name in dict.fromkeys(r.dataset for r in rules):
        if name not in datasets:
            raise ValueError(f"rule book names dataset {name!r}, which was not given")
        parts.append(rule_metrics(datasets[name], rules_for(rules, name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(results: DataFrame, execution_ts: Column | None = None) -> DataFrame:
    """Attach ``status`` (and optionally ``execution_ts``) to scored rule rows."""
    out = results.withColumn(
        "status", status_expr(F.col("dq_score"), F.col("threshold"), F.col("severity"))
    )
    if execution_ts is not None:
        out = out.withColumn("execution_ts", execution_ts)
    return out
