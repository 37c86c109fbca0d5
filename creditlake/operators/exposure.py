"""Exposure building blocks: child tables are summed per key before any join.

A parent (borrowers) joined to two children (loans, pledges) and then summed
multiplies each child by the other's fan-out.  Aggregating every child to one
row per client first removes the fan-out and also the skew: the partial
(map-side) aggregate collapses a hot client to one row per task before the
shuffle, so the join sees at most one row per client on each side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPOSURE_TYPE = "decimal(28,2)"


def sums_per_key(df: DataFrame, key: str, sums: dict[str, str], count_as: str | None = None) -> DataFrame:
    """One row per non-NULL ``key`` with ``sum(column)`` for each output name."""
    aggs = [F.sum(F.col(src)).alias(name) for name, src in sums.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def scaled(total: Column, multiplicity: Column) -> Column:
    """``total`` repeated ``multiplicity`` times, kept in the exposure decimal type."""
    return (total * multiplicity).cast(EXPOSURE_TYPE)


def parent_pair_exposure(
    parents: DataFrame,
    key: str,
    group_cols: Sequence[str],
    children: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Sum child values over every (parent row, child row) pair with equal ``key``.

    ``parents`` is grouped to one row per ``group_cols`` (which include ``key``)
    with its row count ``k``; each child ``(df, value_column, output_name)`` is
    summed per key.  A parent group's total is then ``k`` times the child sum,
    exactly what a left join followed by a sum would give, without building the
    pairs.  Totals are NULL when no non-NULL child value matches.
    """
    out = parents.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_k"))
    for df, value, name in children:
        out = out.join(sums_per_key(df, key, {f"_{name}": value}), key, "left")
    return out.select(
        *group_cols, *[scaled(F.col(f"_{name}"), F.col("_k")).alias(name) for _, _, name in children]
    )


@dataclass(frozen=True)
class GoldMetric:
    """One configured Gold metric: ``agg`` of ``column`` of child ``table``, named ``name``.

    Each metric names its own table, so it is computed on that child alone
    (summed per key first) and never multiplied by another child's fan-out.
    """

    name: str
    table: str
    column: str
    agg: str = "sum"


_CHILD_AGGS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def gold_metrics(
    parents: DataFrame,
    key: str,
    group_cols: Sequence[str],
    metrics: Sequence[GoldMetric],
    tables: dict[str, DataFrame],
) -> DataFrame:
    """Configured metrics over a parent and its children, joined on ``key``.

    ``sum`` and ``count`` follow the pair semantics of a left join (a parent
    group of ``k`` rows counts every child row ``k`` times); ``min`` and ``max``
    are unaffected by repetition.  Results are NULL where no child value matches
    (``count`` gives 0).
    """
    for m in metrics:
        if m.agg not in _CHILD_AGGS:
            raise ValueError(f"metric {m.name}: unknown aggregate {m.agg!r}")
        if m.table not in tables:
            raise ValueError(f"metric {m.name}: table {m.table!r} not given")
    out = parents.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_k"))
    for i, m in enumerate(metrics):
        child = tables[m.table].filter(F.col(key).isNotNull())
        per_key = child.groupBy(key).agg(_CHILD_AGGS[m.agg](F.col(m.column)).alias(f"_m{i}"))
        out = out.join(per_key, key, "left")
    values = []
    for i, m in enumerate(metrics):
        v = F.col(f"_m{i}")
        if m.agg == "sum":
            v = scaled(v, F.col("_k"))
        elif m.agg == "count":
            v = (F.coalesce(v, F.lit(0)) * F.col("_k")).cast("bigint")
        values.append(v.alias(m.name))
    return out.select(*group_cols, *values)
