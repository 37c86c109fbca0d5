"""The previous row in a per-key order, without putting a hot key in one task.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task;
a key holding a third of the data would then sort a third of the data alone.
Here each key's rows are split into buckets that follow the order (for time
series, whole hours).  Rows find their predecessor inside their bucket with a
window over ``(key, bucket)``; the first row of a bucket takes the last row of
the nearest earlier bucket of the same key, found from a per-bucket summary of
one row per ``(key, bucket)`` (a partial aggregate, so a hot bucket is
collapsed map-side) joined back on ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "previous_",
    position: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``key``; ``bucket`` must be monotone in
    that order (a later bucket never holds an earlier row).  The first row of a
    key gets NULLs.  With ``position``, also add the row's 1-based position
    within its key: its position in the bucket plus the rows of earlier buckets.
    """
    b = df.withColumn("_wp_bucket", bucket)
    summary = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_c{j}") for j, c in enumerate(carry)],
    )
    last = b.groupBy(key, "_wp_bucket").agg(
        F.max(summary).alias("_wp_last"), F.count(F.lit(1)).alias("_wp_rows")
    )
    wb = Window.partitionBy(key).orderBy("_wp_bucket")
    earlier = F.coalesce(F.sum("_wp_rows").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = last.select(
        key, "_wp_bucket", F.lag("_wp_last").over(wb).alias("_wp_prev_last"), earlier.alias("_wp_offset")
    )
    w = Window.partitionBy(key, "_wp_bucket").orderBy(*order)
    ordered = b.withColumn("_wp_pos", F.row_number().over(w))
    for c in carry:
        ordered = ordered.withColumn(f"_wp_lag_{c}", F.lag(c).over(w))
    # The windowed rows are already hash-partitioned by (key, bucket); joining the
    # one-row-per-bucket summary on the same columns moves only the summary.
    out = ordered.join(last, [key, "_wp_bucket"], "left")
    for j, c in enumerate(carry):
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_wp_pos") == 1, F.col(f"_wp_prev_last._c{j}")).otherwise(F.col(f"_wp_lag_{c}")),
        )
    if position:
        out = out.withColumn(position, (F.col("_wp_offset") + F.col("_wp_pos")).cast("bigint"))
    return out.drop("_wp_bucket", "_wp_pos", "_wp_prev_last", "_wp_offset", *[f"_wp_lag_{c}" for c in carry])
