"""Current state of keyed extract rows: the newest delivered row per key.

Extract file names sort by business date, so the greatest ``extract_file`` wins
even over a file that arrived later; ``extract_ts`` and then the row's own values
break ties so that the choice is deterministic.  Each key holds only the few
versions its extracts delivered, so a hash exchange on the key followed by a
per-key ``row_number`` stays small per task; Spark also inserts a partial
group limit before the exchange, which discards older versions map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEWEST_FIRST = ("extract_file", "extract_ts")

# Tie-breakers for loans after file and arrival time, as the loan book defines them.
LOAN_TIE_BREAKERS = ("status", "balance", "amount")


def _desc(name: str) -> Column:
    return F.col(f"`{name}`").desc_nulls_last()


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = NEWEST_FIRST,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: greatest ``order`` values, then ``tie_breakers``.

    All comparisons are descending with NULL lowest.  After ``tie_breakers``
    every remaining column follows in table order, which makes exact copies
    collapse and every other tie deterministic.
    """
    first = [*order, *(tie_breakers or ())]
    tie_breakers = [*(tie_breakers or ()), *[c for c in df.columns if c not in keys and c not in first]]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(
        *[_desc(c) for c in (*order, *tie_breakers)]
    )
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_loans(loans_std: DataFrame) -> DataFrame:
    """Newest row per credit_id of standardized loans."""
    return latest_rows(loans_std, ["credit_id"], tie_breakers=LOAN_TIE_BREAKERS)


def current_borrowers(borrowers_std: DataFrame) -> DataFrame:
    """Newest row per client_id of standardized borrowers."""
    return latest_rows(borrowers_std, ["client_id"])
