"""Fragments for the DuckDB reference SQL that checks the reports.

DuckDB upper-cases ``ß`` to ``ẞ`` while Spark (full Unicode mapping) gives
``SS``; ``up`` normalizes that so both engines agree on standardized text.
"""

from __future__ import annotations

from creditlake.schemas import TABLE_SCHEMAS

from pyspark.sql import types as T


def up(expr: str) -> str:
    return f"replace(upper({expr}), 'ẞ', 'SS')"


def standardized(table: str) -> str:
    """SELECT list that upper-cases every string column of a source table."""
    cols = []
    for f in TABLE_SCHEMAS[table].fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"{up(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def newest_first(table: str, keys: list[str], ties: list[str]) -> str:
    """ORDER BY list of the current-row choice: file, arrival, ties, then the rest."""
    first = ["extract_file", "extract_ts", *ties]
    rest = [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in keys and f.name not in first]
    return ", ".join(f"{c} DESC NULLS LAST" for c in [*first, *rest])


CURRENT_LOANS = (
    f"SELECT * FROM ({standardized('loans')}) QUALIFY row_number() OVER "
    f"(PARTITION BY credit_id ORDER BY {newest_first('loans', ['credit_id'], ['status', 'balance', 'amount'])}) = 1"
)

CURRENT_BORROWERS = (
    f"SELECT * FROM ({standardized('borrowers')}) QUALIFY row_number() OVER "
    f"(PARTITION BY client_id ORDER BY {newest_first('borrowers', ['client_id'], [])}) = 1"
)

CLIENT_NAME = (
    "CASE WHEN company_name IS NOT NULL AND company_name <> '' THEN company_name "
    "WHEN first_name IS NULL AND last_name IS NULL THEN NULL "
    "ELSE concat_ws(' ', first_name, last_name) END"
)
