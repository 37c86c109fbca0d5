"""Silver standardization: upper-case the values of every string column.

Spark's ``upper`` applies the full Unicode case mapping (``ß`` becomes ``SS``,
accented letters their capitals).  Nothing is trimmed, NULL stays NULL, names,
order and the other types are left alone, and the whole table is rewritten in a
single ``select`` so the analyzer sees one projection however wide the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.schemas import PROVENANCE_COLUMNS


def standardize_strings(df: DataFrame, exclude: Iterable[str] = PROVENANCE_COLUMNS) -> DataFrame:
    """Upper-case every top-level string column except the ``exclude`` names."""
    skip = set(exclude)
    return df.select(
        *[
            F.upper(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in skip
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
