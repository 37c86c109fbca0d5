"""Text dates as the workbooks deliver them, and business dates of extract files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a text date: day first with dashes, or ISO order.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_text_date(col: Column | str) -> Column:
    """Date of a text value, or NULL when it cannot be read.

    After trimming, the value must be ``dd-MM-yyyy`` or ``yyyy-MM-dd`` with
    two-digit day and month, four-digit year and a real calendar day.  The
    strict datetime parser rejects impossible days such as 31-02-2023.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return (
        F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "dd-MM-yyyy"))
        .when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def business_date_of_file(col: Column | str) -> Column:
    """Business date encoded in an extract file name.

    The name carries ``_yyyyMMdd_`` between its last two underscores, e.g.
    ``loans_20240305_s02.xlsx`` is the extract of 2024-03-05.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"_([0-9]{8})_[^_]*$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(col: Column | str) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
