"""Canonical forms of code values (countries, types, currencies, statuses)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_upper(col: Column | str) -> Column:
    """Upper case after trimming white space at both ends; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def canonical_code(col: Column | str) -> Column:
    """The canonical spelling of a code: trimmed of white space, then upper-cased.

    ``btrim`` with an explicit set removes tabs and line breaks as well as spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(" \t\n\r\f\u000b")))


def collateral_type_code(col: Column | str) -> Column:
    """Collateral type as a code: trimmed, upper-cased, inner spaces as underscores."""
    return F.regexp_replace(trimmed_upper(col), " ", "_")


# Strings longer than this are compared through a SHA-256 fingerprint when counting
# distinct values, so free text (tens of kilobytes) is never shuffled whole.
FINGERPRINT_ABOVE = 64


def distinct_key(col: Column | str) -> Column:
    """A value that is equal exactly when the strings are equal, short to shuffle.

    Short strings stay as they are; longer ones become a tagged SHA-256 digest,
    which cannot coincide with a short string (the tagged form is 71 characters)
    and collides with another digest with negligible probability.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        F.length(c) > FINGERPRINT_ABOVE, F.concat(F.lit("sha256:"), F.sha2(c, 256))
    ).otherwise(c)
