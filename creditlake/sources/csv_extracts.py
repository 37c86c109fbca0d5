"""CSV extracts as the branches deliver them: header, byte-order mark, CRLF, quoted fields.

Values are read exactly: an unquoted empty field is NULL while a quoted empty
field is the empty string, quoted fields may span lines (descriptions hold line
breaks), and leading spaces are kept.  The header of every file is checked
against the declared schema and a file that does not match fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.sources.formats import read_files

# Reader options for delivered CSV extracts.  ``nullValue`` is a character no
# extract contains, so only an unquoted empty field becomes NULL.
CSV_EXTRACT_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
}


def read_csv_extracts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV extracts against ``schema`` (columns in table order)."""
    return read_files(spark, path, "csv", schema, CSV_EXTRACT_OPTIONS)
