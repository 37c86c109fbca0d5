"""Declared schemas of the lending extracts and of the tables the pipeline keeps.

Sources are always read against these schemas; nothing is inferred.  Money is
``decimal(18,2)``, rates ``decimal(9,4)``, dates inside extracts stay text as the
workbooks deliver them, and times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


BORROWERS = _fields(
    ("client_id", T.StringType()),
    ("client_type", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("date_of_birth", T.StringType()),
    ("company_name", T.StringType()),
    ("registration_number", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.StringType()),
    ("extract_file", T.StringType()),
    ("extract_ts", T.TimestampType()),
)

LOANS = _fields(
    ("credit_id", T.StringType()),
    ("client_id", T.StringType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("interest_rate", RATE),
    ("start_date", T.StringType()),
    ("end_date", T.StringType()),
    ("status", T.StringType()),
    ("monthly_payment", MONEY),
    ("balance", MONEY),
    ("extract_file", T.StringType()),
    ("extract_ts", T.TimestampType()),
)

PLEDGES = _fields(
    ("collateral_id", T.StringType()),
    ("client_id", T.StringType()),
    ("collateral_type", T.StringType()),
    ("value", MONEY),
    ("currency", T.StringType()),
    ("description", T.StringType()),
    ("created_at", T.StringType()),
    ("asset_ref", T.StringType()),
    ("extract_file", T.StringType()),
    ("extract_ts", T.TimestampType()),
)

QUOTES = _fields(
    ("market_id", T.StringType()),
    ("asset_type", T.StringType()),
    ("asset_name", T.StringType()),
    ("price", MONEY),
    ("currency", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("source", T.StringType()),
    ("received_ts", T.TimestampType()),
)

RULE_BOOK = _fields(
    ("rule_id", T.LongType()),
    ("dataset", T.StringType()),
    ("rule", T.StringType()),
    ("column_name", T.StringType()),
    ("allowed_values", T.ArrayType(T.StringType())),
    ("threshold", T.DoubleType()),
    ("severity", T.StringType()),
)

RUN_AUDIT = _fields(
    ("dataset", T.StringType()),
    ("layer", T.StringType()),
    ("input_row_count", T.LongType()),
    ("output_row_count", T.LongType()),
    ("run_id", T.StringType()),
    ("processed_ts", T.TimestampType()),
)

CHECK_HISTORY = _fields(
    ("run_id", T.StringType()),
    ("dataset", T.StringType()),
    ("rule", T.StringType()),
    ("dimension", T.StringType()),
    ("column_name", T.StringType()),
    ("dq_score", T.DoubleType()),
    ("threshold", T.DoubleType()),
    ("severity", T.StringType()),
    ("invalid_count", T.LongType()),
    ("total_count", T.LongType()),
    ("execution_ts", T.TimestampType()),
)

# The four source datasets of a run, in processing order.
SOURCE_DATASETS = ("borrowers", "loans", "pledges", "quotes")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "borrowers": BORROWERS,
    "loans": LOANS,
    "pledges": PLEDGES,
    "quotes": QUOTES,
    "rule_book": RULE_BOOK,
    "run_audit": RUN_AUDIT,
    "check_history": CHECK_HISTORY,
}

# Key column of each source dataset, the column its not-null gate guards in Silver.
DATASET_KEYS = {
    "borrowers": "client_id",
    "loans": "credit_id",
    "pledges": "collateral_id",
    "quotes": "market_id",
}

# Provenance columns stamped on Bronze rows; standardization never touches them.
PROVENANCE_COLUMNS = ("_ingestion_ts", "_source_file", "_dataset_name", "_batch_id")

# Name under which the Gold exposure table and its control record are kept.
PIPELINE_NAME = "risk_pipeline"

RESULTS = _fields(
    ("rule_id", T.LongType()),
    ("dataset", T.StringType()),
    ("rule", T.StringType()),
    ("dimension", T.StringType()),
    ("column", T.StringType()),
    ("dq_score", T.DoubleType()),
    ("threshold", T.DoubleType()),
    ("severity", T.StringType()),
    ("status", T.StringType()),
    ("invalid_count", T.LongType()),
    ("total_count", T.LongType()),
    ("execution_ts", T.TimestampType()),
)
