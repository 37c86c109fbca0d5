"""Change history of loans and borrowers, the Silver loans upsert and row quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions import business_date_of_file
from creditlake.layers.merge import merge_newest, read_keyed
from creditlake.layers.store import layer_path, read_stored, write_table
from creditlake.operators.latest import LOAN_TIE_BREAKERS
from creditlake.operators.sequence import with_previous
from creditlake.operators.quality import Rule, rules_for
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared
from creditlake.plans.quality import load_rules
from creditlake.schemas import LOANS
from creditlake.workspace import new_work_dir


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def extract_month(extract_file: str = "extract_file") -> Column:
    """Business month of an extract file, a bucket that follows the order of file names.

    Extract names sort by business date, so the month of that date never
    decreases along the name order; names without a readable date sort first.
    """
    day = business_date_of_file(extract_file)
    return F.coalesce(F.trunc(day, "month"), F.lit("0001-01-01").cast("date"))


def loan_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and balance changes of each loan between consecutive extracts.

    The predecessor of a row is found per (credit_id, business month) with a
    bucket summary for month boundaries, so even a loan carried by a very large
    share of the rows is never sorted in one task.
    """
    loans = Prepared(spark, tables_dir).standardized("loans").withColumn("status", F.trim("status")).distinct()
    rest = [c for c in LOANS.names if c not in ("credit_id", "extract_file", "extract_ts")]
    ordered = with_previous(
        loans.select("credit_id", "extract_file", "extract_ts", *rest, F.lit(True).alias("_present")),
        "credit_id", ["extract_file", "extract_ts", *rest], ["status", "balance", "_present"], extract_month(),
        prefix="old_",
    )
    has_previous = F.col("old__present").isNotNull()
    changed = ~_same("status", "old_status") | ~_same("balance", "old_balance")
    return ordered.filter(has_previous & changed).select(
        "credit_id", "extract_ts", "old_status", F.col("status").alias("new_status"),
        "old_balance", F.col("balance").alias("new_balance"),
    )


_LOAN_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["extract_file", "extract_ts"]
    + [c for c in LOANS.names if c not in ("credit_id", "extract_file", "extract_ts")]
)

LOAN_CHANGE_CAPTURE_SQL = f"""
WITH l AS (SELECT DISTINCT * REPLACE (trim(status) AS status) FROM ({q.standardized('loans')})),
o AS (SELECT credit_id, extract_ts, status, balance,
             lag(status) OVER w AS old_status, lag(balance) OVER w AS old_balance, row_number() OVER w AS pos
      FROM l WINDOW w AS (PARTITION BY credit_id ORDER BY {_LOAN_ORDER}))
SELECT credit_id, extract_ts, old_status, status AS new_status, old_balance, balance AS new_balance
FROM o WHERE pos > 1 AND (status IS DISTINCT FROM old_status OR balance IS DISTINCT FROM old_balance)
"""

BORROWER_BUSINESS = [
    "client_type", "first_name", "last_name", "date_of_birth", "company_name",
    "registration_number", "country", "city", "created_at",
]


def history_versions(borrowers_std: DataFrame) -> DataFrame:
    """Versions of every client: a new one whenever a business value changes.

    Rows of a client are ordered by extract file (business date), arrival and
    the business values; consecutive equal rows form one version.  Exact copies
    are collapsed first.  No step orders a client's rows in one task: the
    previous row comes from the bucketed previous-row operator (buckets are
    business months), each row's version is the position of the latest version
    start at or before it (filled forward inside its month, and across months
    from a per-month summary), and a version's end is the next version's start,
    found with the same operator in reverse order.
    """
    rows = borrowers_std.select("client_id", "extract_file", "extract_ts", *BORROWER_BUSINESS).distinct()
    order = ["extract_file", "extract_ts", *BORROWER_BUSINESS]
    marked = rows.withColumn("_present", F.lit(True)).withColumn("_month", extract_month())
    prev = with_previous(
        marked, "client_id", order, [*BORROWER_BUSINESS, "_present"], F.col("_month"),
        prefix="_prev_", position="_row",
    )
    same = reduce(lambda a, b: a & b, [_same(c, f"_prev_{c}") for c in BORROWER_BUSINESS])
    prev = prev.withColumn("_start", F.when(F.col("_prev__present").isNull() | ~same, F.col("_row")))
    # Start positions only grow along the order, so the latest start so far is a running max.
    in_month = Window.partitionBy("client_id", "_month").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    months = prev.groupBy("client_id", "_month").agg(F.max("_start").alias("_month_start"))
    before = Window.partitionBy("client_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("client_id", "_month", F.max("_month_start").over(before).alias("_earlier_start"))
    filled = prev.withColumn("_in_month", F.max("_start").over(in_month)).join(
        months, ["client_id", "_month"], "left"
    )
    versions = filled.groupBy("client_id", F.coalesce("_in_month", "_earlier_start").alias("_version")).agg(
        *[F.max(c).alias(c) for c in BORROWER_BUSINESS],
        F.min("extract_ts").alias("valid_from"),
        F.min("_month").alias("_start_month"),
    )
    # The next version of a client is the previous one in reverse order.
    reverse = versions.withColumn("_back", -F.col("_version")).withColumn("_present", F.lit(True))
    following = with_previous(
        reverse, "client_id", ["_back"], ["valid_from", "_present"], -F.unix_date("_start_month"), prefix="_next_"
    )
    return following.select(
        "client_id", *BORROWER_BUSINESS, "valid_from",
        F.col("_next_valid_from").alias("valid_to"), F.col("_next__present").isNull().alias("is_current"),
    )


def borrower_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Every borrower's version history with validity intervals, stored as a table.

    The table is partitioned by a hash bucket of client_id, so a later extract
    rewrites only the buckets of the clients it carries (see
    ``refresh_history_buckets``).
    """
    versions = history_versions(Prepared(spark, tables_dir).standardized("borrowers"))
    path = history_path or f"{new_work_dir(spark, 'borrower-history')}/history"
    write_table(versions.withColumn("_bucket", F.pmod(F.xxhash64("client_id"), F.lit(64))), path,
                partition_by=["_bucket"])
    return read_stored(spark, path).drop("_bucket")


def refresh_history_buckets(spark: SparkSession, history_path: str, all_rows_std: DataFrame,
                            new_rows_std: DataFrame) -> None:
    """Rebuild only the history buckets of clients in ``new_rows_std``.

    ``all_rows_std`` is every standardized borrowers row received so far (the
    Bronze table); versions of untouched clients are left as written.
    """
    buckets = F.pmod(F.xxhash64("client_id"), F.lit(64))
    touched = [r[0] for r in new_rows_std.select(buckets).distinct().collect()]
    rows = all_rows_std.filter(buckets.isin(touched))
    versions = history_versions(rows).withColumn("_bucket", buckets).checkpoint(eager=True)
    (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(history_path))


_BUSINESS = ", ".join(BORROWER_BUSINESS)
_PREV_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM prev_{c}" for c in BORROWER_BUSINESS)
_PREV = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in BORROWER_BUSINESS)

BORROWER_HISTORY_SQL = f"""
WITH b AS ({q.standardized('borrowers')}),
o AS (SELECT client_id, extract_ts, {_BUSINESS}, row_number() OVER w AS pos, {_PREV}
      FROM b WINDOW w AS (PARTITION BY client_id ORDER BY extract_file, extract_ts,
                          {', '.join(f'{c} NULLS FIRST' for c in BORROWER_BUSINESS)})),
s AS (SELECT *, CASE WHEN pos = 1 OR NOT ({_PREV_SAME}) THEN 1 ELSE 0 END AS starts FROM o),
v AS (SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS version FROM s),
g AS (SELECT client_id, version, {', '.join(f'any_value({c}) AS {c}' for c in BORROWER_BUSINESS)},
             min(extract_ts) AS valid_from FROM v GROUP BY client_id, version)
SELECT client_id, {_BUSINESS}, valid_from,
       lead(valid_from) OVER (PARTITION BY client_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY client_id ORDER BY version) IS NULL AS is_current
FROM g
"""


def business_quarter(extract_file: str = "extract_file") -> Column:
    """``yyyyQn`` of the business date in an extract file name (NULL when unreadable)."""
    day = business_date_of_file(extract_file)
    return F.concat(F.year(day).cast("string"), F.lit("Q"), F.quarter(day).cast("string"))


def staged_extract_batches(spark: SparkSession, loans_std: DataFrame, staging: str) -> list[DataFrame]:
    """Stage the extracts once, partitioned by business quarter; return one batch per quarter.

    Each batch holds whole extracts and is read back with partition pruning, so
    the merge loop never rescans the whole extract.  Merging a quarter equals
    merging its extracts one after another because the newest row of a key
    always wins.  Batches come newest quarter first, so late files are merged
    after newer ones.
    """
    loans_std.withColumn("_quarter", F.coalesce(business_quarter(), F.lit("unknown"))).write.partitionBy(
        "_quarter"
    ).parquet(staging)
    staged = spark.read.parquet(staging)
    labels = sorted((r[0] for r in staged.select("_quarter").distinct().collect()), reverse=True)
    return [staged.filter(F.col("_quarter") == label).drop("_quarter") for label in labels]


def upsert_loans_silver(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Merge the loan extracts into a keyed Silver loans table, newest row per credit_id.

    Batches are merged newest first, and the oldest batch is merged again at
    the end, so late files and reruns are exercised on every run.  A new table
    gets one bucket per core of the cluster unless ``buckets`` is given.
    """
    buckets = buckets or max(8, spark.sparkContext.defaultParallelism)
    loans = Prepared(spark, tables_dir).standardized("loans")
    base = new_work_dir(spark, "silver-loans-upsert")
    path = table_path or f"{base}/loans"
    batches = staged_extract_batches(spark, loans, f"{base}/staged")
    for batch in [*batches, *batches[-1:]]:
        merge_newest(spark, path, batch, "credit_id", ["extract_file", "extract_ts"], LOAN_TIE_BREAKERS, buckets)
    return read_keyed(spark, path).select(*LOANS.names)


UPSERT_LOANS_SILVER_SQL = q.CURRENT_LOANS


def broken_rules(rules: list[Rule]) -> Column:
    """Ascending ids of the row-level rules a row breaks (empty when none)."""
    checks = []
    for r in sorted(rules, key=lambda r: r.rule_id):
        c = F.col(f"`{r.column}`")
        if r.rule == "completeness":
            broken = c.isNull()
        else:
            broken = c.isNotNull() & ~c.isin(*r.allowed_values)
        checks.append(F.when(broken, F.lit(r.rule_id).cast("bigint")))
    if not checks:
        return F.array().cast("array<bigint>")
    return F.array_compact(F.array(*checks))


def quarantine_invalid_loans(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split loans into valid rows (Silver) and quarantined rows tagged with broken rules.

    The tagging is a row-wise projection, so each of the two writes scans the
    source again instead of materializing the tagged table; together the two
    tables hold every input row exactly once.
    """
    p = Prepared(spark, tables_dir)
    rules = rules_for(load_rules(p), "loans", ("completeness", "validity"))
    tagged = p.standardized("loans").withColumn("broken_rules", broken_rules(rules)).withColumn(
        "quarantined", F.size("broken_rules") > 0
    )
    base = root or new_work_dir(spark, "quarantine")
    silver, quarantine = layer_path(base, "silver", "loans"), layer_path(base, "quarantine", "loans")
    write_table(tagged.filter(~F.col("quarantined")).drop("broken_rules", "quarantined"), silver)
    write_table(tagged.filter("quarantined").drop("quarantined"), quarantine)
    cols = ["credit_id", "client_id", "extract_file", "extract_ts"]
    valid = read_stored(spark, silver).select(
        *cols, F.array().cast("array<bigint>").alias("broken_rules"), F.lit(False).alias("quarantined")
    )
    held = read_stored(spark, quarantine).select(*cols, "broken_rules", F.lit(True).alias("quarantined"))
    return valid.unionByName(held)


QUARANTINE_INVALID_LOANS_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM ({q.standardized('loans')})),
lt AS (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) AS VARCHAR) FROM l),
long AS (SELECT rid, column_name, value FROM lt
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rid))))),
b AS (SELECT long.rid, list_sort(list(r.rule_id)) AS ids
      FROM long JOIN rule_book r ON r.dataset = 'loans' AND r.column_name = long.column_name
       AND ((r.rule = 'completeness' AND long.value IS NULL)
         OR (r.rule = 'validity' AND long.value IS NOT NULL AND NOT list_contains(r.allowed_values, long.value)))
      GROUP BY 1)
SELECT credit_id, client_id, extract_file, extract_ts, coalesce(b.ids, CAST([] AS BIGINT[])) AS broken_rules,
       b.ids IS NOT NULL AS quarantined
FROM l LEFT JOIN b ON l.rid = b.rid
"""
