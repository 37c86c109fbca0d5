"""Referential and hygiene checks between the Silver tables.

Keys compare as Silver holds them: upper-cased, untrimmed, so a lower-case id
matches and one with a trailing space does not.  Child rows are aggregated to
one row per (child key, client) before any anti-join, which both shrinks the
shuffle and collapses repeated extract rows map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import business_date_of_file, canonical_code, parse_text_date, trimmed_upper, utc_date
from creditlake.operators.latest import current_borrowers
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared


def _orphans(children: DataFrame, borrowers: DataFrame, child_key: str, sums: dict[str, str]) -> DataFrame:
    pairs = children.groupBy(child_key, "client_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(src).alias(name) for name, src in sums.items()]
    )
    known = borrowers.select("client_id").distinct()
    orphans = pairs.join(known, "client_id", "left_anti")
    reason = F.when(F.col("client_id").isNull(), "NULL_CLIENT").otherwise("UNKNOWN_CLIENT")
    return orphans.select(child_key, "client_id", reason.alias("reason"), "rows", *sums)


def orphan_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose client is NULL or unknown among borrowers, per (credit_id, client_id)."""
    p = Prepared(spark, tables_dir)
    return _orphans(p.standardized("loans"), p.standardized("borrowers"), "credit_id", {})


ORPHAN_LOANS_SQL = f"""
WITH l AS ({q.standardized('loans')}), b AS ({q.standardized('borrowers')})
SELECT credit_id, client_id, CASE WHEN client_id IS NULL THEN 'NULL_CLIENT' ELSE 'UNKNOWN_CLIENT' END AS reason,
       count(*) AS rows
FROM l WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM b WHERE client_id IS NOT NULL)
GROUP BY 1, 2
"""


def orphan_pledges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledges whose client is NULL or unknown among borrowers, with their value."""
    p = Prepared(spark, tables_dir)
    return _orphans(
        p.standardized("pledges"), p.standardized("borrowers"), "collateral_id", {"total_value": "value"}
    )


ORPHAN_PLEDGES_SQL = f"""
WITH g AS ({q.standardized('pledges')}), b AS ({q.standardized('borrowers')})
SELECT collateral_id, client_id, CASE WHEN client_id IS NULL THEN 'NULL_CLIENT' ELSE 'UNKNOWN_CLIENT' END AS reason,
       count(*) AS rows, CAST(sum(value) AS DECIMAL(28,2)) AS total_value
FROM g WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM b WHERE client_id IS NOT NULL)
GROUP BY 1, 2
"""


def borrowers_without_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrower ids that no loan refers to, with their row count and first arrival."""
    p = Prepared(spark, tables_dir)
    borrowers = p.standardized("borrowers").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("extract_ts").alias("first_seen")
    )
    referenced = p.standardized("loans").select("client_id").distinct()
    return borrowers.join(referenced, "client_id", "left_anti")


BORROWERS_WITHOUT_LOANS_SQL = f"""
WITH l AS ({q.standardized('loans')}), b AS ({q.standardized('borrowers')})
SELECT client_id, count(*) AS versions, min(extract_ts) AS first_seen FROM b
WHERE client_id NOT IN (SELECT client_id FROM l WHERE client_id IS NOT NULL)
GROUP BY 1
"""

_BORROWER_BUSINESS = [
    "client_type", "first_name", "last_name", "date_of_birth", "company_name",
    "registration_number", "country", "city", "created_at",
]


def duplicate_client_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids carried by several borrowers rows: exact copies versus conflicting versions.

    Rows are first collapsed to distinct full rows with their multiplicity (a
    partial aggregate), so the per-client step only sees distinct rows.
    """
    raw = Prepared(spark, tables_dir).raw("borrowers")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("client_id")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            F.count_distinct(F.struct(*_BORROWER_BUSINESS)).alias("versions"),
            F.count_distinct("extract_file").alias("extracts"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "client_id", F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
            "versions", "extracts",
        )
    )


DUPLICATE_CLIENT_ROWS_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM borrowers GROUP BY ALL),
v AS (SELECT client_id, count(*) AS versions FROM
      (SELECT DISTINCT client_id, {', '.join(_BORROWER_BUSINESS)} FROM borrowers) GROUP BY 1)
SELECT d.client_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies,
       any_value(v.versions) AS versions, count(DISTINCT extract_file) AS extracts
FROM d JOIN v ON d.client_id IS NOT DISTINCT FROM v.client_id
GROUP BY d.client_id HAVING sum(copies) > 1
"""


def latest_borrower_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per client: the newest delivered, standardized version."""
    return current_borrowers(Prepared(spark, tables_dir).standardized("borrowers"))


LATEST_BORROWER_STATE_SQL = q.CURRENT_BORROWERS

# Code columns examined for spelling variants, per table.
CODE_COLUMNS = (
    ("borrowers", "country"),
    ("borrowers", "client_type"),
    ("loans", "currency"),
    ("loans", "status"),
    ("pledges", "collateral_type"),
    ("pledges", "currency"),
)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw code values that share a canonical form with another raw spelling."""
    p = Prepared(spark, tables_dir)
    parts = []
    for table in dict.fromkeys(t for t, _ in CODE_COLUMNS):
        cols = [c for t, c in CODE_COLUMNS if t == table]
        values = p.raw(table).select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols
            ]))
        )
        parts.append(values.withColumn("table_name", F.lit(table)))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    counts = (
        values.filter(F.col("raw_value").isNotNull())
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_code("raw_value"))
    )
    spellings = counts.groupBy("table_name", "column_name", "canonical").agg(
        F.count(F.lit(1)).alias("_spellings")
    ).filter(F.col("_spellings") >= 2)
    return counts.join(spellings, ["table_name", "column_name", "canonical"]).select(
        "table_name", "column_name", "canonical", "raw_value", "rows"
    )


SPELLING_VARIANTS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value FROM {t}" for t, c in CODE_COLUMNS
) + f"""),
c AS (SELECT table_name, column_name, raw_value, count(*) AS rows,
             {q.up("trim(raw_value, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))")} AS canonical
      FROM v WHERE raw_value IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.table_name, c.column_name, c.canonical, c.raw_value, c.rows FROM c
JOIN (SELECT table_name, column_name, canonical FROM c GROUP BY 1, 2, 3 HAVING count(*) >= 2) k
  ON c.table_name = k.table_name AND c.column_name = k.column_name AND c.canonical = k.canonical
"""

LATE_FILE_TABLES = ("borrowers", "loans", "pledges")


def late_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract files whose first row arrived after the file's business day."""
    p = Prepared(spark, tables_dir)
    parts = [
        p.raw(t).groupBy("extract_file").agg(
            F.min("extract_ts").alias("arrived"), F.count(F.lit(1)).alias("rows")
        ).withColumn("table_name", F.lit(t))
        for t in LATE_FILE_TABLES
    ]
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    files = files.withColumn("business_date", business_date_of_file("extract_file"))
    delay = F.datediff(utc_date("arrived"), F.col("business_date"))
    return files.filter(delay > 0).select(
        "table_name", "extract_file", "business_date", "arrived", delay.cast("int").alias("delay_days"), "rows"
    )


LATE_EXTRACT_FILES_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, extract_file, min(extract_ts) AS arrived, count(*) AS rows FROM {t} GROUP BY 2"
    for t in LATE_FILE_TABLES
) + """),
d AS (SELECT *, CAST(strptime(regexp_extract(extract_file, '_([0-9]{8})_[^_]*$', 1), '%Y%m%d') AS DATE) AS business_date
      FROM f)
SELECT table_name, extract_file, business_date, arrived,
       CAST(CAST(timezone('UTC', arrived) AS DATE) - business_date AS INTEGER) AS delay_days, rows
FROM d WHERE CAST(timezone('UTC', arrived) AS DATE) > business_date
"""


def shared_registration_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers carried by two or more client ids, with those ids sorted."""
    raw = Prepared(spark, tables_dir).raw("borrowers")
    pairs = raw.select(
        trimmed_upper("registration_number").alias("registration_number"),
        F.upper("client_id").alias("client_id"),
    ).filter(
        F.col("registration_number").isNotNull() & (F.col("registration_number") != "")
        & F.col("client_id").isNotNull()
    ).distinct()
    return pairs.groupBy("registration_number").agg(
        F.count(F.lit(1)).alias("clients"), F.sort_array(F.collect_list("client_id")).alias("client_ids")
    ).filter(F.col("clients") >= 2)


SHARED_REGISTRATION_NUMBERS_SQL = f"""
WITH p AS (SELECT DISTINCT {q.up('trim(registration_number)')} AS registration_number,
                           {q.up('client_id')} AS client_id FROM borrowers
           WHERE registration_number IS NOT NULL AND trim(registration_number) <> '' AND client_id IS NOT NULL)
SELECT registration_number, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM p GROUP BY 1 HAVING count(*) >= 2
"""


def parse_extract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borrower extract's text dates as dates, counting values that cannot be read."""
    raw = Prepared(spark, tables_dir).raw("borrowers")
    dob, created = parse_text_date("date_of_birth"), parse_text_date("created_at")

    def bad(text: str, parsed) -> F.Column:
        filled = F.col(text).isNotNull() & (F.trim(F.col(text)) != "")
        return F.when(filled & parsed.isNull(), 1).otherwise(0)

    return raw.select(
        "client_id", "extract_file", dob.alias("date_of_birth"), created.alias("created_at"),
        (bad("date_of_birth", dob) + bad("created_at", created)).cast("int").alias("bad_dates"),
    )


def _duck_text_date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


PARSE_EXTRACT_DATES_SQL = f"""
SELECT client_id, extract_file, {_duck_text_date('date_of_birth')} AS date_of_birth,
       {_duck_text_date('created_at')} AS created_at,
       CAST((CASE WHEN date_of_birth IS NOT NULL AND trim(date_of_birth) <> ''
                   AND {_duck_text_date('date_of_birth')} IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN created_at IS NOT NULL AND trim(created_at) <> ''
                   AND {_duck_text_date('created_at')} IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_dates
FROM borrowers
"""
