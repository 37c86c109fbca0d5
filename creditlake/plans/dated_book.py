"""The loan book as it stood on past days: exposure history, restatements, status migration.

A loan's row is in force from the day it counts until the first day on which a newer row does.  The
reports add what changes on those days and keep running totals, so a loan takes part once for each of
its versions, however many days it stayed the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions import business_date_of_file, utc_date
from creditlake.functions.codes import canonical_code
from creditlake.operators.latest import LOAN_TIE_BREAKERS
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared


def business_day() -> Column:
    return business_date_of_file("extract_file")


def in_force(loans_std: DataFrame, counts_from: Column) -> DataFrame:
    """Rows that are a loan's newest for some time: ``since``, and ``until``, the day they no longer are (NULL: never)."""
    order = ["extract_file", "extract_ts", *LOAN_TIE_BREAKERS]
    order += [c for c in loans_std.columns if c not in order and c != "credit_id"]
    newer = Window.partitionBy("credit_id").orderBy(*[F.desc_nulls_last(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    dated = loans_std.withColumn("since", counts_from).filter("since is not null")
    return dated.withColumn("until", F.min("since").over(newer)).filter("until is null or since < until")


def _changes(rows: DataFrame, book: str) -> DataFrame:
    """Every row once on the day it comes into the book and once, negative, on the day it leaves."""
    days = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    return rows.filter("client_id is not null").select("client_id", "amount", "balance", F.inline(days)).filter("day is not null").withColumn("book", F.lit(book))


def client_totals(books: dict[str, DataFrame]) -> DataFrame:
    """Per client and span of days without a change (``day``, ``next_day``), each book's ``loans``, ``amount`` and ``balance``."""
    changes = None
    for name, rows in books.items():
        part = _changes(rows, name)
        changes = part if changes is None else changes.unionByName(part)
    signed = {"loans": F.col("sign")}
    for c in ("amount", "balance"):
        signed[c] = F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))
        signed[f"{c}s"] = F.when(F.col(c).isNotNull(), F.col("sign"))
    sums = [F.sum(F.when(F.col("book") == b, x)).alias(f"{b}_{c}") for b in books for c, x in signed.items()]
    daily = changes.groupBy("client_id", "day").agg(*sums)
    by_day = Window.partitionBy("client_id").orderBy("day")
    running = {f"{b}_{c}": F.coalesce(F.sum(f"{b}_{c}").over(by_day), F.lit(0)) for b in books for c in signed}
    totals = daily.select("client_id", "day", F.lead("day").over(by_day).alias("next_day"), *[x.alias(c) for c, x in running.items()])
    # A sum is NULL while none of its loans has a value.
    shown = [F.when(F.col(f"{b}_{c}s") > 0, F.col(f"{b}_{c}")).cast("decimal(28,2)").alias(f"{b}_{c}") for b in books for c in ("amount", "balance")]
    return totals.select("client_id", "day", "next_day", *[F.col(f"{b}_loans") for b in books], *shown)


def on_business_days(spans: DataFrame, loans: DataFrame) -> DataFrame:
    """``spans`` repeated for every business day within them, as ``business_day``.

    Each span takes its part of the list of business days, so no other day is made and no row is joined.
    """
    days = loans.agg(F.sort_array(F.collect_set(business_day())).alias("days")).withColumn("first", F.get("days", F.lit(0)))
    days = days.withColumn("end", F.date_add(F.get("days", F.size("days") - 1), 1))
    # How many business days lie before each day of the calendar.
    earlier = F.transform(F.sequence("first", "end"), lambda day: F.size(F.filter("days", lambda d: d < day)))
    book = days.select(F.struct("days", "first", "end", earlier.alias("earlier"))).scalar()

    def place(day: str) -> Column:
        return F.get(book["earlier"], F.date_diff(F.least(F.col(day), book["end"]), book["first"]))

    placed = spans.withColumn("from", place("day")).withColumn("count", place("next_day") - F.col("from"))
    return placed.withColumn("business_day", F.explode(F.slice(book["days"], F.col("from") + 1, F.col("count")))).drop("from", "count")


def client_exposure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, amount and balance per known client on every business day."""
    p = Prepared(spark, tables_dir)
    loans = p.standardized("loans")
    known = p.standardized("borrowers").select("client_id").distinct()
    totals = client_totals({"book": in_force(loans, business_day())}).join(known, "client_id", "left_semi")
    return on_business_days(totals.filter("book_loans > 0"), p.raw("loans")).select(
        "business_day", "client_id", F.col("book_loans").cast("bigint").alias("loans"),
        F.col("book_amount").alias("total_amount"), F.col("book_balance").alias("total_balance"),
    )


_DAY_SQL = "CAST(strptime(regexp_extract(extract_file, '_([0-9]{8})_[^_]*$', 1), '%Y%m%d') AS DATE)"
_NEWEST = q.newest_first("loans", ["credit_id"], ["status", "balance", "amount"])

CLIENT_EXPOSURE_HISTORY_SQL = f"""
WITH l AS (SELECT *, {_DAY_SQL} AS bd FROM ({q.standardized('loans')})),
days AS (SELECT DISTINCT bd AS business_day FROM l),
f AS (SELECT business_day, l.* FROM days JOIN l ON bd <= business_day
      QUALIFY row_number() OVER (PARTITION BY business_day, credit_id ORDER BY {_NEWEST}) = 1)
SELECT business_day, client_id, count(*) AS loans, sum(amount) AS total_amount, sum(balance) AS total_balance
FROM f WHERE client_id IN (SELECT {q.up('client_id')} FROM borrowers) GROUP BY 1, 2
"""


def restated_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and business days whose exposure changed through files that arrived after the day."""
    p = Prepared(spark, tables_dir)
    loans = p.standardized("loans")
    arrived = F.greatest(business_day(), utc_date("extract_ts"))
    totals = client_totals({"restated": in_force(loans, business_day()), "reported": in_force(loans.filter(business_day().isNotNull()), arrived)})
    same = F.col("reported_amount").eqNullSafe(F.col("restated_amount")) & F.col("reported_balance").eqNullSafe(F.col("restated_balance"))
    return on_business_days(totals.filter(~same), p.raw("loans")).select(
        "business_day", "client_id", "reported_amount", "restated_amount", "reported_balance", "restated_balance"
    )


RESTATED_EXPOSURES_SQL = f"""
WITH l AS (SELECT *, {_DAY_SQL} AS bd FROM ({q.standardized('loans')})),
days AS (SELECT DISTINCT bd AS business_day FROM l),
restated AS (SELECT 'restated' AS book, business_day, l.* FROM days JOIN l ON bd <= business_day
             QUALIFY row_number() OVER (PARTITION BY business_day, credit_id ORDER BY {_NEWEST}) = 1),
reported AS (SELECT 'reported' AS book, business_day, l.* FROM days JOIN l ON bd <= business_day
             WHERE extract_ts < business_day + INTERVAL 1 DAY
             QUALIFY row_number() OVER (PARTITION BY business_day, credit_id ORDER BY {_NEWEST}) = 1),
books AS (SELECT * FROM restated UNION ALL SELECT * FROM reported),
s AS (SELECT business_day, client_id,
             sum(amount) FILTER (book = 'reported') AS reported_amount, sum(amount) FILTER (book = 'restated') AS restated_amount,
             sum(balance) FILTER (book = 'reported') AS reported_balance, sum(balance) FILTER (book = 'restated') AS restated_balance
      FROM books WHERE client_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s
WHERE reported_amount IS DISTINCT FROM restated_amount OR reported_balance IS DISTINCT FROM restated_balance
"""


def loan_status_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many loans moved from each status to each other between month ends, staying included."""
    loans = Prepared(spark, tables_dir).standardized("loans").withColumn("status", canonical_code("status"))
    month = F.trunc(business_day(), "month")
    following = F.lead("status").over(Window.partitionBy("credit_id").orderBy("since"))
    spans = in_force(loans, month).withColumn("next_status", following)
    # Spans alike in months and statuses are counted before they are repeated for every month.
    alike = spans.groupBy("since", "until", "status", "next_status").agg(F.count("*").alias("loans"), F.sum("balance").alias("balance"))
    end = F.coalesce("until", loans.agg(F.max(month)).scalar())
    months = alike.withColumn("first", F.add_months("since", 1)).withColumn("end", end).filter("first <= end")
    moved = months.withColumn("month", F.explode(F.sequence("first", "end", F.expr("interval 1 month"))))
    to_status = F.when(F.col("month") == F.col("until"), F.col("next_status")).otherwise(F.col("status"))
    counted = moved.groupBy("month", F.col("status").alias("from_status"), to_status.alias("to_status")).agg(
        F.sum("loans").alias("loans"), F.sum("balance").cast("decimal(28,2)").alias("from_balance")
    )
    return counted.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_status")))


LOAN_STATUS_MIGRATION_SQL = f"""
WITH l AS (SELECT * REPLACE (trim(status) AS status), date_trunc('month', {_DAY_SQL})::DATE AS m FROM ({q.standardized('loans')})),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM l),
s AS (SELECT month, credit_id, status, balance FROM months JOIN l ON m <= month
      QUALIFY row_number() OVER (PARTITION BY month, credit_id ORDER BY {_NEWEST}) = 1),
c AS (SELECT b.month, a.status AS from_status, b.status AS to_status, count(*) AS loans, sum(a.balance) AS from_balance
      FROM s a JOIN s b ON a.credit_id = b.credit_id AND b.month = a.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3)
SELECT *, loans / sum(loans) OVER (PARTITION BY month, from_status) AS share FROM c
"""
