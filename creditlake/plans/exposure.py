"""Gold exposure reports: credit exposure, collateral and the current loan book.

Two families live here.  The *configured* Gold metrics sum over every extract
row, as the pipeline's Gold table always has (repeated borrower rows multiply).
The *current* reports first resolve each loan and borrower to its newest
delivered row and then aggregate the live book.  In both, each child table is
summed per client before it meets the parent, so no join fans out and a hot
client is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions import business_date_of_file, client_name, distinct_key, parse_text_date, trimmed_upper
from creditlake.functions.codes import collateral_type_code
from creditlake.operators.exposure import GoldMetric, gold_metrics, parent_pair_exposure, sums_per_key
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared


def credit_exposure(borrowers_std: DataFrame, loans_std: DataFrame) -> DataFrame:
    """Sum of loan amounts per (client_id, client_name) over borrowers LEFT JOIN loans."""
    parents = borrowers_std.select("client_id", client_name().alias("client_name"))
    return parent_pair_exposure(
        parents, "client_id", ["client_id", "client_name"],
        [(loans_std, "amount", "total_credit_exposure")],
    )


def client_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship Gold metric: exposure per client id and name, over all extract rows."""
    p = Prepared(spark, tables_dir)
    return credit_exposure(p.standardized("borrowers"), p.standardized("loans"))


CLIENT_CREDIT_EXPOSURE_SQL = f"""
WITH b AS ({q.standardized('borrowers')}), l AS ({q.standardized('loans')})
SELECT b.client_id, {q.CLIENT_NAME} AS client_name,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS total_credit_exposure
FROM b LEFT JOIN l ON b.client_id = l.client_id
GROUP BY 1, 2
"""


# The configured Gold metrics of the risk pipeline: each names its child table.
RISK_GOLD_METRICS = (
    GoldMetric("total_credit_exposure", "loans", "amount"),
    GoldMetric("total_collateral", "pledges", "value"),
)


def client_exposure_and_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit exposure and pledged collateral per client, neither child inflating the other."""
    p = Prepared(spark, tables_dir)
    parents = p.standardized("borrowers").select("client_id", client_name().alias("client_name"))
    children = {name: p.standardized(name) for name in ("loans", "pledges")}
    return gold_metrics(parents, "client_id", ["client_id", "client_name"], RISK_GOLD_METRICS, children)


CLIENT_EXPOSURE_AND_COLLATERAL_SQL = f"""
WITH b AS ({q.standardized('borrowers')}), l AS ({q.standardized('loans')}),
     g AS ({q.standardized('pledges')}),
     parents AS (SELECT client_id, {q.CLIENT_NAME} AS client_name, count(*) AS k FROM b GROUP BY 1, 2),
     ls AS (SELECT client_id, sum(amount) AS s FROM l WHERE client_id IS NOT NULL GROUP BY 1),
     gs AS (SELECT client_id, sum(value) AS s FROM g WHERE client_id IS NOT NULL GROUP BY 1)
SELECT parents.client_id, parents.client_name,
       CAST(ls.s * parents.k AS DECIMAL(28,2)) AS total_credit_exposure,
       CAST(gs.s * parents.k AS DECIMAL(28,2)) AS total_collateral
FROM parents LEFT JOIN ls ON parents.client_id = ls.client_id
             LEFT JOIN gs ON parents.client_id = gs.client_id
"""


def _current_loans_per_client(p: Prepared) -> DataFrame:
    return sums_per_key(
        p.current_loans(), "client_id",
        {"total_amount": "amount", "total_balance": "balance"}, count_as="loan_count",
    )


def current_client_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure per current borrower over its current loans."""
    p = Prepared(spark, tables_dir)
    borrowers = p.current_borrowers().select("client_id", client_name().alias("client_name"))
    return borrowers.join(_current_loans_per_client(p), "client_id", "left").select(
        "client_id", "client_name",
        F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"),
        "total_amount", "total_balance",
    )


_CURRENT_PER_CLIENT = f"""
cb AS ({q.CURRENT_BORROWERS}), cl AS ({q.CURRENT_LOANS}),
per_client AS (SELECT client_id, count(*) AS loan_count, sum(amount) AS total_amount,
                      sum(balance) AS total_balance
               FROM cl WHERE client_id IS NOT NULL GROUP BY 1),
joined AS (SELECT cb.*, coalesce(pc.loan_count, 0) AS loan_count, pc.total_amount, pc.total_balance
           FROM cb LEFT JOIN per_client pc ON cb.client_id = pc.client_id)
"""

CURRENT_CLIENT_EXPOSURE_SQL = f"""
WITH {_CURRENT_PER_CLIENT}
SELECT client_id, {q.CLIENT_NAME} AS client_name, loan_count, total_amount, total_balance FROM joined
"""


def _current_borrower_book(p: Prepared) -> DataFrame:
    """Current borrowers with their current-loan count and sums (0 / NULL without loans)."""
    return p.current_borrowers().join(_current_loans_per_client(p), "client_id", "left").withColumn(
        "loan_count", F.coalesce("loan_count", F.lit(0))
    )


def exposure_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current exposure per borrower country (trimmed, upper-cased, spellings kept)."""
    book = _current_borrower_book(Prepared(spark, tables_dir))
    return book.groupBy(trimmed_upper("country").alias("country")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("loan_count").cast("bigint").alias("loans"),
        F.sum("total_amount").alias("total_amount"),
    )


EXPOSURE_BY_COUNTRY_SQL = f"""
WITH {_CURRENT_PER_CLIENT}
SELECT trim(country) AS country, count(*) AS clients, CAST(sum(loan_count) AS BIGINT) AS loans,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM joined GROUP BY 1
"""


def exposure_by_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current exposure and outstanding balance per client type."""
    book = _current_borrower_book(Prepared(spark, tables_dir))
    return book.groupBy(trimmed_upper("client_type").alias("client_type")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("loan_count").cast("bigint").alias("loans"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("total_balance").alias("total_balance"),
    )


EXPOSURE_BY_CLIENT_TYPE_SQL = f"""
WITH {_CURRENT_PER_CLIENT}
SELECT trim(client_type) AS client_type, count(*) AS clients, CAST(sum(loan_count) AS BIGINT) AS loans,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(total_balance) AS DECIMAL(28,2)) AS total_balance
FROM joined GROUP BY 1
"""


def exposure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current exposure per (country, client_type), with country subtotals and a total.

    Detail and country levels come from one ``rollup``; the total comes from a
    global aggregate, which (unlike a rollup) still yields its row when the book
    is empty.  Both read the same book, whose shuffles Spark computes once.
    """
    book = _current_borrower_book(Prepared(spark, tables_dir)).select(
        trimmed_upper("country").alias("country"),
        trimmed_upper("client_type").alias("client_type"),
        "loan_count", "total_amount",
    )
    sums = [F.sum("loan_count").cast("bigint").alias("loans"), F.sum("total_amount").alias("total_amount")]
    rolled = book.rollup("country", "client_type").agg(F.grouping_id().alias("_gid"), *sums).filter("_gid < 3")
    level = F.when(F.col("_gid") == 0, "detail").otherwise("country")
    levels = rolled.select(level.alias("level"), "country", "client_type", "loans", "total_amount")
    total = book.agg(*sums).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("client_type"), "loans", "total_amount",
    )
    return levels.unionByName(total)


EXPOSURE_ROLLUP_SQL = f"""
WITH {_CURRENT_PER_CLIENT},
r AS (SELECT trim(country) AS country, trim(client_type) AS client_type, loan_count, total_amount FROM joined)
SELECT CASE grouping(country, client_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, client_type, CAST(sum(loan_count) AS BIGINT) AS loans,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM r GROUP BY ROLLUP (country, client_type)
"""


def loan_book_by_currency_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loan book per currency and status; currencies are never added together."""
    loans = Prepared(spark, tables_dir).current_loans()
    return loans.groupBy(
        trimmed_upper("currency").alias("currency"), trimmed_upper("status").alias("status")
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.sum("balance").alias("total_balance"),
        F.sum("monthly_payment").alias("total_monthly_payment"),
    )


LOAN_BOOK_BY_CURRENCY_STATUS_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS})
SELECT trim(currency) AS currency, trim(status) AS status, count(*) AS loans,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(monthly_payment) AS DECIMAL(28,2)) AS total_monthly_payment
FROM cl GROUP BY 1, 2
"""

TOP_CLIENTS = 100


def top_clients_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 borrowers with the largest current exposure, ranked 1..100.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so only 100 rows per task ever leave the executors.
    """
    top = (
        current_client_exposure(spark, tables_dir)
        .filter(F.col("total_amount").isNotNull())
        .orderBy(F.col("total_amount").desc(), F.col("client_id").asc())
        .limit(TOP_CLIENTS)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("client_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "client_id", "client_name", "loan_count", "total_amount"
    )


TOP_CLIENTS_BY_EXPOSURE_SQL = f"""
WITH {_CURRENT_PER_CLIENT}
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, client_id ASC) AS INTEGER) AS rank,
       client_id, {q.CLIENT_NAME} AS client_name, loan_count, total_amount
FROM joined WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, client_id ASC LIMIT 100
"""


def distinct_pledges(p: Prepared) -> DataFrame:
    """Pledges with exact repeated rows counted once.

    The free-text description takes part in the comparison through its
    fingerprint, so the de-duplicating shuffle never carries whole descriptions.
    """
    raw = p.raw("pledges")
    keyed = raw.withColumn("description", distinct_key("description"))
    return keyed.dropDuplicates()


def pledge_value_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collateral value per collateral type and currency; exact repeated rows count once."""
    pledges = distinct_pledges(Prepared(spark, tables_dir))
    return pledges.groupBy(
        collateral_type_code("collateral_type").alias("collateral_type"),
        trimmed_upper("currency").alias("currency"),
    ).agg(
        F.count(F.lit(1)).alias("pledges"),
        F.count_distinct(F.upper("client_id")).alias("clients"),
        F.sum("value").alias("total_value"),
    )


PLEDGE_VALUE_BY_TYPE_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM pledges)
SELECT replace({q.up('trim(collateral_type)')}, ' ', '_') AS collateral_type,
       {q.up('trim(currency)')} AS currency, count(*) AS pledges,
       count(DISTINCT {q.up('client_id')}) AS clients,
       CAST(sum(value) AS DECIMAL(28,2)) AS total_value
FROM g GROUP BY 1, 2
"""


def client_collateral_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding balance against pledged collateral per current borrower."""
    p = Prepared(spark, tables_dir)
    balances = sums_per_key(p.current_loans(), "client_id", {"total_balance": "balance"})
    pledges = distinct_pledges(p).withColumn("client_id", F.upper("client_id"))
    collateral = sums_per_key(pledges, "client_id", {"total_collateral": "value"})
    out = (
        p.current_borrowers().select("client_id")
        .join(balances, "client_id", "left")
        .join(collateral, "client_id", "left")
    )
    coverage = F.when(
        F.col("total_balance") != 0,
        F.col("total_collateral").cast("double") / F.col("total_balance").cast("double"),
    )
    return out.select("client_id", "total_balance", "total_collateral", coverage.alias("coverage"))


CLIENT_COLLATERAL_COVERAGE_SQL = f"""
WITH cb AS ({q.CURRENT_BORROWERS}), cl AS ({q.CURRENT_LOANS}),
bal AS (SELECT client_id, sum(balance) AS total_balance FROM cl WHERE client_id IS NOT NULL GROUP BY 1),
g AS (SELECT DISTINCT * FROM pledges),
col AS (SELECT {q.up('client_id')} AS client_id, sum(value) AS total_collateral FROM g
        WHERE client_id IS NOT NULL GROUP BY 1)
SELECT cb.client_id, CAST(bal.total_balance AS DECIMAL(28,2)) AS total_balance,
       CAST(col.total_collateral AS DECIMAL(28,2)) AS total_collateral,
       CASE WHEN bal.total_balance <> 0
            THEN CAST(col.total_collateral AS DOUBLE) / CAST(bal.total_balance AS DOUBLE) END AS coverage
FROM cb LEFT JOIN bal ON cb.client_id = bal.client_id LEFT JOIN col ON cb.client_id = col.client_id
"""


def loans_by_start_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New lending per start month of the current loan book (unreadable dates: NULL month)."""
    loans = Prepared(spark, tables_dir).current_loans()
    month = F.trunc(parse_text_date("start_date"), "month")
    return loans.groupBy(month.alias("start_month")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("total_amount")
    )


LOANS_BY_START_MONTH_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}),
d AS (SELECT amount, trim(start_date) AS t FROM cl),
p AS (SELECT amount, CASE
        WHEN regexp_full_match(t, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE)
        WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      END AS d FROM d)
SELECT date_trunc('month', d)::DATE AS start_month, count(*) AS loans,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM p GROUP BY 1
"""


# Maturity buckets of the current book: upper bound in whole years from the as-of date.
MATURITY_BUCKETS = (("0-1Y", 1), ("1-5Y", 5), ("5-10Y", 10))


def maturity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loan book by time left to maturity, as of the latest business date delivered.

    The as-of date is the greatest business date among the loans extract files
    (a scalar subquery).  A loan whose end date cannot be read is 'UNKNOWN', one
    ending before the as-of date 'MATURED', the others fall in whole-year
    buckets measured with calendar arithmetic from the as-of date.
    """
    loans = Prepared(spark, tables_dir).current_loans()
    as_of = loans.agg(F.max(business_date_of_file("extract_file"))).scalar()
    end = parse_text_date("end_date")
    bucket = F.when(end.isNull(), "UNKNOWN").when(end < as_of, "MATURED")
    for name, years in MATURITY_BUCKETS:
        bucket = bucket.when(end < F.add_months(as_of, 12 * years), name)
    bucket = bucket.otherwise("10Y+")
    return loans.groupBy(bucket.alias("maturity")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.sum("balance").alias("total_balance"),
    )


MATURITY_PROFILE_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}),
a AS (SELECT max(CAST(strptime(regexp_extract(extract_file, '_([0-9]{{8}})_[^_]*$', 1), '%Y%m%d') AS DATE)) AS as_of
      FROM cl),
d AS (SELECT amount, balance, trim(end_date) AS t FROM cl),
p AS (SELECT amount, balance, CASE
        WHEN regexp_full_match(t, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE)
        WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      END AS e FROM d)
SELECT CASE WHEN e IS NULL THEN 'UNKNOWN' WHEN e < as_of THEN 'MATURED'
            WHEN e < as_of + INTERVAL 1 YEAR THEN '0-1Y' WHEN e < as_of + INTERVAL 5 YEAR THEN '1-5Y'
            WHEN e < as_of + INTERVAL 10 YEAR THEN '5-10Y' ELSE '10Y+' END AS maturity,
       count(*) AS loans, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM p, a GROUP BY 1
"""
