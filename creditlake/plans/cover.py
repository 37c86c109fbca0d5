"""Limits and liquidity: exposure in euros, cover after haircuts, shared assets, payments due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import business_date_of_file, distinct_key, parse_text_date
from creditlake.functions.codes import canonical_code
from creditlake.operators.exposure import sums_per_key
from creditlake.operators.latest import LOAN_TIE_BREAKERS, latest_rows
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared

CENTS = "decimal(28,2)"


def _clients(p: Prepared) -> DataFrame:
    return p.standardized("borrowers").select("client_id").distinct()


def _latest_business_day(p: Prepared):
    return p.raw("loans").agg(F.max(business_date_of_file("extract_file"))).scalar()


def _distinct_pledges(p: Prepared) -> DataFrame:
    return p.standardized("pledges").withColumn("description", distinct_key("description")).distinct()


def exposure_in_reporting_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current exposure per client in euros, at the latest rates up to the business day."""
    p = Prepared(spark, tables_dir)
    day = _latest_business_day(p)
    rates = p.raw("fx_rates").filter(F.col("day") <= day).groupBy(F.col("currency").alias("code")).agg(
        F.max_by("rate_to_eur", F.struct("day", "rate_id")).alias("listed")
    )
    loans = p.current_loans().filter("client_id is not null").withColumn("code", F.trim("currency")).join(rates, "code", "left")
    rate = F.when(F.col("code") == "EUR", F.lit(1).cast("decimal(12,8)")).otherwise(F.col("listed"))
    sums = loans.withColumn("rate", rate).groupBy("client_id").agg(
        F.count("*").alias("loans"), F.count_if(F.col("rate").isNull()).alias("unconverted"),
        *[F.round(F.sum(F.col(c) * F.col("rate")), 2).cast(CENTS).alias(f"total_{c}_eur") for c in ("amount", "balance")],
    )
    return _clients(p).join(sums, "client_id", "left").select(
        "client_id", day.alias("business_day"), F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        "total_amount_eur", "total_balance_eur", F.coalesce("unconverted", F.lit(0)).cast("bigint").alias("unconverted_loans"),
    )


_DAY_SQL = "SELECT max(CAST(strptime(regexp_extract(extract_file, '_([0-9]{8})_[^_]*$', 1), '%Y%m%d') AS DATE)) AS d FROM loans"

EXPOSURE_IN_REPORTING_CURRENCY_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}), day AS ({_DAY_SQL}),
r AS (SELECT currency, rate_to_eur FROM fx_rates, day WHERE fx_rates.day <= d
      QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fx_rates.day DESC, rate_id DESC) = 1
      UNION ALL SELECT 'EUR', 1),
s AS (SELECT client_id, count(*) AS n, count(*) FILTER (rate_to_eur IS NULL) AS u,
             round(sum(amount * rate_to_eur), 2) AS a, round(sum(balance * rate_to_eur), 2) AS b
      FROM cl LEFT JOIN r ON trim(cl.currency) = r.currency GROUP BY 1)
SELECT c.client_id, d AS business_day, coalesce(n, 0) AS loans, a AS total_amount_eur, b AS total_balance_eur,
       coalesce(u, 0) AS unconverted_loans
FROM (SELECT DISTINCT {q.up('client_id')} AS client_id FROM borrowers) c LEFT JOIN s ON c.client_id = s.client_id, day
"""


def collateral_haircut_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance per client against pledged value after the haircut of its type; unlisted types cover nothing."""
    p = Prepared(spark, tables_dir)
    haircuts = p.raw("haircuts").withColumnRenamed("collateral_type", "code")
    pledges = _distinct_pledges(p).withColumn("code", F.replace(F.trim("collateral_type"), F.lit(" "), F.lit("_")))
    left = 1 - F.coalesce("haircut", F.lit(1).cast("decimal(9,4)"))
    cover = pledges.join(haircuts, "code", "left").withColumn("after", F.col("value") * left)
    collateral = sums_per_key(cover, "client_id", {"total_collateral": "value", "after": "after"})
    balances = sums_per_key(p.current_loans(), "client_id", {"total_balance": "balance"})
    rounded = F.round("after", 2).cast(CENTS)
    coverage = F.when(F.col("total_balance") != 0, rounded.cast("double") / F.col("total_balance").cast("double"))
    return _clients(p).join(balances, "client_id", "left").join(collateral, "client_id", "left").select(
        "client_id", "total_balance", "total_collateral", rounded.alias("haircut_collateral"), coverage.alias("coverage")
    )


COLLATERAL_HAIRCUT_COVERAGE_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}), g AS (SELECT DISTINCT * FROM ({q.standardized('pledges')})),
b AS (SELECT client_id, sum(balance) AS total_balance FROM cl GROUP BY 1),
c AS (SELECT client_id, sum(value) AS total_collateral, round(sum(value * (1 - coalesce(haircut, 1))), 2) AS h
      FROM g LEFT JOIN haircuts t ON replace(trim(g.collateral_type), ' ', '_') = t.collateral_type GROUP BY 1)
SELECT k.client_id, total_balance, total_collateral, h AS haircut_collateral,
       CASE WHEN total_balance <> 0 THEN h::DOUBLE / total_balance::DOUBLE END AS coverage
FROM (SELECT DISTINCT {q.up('client_id')} AS client_id FROM borrowers) k
LEFT JOIN b ON k.client_id = b.client_id LEFT JOIN c ON k.client_id = c.client_id
"""


def pledged_asset_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pledge with its client's balance and with all that is pledged on the same asset."""
    p = Prepared(spark, tables_dir)
    pledges = _distinct_pledges(p)
    balances = sums_per_key(p.current_loans(), "client_id", {"client_balance": "balance"})
    assets = pledges.filter("asset_ref is not null").groupBy("asset_ref").agg(
        F.sum("value").alias("asset_value"), F.count_distinct("client_id").alias("clients")
    )
    return pledges.join(balances, "client_id", "left").join(assets, "asset_ref", "left").select(
        "collateral_id", "client_id", "asset_ref", "value", "client_balance", "asset_value",
        F.coalesce("clients", F.lit(0)).cast("bigint").alias("asset_clients"),
    )


PLEDGED_ASSET_COVER_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}), g AS (SELECT DISTINCT * FROM ({q.standardized('pledges')})),
b AS (SELECT client_id, sum(balance) AS client_balance FROM cl GROUP BY 1),
a AS (SELECT asset_ref, sum(value) AS asset_value, count(DISTINCT client_id) AS n FROM g GROUP BY 1)
SELECT collateral_id, g.client_id, g.asset_ref, value, client_balance, asset_value, coalesce(n, 0) AS asset_clients
FROM g LEFT JOIN b ON g.client_id = b.client_id LEFT JOIN a ON g.asset_ref = a.asset_ref
"""


def loan_payment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractual payments per coming month and currency, up to the month in which each loan ends."""
    p = Prepared(spark, tables_dir)
    current = latest_rows(p.standardized("loans"), ["credit_id"], tie_breakers=(*LOAN_TIE_BREAKERS, "monthly_payment", "end_date", "currency"))
    paying = current.filter(~canonical_code("status").eqNullSafe("CLOSED") & F.col("monthly_payment").isNotNull())
    # Loans that end in the same month are summed before they are repeated for every month.
    ending = paying.groupBy(F.trunc(parse_text_date("end_date"), "month").alias("last"), F.trim("currency").alias("currency")).agg(
        F.count("*").alias("loans"), F.sum("monthly_payment").alias("payment")
    )
    first = F.add_months(F.trunc(_latest_business_day(p), "month"), 1)
    due = ending.withColumn("first", first).filter("first <= last")
    return due.withColumn("payment_month", F.explode(F.sequence("first", "last", F.expr("interval 1 month")))).groupBy("payment_month", "currency").agg(
        F.sum("loans").alias("loans"), F.sum("payment").cast(CENTS).alias("total_payment")
    )


LOAN_PAYMENT_FORECAST_SQL = f"""
WITH l AS (SELECT * FROM ({q.standardized('loans')}) QUALIFY row_number() OVER (PARTITION BY credit_id ORDER BY
           {q.newest_first('loans', ['credit_id'], ['status', 'balance', 'amount', 'monthly_payment', 'end_date', 'currency'])}) = 1),
e AS (SELECT trim(currency) AS currency, monthly_payment, date_trunc('month', CASE
        WHEN regexp_full_match(trim(end_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(trim(end_date), '%d-%m-%Y')
        WHEN regexp_full_match(trim(end_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(end_date), '%Y-%m-%d') END) AS last
      FROM l WHERE trim(status) IS DISTINCT FROM 'CLOSED' AND monthly_payment IS NOT NULL),
m AS (SELECT currency, monthly_payment, unnest(generate_series(date_trunc('month', d) + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH))::DATE AS payment_month
      FROM e, ({_DAY_SQL}))
SELECT payment_month, currency, count(*) AS loans, sum(monthly_payment) AS total_payment FROM m GROUP BY 1, 2
"""
