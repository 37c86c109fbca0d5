"""Delinquency model: which loans become delayed or defaulted.

Labels come from the current status of each loan (newest extract row):
DELAYED, DEFAULTED and IN ARREARS are 1, ACTIVE and CLOSED are 0, anything else
is left out.  Features are what is known when a loan is granted: interest rate,
amount, currency, term (from the start and end text dates) and the client's
type.  Status, balance and monthly payment are never used.  The held-out test
set is fixed by the loan id (ids ending in 0 or 1), every fitted step (imputer,
code indexers, model) sees training loans only, and training runs on Spark ML,
so it scales with the loan book.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import parse_text_date, trimmed_upper
from creditlake.plans import sqltext as q
from creditlake.plans.prepared import Prepared
from creditlake.workspace import new_work_dir, shared_root

# Status values that mark a loan as in trouble, and those that mark it as sound.
BAD_STATUSES = ("DELAYED", "DEFAULTED", "IN ARREARS")
GOOD_STATUSES = ("ACTIVE", "CLOSED")
# Last digits of the credit ids held out for testing.
TEST_ID_ENDINGS = ("0", "1")

NUMERIC = ["interest_rate", "log_amount", "term_years", "start_year"]
CODES = ["currency", "client_type"]


def labelled_loans(p: Prepared) -> DataFrame:
    """Current loans with a label, the features and the test flag."""
    loans = p.current_loans()
    borrowers = p.current_borrowers().select("client_id", trimmed_upper("client_type").alias("client_type"))
    status = trimmed_upper("status")
    label = F.when(status.isin(*BAD_STATUSES), 1).when(status.isin(*GOOD_STATUSES), 0)
    start, end = parse_text_date("start_date"), parse_text_date("end_date")
    rows = loans.select(
        "credit_id", "client_id", label.alias("label"),
        F.col("interest_rate").cast("double").alias("interest_rate"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        (F.months_between(end, start) / 12.0).alias("term_years"),
        F.year(start).cast("double").alias("start_year"),
        F.coalesce(trimmed_upper("currency"), F.lit("NONE")).alias("currency"),
    ).filter(F.col("label").isNotNull())
    rows = rows.join(borrowers, "client_id", "left").withColumn(
        "client_type", F.coalesce("client_type", F.lit("NONE"))
    )
    return rows.withColumn("is_test", F.substring("credit_id", -1, 1).isin(*TEST_ID_ENDINGS))


def delinquency_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CODES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CODES], outputCols=[f"{c}_v" for c in CODES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + [f"{c}_v" for c in CODES],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, scaler, model])


def delinquency_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the non-test loans and score every held-out loan: credit_id, label, score."""
    rows = labelled_loans(Prepared(spark, tables_dir)).withColumn("label", F.col("label").cast("double"))
    shared_root(spark)
    rows = rows.checkpoint(eager=True)
    train, test = rows.filter(~F.col("is_test")), rows.filter("is_test")
    fitted = delinquency_pipeline().fit(train)
    # The model is kept beside the run's other outputs and scored from the stored
    # copy, which carries only the fitted parameters (no training summary).
    path = f"{new_work_dir(spark, 'delinquency-model')}/model"
    fitted.write().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select(
        "credit_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def rate_band_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delinquent loans per one-point interest-rate band of the current book.

    Loans are labelled as for the model (DELAYED, DEFAULTED, IN ARREARS against
    ACTIVE, CLOSED; other statuses left out); the band is the whole percent of
    the rate (4.75 falls in band 4), NULL rates form a band of their own.
    """
    loans = Prepared(spark, tables_dir).current_loans()
    status = trimmed_upper("status")
    bad = status.isin(*BAD_STATUSES)
    labelled = loans.filter(bad | status.isin(*GOOD_STATUSES))
    band = F.floor(F.col("interest_rate")).cast("int")
    return labelled.groupBy(band.alias("rate_band")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(bad).alias("delinquent"),
        (F.count_if(bad).cast("double") / F.count(F.lit(1)).cast("double")).alias("delinquency_rate"),
        F.sum("amount").alias("total_amount"),
    )


RATE_BAND_DELINQUENCY_SQL = f"""
WITH cl AS ({q.CURRENT_LOANS}),
l AS (SELECT *, trim(status) AS s FROM cl WHERE trim(status) IN ('DELAYED', 'DEFAULTED', 'IN ARREARS', 'ACTIVE', 'CLOSED'))
SELECT CAST(floor(interest_rate) AS INTEGER) AS rate_band, count(*) AS loans,
       count_if(s IN ('DELAYED', 'DEFAULTED', 'IN ARREARS')) AS delinquent,
       CAST(count_if(s IN ('DELAYED', 'DEFAULTED', 'IN ARREARS')) AS DOUBLE) / count(*) AS delinquency_rate,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM l GROUP BY 1
"""
