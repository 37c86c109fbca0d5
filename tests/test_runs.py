import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from creditlake.plans import exposure, risk_model


def test_classifier_scores_held_out_loans_only(spark, sf001):
    scored = risk_model.delinquency_classifier(spark, sf001).cache()
    assert scored.filter(~F.substring("credit_id", -1, 1).isin("0", "1")).count() == 0
    assert scored.filter("score < 0 or score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.select(F.col("label").cast("double").alias("label"), "score")
    )
    assert auc >= 0.62


def test_rate_bands_match_sql(spark, sf001):
    from .oracle import assert_matches

    assert_matches(risk_model.rate_band_delinquency(spark, sf001), sf001, risk_model.RATE_BAND_DELINQUENCY_SQL)
