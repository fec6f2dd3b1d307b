"""The churn model scores every customer once with a probability, stores
itself with its training time, and clears the holdout quality floor."""

from __future__ import annotations

from pyspark.sql import functions as F

from subscriber_analytics.plans import churn
from subscriber_analytics.sources.bronze import read_source


def test_model_scores_every_customer_and_clears_auc_floor(spark, sf_dir, tmp_path):
    tables = {t: read_source(spark, sf_dir, t) for t in churn.MODEL_SOURCES}
    model_dir = str(tmp_path / "model")
    scored = churn.churn_propensity_model(spark, tables, model_dir)
    ids = tables["crm_customers"].filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert scored.count() == ids.count() == scored.select("customer_id").distinct().count()
    assert scored.filter(~F.col("churn_probability").between(0, 1)).count() == 0
    metrics = churn.read_model_metrics(spark, model_dir)
    assert metrics["trained_at"]
    assert metrics["holdout_auc"] is not None and metrics["holdout_auc"] >= 0.70


def test_features_default_and_flag(spark, sf_dir):
    f = churn.run_churn_features(spark, sf_dir)
    assert f.count() == f.select("customer_key").distinct().count()
    flags = [c for c in f.columns if c.startswith("flag_")]
    assert len(flags) == 5
    assert f.filter(F.col("days_since_last_invoice").isNull()).count() == 0
