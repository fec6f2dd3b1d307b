"""Churn features and the churn propensity model.

``churn_features`` gives one row per current customer of the customer-360
table with revenue, service, support, usage, campaign and outage feature
families, defaults for missing values (0, or 999 for "days since") and
five risk flags.  Each family is one ``groupBy`` on its fact; usage is
reduced to (assignment, day) before it meets the assignment fact.

``churn_propensity_model`` trains a Spark ML pipeline (indexing, one-hot
encoding, assembling, scaling and a logistic regression) on per-customer
history built from the raw tables, scores every customer, stores the fitted
pipeline with its training time, and records the area under the ROC curve
on the held-out customers (those whose id ends in 0).  Training and
scoring are distributed; nothing but the model metrics reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.plans.customer_marts import customer_360, daily_usage_per_assignment
from subscriber_analytics.plans.star import PublishedStar, rows_since
from subscriber_analytics.session import AS_OF, input_tag, work_dir
from subscriber_analytics.sources.bronze import read_source

NEVER = 999


def _since(d, as_of, months):
    return d >= F.add_months(lit_date(as_of), -months)


def churn_features(c360: DataFrame, star: dict, as_of=AS_OF) -> DataFrame:
    a = lit_date(as_of)
    inv = star["fact_invoice"].filter(F.col("invoice_date").isNotNull())
    d, amt = F.col("invoice_date"), F.col("total_amount")
    revenue = inv.groupBy("customer_key").agg(
        *[F.sum(F.when(_since(d, as_of, m), amt)).alias(f"revenue_{m}m") for m in (1, 3, 6, 12)],
        F.avg(amt.cast("double")).alias("avg_invoice_amount"),
        F.stddev_samp(amt.cast("double")).alias("invoice_amount_stddev"),
        F.count_distinct(F.trunc(d, "month")).alias("months_billed"),
        F.count(F.when(_since(d, as_of, 6), 1)).alias("invoices_6m"),
        F.count(F.when(F.col("status") == "Overdue", 1)).alias("overdue_invoices"),
        F.max(d).alias("_last_invoice"))
    asg = star["factserviceassignment"].join(
        star["dimservice"].select("service_key", "service_type", "monthly_cost"), "service_key", "left")
    st = F.col("status")
    tenure = F.datediff(F.coalesce(F.col("end_date"), a), F.col("start_date"))
    services = asg.groupBy("customer_key").agg(
        F.count("assignment_id").alias("total_assignments"),
        F.count(F.when(st == "Active", F.col("assignment_id"))).alias("active_assignments"),
        F.count(F.when(st == "Suspended", F.col("assignment_id"))).alias("suspended_assignments"),
        F.count(F.when(st == "Terminated", F.col("assignment_id"))).alias("terminated_assignments"),
        F.count_distinct("service_type").alias("service_types"),
        F.count(F.when(_since(F.col("start_date"), as_of, 12), 1)).alias("starts_12m"),
        F.count(F.when(_since(F.col("end_date"), as_of, 12) & (F.col("end_date") <= a), 1)).alias("ends_12m"),
        F.sum(F.when(st == "Active", F.col("monthly_cost"))).alias("active_monthly_cost"),
        F.avg(tenure).alias("avg_service_tenure_days"),
        *[F.max((F.col("service_type") == t).cast("int")).alias(f"has_{t.lower()}")
          for t in ("Internet", "Voice", "TV", "Mobile")])
    tk = star["factsupportticket"].filter(F.col("created_date").isNotNull())
    c = F.to_date("created_date")
    support = tk.groupBy("customer_key").agg(
        *[F.count(F.when(_since(c, as_of, m), 1)).alias(f"tickets_{m}m") for m in (3, 6, 12)],
        F.count(F.when(F.col("priority").isin("High", "Critical"), 1)).alias("high_priority_tickets"),
        F.count(F.when(F.col("resolution_date").isNull(), 1)).alias("open_tickets"),
        F.avg(F.datediff(F.to_date("resolution_date"), c)).alias("avg_resolution_days"),
        F.count(F.when(_since(c, as_of, 6) & (F.col("priority") == "High"), 1)).alias("high_tickets_6m"))
    daily = daily_usage_per_assignment(star["factnetworkusage"].filter(F.col("usage_date_key").isNotNull()),
                                       F.add_months(a, -6))
    owners = star["factserviceassignment"].select("assignment_id", "customer_key")
    u = daily.join(owners, "assignment_id")
    ud = F.col("usage_date")
    usage = u.groupBy("customer_key").agg(
        *[F.sum(F.when(_since(ud, as_of, m), F.col("data_consumed"))).alias(f"usage_{m}m") for m in (1, 3, 6)],
        F.count_distinct(F.when(_since(ud, as_of, 3), ud)).alias("usage_days_3m"),
        F.avg(F.when(_since(ud, as_of, 3), F.col("data_consumed").cast("double"))).alias("avg_daily_usage_3m"),
        F.stddev_samp(F.when(_since(ud, as_of, 3), F.col("data_consumed").cast("double"))).alias("daily_usage_stddev_3m"),
        F.sum(F.when(_since(ud, as_of, 3), F.col("usage_cost"))).alias("usage_cost_3m"),
        F.count(F.lit(1)).alias("_usage_rows_6m"))
    tg = star["fact_campaign_target"]
    campaigns = tg.groupBy("customer_key").agg(
        F.count_distinct("campaign_id").alias("campaigns_targeted"),
        F.count(F.when(F.col("response_flag"), 1)).alias("campaign_responses"))
    campaigns = campaigns.withColumn(
        "campaign_response_rate",
        F.when(F.col("campaigns_targeted") > 0, F.col("campaign_responses") * 100.0 / F.col("campaigns_targeted"))
         .otherwise(0.0))
    out = (rows_since(star["factnetworkoutage"], "start_time", F.add_months(a, -12))
           .join(owners, "assignment_id")
           .groupBy("customer_key").agg(
               F.count(F.lit(1)).alias("outages_12m"),
               F.sum(F.timestamp_diff("MINUTE", F.col("start_time"), F.col("end_time")) / 60.0).alias("outage_hours_12m")))
    base = c360.select("customer_key", "customer_id", "customer_segment", "customer_tier", "status",
                       "customer_tenure_days", "is_churned", "churn_risk_flag")
    j = (base.join(revenue, "customer_key", "left").join(services, "customer_key", "left")
         .join(support, "customer_key", "left").join(usage, "customer_key", "left")
         .join(campaigns, "customer_key", "left").join(out, "customer_key", "left"))
    numeric = [f.name for f in j.schema.fields if f.name not in base.columns and not f.name.startswith("_")]
    filled = j.select(*base.columns, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in numeric],
                      F.coalesce(F.datediff(a, F.col("_last_invoice")), F.lit(NEVER)).alias("days_since_last_invoice"),
                      F.coalesce(F.col("_usage_rows_6m"), F.lit(0)).alias("_usage_rows_6m"))
    return filled.select(
        "*",
        (F.col("revenue_3m") == 0).cast("int").alias("flag_no_recent_revenue"),
        (F.col("ends_12m") > 0).cast("int").alias("flag_recent_termination"),
        (F.col("tickets_6m") >= 3).cast("int").alias("flag_high_support"),
        ((F.col("_usage_rows_6m") > 0) & (F.col("usage_3m") == 0)).cast("int").alias("flag_zero_usage"),
        (F.col("overdue_invoices") > 0).cast("int").alias("flag_overdue")).drop("_usage_rows_6m")


def run_churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    star = PublishedStar(spark, base_dir)
    return churn_features(customer_360(star), star)


# ------------------------------------------------------------------ model
CATEGORICAL = ("customer_segment", "customer_tier")


def churn_training_frame(tables: dict, as_of=AS_OF) -> DataFrame:
    """One row per customer id: label and features from every listed table
    except the customer's status and update time."""
    a = lit_date(as_of)
    cu = tables["crm_customers"].filter(F.col("customer_id").isNotNull())
    label = cu.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("status") == "Churned", F.lit(False))).alias("_churned"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("_unknown"),
        F.min("start_date").alias("_start"), F.max("customer_segment").alias("customer_segment"),
        F.max("customer_tier").alias("customer_tier"))
    label = label.withColumn("label", F.when(F.col("_churned"), True)
                             .when(F.col("_unknown") == 0, False))
    inv = tables["bil_invoices"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast("double").alias("revenue"),
        F.max("invoice_date").alias("_last_inv"),
        F.count(F.when(F.col("status") == "Overdue", 1)).alias("overdue"),
        F.count(F.when(F.col("invoice_date") >= F.add_months(a, -3), 1)).alias("invoices_3m"))
    asg = tables["prv_service_assignments"]
    open_now = F.col("end_date").isNull() | (F.col("end_date") >= a)
    services = asg.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.count(F.when(open_now, 1)).alias("open_assignments"),
        F.count(F.when(~open_now & (F.col("end_date") >= F.add_months(a, -12)), 1)).alias("ended_12m"),
        F.max("end_date").alias("_last_end"))
    tk = tables["sup_tickets"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("created_date") >= F.add_months(a, -6).cast("timestamp_ntz"), 1)).alias("tickets_6m"))
    owners = asg.select("assignment_id", "customer_id").filter(F.col("assignment_id").isNotNull()).distinct()
    use = (tables["nwk_usage"].filter(F.col("usage_date").isNotNull())
           .groupBy("assignment_id").agg(
               F.count(F.when(F.col("usage_date") >= F.date_sub(a, 90), 1)).alias("reads_90d"),
               F.max("usage_date").alias("_last_use")))
    use = use.join(owners, "assignment_id").groupBy("customer_id").agg(
        F.sum("reads_90d").alias("reads_90d"), F.max("_last_use").alias("_last_use"))
    mk = tables["mkt_campaign_targets"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("targets"), F.count(F.when(F.col("response_flag"), 1)).alias("responses"))
    j = (label.join(inv, "customer_id", "left").join(services, "customer_id", "left")
         .join(tk, "customer_id", "left").join(use, "customer_id", "left").join(mk, "customer_id", "left"))
    counts = ["invoices", "revenue", "overdue", "invoices_3m", "assignments", "open_assignments", "ended_12m",
              "tickets", "tickets_6m", "reads_90d", "targets", "responses"]
    return j.select(
        "customer_id", "label", *CATEGORICAL,
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
        F.coalesce(F.datediff(a, "_start"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.datediff(a, "_last_inv"), F.lit(NEVER)).cast("double").alias("days_since_invoice"),
        F.coalesce(F.datediff(a, "_last_end"), F.lit(NEVER)).cast("double").alias("days_since_end"),
        F.coalesce(F.datediff(a, "_last_use"), F.lit(NEVER)).cast("double").alias("days_since_usage"))


def _holdout(df: DataFrame) -> F.Column:
    return F.pmod(F.col("customer_id"), F.lit(10)) == 0


def churn_propensity_model(spark: SparkSession, tables: dict, model_dir: str, as_of=AS_OF) -> DataFrame:
    """Train, store and apply the churn classifier; returns
    (customer_id, churn_probability, label) for every customer."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    frame = churn_training_frame(tables, as_of).withColumn("label_num", F.col("label").cast("double"))
    numeric = [c for c in frame.columns if c not in ("customer_id", "label", "label_num") + CATEGORICAL]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORICAL], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_num", maxIter=100, regParam=0.01)
    pipeline = Pipeline(stages=indexers + [encoder, assembler, scaler, lr])
    labelled = frame.filter(F.col("label").isNotNull())
    model = pipeline.fit(labelled.filter(~_holdout(labelled)))
    scored = model.transform(frame).withColumn("churn_probability", vector_to_array("probability")[1])
    held = scored.filter(F.col("label").isNotNull() & _holdout(scored))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label_num", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(held)
    trained_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    model.write().overwrite().save(f"{model_dir}/pipeline")
    metrics = json.dumps({"trained_at": trained_at, "as_of": str(as_of), "holdout_auc": auc,
                          "holdout_rule": "customer_id mod 10 == 0"})
    spark.createDataFrame([(metrics,)], "metrics string").coalesce(1).write.mode("overwrite").text(
        f"{model_dir}/metrics")
    return scored.select("customer_id", F.col("churn_probability").cast("double"), "label")


MODEL_SOURCES = ("crm_customers", "prv_service_assignments", "bil_invoices", "sup_tickets", "nwk_usage",
                 "mkt_campaign_targets")


def run_churn_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {t: read_source(spark, base_dir, t) for t in MODEL_SOURCES}
    model_dir = work_dir(spark, "models", input_tag(base_dir), "churn_propensity")
    scored = churn_propensity_model(spark, tables, model_dir)
    path = f"{model_dir}/scores"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_model_metrics(spark: SparkSession, model_dir: str) -> dict:
    return json.loads(spark.read.text(f"{model_dir}/metrics").first()[0])
