"""Layer builds: staging, the silver layer, the KPI tables, the marts and the
quality test run.

Each build writes a new folder in the cluster's shared work directory, so
tables of earlier runs stay as they are.  Given a folder, it fully replaces
the tables there, so a rerun after a failure leaves the same ones.  Builds return
one summary row per written table.  Tables that several outputs read (the
conformed star and the customer-360 table) are written once and read back,
which also cuts the lineage of everything built on them.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.plans import (audits, checks, customer_marts, expectation_reports, kpis, network_marts,
                                        quality, series, silver, star, table_tests)
from subscriber_analytics.session import AS_OF, input_tag, work_dir
from subscriber_analytics.sources.bronze import read_source
from subscriber_analytics.sources.schemas import CORE_SOURCES
from subscriber_analytics.sources.staging import stage, stage_sources, write_dimension, write_fact


def _summary(written: dict) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in written.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _out(spark: SparkSession, base_dir: str, layer: str, out: str | None) -> str:
    return (out or work_dir(spark, "layers", input_tag(base_dir), layer, uuid4().hex)).rstrip("/")


def run_stage_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_sources(spark, base_dir)


# ----------------------------------------------------------------- silver
def silver_layer_build(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stage every source, then fully replace the silver dimensions and facts."""
    path = _out(spark, base_dir, "silver", out)
    src = {n: stage(read_source(spark, base_dir, n), n) for n in CORE_SOURCES}
    dims = {
        "dim_customer": (silver.dim_customer(src["crm_customers"], src["crm_accounts"]), "customer_id"),
        "dim_service": (silver.dim_service(src["prv_services"]), "service_id"),
        "dim_campaign": (silver.dim_campaign(src["mkt_campaigns"]), "campaign_id"),
        "dim_support_ticket": (silver.dim_support_ticket(src["sup_tickets"]), "ticket_id"),
    }
    facts = {
        "fact_billing": (silver.fact_billing(src["bil_invoices"], src["bil_invoice_items"], src["bil_payments"]),
                         "invoice_date_key", "invoice_id"),
        "fact_service_assignment": (silver.fact_service_assignment(src["prv_service_assignments"]),
                                    None, "customer_id"),
        "fact_network_usage": (silver.fact_network_usage(src["nwk_usage"]), "usage_date_key", "assignment_id"),
        "fact_network_outage": (silver.fact_network_outage(src["nwk_outages"]), "start_time_key", "assignment_id"),
        "fact_support_interaction": (silver.fact_support_interaction(src["sup_tickets"]), None, "customer_id"),
        "fact_campaign_response": (silver.fact_campaign_response(src["mkt_campaign_targets"]), None, "customer_id"),
    }
    written = {}
    for name, (df, key) in dims.items():
        written[name] = write_dimension(df, f"{path}/{name}", key)
    for name, (df, month_of, cluster) in facts.items():
        if month_of:
            staged = df.withColumn("_month", F.date_format(F.col(month_of), "yyyy-MM"))
            written[name] = write_fact(staged, f"{path}/{name}", partition_by=["_month"], cluster_by=[cluster]).drop("_month")
        else:
            written[name] = write_fact(df, f"{path}/{name}", cluster_by=[cluster], dist_key=cluster)
    return _summary(written)


def run_silver_layer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_layer_build(spark, base_dir)


# -------------------------------------------------------------------- KPIs
def kpi_layer_build(spark: SparkSession, base_dir: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Fully replace the KPI tables: ARPU, retention, lifetime value,
    acquisition cost, adoption, churn risk and alerts."""
    path = _out(spark, base_dir, "kpis", out)
    tables = audits.kpi_tables(spark, base_dir, as_of)
    written = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        written[name] = spark.read.parquet(f"{path}/{name}")
    return _summary(written)


def run_kpi_layer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_layer_build(spark, base_dir)


# ------------------------------------------------------------------- marts
def datamart_layer_build(spark: SparkSession, base_dir: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write the customer-360 table and every mart that reads it or the published star."""
    path = _out(spark, base_dir, "marts", out)
    st = star.PublishedStar(spark, base_dir, as_of)
    c360_path = f"{path}/customer_360"
    customer_marts.customer_360(st, as_of).repartition("customer_key").write.mode("overwrite").parquet(c360_path)
    c360 = spark.read.parquet(c360_path)
    from subscriber_analytics.plans import churn
    segments = customer_marts.customer_segments(c360)
    details = network_marts.star_outage_details(st["factnetworkoutage"], as_of)
    marts = {
        "customer_360": c360,
        "segment_analysis": customer_marts.segment_analysis(c360),
        "customer_segments": segments,
        "segment_performance": customer_marts.segment_performance(segments),
        "churn_features": churn.churn_features(c360, st, as_of),
        "regional_network_performance": network_marts.regional_network_performance(st, as_of),
        "service_type_performance": network_marts.service_type_performance(st, as_of),
        "monthly_network_trends": network_marts.monthly_network_trends(st, as_of),
        "network_dashboard": network_marts.network_dashboard(st, as_of),
        "network_health": network_marts.network_health(st, as_of),
        "service_reliability": network_marts.service_reliability(st, as_of),
        "outage_root_cause": network_marts.outage_root_cause(details, as_of),
        "outage_patterns": network_marts.outage_patterns(details, as_of),
        "outage_service_impact": network_marts.outage_service_impact(details, network_marts.service_context(st)),
        "outage_resolution_effectiveness": network_marts.outage_resolution_effectiveness(details),
    }
    written = {}
    for name, df in marts.items():
        if name != "customer_360":
            df.write.mode("overwrite").parquet(f"{path}/{name}")
        written[name] = spark.read.parquet(f"{path}/{name}")
    return _summary(written)


def run_datamart_layer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return datamart_layer_build(spark, base_dir)


# ---------------------------------------------------------------- quality
# Tests that fail the run (error); the others only warn.
ERROR_CHECKS = ("not_null", "unique", "relationships")


def quality_test_run(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Every column test, generic check and audit, one row per test with its
    failure count, severity and warn / error flags."""
    def src(n):
        return read_source(spark, base_dir, n)

    def rows_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), F.col("failures").cast("long"))

    col_checks = checks.run_source_column_checks(spark, base_dir).select(
        F.concat_ws(".", "check_name", "table_name", "column_name").alias("test_name"), "failures")
    parts = [
        col_checks,
        checks.run_customer_validation_report(spark, base_dir).select(
            F.concat_ws(".", F.lit("validation"), "column_name", "check_name").alias("test_name"),
            F.col("fail_count").alias("failures")),
        checks.run_outage_value_set_checks(spark, base_dir).select(
            F.concat_ws(".", F.lit("value_set"), "column_name").alias("test_name"),
            F.col("rows_outside").alias("failures")),
        checks.run_customer_text_pattern_checks(spark, base_dir).select(
            F.concat_ws(".", F.lit("pattern"), "expectation").alias("test_name"), "failures"),
        quality.run_temporal_order_violations(spark, base_dir).select(
            F.concat_ws(".", F.lit("temporal_order"), "table_name").alias("test_name"), "failures"),
        checks.run_expectation_suite_other(spark, base_dir).select(
            F.concat_ws(".", "expectation", "table_name", "target").alias("test_name"), "failures"),
        checks.run_source_freshness(spark, base_dir).select(
            F.concat_ws(".", F.lit("freshness"), "table_name").alias("test_name"),
            F.when(F.col("freshness_status") == "PASS", 0).otherwise(1).cast("long").alias("failures")),
        audits.run_kpi_audits(spark, base_dir).select(
            F.concat_ws(".", F.lit("audit"), "audit", "check_name").alias("test_name"), "failures"),
        rows_of(quality.invoice_line_audit(src("bil_invoices"), src("bil_invoice_items")), "audit.invoice_line_totals"),
        rows_of(kpis.invoice_orphan_customers(src("bil_invoices"), src("crm_customers")), "audit.invoice_customers"),
        rows_of(quality.usage_duplicate_keys(src("nwk_usage")), "check.usage_duplicate_keys"),
        rows_of(quality.assignment_range_overlaps(src("prv_service_assignments")), "check.assignment_ranges"),
        rows_of(quality.invoice_month_sequence_gaps(src("bil_invoices")), "check.invoice_month_sequence"),
        rows_of(quality.paid_invoice_payment_reconciliation(src("bil_invoices"), src("bil_payments")),
                "check.paid_invoice_reconciliation"),
        rows_of(quality.usage_missing_days(src("nwk_usage")), "check.usage_missing_days"),
        rows_of(series.usage_moving_stdev_outliers(src("nwk_usage"), as_of), "check.usage_moving_outliers"),
        rows_of(series.region_impact_zscore_outliers(src("nwk_outages")), "check.region_impact_outliers"),
        rows_of(checks.usage_trend_check(src("nwk_usage"), as_of).filter("test_result = 'FAIL'"), "check.usage_trend"),
        rows_of(checks.usage_daily_anomalies(src("nwk_usage"), as_of).filter("alert_status = 'INVESTIGATE'"),
                "check.usage_daily_anomalies"),
        rows_of(checks.usage_type_distribution_check(src("nwk_usage")).filter("test_result = 'FAIL'"),
                "check.usage_type_distribution"),
        table_tests.run_generic_table_tests(spark, base_dir).select(
            F.concat_ws(".", F.lit("table"), "test").alias("test_name"), "failures"),
        expectation_reports.run_row_value_expectations(spark, base_dir).select(
            F.concat_ws(".", F.lit("row_values"), "expectation").alias("test_name"), "failures"),
        expectation_reports.run_statistic_bounds_report(spark, base_dir).groupBy("statistic").agg(
            F.count(F.when(~F.col("passed"), 1)).alias("failures")).select(
            F.concat_ws(".", F.lit("invoice_bounds"), "statistic").alias("test_name"), "failures"),
    ]
    tests = reduce(lambda a, b: a.unionByName(b), parts)
    is_error = reduce(lambda a, b: a | b, [F.col("test_name").startswith(f"{c}.") for c in ERROR_CHECKS])
    severity = F.when(is_error, "error").otherwise("warn")
    failing = F.col("failures") > 0
    return tests.select(
        "test_name", "failures", severity.alias("severity"),
        (failing & (severity == "warn")).alias("warn"), (failing & (severity == "error")).alias("error"),
        F.when(~failing, "PASS").when(severity == "error", "ERROR").otherwise("WARN").alias("status"))


def run_quality_test_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_test_run(spark, base_dir)
