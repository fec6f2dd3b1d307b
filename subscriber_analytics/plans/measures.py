"""Business measures: revenue, retention, acquisition cost, adoption,
resolution time, outage minutes and usage, sliced by time, perspective or
customer attribute.

Each measure aggregates its own entity at its own grain: invoices are
summed per invoice row and never repeated by a join to lines or payments.
Where an invoice must meet customer attributes, the customer side is first
reduced to one row per (customer id, attribute value) so the join cannot
multiply invoices beyond the attribute values they really carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import full_match, in_domain, minutes_diff
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.sources.bronze import read_source

REVENUE = "decimal(28,2)"
GRAINS = ("day", "week", "month", "quarter", "year")


def measure_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices the measures count: valid amounts, currency and status;
    repeated rows count again."""
    keep = (F.col("invoice_id").isNotNull() & (F.col("total_amount") >= 0) & (F.col("tax_amount") >= 0)
            & full_match("currency_code", "[A-Z]{3}") & in_domain("status", D.INVOICE_STATUSES))
    return invoices.filter(keep)


_INVOICES_SQL = """
WITH inv AS (SELECT * FROM bil_invoices
  WHERE invoice_id IS NOT NULL AND total_amount >= 0 AND tax_amount >= 0
    AND regexp_full_match(currency_code, '[A-Z]{3}') AND status IN ('Issued','Paid','Overdue','Cancelled'))
"""


def revenue_measures_by_period(invoices: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, invoiced customers and ARPU per period of invoice date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    inv = measure_invoices(invoices).filter(F.col("invoice_date").isNotNull())
    g = inv.groupBy(F.trunc("invoice_date", grain).alias("period_start") if grain != "day"
                    else F.col("invoice_date").alias("period_start")).agg(
        F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
        F.count_distinct("customer_id").alias("invoiced_customers"))
    return g.select("period_start", "total_revenue", "invoiced_customers",
                    F.try_divide(F.col("total_revenue").cast("double"), F.col("invoiced_customers"))
                    .alias("arpu"))


REVENUE_MEASURES_BY_PERIOD_SQL = _INVOICES_SQL + """
SELECT date_trunc('month', invoice_date)::DATE AS period_start,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue, count(DISTINCT customer_id) AS invoiced_customers,
  CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS arpu
FROM inv WHERE invoice_date IS NOT NULL GROUP BY 1
"""


def retention_measures_by_month(assignments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per month of service start: retention, churn, ARPU and lifetime value."""
    a = assignments.filter(F.col("start_date").isNotNull() & F.col("customer_id").isNotNull())
    kept = F.col("end_date").isNull() | (F.col("end_date") >= F.add_months(F.col("start_date"), 1))
    r = a.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("assigned_customers"),
        F.count_distinct(F.when(kept, F.col("customer_id"))).alias("retained_customers"))
    inv = measure_invoices(invoices).filter(F.col("invoice_date").isNotNull())
    arpu = inv.groupBy(F.trunc("invoice_date", "month").alias("month_start")).agg(
        F.try_divide(F.sum("total_amount").cast("double"), F.count_distinct("customer_id")).alias("arpu"))
    j = r.join(arpu, "month_start", "left")
    rate = F.col("retained_customers") / F.col("assigned_customers")
    churn = F.lit(1.0) - rate
    return j.select("month_start", "assigned_customers", "retained_customers",
                    rate.alias("retention_rate"), churn.alias("churn_rate"), "arpu",
                    F.when(churn != 0, F.col("arpu") / churn).alias("customer_lifetime_value"))


RETENTION_MEASURES_BY_MONTH_SQL = _INVOICES_SQL + """,
r AS (SELECT date_trunc('month', start_date)::DATE AS month_start, count(DISTINCT customer_id) AS assigned_customers,
        count(DISTINCT CASE WHEN end_date IS NULL OR end_date >= start_date + INTERVAL 1 MONTH THEN customer_id END) AS retained_customers
      FROM prv_service_assignments WHERE start_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1),
a AS (SELECT date_trunc('month', invoice_date)::DATE AS month_start,
        CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS arpu
      FROM inv WHERE invoice_date IS NOT NULL GROUP BY 1)
SELECT r.month_start, r.assigned_customers, r.retained_customers,
  r.retained_customers::DOUBLE / r.assigned_customers AS retention_rate,
  1.0 - r.retained_customers::DOUBLE / r.assigned_customers AS churn_rate, a.arpu,
  a.arpu / nullif(1.0 - r.retained_customers::DOUBLE / r.assigned_customers, 0) AS customer_lifetime_value
FROM r LEFT JOIN a ON r.month_start = a.month_start
"""


def acquisition_cost_measure(campaigns: DataFrame, targets: DataFrame) -> DataFrame:
    """Acquisition-campaign budget over distinct responders (two separate aggregates)."""
    budget = (campaigns.filter(F.col("campaign_type") == "Acquisition")
              .agg(F.sum("budget").cast(REVENUE).alias("acquisition_budget")))
    responders = (targets.filter(F.col("response_flag"))
                  .agg(F.count_distinct("customer_id").alias("responders")))
    j = with_scalars(budget, responders)
    return j.select("acquisition_budget", "responders",
                    F.try_divide(F.col("acquisition_budget").cast("double"), F.col("responders"))
                    .alias("customer_acquisition_cost"))


ACQUISITION_COST_MEASURE_SQL = """
WITH b AS (SELECT CAST(sum(budget) AS DECIMAL(28,2)) AS acquisition_budget FROM mkt_campaigns WHERE campaign_type = 'Acquisition'),
r AS (SELECT count(DISTINCT customer_id) AS responders FROM mkt_campaign_targets WHERE response_flag)
SELECT b.acquisition_budget, r.responders, CAST(b.acquisition_budget AS DOUBLE) / nullif(r.responders, 0) AS customer_acquisition_cost
FROM b, r
"""


def service_adoption_measure(assignments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per service: distinct holders over all known customers."""
    total = customers.agg(F.count_distinct("customer_id").alias("all_customers"))
    adopters = (assignments.filter(F.col("service_id").isNotNull()).groupBy("service_id")
                .agg(F.count_distinct("customer_id").alias("adopters")))
    j = with_scalars(adopters, total)
    return j.select("service_id", "adopters", "all_customers",
                    F.try_divide(F.col("adopters").cast("double"), F.col("all_customers")).alias("adoption_rate"))


SERVICE_ADOPTION_MEASURE_SQL = """
WITH t AS (SELECT count(DISTINCT customer_id) AS all_customers FROM crm_customers)
SELECT a.service_id, count(DISTINCT a.customer_id) AS adopters, t.all_customers,
  count(DISTINCT a.customer_id)::DOUBLE / nullif(t.all_customers, 0) AS adoption_rate
FROM prv_service_assignments a, t WHERE a.service_id IS NOT NULL GROUP BY a.service_id, t.all_customers
"""


def ticket_resolution_days_by_month(tickets: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("created_date").isNotNull())
    days = F.datediff(F.to_date("resolution_date"), F.to_date("created_date"))
    return t.groupBy(F.trunc(F.to_date("created_date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("resolution_date").alias("resolved_tickets"),
        F.avg(days).cast("double").alias("avg_resolution_days"))


TICKET_RESOLUTION_DAYS_BY_MONTH_SQL = """
SELECT date_trunc('month', created_date)::DATE AS month_start, count(*) AS tickets, count(resolution_date) AS resolved_tickets,
  avg(CAST(resolution_date AS DATE) - CAST(created_date AS DATE))::DOUBLE AS avg_resolution_days
FROM sup_tickets WHERE created_date IS NOT NULL GROUP BY 1
"""


def outage_minutes_by_month(outages: DataFrame) -> DataFrame:
    o = outages.filter(F.col("start_time").isNotNull())
    return o.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("outages"), F.count("end_time").alias("closed_outages"),
        F.sum(minutes_diff("start_time", "end_time")).cast("long").alias("outage_minutes"))


OUTAGE_MINUTES_BY_MONTH_SQL = """
SELECT date_trunc('month', start_time)::DATE AS month_start, count(*) AS outages, count(end_time) AS closed_outages,
  CAST(sum((epoch(date_trunc('minute', end_time)) - epoch(date_trunc('minute', start_time))) // 60) AS BIGINT) AS outage_minutes
FROM nwk_outages WHERE start_time IS NOT NULL GROUP BY 1
"""


def data_usage_per_assignment_by_month(usage: DataFrame) -> DataFrame:
    u = usage.filter(F.col("usage_date").isNotNull())
    g = u.groupBy(F.trunc("usage_date", "month").alias("month_start")).agg(
        F.sum("data_consumed").cast(REVENUE).alias("total_consumed"),
        F.count_distinct("assignment_id").alias("assignments"))
    return g.select("month_start", "total_consumed", "assignments",
                    F.try_divide(F.col("total_consumed").cast("double"), F.col("assignments"))
                    .alias("average_data_usage"))


DATA_USAGE_PER_ASSIGNMENT_BY_MONTH_SQL = """
SELECT date_trunc('month', usage_date)::DATE AS month_start, CAST(sum(data_consumed) AS DECIMAL(28,2)) AS total_consumed,
  count(DISTINCT assignment_id) AS assignments,
  CAST(sum(data_consumed) AS DOUBLE) / nullif(count(DISTINCT assignment_id), 0) AS average_data_usage
FROM nwk_usage WHERE usage_date IS NOT NULL GROUP BY 1
"""


# Named subsets of invoices, in report order.
PERSPECTIVES = ("active_customers", "residential_customers", "business_customers",
                "high_value_customers", "paid_invoices")


def revenue_by_perspective(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, invoices and customers for each named subset.

    Customer rows are reduced to one row of flags per customer id, so the
    join keeps one row per invoice; each invoice is then expanded to the
    perspectives it belongs to (at most five) and aggregated once.
    """
    seg, tier = F.col("customer_segment"), F.col("customer_tier")
    flags = (customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("status") == "Active", F.lit(False))).alias("f_active"),
        F.max(F.coalesce(seg == "Residential", F.lit(False))).alias("f_res"),
        F.max(F.coalesce(seg.isin("SMB", "Enterprise"), F.lit(False))).alias("f_bus"),
        F.max(F.coalesce(tier.isin("Gold", "Platinum"), F.lit(False))).alias("f_high")))
    inv = measure_invoices(invoices).select("customer_id", "total_amount", "status")
    j = inv.join(flags, "customer_id", "left")
    tags = F.array_compact(F.array(
        F.when(F.col("f_active"), F.lit("active_customers")),
        F.when(F.col("f_res"), F.lit("residential_customers")),
        F.when(F.col("f_bus"), F.lit("business_customers")),
        F.when(F.col("f_high"), F.lit("high_value_customers")),
        F.when(F.col("status") == "Paid", F.lit("paid_invoices"))))
    g = (j.select("customer_id", "total_amount", F.explode(tags).alias("perspective"))
         .groupBy("perspective").agg(F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
                                     F.count(F.lit(1)).alias("invoices"),
                                     F.count_distinct("customer_id").alias("customers")))
    names = invoices.sparkSession.createDataFrame([(p,) for p in PERSPECTIVES], "perspective string")
    return names.join(g, "perspective", "left").select(
        "perspective", "total_revenue", F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


REVENUE_BY_PERSPECTIVE_SQL = _INVOICES_SQL + """,
p AS (
  SELECT 'active_customers' AS perspective, * FROM inv WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE status = 'Active')
  UNION ALL SELECT 'residential_customers', * FROM inv WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_segment = 'Residential')
  UNION ALL SELECT 'business_customers', * FROM inv WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_segment IN ('SMB','Enterprise'))
  UNION ALL SELECT 'high_value_customers', * FROM inv WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_tier IN ('Gold','Platinum'))
  UNION ALL SELECT 'paid_invoices', * FROM inv WHERE status = 'Paid'),
n AS (SELECT * FROM (VALUES ('active_customers'), ('residential_customers'), ('business_customers'),
                            ('high_value_customers'), ('paid_invoices')) v(perspective))
SELECT n.perspective, CAST(sum(p.total_amount) AS DECIMAL(28,2)) AS total_revenue, count(p.perspective) AS invoices,
  count(DISTINCT p.customer_id) AS customers
FROM n LEFT JOIN p ON n.perspective = p.perspective GROUP BY n.perspective
"""


def revenue_by_customer_attribute(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoice revenue per (segment, tier) of the invoiced customer.

    An invoice goes to every distinct pair on its customer's rows, and to
    (NULL, NULL) when the customer is unknown.
    """
    pairs = (customers.filter(F.col("customer_id").isNotNull())
             .select("customer_id", "customer_segment", "customer_tier").distinct())
    inv = measure_invoices(invoices).select("customer_id", "total_amount")
    j = inv.join(pairs, "customer_id", "left")
    return j.groupBy("customer_segment", "customer_tier").agg(
        F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("customer_id").alias("customers"))


REVENUE_BY_CUSTOMER_ATTRIBUTE_SQL = _INVOICES_SQL + """,
pairs AS (SELECT DISTINCT customer_id, customer_segment, customer_tier FROM crm_customers WHERE customer_id IS NOT NULL)
SELECT p.customer_segment, p.customer_tier, CAST(sum(inv.total_amount) AS DECIMAL(28,2)) AS total_revenue,
  count(*) AS invoices, count(DISTINCT inv.customer_id) AS customers
FROM inv LEFT JOIN pairs p ON inv.customer_id = p.customer_id
GROUP BY p.customer_segment, p.customer_tier
"""


# ----------------------------------------------------------- run forms
def _src(spark, base_dir, name):
    return read_source(spark, base_dir, name)


def run_revenue_measures_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_measures_by_period(_src(spark, base_dir, "bil_invoices"))


def run_retention_measures_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_measures_by_month(_src(spark, base_dir, "prv_service_assignments"),
                                       _src(spark, base_dir, "bil_invoices"))


def run_acquisition_cost_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisition_cost_measure(_src(spark, base_dir, "mkt_campaigns"),
                                    _src(spark, base_dir, "mkt_campaign_targets"))


def run_service_adoption_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_adoption_measure(_src(spark, base_dir, "prv_service_assignments"),
                                    _src(spark, base_dir, "crm_customers"))


def run_ticket_resolution_days_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_resolution_days_by_month(_src(spark, base_dir, "sup_tickets"))


def run_outage_minutes_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_minutes_by_month(_src(spark, base_dir, "nwk_outages"))


def run_data_usage_per_assignment_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_usage_per_assignment_by_month(_src(spark, base_dir, "nwk_usage"))


def run_revenue_by_perspective(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_perspective(_src(spark, base_dir, "bil_invoices"), _src(spark, base_dir, "crm_customers"))


def run_revenue_by_customer_attribute(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_customer_attribute(_src(spark, base_dir, "bil_invoices"),
                                         _src(spark, base_dir, "crm_customers"))


MEASURES = ("revenue_measures_by_period", "retention_measures_by_month", "acquisition_cost_measure",
            "service_adoption_measure", "ticket_resolution_days_by_month", "outage_minutes_by_month",
            "data_usage_per_assignment_by_month", "revenue_by_perspective",
            "revenue_by_customer_attribute")
