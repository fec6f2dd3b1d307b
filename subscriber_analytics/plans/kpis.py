"""Business KPIs computed straight from the raw sources.

ARPU, retention, lifetime value, acquisition cost and service adoption read
the raw extracts, so silver's validity filters do not apply to them.  Each
function takes DataFrames and keyword parameters; ``run_*`` wrappers read the
sources from a folder.

Scale notes: every KPI aggregates the large side to its join key before any
join (map-side partial aggregation absorbs hot keys such as the large
government customer), and only the fixed-size catalogue tables are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date, months_diff, to_date_value
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source

REVENUE = "decimal(28,2)"


# --------------------------------------------------------------------- ARPU
def arpu(invoices: DataFrame, start_date="2023-10-01", end_date="2023-10-31") -> DataFrame:
    """Revenue per distinct invoiced customer between two dates, inclusive.

    Every status and currency counts; an empty period gives NULL revenue,
    0 customers and ARPU 0.
    """
    s, e = to_date_value(start_date), to_date_value(end_date)
    agg = (invoices.filter(F.col("invoice_date").between(lit_date(s), lit_date(e)))
           .agg(F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
                F.count_distinct("customer_id").alias("total_customers")))
    return agg.select(
        "total_revenue", "total_customers",
        F.when(F.col("total_customers") == 0, F.lit(0.0))
         .otherwise(F.col("total_revenue").cast("double") / F.col("total_customers"))
         .alias("arpu"),
        F.lit(s.isoformat()).alias("period_start"),
        F.lit(e.isoformat()).alias("period_end"))


ARPU_SQL = """
WITH agg AS (
  SELECT sum(total_amount) AS total_revenue, count(DISTINCT customer_id) AS total_customers
  FROM bil_invoices WHERE invoice_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31')
SELECT CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, total_customers,
       CASE WHEN total_customers = 0 THEN 0.0 ELSE CAST(total_revenue AS DOUBLE) / total_customers END AS arpu,
       '2023-10-01' AS period_start, '2023-10-31' AS period_end
FROM agg
"""


def run_arpu(spark: SparkSession, base_dir: str) -> DataFrame:
    return arpu(read_source(spark, base_dir, "bil_invoices"))


# ---------------------------------------------------------------- Retention
def retention_rate(assignments: DataFrame, period_start="2023-01-01",
                   period_end="2023-12-31") -> DataFrame:
    """Customers holding a service at the start, at the end, and retained.

    Retained needs one single assignment spanning the whole period.  Flags
    are reduced per customer first (one shuffle on customer id), which avoids
    the row expansion of three separate distinct counts.
    """
    ps, pe = lit_date(period_start), lit_date(period_end)
    start, end = F.col("start_date"), F.col("end_date")

    def open_at(d):
        return (start <= d) & (end.isNull() | (end >= d))

    per_customer = (assignments.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max(F.coalesce(open_at(ps), F.lit(False)).cast("int")).alias("at_start"),
                         F.max(F.coalesce(open_at(pe), F.lit(False)).cast("int")).alias("at_end"),
                         F.max(F.coalesce((start <= ps) & (end.isNull() | (end >= pe)),
                                          F.lit(False)).cast("int")).alias("kept")))
    agg = per_customer.agg(F.coalesce(F.sum("at_start"), F.lit(0)).cast("long").alias("customers_start"),
                           F.coalesce(F.sum("at_end"), F.lit(0)).cast("long").alias("customers_end"),
                           F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("customers_retained"))
    return agg.select(
        F.lit(to_date_value(period_start).isoformat()).alias("period_start"),
        F.lit(to_date_value(period_end).isoformat()).alias("period_end"),
        "customers_start", "customers_end", "customers_retained",
        F.when(F.col("customers_start") == 0, F.lit(0.0))
         .otherwise(F.col("customers_retained") / F.col("customers_start")).alias("retention_rate"))


RETENTION_RATE_SQL = """
WITH c AS (
  SELECT
    count(DISTINCT CASE WHEN start_date <= DATE '2023-01-01' AND (end_date IS NULL OR end_date >= DATE '2023-01-01') THEN customer_id END) AS s,
    count(DISTINCT CASE WHEN start_date <= DATE '2023-12-31' AND (end_date IS NULL OR end_date >= DATE '2023-12-31') THEN customer_id END) AS e,
    count(DISTINCT CASE WHEN start_date <= DATE '2023-01-01' AND (end_date IS NULL OR end_date >= DATE '2023-12-31') THEN customer_id END) AS r
  FROM prv_service_assignments)
SELECT '2023-01-01' AS period_start, '2023-12-31' AS period_end,
       s AS customers_start, e AS customers_end, r AS customers_retained,
       CASE WHEN s = 0 THEN 0.0 ELSE r::DOUBLE / s END AS retention_rate
FROM c
"""


def run_customer_retention_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_rate(read_source(spark, base_dir, "prv_service_assignments"))


# ----------------------------------------------------------- Lifetime value
def lifetime_value(customers: DataFrame, invoices: DataFrame, as_of=AS_OF) -> DataFrame:
    """All-time revenue per month of age, projected over 24 months.

    Age counts month boundaries from ``created_at``.  A customer row present
    k times counts every invoice k times, as a row-level join would; here
    invoices are summed per customer first and multiplied by k, so the join
    never fans out.
    """
    a = lit_date(as_of)
    inv = (invoices.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.sum("total_amount").alias("inv_sum")))
    cust = (customers.groupBy("customer_id", "created_at").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("customer_age_months", months_diff(F.col("created_at"), a).cast("long"))
            .filter(F.col("created_at").isNotNull() & (F.col("customer_age_months") > 0)))
    joined = cust.join(inv, "customer_id", "left")
    total = (F.col("inv_sum") * F.col("copies")).cast(REVENUE)
    return (joined.withColumn("total_revenue", total)
            .select("customer_id",
                    F.when(F.col("total_revenue") == 0, F.lit(0.0))
                     .otherwise(F.col("total_revenue").cast("double") / F.col("customer_age_months") * 24)
                     .alias("lifetime_value"),
                    "total_revenue", "customer_age_months"))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH paid AS (SELECT customer_id, sum(total_amount) AS amount FROM bil_invoices GROUP BY ALL)
SELECT customer_id, if(revenue = 0, 0.0, revenue::DOUBLE / age * 24) AS lifetime_value,
       revenue::DECIMAL(28,2) AS total_revenue, age AS customer_age_months
FROM (SELECT c.customer_id, any_value(amount) * count(*) AS revenue,
             date_diff('month', c.created_at::DATE, DATE '2024-07-01') AS age
      FROM crm_customers c LEFT JOIN paid ON paid.customer_id = c.customer_id
      GROUP BY c.customer_id, c.created_at)
WHERE age > 0
"""


def run_customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifetime_value(read_source(spark, base_dir, "crm_customers"),
                          read_source(spark, base_dir, "bil_invoices"))


# --------------------------------------------------------- Acquisition cost
def acquisition_cost(campaigns: DataFrame, targets: DataFrame, corrected: bool = False) -> DataFrame:
    """Total campaign budget over distinct responding customers.

    As written, the budget is summed after a left join to the targets, so a
    campaign's budget counts once per target row (and once with none).
    ``corrected=True`` counts each campaign row once.  Targets are reduced
    per campaign before meeting the (fixed, 40-row) campaign catalogue.
    """
    per_campaign = (targets.filter(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_targets")))
    camp = campaigns.select("campaign_id", "budget")
    weight = F.lit(1) if corrected else F.greatest(F.coalesce(F.col("n_targets"), F.lit(0)), F.lit(1))
    budget = (camp.join(per_campaign, "campaign_id", "left")
              .agg(F.sum(F.col("budget") * weight).cast(REVENUE).alias("total_budget")))
    known = camp.select("campaign_id").filter(F.col("campaign_id").isNotNull()).distinct()
    acquired = (targets.filter(F.col("response_flag") & F.col("customer_id").isNotNull())
                .join(known, "campaign_id", "left_semi")
                .agg(F.count_distinct("customer_id").alias("acquired_customers")))
    out = with_scalars(budget, acquired)
    return out.select(
        "total_budget", "acquired_customers",
        F.when(F.col("acquired_customers") == 0, F.lit(None).cast("double"))
         .otherwise(F.col("total_budget").cast("double") / F.col("acquired_customers"))
         .alias("customer_acquisition_cost"))


CUSTOMER_ACQUISITION_COST_SQL = """
SELECT *, total_budget::DOUBLE / nullif(acquired_customers, 0) AS customer_acquisition_cost
FROM (SELECT sum(budget * greatest(1, coalesce(n, 0)))::DECIMAL(28,2) AS total_budget
      FROM mkt_campaigns LEFT JOIN (SELECT campaign_id, count(*) AS n FROM mkt_campaign_targets GROUP BY ALL)
      USING (campaign_id)),
     (SELECT count(DISTINCT customer_id) AS acquired_customers FROM mkt_campaign_targets
      WHERE response_flag AND campaign_id IN (SELECT campaign_id FROM mkt_campaigns))
"""


def run_customer_acquisition_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisition_cost(read_source(spark, base_dir, "mkt_campaigns"),
                            read_source(spark, base_dir, "mkt_campaign_targets"))


# ---------------------------------------------------------- Service adoption
def service_adoption(services: DataFrame, customers: DataFrame, assignments: DataFrame,
                     period_start="2023-01-01", period_end="2023-12-31") -> DataFrame:
    """Per catalogue service: customers with an Active assignment of it over
    all Active customers (the numerator ignores the customer's own status,
    so the rate can exceed 1).  The period is echoed and filters nothing."""
    total = (customers.filter(F.col("status") == "Active")
             .agg(F.count_distinct("customer_id").alias("total_customers")))
    using = (assignments.filter((F.col("status") == "Active") & F.col("service_id").isNotNull())
             .groupBy("service_id").agg(F.count_distinct("customer_id").alias("customers_using_service")))
    catalogue = services.select("service_id", "service_name").distinct()
    out = with_scalars(catalogue.join(using, "service_id", "left"), total)
    return out.select(
        "service_id", "service_name", "total_customers",
        F.coalesce("customers_using_service", F.lit(0)).cast("long").alias("customers_using_service"),
        F.when(F.col("total_customers") == 0, F.lit(0.0))
         .otherwise(F.coalesce("customers_using_service", F.lit(0)) / F.col("total_customers"))
         .alias("adoption_rate"),
        F.lit(to_date_value(period_start).isoformat()).alias("period_start"),
        F.lit(to_date_value(period_end).isoformat()).alias("period_end"))


SERVICE_ADOPTION_RATE_SQL = """
SELECT *, if(total_customers = 0, 0.0, customers_using_service::DOUBLE / total_customers) AS adoption_rate,
       '2023-01-01' AS period_start, '2023-12-31' AS period_end
FROM (SELECT s.service_id, s.service_name,
             (SELECT count(DISTINCT customer_id) FROM crm_customers WHERE status = 'Active') AS total_customers,
             count(DISTINCT a.customer_id) AS customers_using_service
      FROM prv_services s LEFT JOIN prv_service_assignments a ON a.service_id = s.service_id AND a.status = 'Active'
      GROUP BY s.service_id, s.service_name)
"""


def run_service_adoption_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_adoption(read_source(spark, base_dir, "prv_services"),
                            read_source(spark, base_dir, "crm_customers"),
                            read_source(spark, base_dir, "prv_service_assignments"))


# ------------------------------------------------------------ Orphan check
def invoice_orphan_customers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct invoiced customer ids (NULL included) with no customer row."""
    ids = invoices.select("customer_id").distinct()
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.join(known, "customer_id", "left_anti")


INVOICE_ORPHAN_CUSTOMERS_SQL = """
SELECT DISTINCT i.customer_id FROM bil_invoices i
WHERE i.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.customer_id = i.customer_id)
"""


def run_invoice_orphan_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_orphan_customers(read_source(spark, base_dir, "bil_invoices"),
                                    read_source(spark, base_dir, "crm_customers"))
