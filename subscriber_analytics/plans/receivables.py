"""Invoices over time: how fast they are paid, what is still owed, and which
customer version was in force when they were issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.operators.ordered import grouped_quantiles
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source

MONEY = "decimal(28,2)"


def invoice_payment_latency(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice month, the distribution of days from invoice to first payment.

    Payments of an invoice that share a transaction id are gateway retries and
    count once, on their first date.
    """
    dated = (invoices.filter(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy("invoice_id").agg(F.min("invoice_date").alias("invoice_date")))
    tries = (payments.filter(F.col("invoice_id").isNotNull() & F.col("payment_date").isNotNull())
             .groupBy("invoice_id", "transaction_id")
             .agg(F.min("payment_date").alias("paid"), F.count(F.lit(1)).alias("n")))
    paid = tries.groupBy("invoice_id").agg(
        F.min("paid").alias("first_paid"),
        F.sum(F.when(F.col("transaction_id").isNull(), F.col("n")).otherwise(1)).alias("payments"))
    days = dated.join(paid, "invoice_id", "left").select(
        F.trunc("invoice_date", "month").alias("invoice_month"), "payments",
        F.datediff("first_paid", "invoice_date").alias("days"))
    spread = grouped_quantiles(days, ["invoice_month"], "days", {"median_days": 0.5, "p90_days": 0.9}, bucket_width=30)
    months = days.groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("invoices"), F.count("days").alias("paid_invoices"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"), F.min("days").alias("min_days"),
        F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    return months.join(spread, "invoice_month", "left").select(
        "invoice_month", "invoices", "paid_invoices", "payments", "min_days", "mean_days", "median_days", "p90_days",
        "max_days")


INVOICE_PAYMENT_LATENCY_SQL = """
WITH i AS (SELECT invoice_id, min(invoice_date) AS d FROM bil_invoices
           WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1),
t AS (SELECT invoice_id, min(payment_date) AS p FROM bil_payments
      WHERE payment_date IS NOT NULL AND transaction_id IS NOT NULL GROUP BY invoice_id, transaction_id
      UNION ALL SELECT invoice_id, payment_date FROM bil_payments WHERE payment_date IS NOT NULL AND transaction_id IS NULL),
p AS (SELECT invoice_id, min(p) AS p, count(*) AS n FROM t GROUP BY 1),
j AS (SELECT date_trunc('month', d)::DATE AS invoice_month, n, p - d AS days FROM i LEFT JOIN p USING (invoice_id))
SELECT invoice_month, count(*) AS invoices, count(days) AS paid_invoices, coalesce(sum(n), 0)::BIGINT AS payments,
  min(days)::INT AS min_days, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
  quantile_cont(days, 0.9) AS p90_days, max(days)::INT AS max_days
FROM j GROUP BY 1
"""

# Upper limits, in days overdue, of the ageing bands and their column names.
AGE_BANDS = ((0, "not_due"), (30, "due_1_30"), (60, "due_31_60"), (90, "due_61_90"), (None, "due_over_90"))


def receivables_aging(invoices: DataFrame, payments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Open balance per customer at ``as_of``, split by days overdue.

    An invoice counts by its latest row, a retried payment once.
    """
    a = lit_date(as_of)
    order = ("updated_at", "due_date", "total_amount", "customer_id", "status", "invoice_date")
    latest = (invoices.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
              .agg(F.max(F.struct(*order)).alias("r")).select("invoice_id", "r.*")
              .filter((F.col("invoice_date") < a) & F.col("status").isin("Issued", "Overdue")))
    tries = (payments.filter(F.col("invoice_id").isNotNull() & (F.col("payment_date") < a))
             .groupBy("invoice_id", "transaction_id").agg(F.max("amount").alias("once"), F.sum("amount").alias("all")))
    amount = F.when(F.col("transaction_id").isNull(), F.col("all")).otherwise(F.col("once"))
    paid = tries.groupBy("invoice_id").agg(F.sum(amount).alias("paid"))
    balance = F.coalesce("total_amount", F.lit(0)) - F.coalesce("paid", F.lit(0))
    owed = (latest.join(paid, "invoice_id", "left").withColumn("balance", balance.cast(MONEY))
            .filter(F.col("balance") > 0)
            .withColumn("overdue", F.coalesce(F.datediff(a, "due_date"), F.lit(0))))
    band = F.lit(AGE_BANDS[-1][1])
    for limit, name in reversed(AGE_BANDS[:-1]):
        band = F.when(F.col("overdue") <= limit, name).otherwise(band)
    return owed.withColumn("band", band).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), F.sum("balance").cast(MONEY).alias("total_due"),
        *[F.sum(F.when(F.col("band") == name, F.col("balance")).otherwise(0)).cast(MONEY).alias(name)
          for _, name in AGE_BANDS])


RECEIVABLES_AGING_SQL = """
WITH i AS (SELECT * FROM bil_invoices WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC NULLS LAST, due_date DESC NULLS LAST,
    total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST, invoice_date DESC NULLS LAST) = 1),
t AS (SELECT invoice_id, max(amount) AS amount FROM bil_payments
      WHERE payment_date < DATE '2024-07-01' AND transaction_id IS NOT NULL GROUP BY invoice_id, transaction_id
      UNION ALL SELECT invoice_id, amount FROM bil_payments WHERE payment_date < DATE '2024-07-01' AND transaction_id IS NULL),
p AS (SELECT invoice_id, sum(amount) AS paid FROM t GROUP BY 1),
b AS (SELECT customer_id, coalesce(total_amount, 0) - coalesce(paid, 0) AS balance,
        coalesce(DATE '2024-07-01' - due_date, 0) AS late
      FROM i LEFT JOIN p USING (invoice_id) WHERE invoice_date < DATE '2024-07-01' AND status IN ('Issued', 'Overdue'))
SELECT customer_id, count(*) AS open_invoices, sum(balance)::DECIMAL(28,2) AS total_due,
  coalesce(sum(balance) FILTER (WHERE late <= 0), 0)::DECIMAL(28,2) AS not_due,
  coalesce(sum(balance) FILTER (WHERE late BETWEEN 1 AND 30), 0)::DECIMAL(28,2) AS due_1_30,
  coalesce(sum(balance) FILTER (WHERE late BETWEEN 31 AND 60), 0)::DECIMAL(28,2) AS due_31_60,
  coalesce(sum(balance) FILTER (WHERE late BETWEEN 61 AND 90), 0)::DECIMAL(28,2) AS due_61_90,
  coalesce(sum(balance) FILTER (WHERE late > 90), 0)::DECIMAL(28,2) AS due_over_90
FROM b WHERE balance > 0 GROUP BY customer_id
"""


def invoice_customer_version(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Every invoice with the segment and tier its customer had at the end of its date.

    Versions are looked up once per customer and invoice date, so a customer's
    window holds at most one row per day and version; before the first
    version, that one applies.
    """
    versions = (customers.filter(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
                .groupBy("customer_id", F.col("updated_at").alias("at"))
                .agg(F.max(F.struct("customer_segment", "customer_tier")).alias("v"))
                .select("customer_id", "at", F.struct(F.col("at").alias("version_from"), "v.*").alias("version")))
    days = (invoices.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
            .select("customer_id", "invoice_date").distinct()
            .withColumn("at", F.date_add("invoice_date", 1).cast("timestamp_ntz")))
    # A version written exactly at midnight belongs to the next day, so days sort first.
    per_customer = Window.partitionBy("customer_id")
    in_time = per_customer.orderBy("at", F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    looked_up = (days.unionByName(versions, allowMissingColumns=True)
                 .withColumn("found", F.coalesce(F.last("version", ignorenulls=True).over(in_time),
                                                 F.min("version").over(per_customer)))
                 .filter(F.col("invoice_date").isNotNull()).select("customer_id", "invoice_date", "found.*"))
    return (invoices.select("invoice_id", "customer_id", "invoice_date", "total_amount")
            .join(looked_up, ["customer_id", "invoice_date"], "left")
            .select("invoice_id", "customer_id", "invoice_date", "total_amount", "version_from", "customer_segment",
                    "customer_tier"))


INVOICE_CUSTOMER_VERSION_SQL = """
WITH v AS (SELECT customer_id, updated_at, customer_segment, customer_tier FROM crm_customers
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
    ORDER BY customer_segment DESC NULLS LAST, customer_tier DESC NULLS LAST) = 1),
r AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) = 1
        THEN TIMESTAMP '0001-01-01' ELSE updated_at END AS since,
        lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS until FROM v)
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total_amount, r.updated_at AS version_from, r.customer_segment, r.customer_tier
FROM bil_invoices i LEFT JOIN r ON r.customer_id = i.customer_id
  AND r.since < (i.invoice_date + 1)::TIMESTAMP AND (r.until IS NULL OR r.until >= (i.invoice_date + 1)::TIMESTAMP)
"""


def run_invoice_payment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_payment_latency(read_source(spark, base_dir, "bil_invoices"),
                                   read_source(spark, base_dir, "bil_payments"))


def run_receivables_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables_aging(read_source(spark, base_dir, "bil_invoices"), read_source(spark, base_dir, "bil_payments"))


def run_invoice_customer_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_customer_version(read_source(spark, base_dir, "bil_invoices"),
                                    read_source(spark, base_dir, "crm_customers"))
