"""Silver layer: cleaned dimensions and facts built from the raw sources.

Invalid rows are dropped silently.  A NULL fails a validity predicate
unless the rule says the column is nullable.  These functions reproduce the
project's own filters, including two that remove useful rows (unresolved
tickets only, and campaign targets without a response value); the conformed
star in :mod:`subscriber_analytics.plans.star` relaxes them.

Scale notes: dimension joins are equi-joins on the natural key and facts
are narrow filters and projections, so the silver layer costs one scan per
source plus one shuffle per join key.  Campaigns are numbered in sorted
ranges, so no task holds the whole catalogue.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import date_key, full_match, in_domain, lit_date, round_half_up
from subscriber_analytics.functions.keys import id_key, surrogate_key
from subscriber_analytics.operators.ordered import number_rows
from subscriber_analytics.session import AS_OF, input_tag, work_dir
from subscriber_analytics.sources.bronze import read_source
from subscriber_analytics.sources.staging import write_fact

# Day calendar covered by the date dimension that facts look their keys up in.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

EMAIL_LIKE = "%@%.%"
PHONE_DASHED = r"\d{3}-\d{3}-\d{4}"
ZIP_US = r"\d{5}(-\d{4})?"
COUNTRY_ISO2 = "[A-Z]{2}"
CURRENCY_ISO3 = "[A-Z]{3}"


def _nullable(c: str, predicate):
    return F.col(c).isNull() | predicate


# ------------------------------------------------------------- dimensions
def dim_customer(customers: DataFrame, accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Valid customers left-joined to their billing accounts.

    Grain is customer row x account: copies and versions repeat.  Filters
    run after the join, so a customer whose only account is invalid drops
    out.
    """
    a = lit_date(as_of)
    acc = accounts.select("customer_id", "account_type", "creation_date", "account_balance",
                          "billing_address", "shipping_address")
    j = customers.join(acc, "customer_id", "left")
    keep = (F.col("customer_id").isNotNull()
            & in_domain("customer_segment", D.CUSTOMER_SEGMENTS)
            & in_domain("customer_tier", D.CUSTOMER_TIERS)
            & in_domain("status", D.CUSTOMER_STATUSES)
            & (F.col("start_date") <= a)
            & _nullable("email", F.col("email").like(EMAIL_LIKE))
            & _nullable("phone", full_match("phone", PHONE_DASHED))
            & _nullable("zip_code", full_match("zip_code", ZIP_US))
            & _nullable("country", full_match("country", COUNTRY_ISO2))
            & _nullable("account_type", F.col("account_type").isin(list(D.ACCOUNT_TYPES)))
            & _nullable("creation_date", F.col("creation_date") <= a))
    return j.filter(keep).select(
        surrogate_key("customer_id").alias("customer_sk"), "customer_id",
        F.trim("first_name").alias("first_name"), F.trim("middle_name").alias("middle_name"),
        F.trim("last_name").alias("last_name"), "email", "phone", "date_of_birth",
        "address_line1", "address_line2", "city", "state", "zip_code", "country",
        "customer_segment", "customer_tier", "start_date", "status", "account_type",
        "creation_date", "account_balance", "billing_address", "shipping_address",
        F.col("start_date").alias("effective_date"), F.lit(None).cast("date").alias("end_date"))


DIM_CUSTOMER_SQL = """
SELECT md5(CAST(c.customer_id AS VARCHAR)) AS customer_sk, c.customer_id,
       trim(c.first_name, ' ') AS first_name, trim(c.middle_name, ' ') AS middle_name, trim(c.last_name, ' ') AS last_name,
       c.email, c.phone, c.date_of_birth, c.address_line1, c.address_line2, c.city, c.state, c.zip_code, c.country,
       c.customer_segment, c.customer_tier, c.start_date, c.status, a.account_type, a.creation_date,
       a.account_balance, a.billing_address, a.shipping_address, c.start_date AS effective_date, CAST(NULL AS DATE) AS end_date
FROM crm_customers c LEFT JOIN crm_accounts a ON c.customer_id = a.customer_id
WHERE c.customer_id IS NOT NULL
  AND c.customer_segment IN ('Residential','SMB','Enterprise','Government')
  AND c.customer_tier IN ('Bronze','Silver','Gold','Platinum')
  AND c.status IN ('Active','Inactive','Suspended','Closed')
  AND c.start_date <= DATE '2024-07-01'
  AND (c.email IS NULL OR c.email LIKE '%@%.%')
  AND (c.phone IS NULL OR regexp_full_match(c.phone, '\\d{3}-\\d{3}-\\d{4}'))
  AND (c.zip_code IS NULL OR regexp_full_match(c.zip_code, '\\d{5}(-\\d{4})?'))
  AND (c.country IS NULL OR regexp_full_match(c.country, '[A-Z]{2}'))
  AND (a.account_type IS NULL OR a.account_type IN ('Individual','Business','Government'))
  AND (a.creation_date IS NULL OR a.creation_date <= DATE '2024-07-01')
"""


def dim_service(services: DataFrame) -> DataFrame:
    """Valid catalogue services with a hashed key and a trimmed name."""
    keep = (F.col("service_id").isNotNull() & in_domain("service_type", D.SERVICE_TYPES)
            & (F.col("monthly_cost") >= 0) & F.col("active_flag").isNotNull())
    return services.filter(keep).select(
        id_key("service_id").alias("service_sk"), "service_id",
        F.trim("service_name").alias("service_name"), "service_type", "description",
        "monthly_cost", "active_flag", "provisioning_team")


DIM_SERVICE_SQL = """
SELECT md5(CAST(service_id AS VARCHAR)) AS service_sk, service_id, trim(service_name, ' ') AS service_name,
       service_type, description, monthly_cost, active_flag, provisioning_team
FROM prv_services
WHERE service_id IS NOT NULL AND service_type IN ('Internet','Voice','TV','Mobile')
  AND monthly_cost >= 0 AND active_flag IS NOT NULL
"""


def title_case_words(c: str):
    """Upper-case the first letter of each space-separated word, lower the rest."""
    return F.initcap(F.col(c))


# Campaigns are numbered by id; the other columns only break ties between
# repeated ids, so the numbering is reproducible.
_CAMPAIGN_ORDER = ("campaign_id", "name", "campaign_type", "objective", "target_audience",
                   "conversion_goal", "start_date", "end_date", "budget")


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """Valid campaigns with title-cased names and a gapless key from 1.

    The key numbers rows by campaign id, and rows with the same id by their
    other columns.
    """
    keep = (F.col("campaign_id").isNotNull() & in_domain("campaign_type", D.CAMPAIGN_TYPES)
            & (F.col("start_date") <= F.col("end_date")) & (F.col("budget") >= 0))
    numbered = number_rows(campaigns.filter(keep), [], list(_CAMPAIGN_ORDER), "_number")
    return numbered.select(
        (F.col("_number") + 1).cast("int").alias("campaign_sk"),
        "campaign_id", F.trim(title_case_words("name")).alias("name"), "campaign_type",
        "objective", "target_audience", "conversion_goal", "start_date", "end_date", "budget")


DIM_CAMPAIGN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY campaign_id, name, campaign_type, objective, target_audience,
                                   conversion_goal, start_date, end_date, budget) AS INTEGER) AS campaign_sk, campaign_id,
       trim(array_to_string(list_transform(string_split(lower(name), ' '),
            lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), ' ') AS name,
       campaign_type, objective, target_audience, conversion_goal, start_date, end_date, budget
FROM mkt_campaigns
WHERE campaign_id IS NOT NULL AND campaign_type IN ('Email','SMS','Social Media','Direct Mail')
  AND start_date <= end_date AND budget >= 0
"""


def _ticket_valid():
    return (F.col("ticket_id").isNotNull() & F.col("created_date").isNotNull()
            & in_domain("status", D.TICKET_STATUSES) & in_domain("priority", D.TICKET_PRIORITIES)
            & in_domain("channel_of_contact", D.TICKET_CHANNELS))


def dim_support_ticket(tickets: DataFrame, unresolved_only: bool = True) -> DataFrame:
    """Valid tickets keyed by the hash of their id.

    As the project filters it, only tickets without a resolution time stay
    (``unresolved_only=True``); the conformed star keeps resolved ones too.
    """
    keep = _ticket_valid()
    if unresolved_only:
        keep = keep & F.col("resolution_date").isNull()
    return tickets.filter(keep).select(
        id_key("ticket_id").alias("ticket_key"), "ticket_id", "customer_id", "created_date",
        "status", "priority", "subject", "description", "channel_of_contact", "assigned_agent",
        "resolution_date")


DIM_SUPPORT_TICKET_SQL = """
SELECT md5(CAST(ticket_id AS VARCHAR)) AS ticket_key, ticket_id, customer_id, created_date, status, priority,
       subject, description, channel_of_contact, assigned_agent, resolution_date
FROM sup_tickets
WHERE ticket_id IS NOT NULL AND created_date IS NOT NULL
  AND status IN ('Open','In Progress','Pending Customer','Resolved','Closed')
  AND priority IN ('Low','Medium','High','Critical')
  AND channel_of_contact IN ('Phone','Email','Chat','Web Form')
  AND resolution_date IS NULL
"""


# ------------------------------------------------------------------ facts
def valid_invoices(invoices: DataFrame) -> DataFrame:
    keep = (F.col("invoice_id").isNotNull() & (F.col("total_amount") >= 0)
            & (F.col("tax_amount") >= 0) & full_match("currency_code", CURRENCY_ISO3)
            & in_domain("status", D.INVOICE_STATUSES))
    return invoices.filter(keep)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Payments collapsed per invoice: first date, total, greatest method and id."""
    return payments.groupBy("invoice_id").agg(
        F.min("payment_date").alias("payment_date"), F.sum("amount").alias("payment_amount"),
        F.max("payment_method").alias("payment_method"), F.max("transaction_id").alias("transaction_id"))


def fact_billing(invoices: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per valid invoice line, with invoice amounts and payments.

    Invoices, items and the payment summary are all partitioned on the
    invoice id, so the two joins share one exchange per input.
    """
    inv = valid_invoices(invoices).select(
        "invoice_id", "customer_id", "invoice_date", "due_date",
        F.round("total_amount", 2).cast("decimal(18,2)").alias("total_amount"),
        F.round("tax_amount", 2).cast("decimal(18,2)").alias("tax_amount"),
        "discount_amount", "currency_code", "status")
    item_ok = (F.col("invoice_id").isNotNull() & (F.col("quantity") >= 0) & (F.col("unit_price") >= 0)
               & (F.col("tax_rate") >= 0) & (F.col("discount_rate") >= 0) & (F.col("line_total") >= 0))
    itm = items.filter(F.coalesce(item_ok, F.lit(False))).select(
        "invoice_id", "item_code", "quantity", "unit_price", "tax_rate", "discount_rate", "line_total")
    pay = payment_summary(payments)
    j = inv.join(itm, "invoice_id").join(pay, "invoice_id", "left")
    return j.select(
        "invoice_id", "customer_id", F.col("invoice_date").alias("invoice_date_key"),
        F.col("due_date").alias("due_date_key"), "total_amount", "tax_amount", "discount_amount",
        F.coalesce("payment_amount", F.lit(0)).cast("decimal(28,2)").alias("payment_amount"),
        "currency_code", "status", "item_code", "quantity", "unit_price", "tax_rate",
        "discount_rate", "line_total", F.col("payment_date").alias("payment_date_key"),
        "payment_method", "transaction_id")


FACT_BILLING_SQL = """
WITH inv AS (
  SELECT * FROM bil_invoices
  WHERE invoice_id IS NOT NULL AND total_amount >= 0 AND tax_amount >= 0
    AND regexp_full_match(currency_code, '[A-Z]{3}') AND status IN ('Issued','Paid','Overdue','Cancelled')),
itm AS (
  SELECT * FROM bil_invoice_items
  WHERE invoice_id IS NOT NULL AND quantity >= 0 AND unit_price >= 0 AND tax_rate >= 0
    AND discount_rate >= 0 AND line_total >= 0),
pay AS (
  SELECT invoice_id, min(payment_date) AS payment_date, sum(amount) AS amount,
         max(payment_method) AS payment_method, max(transaction_id) AS transaction_id
  FROM bil_payments GROUP BY invoice_id)
SELECT inv.invoice_id, inv.customer_id, inv.invoice_date AS invoice_date_key, inv.due_date AS due_date_key,
       CAST(round(inv.total_amount, 2) AS DECIMAL(18,2)) AS total_amount,
       CAST(round(inv.tax_amount, 2) AS DECIMAL(18,2)) AS tax_amount, inv.discount_amount,
       CAST(coalesce(pay.amount, 0) AS DECIMAL(28,2)) AS payment_amount, inv.currency_code, inv.status,
       itm.item_code, itm.quantity, itm.unit_price, itm.tax_rate, itm.discount_rate, itm.line_total,
       pay.payment_date AS payment_date_key, pay.payment_method, pay.transaction_id
FROM inv JOIN itm ON inv.invoice_id = itm.invoice_id LEFT JOIN pay ON inv.invoice_id = pay.invoice_id
"""


def in_calendar(c: str):
    return F.col(c).between(lit_date(CALENDAR_START), lit_date(CALENDAR_END))


def fact_service_assignment(assignments: DataFrame) -> DataFrame:
    """Assignments with integer start and end date keys from the day calendar.

    The calendar is a fixed, gap-free day range, so its lookup is the same
    as computing ``yyyyMMdd`` for dates inside the range: no join needed.
    """
    keep = (F.col("assignment_id").isNotNull() & F.col("service_id").isNotNull()
            & F.col("customer_id").isNotNull() & in_calendar("start_date"))
    return assignments.filter(keep).select(
        "assignment_id", "service_id", "customer_id",
        date_key("start_date", None).alias("start_date_key"),
        F.when(in_calendar("end_date"), date_key("end_date", None)).alias("end_date_key"),
        "status", "provisioning_status")


FACT_SERVICE_ASSIGNMENT_SQL = """
SELECT assignment_id, service_id, customer_id,
       CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_date_key,
       CASE WHEN end_date BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(end_date, '%Y%m%d') AS INTEGER) END AS end_date_key,
       status, provisioning_status
FROM prv_service_assignments
WHERE assignment_id IS NOT NULL AND service_id IS NOT NULL AND customer_id IS NOT NULL
  AND start_date BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
"""


def fact_network_usage(usage: DataFrame) -> DataFrame:
    """Valid meter reads; volume rounded half up to 2 places, units as recorded."""
    keep = (F.col("usage_id").isNotNull() & F.col("assignment_id").isNotNull()
            & F.col("usage_date").isNotNull() & in_domain("usage_type", D.USAGE_TYPES)
            & in_domain("usage_unit", D.USAGE_UNITS) & (F.col("data_consumed") >= 0)
            & (F.col("usage_peak") >= 0) & (F.col("usage_cost") >= 0))
    return usage.filter(keep).select(
        "usage_id", "assignment_id", F.col("usage_date").alias("usage_date_key"), "usage_type",
        round_half_up("data_consumed", 2).cast("decimal(18,2)").alias("data_consumed"),
        "usage_unit", "usage_peak", "usage_cost")


FACT_NETWORK_USAGE_SQL = """
SELECT usage_id, assignment_id, usage_date AS usage_date_key, usage_type,
       CAST(round(data_consumed, 2) AS DECIMAL(18,2)) AS data_consumed, usage_unit, usage_peak, usage_cost
FROM nwk_usage
WHERE usage_id IS NOT NULL AND assignment_id IS NOT NULL AND usage_date IS NOT NULL
  AND usage_type IN ('Upload','Download','Total') AND usage_unit IN ('KB','MB','GB','TB')
  AND data_consumed >= 0 AND usage_peak >= 0 AND usage_cost >= 0
"""


def valid_outages(outages: DataFrame) -> DataFrame:
    keep = (F.col("outage_id").isNotNull() & (F.col("impacted_customers_count") >= 0)
            & in_domain("outage_type", D.OUTAGE_TYPES))
    return outages.filter(keep)


def fact_network_outage(outages: DataFrame) -> DataFrame:
    """Valid Planned and Unplanned outages with their start and end times."""
    return valid_outages(outages).select(
        "outage_id", "assignment_id", F.col("start_time").alias("start_time_key"),
        F.col("end_time").alias("end_time_key"), "outage_type", "region",
        "impacted_customers_count", "cause", "resolution")


FACT_NETWORK_OUTAGE_SQL = """
SELECT outage_id, assignment_id, start_time AS start_time_key, end_time AS end_time_key, outage_type,
       region, impacted_customers_count, cause, resolution
FROM nwk_outages
WHERE outage_id IS NOT NULL AND impacted_customers_count >= 0 AND outage_type IN ('Planned','Unplanned')
"""


def fact_support_interaction(tickets: DataFrame) -> DataFrame:
    """Ticket creation and resolution date keys and whole seconds to resolve."""
    keep = F.col("ticket_id").isNotNull() & F.col("created_date").isNotNull()
    return tickets.filter(keep).select(
        "ticket_id", "customer_id", date_key("created_date", None).alias("created_date_key"),
        date_key("resolution_date", None).alias("resolution_date_key"),
        F.timestamp_diff("SECOND", F.col("created_date"), F.col("resolution_date"))
         .cast("long").alias("time_to_resolution_seconds"))


FACT_SUPPORT_INTERACTION_SQL = """
SELECT ticket_id, customer_id, CAST(strftime(created_date, '%Y%m%d') AS INTEGER) AS created_date_key,
       CAST(strftime(resolution_date, '%Y%m%d') AS INTEGER) AS resolution_date_key,
       CAST(trunc((epoch_us(resolution_date) - epoch_us(created_date)) / 1000000.0) AS BIGINT) AS time_to_resolution_seconds
FROM sup_tickets WHERE ticket_id IS NOT NULL AND created_date IS NOT NULL
"""


def fact_campaign_response(targets: DataFrame, uncontacted_only: bool = True) -> DataFrame:
    """Valid campaign targets.

    As the project filters it, only targets with no contact date and no
    response value stay (``uncontacted_only=True``); the conformed star keeps
    responders too.
    """
    keep = (F.col("target_id").isNotNull() & F.col("campaign_id").isNotNull()
            & F.col("customer_id").isNotNull() & F.col("assigned_date").isNotNull()
            & in_domain("status", D.TARGET_STATUSES) & in_domain("channel", D.TARGET_CHANNELS))
    if uncontacted_only:
        keep = keep & F.col("last_contact_date").isNull() & F.col("response_flag").isNull()
    return targets.filter(keep).select(
        "target_id", "campaign_id", "customer_id",
        date_key("assigned_date", None).alias("assigned_date_key"), "status",
        date_key("last_contact_date", None).alias("last_contact_date_key"), "channel",
        "response_flag")


FACT_CAMPAIGN_RESPONSE_SQL = """
SELECT target_id, campaign_id, customer_id, CAST(strftime(assigned_date, '%Y%m%d') AS INTEGER) AS assigned_date_key,
       status, CAST(NULL AS INTEGER) AS last_contact_date_key, channel, response_flag
FROM mkt_campaign_targets
WHERE target_id IS NOT NULL AND campaign_id IS NOT NULL AND customer_id IS NOT NULL AND assigned_date IS NOT NULL
  AND last_contact_date IS NULL AND response_flag IS NULL
  AND status IN ('Targeted','Contacted','Converted','Unsubscribed')
  AND channel IN ('Email','SMS','Phone','Direct Mail')
"""


# -------------------------------------------------------------- run forms
def run_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_customer(read_source(spark, base_dir, "crm_customers"),
                        read_source(spark, base_dir, "crm_accounts"))


def run_dim_service(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_service(read_source(spark, base_dir, "prv_services"))


def run_dim_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_campaign(read_source(spark, base_dir, "mkt_campaigns"))


def run_dim_support_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_support_ticket(read_source(spark, base_dir, "sup_tickets"))


def _new_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder of this run alone, so that results of earlier runs stay readable."""
    return work_dir(spark, "silver", input_tag(base_dir), name, uuid4().hex)


def _written(df: DataFrame, path: str, month_of: str, **kw) -> DataFrame:
    """Write ``df`` partitioned by the month of ``month_of``; read it back."""
    cols = df.columns
    staged = df.withColumn("month", F.date_format(F.col(month_of), "yyyy-MM"))
    back = write_fact(staged, path, partition_by=["month"], **kw)
    return back.select(*cols)


def run_fact_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing fact, written partitioned by invoice month."""
    df = fact_billing(read_source(spark, base_dir, "bil_invoices"),
                      read_source(spark, base_dir, "bil_invoice_items"),
                      read_source(spark, base_dir, "bil_payments"))
    return _written(df, _new_folder(spark, base_dir, "fact_billing"), "invoice_date_key",
                    cluster_by=["invoice_id"])


def run_fact_service_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-assignment fact, written partitioned by start month."""
    df = fact_service_assignment(read_source(spark, base_dir, "prv_service_assignments"))
    staged = df.withColumn("start_month", (F.col("start_date_key") / 100).cast("int"))
    back = write_fact(staged, _new_folder(spark, base_dir, "fact_service_assignment"),
                      partition_by=["start_month"], cluster_by=["customer_id"])
    return back.select(*df.columns)


def run_fact_network_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network-usage fact, written partitioned by usage month."""
    df = fact_network_usage(read_source(spark, base_dir, "nwk_usage"))
    return _written(df, _new_folder(spark, base_dir, "fact_network_usage"), "usage_date_key",
                    cluster_by=["assignment_id"])


def run_fact_network_outage(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_network_outage(read_source(spark, base_dir, "nwk_outages"))


def run_fact_support_interaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_support_interaction(read_source(spark, base_dir, "sup_tickets"))


def run_fact_campaign_response(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_campaign_response(read_source(spark, base_dir, "mkt_campaign_targets"))


# ------------------------------------------- dimensions of optional sources
def dim_opportunity(opportunities: DataFrame) -> DataFrame:
    """Valid sales opportunities: known stage, amount >= 0, probability in
    [0, 1] and a close date; keyed by the hash of the id."""
    keep = (F.col("opportunity_id").isNotNull() & in_domain("stage", D.OPPORTUNITY_STAGES)
            & (F.col("amount") >= 0) & F.col("probability_of_close").between(0, 1)
            & F.col("close_date").isNotNull())
    return opportunities.filter(keep).select(
        id_key("opportunity_id").alias("opportunity_sk"), "opportunity_id", "account_id", "stage",
        "pipeline_stage", "amount", "probability_of_close", "close_date", "assigned_sales_rep", "next_step")


def dim_knowledge_article(articles: DataFrame) -> DataFrame:
    """Valid knowledge articles with a trimmed title.  The key is the first
    15 hex digits of the id's MD5 read as a non-negative long."""
    keep = (F.col("kb_article_id").isNotNull() & in_domain("category", D.ARTICLE_CATEGORIES)
            & F.col("last_updated").isNotNull())
    key = F.conv(F.substring(id_key("kb_article_id"), 1, 15), 16, 10).cast("long")
    return articles.filter(keep).select(
        key.alias("kb_article_key"), "kb_article_id", F.trim("title").alias("title"), "content", "category",
        "article_author", "version_number", "external_link", "last_updated")


def dim_equipment(equipment: DataFrame) -> DataFrame:
    """Network equipment with a hashed surrogate key."""
    return equipment.select(id_key("equipment_id").alias("equipment_sk"), *equipment.columns)


def unknown_member(spark: SparkSession, dimension_name: str, key_column: str, key_value: str = "-1") -> DataFrame:
    """The placeholder row a dimension carries for unmatched facts; add it
    with ``unionByName(..., allowMissingColumns=True)``."""
    return spark.createDataFrame(
        [(key_value, "Unknown", "Not Available", "UNKNOWN", dt.date(1900, 1, 1), dt.date(9999, 12, 31), True,
          "SYSTEM", dimension_name)],
        f"{key_column} string, name string, description string, status string, valid_from date, "
        "valid_to date, is_current boolean, created_by string, dimension_name string")
