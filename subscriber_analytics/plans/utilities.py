"""Row-level enrichment jobs over single sources.

Cleansing, hashing, surrogate keys, URL parts, amount bands, relative
periods, time-zone and epoch conversions, reshaping and unions.  All are
narrow (map-only) transformations built from native expressions: they scale
linearly with the input and never shuffle, except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import cleansing as C, dates as DT
from subscriber_analytics.functions.exprs import (days_diff, lit_date, lit_ts, months_diff,
                                                  weeks_diff, years_diff)
from subscriber_analytics.functions.keys import customer_code, pipe_surrogate_key, surrogate_key
from subscriber_analytics.functions.scoring import categorize_amount, contract_status
from subscriber_analytics.operators.reshape import (enrich_urls, safe_add, safe_divide,
                                                    safe_subtract, union_relations, unpivot,
                                                    width_bucket)
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source


# ------------------------------------------------------------ cleansing
def customer_contact_cleansing(customers: DataFrame) -> DataFrame:
    """Phones, emails, names, address and status in their standard forms."""
    return customers.select(
        "customer_id",
        C.standardize_phone("phone").alias("phone_std"),
        C.standardize_email("email").alias("email_std"),
        C.clean_text("first_name").alias("first_name_clean"),
        C.clean_text("last_name").alias("last_name_clean"),
        C.coalesce_chain(["address_line1", "address_line2"], "No Address").alias("address_clean"),
        C.status_standardization("status").alias("status_std"))


CUSTOMER_CONTACT_CLEANSING_SQL = r"""
SELECT customer_id,
  CASE WHEN regexp_full_match(phone, '\+?[1-9][0-9]{10,15}') THEN
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
           OR (length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND regexp_replace(phone, '[^0-9]', '', 'g') LIKE '1%')
         THEN '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10)
         ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS phone_std,
  CASE WHEN regexp_full_match(lower(trim(email, ' ')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN lower(trim(email, ' ')) END AS email_std,
  CASE WHEN trim(first_name, ' ') = '' THEN NULL ELSE substr(regexp_replace(trim(first_name, ' '), '\s+', ' ', 'g'), 1, 255) END AS first_name_clean,
  CASE WHEN trim(last_name, ' ') = '' THEN NULL ELSE substr(regexp_replace(trim(last_name, ' '), '\s+', ' ', 'g'), 1, 255) END AS last_name_clean,
  coalesce(nullif(trim(address_line1, ' '), ''), nullif(trim(address_line2, ' '), ''), 'No Address') AS address_clean,
  CASE WHEN status IS NULL THEN 'UNKNOWN'
       WHEN upper(trim(status, ' ')) IN ('ACTIVE','A','1','TRUE','YES','Y') THEN 'ACTIVE'
       WHEN upper(trim(status, ' ')) IN ('INACTIVE','I','0','FALSE','NO','N') THEN 'INACTIVE'
       WHEN upper(trim(status, ' ')) IN ('PENDING','P','WAIT','WAITING') THEN 'PENDING'
       WHEN upper(trim(status, ' ')) IN ('CANCELLED','CANCELED','C','CANCEL') THEN 'CANCELLED'
       WHEN upper(trim(status, ' ')) IN ('SUSPENDED','S','SUSPEND') THEN 'SUSPENDED'
       ELSE upper(trim(status, ' ')) END AS status_std
FROM crm_customers
"""


def run_customer_contact_cleansing(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_contact_cleansing(read_source(spark, base_dir, "crm_customers"))


DEFAULT_PII_SALT = "silver_layer_salt"


def customer_pii_hashing(customers: DataFrame, salt: str = DEFAULT_PII_SALT) -> DataFrame:
    """Salted SHA-256 digests of the personal fields, joinable across tables."""
    return customers.select(
        "customer_id",
        C.hash_pii("email", salt).alias("email_hash"),
        C.hash_pii("phone", salt).alias("phone_hash"),
        C.hash_pii("last_name", salt).alias("last_name_hash"),
        C.hash_pii(F.date_format("date_of_birth", "yyyy-MM-dd"), salt).alias("date_of_birth_hash"))


CUSTOMER_PII_HASHING_SQL = """
SELECT customer_id,
  sha256('silver_layer_salt' || upper(trim(email, ' '))) AS email_hash,
  sha256('silver_layer_salt' || upper(trim(phone, ' '))) AS phone_hash,
  sha256('silver_layer_salt' || upper(trim(last_name, ' '))) AS last_name_hash,
  sha256('silver_layer_salt' || strftime(date_of_birth, '%Y-%m-%d')) AS date_of_birth_hash
FROM crm_customers
"""


def run_customer_pii_hashing(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_pii_hashing(read_source(spark, base_dir, "crm_customers"))


def service_type_standardization(services: DataFrame) -> DataFrame:
    """Standard service type of each catalogue row by keyword."""
    return services.select("service_id", "service_name",
                           C.service_type_standardization("service_name").alias("standard_type"))


SERVICE_TYPE_STANDARDIZATION_SQL = """
SELECT service_id, service_name,
  CASE WHEN upper(service_name) LIKE '%INTERNET%' OR upper(service_name) LIKE '%BROADBAND%' THEN 'Internet'
       WHEN upper(service_name) LIKE '%MOBILE%' OR upper(service_name) LIKE '%CELL%' OR upper(service_name) LIKE '%WIRELESS%' THEN 'Mobile'
       WHEN upper(service_name) LIKE '%TV%' OR upper(service_name) LIKE '%TELEVISION%' OR upper(service_name) LIKE '%CABLE%' THEN 'TV'
       WHEN upper(service_name) LIKE '%PHONE%' OR upper(service_name) LIKE '%LANDLINE%' OR upper(service_name) LIKE '%VOICE%' THEN 'Voice'
       WHEN upper(service_name) LIKE '%BUNDLE%' OR upper(service_name) LIKE '%PACKAGE%' THEN 'Bundle'
       WHEN upper(service_name) LIKE '%BUSINESS%' THEN 'Business Services'
       WHEN upper(service_name) LIKE '%CLOUD%' OR upper(service_name) LIKE '%DATA%' THEN 'Cloud & Data'
       ELSE 'Other' END AS standard_type
FROM prv_services
"""


def run_service_type_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_type_standardization(read_source(spark, base_dir, "prv_services"))


def ticket_empty_strings_to_null(tickets: DataFrame) -> DataFrame:
    """The ticket extract with every empty text value turned into NULL."""
    return C.nullcheck_table(tickets)


TICKET_EMPTY_STRINGS_TO_NULL_SQL = """
SELECT ticket_id, customer_id, created_date, nullif(status, '') AS status, nullif(priority, '') AS priority,
       nullif(subject, '') AS subject, nullif(description, '') AS description,
       nullif(channel_of_contact, '') AS channel_of_contact, nullif(assigned_agent, '') AS assigned_agent,
       resolution_date, created_at, updated_at
FROM sup_tickets
"""


def run_ticket_empty_strings_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_empty_strings_to_null(read_source(spark, base_dir, "sup_tickets"))


# ---------------------------------------------------------------- amounts
def invoice_amount_bands(invoices: DataFrame, low_threshold=100, high_threshold=1000,
                         bucket_min=0, bucket_max=1000, buckets=10) -> DataFrame:
    """Cleaned amount, amount category and equal-width bucket per invoice."""
    return invoices.select(
        "invoice_id", "total_amount",
        C.amount_standardization("total_amount").alias("amount_clean"),
        categorize_amount("total_amount", low_threshold, high_threshold).alias("amount_category"),
        width_bucket("total_amount", bucket_min, bucket_max, buckets).alias("amount_bucket"))


INVOICE_AMOUNT_BANDS_SQL = """
SELECT invoice_id, total_amount,
  CAST(CASE WHEN total_amount < 0 THEN 0 ELSE round(total_amount, 2) END AS DECIMAL(18,2)) AS amount_clean,
  CASE WHEN total_amount IS NULL THEN 'Unknown' WHEN total_amount <= 0 THEN 'Zero or Negative'
       WHEN total_amount <= 100 THEN 'Low' WHEN total_amount <= 1000 THEN 'Medium' ELSE 'High' END AS amount_category,
  CAST(CASE WHEN total_amount IS NULL THEN NULL WHEN total_amount < 0 THEN 0 WHEN total_amount >= 1000 THEN 11
       ELSE 1 + floor(total_amount / 100) END AS BIGINT) AS amount_bucket
FROM bil_invoices
"""


def run_invoice_amount_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_amount_bands(read_source(spark, base_dir, "bil_invoices"))


def invoice_safe_arithmetic(invoices: DataFrame) -> DataFrame:
    """NULL-safe net, gross and tax-share columns per invoice."""
    out = invoices.select("invoice_id", "total_amount", "tax_amount", "discount_amount")
    out = safe_subtract(out, ["total_amount", "discount_amount"], "net_amount")
    out = safe_add(out, ["total_amount", "tax_amount"], "gross_check")
    out = safe_divide(out, "tax_amount", "total_amount", "tax_share")
    out = safe_divide(out, "tax_amount", "total_amount", "tax_share_or_zero", default=0.0)
    return out.select("invoice_id", F.col("net_amount").cast("decimal(19,2)").alias("net_amount"),
                      F.col("gross_check").cast("decimal(19,2)").alias("gross_check"),
                      "tax_share", "tax_share_or_zero")


INVOICE_SAFE_ARITHMETIC_SQL = """
SELECT invoice_id,
  CAST(coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS DECIMAL(19,2)) AS net_amount,
  CAST(coalesce(total_amount, 0) + coalesce(tax_amount, 0) AS DECIMAL(19,2)) AS gross_check,
  CASE WHEN total_amount IS NULL OR total_amount = 0 THEN NULL ELSE CAST(tax_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS tax_share,
  CASE WHEN total_amount IS NULL OR total_amount = 0 THEN 0.0 ELSE CAST(tax_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS tax_share_or_zero
FROM bil_invoices
"""


def run_invoice_safe_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_safe_arithmetic(read_source(spark, base_dir, "bil_invoices"))


# ------------------------------------------------------------------- keys
def customer_surrogate_keys(customers: DataFrame) -> DataFrame:
    """Dash-joined and pipe-joined hash keys and the padded customer code."""
    return customers.select(
        "customer_id",
        surrogate_key("customer_id", "email").alias("sk_dash"),
        pipe_surrogate_key("customer_id", "email").alias("sk_pipe"),
        customer_code("customer_id").alias("customer_code"))


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id,
  md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(email, '_dbt_utils_surrogate_key_null_')) AS sk_dash,
  md5(coalesce(CAST(customer_id AS VARCHAR), 'NULL') || '|' || coalesce(email, 'NULL')) AS sk_pipe,
  CASE WHEN customer_id IS NULL THEN '-1' ELSE 'CUST_' || lpad(CAST(customer_id AS VARCHAR), 10, '0') END AS customer_code
FROM crm_customers
"""


def run_customer_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_surrogate_keys(read_source(spark, base_dir, "crm_customers"))


# ------------------------------------------------------------------- URLs
URL_PARAMETERS = ("utm_source", "page", "ref")


def page_url_parts(pages: DataFrame, parameters=URL_PARAMETERS) -> DataFrame:
    """Host, path and selected query parameters of each page URL."""
    out = enrich_urls(pages.select("page_id", "url"), "url", parameters)
    return out.select("page_id", "host", "path", *[f"param_{p}" for p in parameters])


PAGE_URL_PARTS_SQL = """
WITH s AS (
  SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS stripped,
         replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS hs
  FROM pages)
SELECT page_id,
  split_part(split_part(hs, '/', 1), '?', 1) AS host,
  split_part(CASE WHEN strpos(stripped, '/') > 0 THEN substr(stripped, strpos(stripped, '/') + 1)
                  WHEN strpos(stripped, '?') > 0 THEN substr(stripped, strpos(stripped, '?'))
                  ELSE stripped END, '?', 1) AS path,
  nullif(CASE WHEN strpos(url, 'utm_source=') > 0 THEN split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1) END, '') AS param_utm_source,
  nullif(CASE WHEN strpos(url, 'page=') > 0 THEN split_part(substr(url, strpos(url, 'page=') + 5), '&', 1) END, '') AS param_page,
  nullif(CASE WHEN strpos(url, 'ref=') > 0 THEN split_part(substr(url, strpos(url, 'ref=') + 4), '&', 1) END, '') AS param_ref
FROM s
"""


def run_page_url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"))
    return page_url_parts(pages)


# ------------------------------------------------------------------ dates
def customer_age_and_tenure(customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """Age in years and tenure in day, month and year boundaries at ``as_of``."""
    a = lit_date(as_of)
    return customers.select(
        "customer_id",
        DT.age_calculation("date_of_birth", a).alias("age_years"),
        DT.tenure_calculation("start_date", a, "days").alias("tenure_days"),
        DT.tenure_calculation("start_date", a, "months").alias("tenure_months"),
        DT.tenure_calculation("start_date", a, "years").alias("tenure_years"))


CUSTOMER_AGE_AND_TENURE_SQL = """
SELECT customer_id,
  CAST(CASE WHEN date_of_birth IS NULL OR date_of_birth > DATE '2024-07-01' THEN NULL
       ELSE year(DATE '2024-07-01') - year(date_of_birth) END AS INTEGER) AS age_years,
  CAST(CASE WHEN start_date > DATE '2024-07-01' THEN 0 ELSE DATE '2024-07-01' - start_date END AS INTEGER) AS tenure_days,
  CAST(CASE WHEN start_date > DATE '2024-07-01' THEN 0
       ELSE (year(DATE '2024-07-01') - year(start_date)) * 12 + month(DATE '2024-07-01') - month(start_date) END AS INTEGER) AS tenure_months,
  CAST(CASE WHEN start_date > DATE '2024-07-01' THEN 0 ELSE year(DATE '2024-07-01') - year(start_date) END AS INTEGER) AS tenure_years
FROM crm_customers
"""


def run_customer_age_and_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_age_and_tenure(read_source(spark, base_dir, "crm_customers"))


def invoice_relative_periods(invoices: DataFrame, as_of=AS_OF) -> DataFrame:
    """Months and weeks before ``as_of`` and last-month / last-week tags."""
    a = lit_date(as_of)
    d = F.col("invoice_date")
    lm_start = DT.n_months_ago(1, a)
    lw_start = DT.n_weeks_ago(1, a)
    return invoices.select(
        "invoice_id",
        months_diff(d, a).cast("int").alias("months_ago"),
        weeks_diff(d, a).cast("int").alias("weeks_ago"),
        lm_start.alias("last_month_start"),
        F.coalesce(F.trunc(d, "month") == lm_start, F.lit(False)).alias("is_last_month"),
        DT.month_name(lm_start, short=False).alias("last_month_name"),
        F.month(lm_start).cast("int").alias("last_month_number"),
        lw_start.alias("last_week_start"),
        F.coalesce(DT.week_start(d) == lw_start, F.lit(False)).alias("is_last_week"),
        days_diff(d, a).cast("int").alias("days_since"))


INVOICE_RELATIVE_PERIODS_SQL = """
SELECT invoice_id,
  CAST((year(DATE '2024-07-01') - year(invoice_date)) * 12 + month(DATE '2024-07-01') - month(invoice_date) AS INTEGER) AS months_ago,
  CAST(((DATE '2024-07-01' - CAST(dayofweek(DATE '2024-07-01') AS INTEGER))
        - (invoice_date - CAST(dayofweek(invoice_date) AS INTEGER))) / 7 AS INTEGER) AS weeks_ago,
  DATE '2024-06-01' AS last_month_start,
  coalesce(date_trunc('month', invoice_date) = DATE '2024-06-01', false) AS is_last_month,
  'June' AS last_month_name, 6 AS last_month_number,
  DATE '2024-06-23' AS last_week_start,
  coalesce(invoice_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-29', false) AS is_last_week,
  CAST(DATE '2024-07-01' - invoice_date AS INTEGER) AS days_since
FROM bil_invoices
"""


def run_invoice_relative_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_relative_periods(read_source(spark, base_dir, "bil_invoices"))


def outage_time_conversions(outages: DataFrame, source_tz: str = "UTC",
                            target_tz: str = "America/New_York") -> DataFrame:
    """Outage times as wall time of another zone, and as epoch seconds."""
    return outages.select(
        "outage_id",
        DT.convert_timezone("start_time", target_tz, source_tz).alias("start_local"),
        DT.convert_timezone("end_time", target_tz, source_tz).alias("end_local"),
        DT.to_unixtimestamp("start_time").alias("start_epoch_s"),
        DT.to_unixtimestamp("end_time").alias("end_epoch_s"),
        DT.from_unixtimestamp(DT.to_unixtimestamp("start_time"), "seconds").alias("start_from_epoch"))


OUTAGE_TIME_CONVERSIONS_SQL = """
SELECT outage_id,
  CAST(timezone('America/New_York', timezone('UTC', start_time)) AS TIMESTAMP) AS start_local,
  CAST(timezone('America/New_York', timezone('UTC', end_time)) AS TIMESTAMP) AS end_local,
  CAST(floor(epoch_us(start_time) / 1000000.0) AS BIGINT) AS start_epoch_s,
  CAST(floor(epoch_us(end_time) / 1000000.0) AS BIGINT) AS end_epoch_s,
  date_trunc('second', start_time) AS start_from_epoch
FROM nwk_outages
"""


def run_outage_time_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_time_conversions(read_source(spark, base_dir, "nwk_outages"))


def assignment_contract_status(assignments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Contract status of each assignment relative to ``as_of``."""
    return assignments.select("assignment_id", "start_date", "end_date",
                              contract_status("start_date", "end_date", lit_date(as_of))
                              .alias("contract_status"))


ASSIGNMENT_CONTRACT_STATUS_SQL = """
SELECT assignment_id, start_date, end_date,
  CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'Unknown'
       WHEN DATE '2024-07-01' < start_date THEN 'Future'
       WHEN DATE '2024-07-01' > end_date THEN 'Expired'
       WHEN end_date - DATE '2024-07-01' <= 30 THEN 'Expiring Soon'
       WHEN end_date - DATE '2024-07-01' <= 90 THEN 'Expiring'
       ELSE 'Active' END AS contract_status
FROM prv_service_assignments
"""


def run_assignment_contract_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_contract_status(read_source(spark, base_dir, "prv_service_assignments"))


# -------------------------------------------------------------- reshaping
CUSTOMER_ATTRIBUTES = ("customer_segment", "customer_tier", "status", "state", "country")


def customer_attribute_unpivot(customers: DataFrame, fields=CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Five key-value rows per customer row, one per classification column."""
    return unpivot(customers.select("customer_id", *fields), exclude=["customer_id"],
                   field_name="field_name", value_name="value")


CUSTOMER_ATTRIBUTE_UNPIVOT_SQL = """
SELECT customer_id, 'customer_segment' AS field_name, customer_segment AS value FROM crm_customers
UNION ALL SELECT customer_id, 'customer_tier', customer_tier FROM crm_customers
UNION ALL SELECT customer_id, 'status', status FROM crm_customers
UNION ALL SELECT customer_id, 'state', state FROM crm_customers
UNION ALL SELECT customer_id, 'country', country FROM crm_customers
"""


def run_customer_attribute_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_attribute_unpivot(read_source(spark, base_dir, "crm_customers"))


def incident_union(outages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Outages and tickets stacked by column name, labelled by source."""
    return union_relations([outages, tickets], names=["nwk_outages", "sup_tickets"],
                           source_column_name="source_relation")


INCIDENT_UNION_SQL = """
SELECT outage_id, assignment_id, start_time, end_time, outage_type, region, impacted_customers_count, cause,
       resolution, created_at, updated_at, CAST(NULL AS BIGINT) AS ticket_id, CAST(NULL AS BIGINT) AS customer_id,
       CAST(NULL AS TIMESTAMP) AS created_date, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS priority,
       CAST(NULL AS VARCHAR) AS subject, CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS channel_of_contact,
       CAST(NULL AS VARCHAR) AS assigned_agent, CAST(NULL AS TIMESTAMP) AS resolution_date, 'nwk_outages' AS source_relation
FROM nwk_outages
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, created_at, updated_at, ticket_id, customer_id, created_date,
       status, priority, subject, description, channel_of_contact, assigned_agent, resolution_date, 'sup_tickets'
FROM sup_tickets
"""


def run_incident_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_union(read_source(spark, base_dir, "nwk_outages"),
                          read_source(spark, base_dir, "sup_tickets"))
