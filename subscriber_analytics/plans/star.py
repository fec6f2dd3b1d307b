"""Conformed star: the dimensions and facts the marts read, one row per entity.

The silver layer (:mod:`silver`) reproduces the project's own filters,
which drop resolved tickets, responding campaign targets, churned customers
and acquisition campaigns.  The star keeps those rows, removes repeated
extract rows so each entity appears once, and adds the hashed ``*_key``
columns and integer date keys the marts join on.  Facts keep their real
dates beside the keys, so marts never need a calendar join to read a date.

Scale notes: de-duplication is an aggregate per natural id (``max`` of a
struct ordered by ``updated_at``), which combines map-side.  Of the meter
reads, the largest source, only those with a repeated id go through it when
the star is published; the calendar is a bounded ``spark.range`` of about 3,650 days.  No
step joins a large fact to another large fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import date_key, full_match, in_domain, lit_date
from subscriber_analytics.functions.keys import id_key, row_hash
from subscriber_analytics.plans import silver
from subscriber_analytics.session import AS_OF, work_dir
from subscriber_analytics.sources.bronze import read_source, source_path
from subscriber_analytics.sources.schemas import CORE_SOURCES, bronze_schema
from subscriber_analytics.sources.staging import (complete_copies, read_bucketed, write_bucketed, write_dimension,
                                                  write_fact)

# Day range of the star's calendar.
STAR_CALENDAR_START = dt.date(2017, 1, 1)
STAR_CALENDAR_END = dt.date(2026, 12, 31)

STAR_TABLES = ("dimcustomer", "dimservice", "dimcampaign", "dimsupportticket", "dim_date",
               "fact_invoice", "factserviceassignment", "fact_campaign_target",
               "factsupportticket", "factnetworkusage", "factnetworkoutage")

# Customer statuses the star admits: the silver list plus Churned, which the
# churn flags of the marts test for.
STAR_CUSTOMER_STATUSES = D.CUSTOMER_STATUSES + ("Churned",)
# Campaign types the star admits: the silver list plus Acquisition, which the
# acquisition-cost measure needs.
STAR_CAMPAIGN_TYPES = D.CAMPAIGN_TYPES + ("Acquisition",)

# Repeated keys handed to every task at most (about 60 bytes each in memory).
MOST_REPEATED_KEYS = 2_000_000


def latest_per_key(df: DataFrame, key: str, order_cols=("updated_at", "created_at")) -> DataFrame:
    """One row per non-NULL ``key``: the latest by ``order_cols``.

    Ties (exact copies) are broken by the remaining columns, so the result
    does not depend on row order.  Runs as a hash aggregate of one struct,
    which combines map-side, instead of a sorted window.
    """
    order_cols = [c for c in order_cols if c in df.columns]
    rest = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest]).alias("_row")
    best = (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias("_row")))
    return best.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def repeated_keys(df: DataFrame, key: str) -> DataFrame | None:
    """The keys on several rows, or None if they are too many to hand to every task."""
    found = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key).persist()
    if found.count() <= MOST_REPEATED_KEYS:
        return found
    found.unpersist()
    return None


def latest_of_repeated(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """The rows of :func:`latest_per_key`, shuffling only those whose key is ``repeated``."""
    known, several = df.filter(F.col(key).isNotNull()), F.broadcast(repeated)
    return (known.join(several, key, "left_anti").select(df.columns)
            .unionByName(latest_per_key(known.join(several, key, "left_semi").select(df.columns), key)))


def dim_date(spark: SparkSession, start=STAR_CALENDAR_START, end=STAR_CALENDAR_END) -> DataFrame:
    """One row per day: integer key, date and calendar parts (Sunday = 1)."""
    days = (end - start).days + 1
    d = F.date_add(lit_date(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date", None).alias("date_key"), "full_date",
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.weekofyear("full_date").alias("iso_week"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))


def star_dimcustomer(customers: DataFrame, accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Current version of each valid customer with its lowest valid account."""
    a = lit_date(as_of)
    # Free-text notes are not part of the dimension; leaving them out keeps
    # the de-duplication shuffle narrow.
    current = latest_per_key(customers.drop("note"), "customer_id")
    keep = (in_domain("customer_segment", D.CUSTOMER_SEGMENTS)
            & in_domain("customer_tier", D.CUSTOMER_TIERS)
            & in_domain("status", STAR_CUSTOMER_STATUSES)
            & (F.col("start_date") <= a))
    # A malformed contact field is unknown; the customer stays.
    contact = {"email": F.col("email").like(silver.EMAIL_LIKE), "phone": full_match("phone", silver.PHONE_DASHED),
               "zip_code": full_match("zip_code", silver.ZIP_US),
               "country": full_match("country", silver.COUNTRY_ISO2)}
    acc_ok = ((F.col("account_type").isNull() | F.col("account_type").isin(list(D.ACCOUNT_TYPES)))
              & (F.col("creation_date").isNull() | (F.col("creation_date") <= a)))
    first_account = (accounts.filter(F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
                                     & F.coalesce(acc_ok, F.lit(False)))
                     .groupBy("customer_id")
                     .agg(F.min(F.struct("account_id", "account_type", "creation_date",
                                         "account_balance", "billing_address",
                                         "shipping_address")).alias("acc"))
                     .select("customer_id", "acc.*"))
    valid = current.filter(keep).withColumns({c: F.when(ok, F.col(c)) for c, ok in contact.items()})
    return valid.join(first_account, "customer_id", "left").select(
        id_key("customer_id").alias("customer_key"), "customer_id",
        F.trim("first_name").alias("first_name"), F.trim("middle_name").alias("middle_name"),
        F.trim("last_name").alias("last_name"), "email", "phone", "date_of_birth",
        "address_line1", "address_line2", "city", "state", "zip_code", "country",
        "customer_segment", "customer_tier", "start_date", "status", "account_id",
        "account_type", "creation_date", "account_balance", "billing_address",
        "shipping_address", F.col("start_date").alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit(1).alias("is_current"))


def star_dimservice(services: DataFrame) -> DataFrame:
    svc = latest_per_key(services, "service_id", ("updated_at",))
    return silver.dim_service(svc).withColumnRenamed("service_sk", "service_key")


def star_dimcampaign(campaigns: DataFrame) -> DataFrame:
    keep = (in_domain("campaign_type", STAR_CAMPAIGN_TYPES)
            & (F.col("start_date") <= F.col("end_date")) & (F.col("budget") >= 0))
    camp = latest_per_key(campaigns, "campaign_id").filter(keep)
    return camp.select(
        id_key("campaign_id").alias("campaign_key"), "campaign_id",
        F.trim(F.initcap("name")).alias("name"), "campaign_type", "objective",
        "target_audience", "conversion_goal", "start_date", "end_date", "budget")


def _tickets(tickets: DataFrame, keep_text: bool = True) -> DataFrame:
    """Latest version of each valid ticket.  Without ``keep_text`` the long
    description is blanked before de-duplication, so it is never shuffled."""
    if not keep_text:
        tickets = tickets.withColumn("description", F.lit(None).cast("string"))
    return silver.dim_support_ticket(latest_per_key(tickets, "ticket_id"), unresolved_only=False)


def star_dimsupportticket(tickets: DataFrame) -> DataFrame:
    return _tickets(tickets)


def star_fact_invoice(invoices: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Valid invoices, one row each, with line and payment summaries.

    Lines and payments are reduced per invoice before the join, so each
    join is one-to-one on the invoice id.  Both are spread by that id once,
    with a hash in place of the texts that only tell repeated rows apart.
    """
    inv = silver.valid_invoices(latest_per_key(invoices.drop("note"), "invoice_id"))
    told_apart_by = [c for c in items.columns if c not in ("invoice_id", "line_total")]
    lines = (items.filter(F.col("invoice_id").isNotNull())
             .select("invoice_id", "line_total", row_hash(*told_apart_by).alias("other_columns"))
             .repartition("invoice_id").dropDuplicates()
             .groupBy("invoice_id")
             .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total")))
    pay = (payments.filter(F.col("invoice_id").isNotNull())
           .select("invoice_id", row_hash("transaction_id").alias("transaction_id"), "amount", "payment_date",
                   "payment_method")
           .repartition("invoice_id")
           .dropDuplicates(["invoice_id", "transaction_id", "amount", "payment_date"]))
    pay = silver.payment_summary(pay)
    return inv.join(lines, "invoice_id", "left").join(pay, "invoice_id", "left").select(
        "invoice_id", "customer_id", id_key("customer_id").alias("customer_key"),
        date_key("invoice_date", None).alias("date_key"), "invoice_date", "due_date",
        "total_amount", "tax_amount", "discount_amount", "currency_code", "status",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        "lines_total", F.coalesce("payment_amount", F.lit(0)).cast("decimal(28,2)").alias("payment_amount"),
        "payment_date", "payment_method")


def star_factserviceassignment(assignments: DataFrame) -> DataFrame:
    keep = F.col("service_id").isNotNull() & F.col("customer_id").isNotNull()
    asg = latest_per_key(assignments.drop("note"), "assignment_id").filter(keep)
    return asg.select(
        "assignment_id", "service_id", "customer_id",
        id_key("customer_id").alias("customer_key"), id_key("service_id").alias("service_key"),
        date_key("start_date", None).alias("start_date_key"),
        date_key("end_date", None).alias("end_date_key"),
        "start_date", "end_date", "status", "provisioning_status")


def star_fact_campaign_target(targets: DataFrame) -> DataFrame:
    tgt = latest_per_key(targets, "target_id")
    return silver.fact_campaign_response(tgt, uncontacted_only=False).select(
        "target_id", "campaign_id", "customer_id",
        id_key("customer_id").alias("customer_key"), id_key("campaign_id").alias("campaign_key"),
        "assigned_date_key", F.to_date(F.col("assigned_date_key").cast("string"), "yyyyMMdd")
        .alias("assigned_date"), "status", "last_contact_date_key", "channel", "response_flag")


def star_factsupportticket(tickets: DataFrame) -> DataFrame:
    t = _tickets(tickets, keep_text=False)
    return t.select(
        "ticket_id", "customer_id", id_key("customer_id").alias("customer_key"), "ticket_key",
        date_key("created_date", None).alias("created_date_key"),
        date_key("resolution_date", None).alias("resolution_date_key"),
        "created_date", "resolution_date", "status", "priority", "subject", "channel_of_contact",
        F.timestamp_diff("SECOND", F.col("created_date"), F.col("resolution_date"))
         .cast("long").alias("time_to_resolution_seconds"))


def star_factnetworkusage(usage: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Valid meter reads, one row each.  Of the usage ids, ``repeated`` are those on several rows, if known."""
    u = latest_per_key(usage, "usage_id") if repeated is None else latest_of_repeated(usage, "usage_id", repeated)
    return silver.fact_network_usage(u).select(
        "usage_id", "assignment_id", date_key("usage_date_key", None).alias("usage_date_key"),
        F.col("usage_date_key").alias("usage_date"), "usage_type", "data_consumed", "usage_unit",
        "usage_peak", "usage_cost")


def star_factnetworkoutage(outages: DataFrame) -> DataFrame:
    o = silver.valid_outages(latest_per_key(outages, "outage_id"))
    return o.select(
        "outage_id", "assignment_id", date_key("start_time", None).alias("start_date_key"),
        date_key("end_time", None).alias("end_date_key"), "start_time", "end_time",
        "outage_type", "region", "impacted_customers_count", "cause", "resolution")


def build_star(spark: SparkSession, bronze: dict, as_of=AS_OF) -> dict[str, DataFrame]:
    """The eleven star tables from the raw sources, as lazy DataFrames."""
    b = bronze
    return {
        "dimcustomer": star_dimcustomer(b["crm_customers"], b["crm_accounts"], as_of),
        "dimservice": star_dimservice(b["prv_services"]),
        "dimcampaign": star_dimcampaign(b["mkt_campaigns"]),
        "dimsupportticket": star_dimsupportticket(b["sup_tickets"]),
        "dim_date": dim_date(spark),
        "fact_invoice": star_fact_invoice(b["bil_invoices"], b["bil_invoice_items"], b["bil_payments"]),
        "factserviceassignment": star_factserviceassignment(b["prv_service_assignments"]),
        "fact_campaign_target": star_fact_campaign_target(b["mkt_campaign_targets"]),
        "factsupportticket": star_factsupportticket(b["sup_tickets"]),
        "factnetworkusage": star_factnetworkusage(b["nwk_usage"]),
        "factnetworkoutage": star_factnetworkoutage(b["nwk_outages"]),
    }


def read_bronze(spark: SparkSession, base_dir: str, names=CORE_SOURCES) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in names}


def star_from_dir(spark: SparkSession, base_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Lazy star over the raw sources in ``base_dir``."""
    return build_star(spark, read_bronze(spark, base_dir), as_of)


# Layout of the published star.  Network facts are read for short periods, so
# they stand in one folder a month; tables with few rows a customer stand in
# buckets, and joining them by customer needs no shuffle.  The others are spread
# by their first column.
MONTH = "in_month"
MONTH_OF = {"factnetworkusage": ("usage_date", "assignment_id"), "factnetworkoutage": ("start_time", "assignment_id"),
            "fact_invoice": ("invoice_date", "customer_id"), "factsupportticket": ("created_date", "customer_id")}
BUCKETED_BY = {"dimcustomer": "customer_key", "factserviceassignment": "customer_key",
               "fact_campaign_target": "customer_key"}

# Goes up whenever a table's rules or layout change, so that no mart reads a star built by older ones.
STAR_RULES = 2


def following_columns(name: str) -> dict[str, Column]:
    """Columns of a table in months that follow from another column of the row.

    They are worked out as the table is read, so their hashes are neither shuffled nor stored.
    """
    customer = {"customer_key": id_key("customer_id")}
    return {"fact_invoice": {**customer, "date_key": date_key("invoice_date", None)},
            "factsupportticket": {**customer, "ticket_key": id_key("ticket_id")},
            "factnetworkusage": {"usage_date_key": date_key("usage_date", None)}}.get(name, {})


def rows_since(fact: DataFrame, column: str, start: Column) -> DataFrame:
    """Rows from the day ``start`` on; of a table in months, only the months from there are read."""
    kept = fact.filter(F.col(column) >= start.cast(fact.schema[column].dataType))
    if MONTH in fact.columns:
        kept = kept.filter(F.col(MONTH) >= F.trunc(start, "month"))
    return kept.drop(MONTH)


def extract_tag(spark: SparkSession, base_dir: str) -> str:
    """Tag of the raw files as they are now: it changes when any of them is added, removed or rewritten."""
    paths = [source_path(base_dir, name) for name in CORE_SOURCES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"),
                      F.count("*").alias("number")).first()
    return f"{(found.files or 0) % 2**64:016x}_{found.number}"


class PublishedStar(Mapping):
    """The star of one extract, which all marts share.

    A table is written when a mart first asks for it, and read by every later
    one, in this session or another.  A changed extract gets a star of its own;
    the earlier one stays, and with it the results built on it.  If two jobs
    write a table at once, each writes a whole copy, and later readers agree on
    one.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of=AS_OF):
        self._spark, self._base_dir, self._as_of = spark, base_dir, as_of
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._folder = work_dir(spark, "star", f"{extract_tag(spark, base_dir)}_{as_of}_{self._buckets}_{STAR_RULES}")
        self._tables: dict[str, DataFrame] = {}

    def __iter__(self):
        return iter(STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        if name not in self._tables:
            copies = complete_copies(self._spark, f"{self._folder}/{name}")
            self._tables[name] = self._read(name, copies[0]) if copies else self._write(name)
        return self._tables[name]

    def _read(self, name: str, path: str) -> DataFrame:
        if name in BUCKETED_BY:
            return read_bucketed(self._spark, path, BUCKETED_BY[name], self._buckets)
        if name in MONTH_OF:
            # An empty table in months has no file to take the schema from.
            declared, following = self._declared[name], following_columns(name)
            schema = T.StructType([*declared.drop(*following).schema.fields, T.StructField(MONTH, T.DateType())])
            stored = self._spark.read.schema(schema).parquet(path)
            return stored.withColumns(following).select(*declared.columns, MONTH)
        return self._spark.read.parquet(path)

    @cached_property
    def _declared(self) -> dict[str, DataFrame]:
        """The star of no rows, built from the declared source columns without reading any file."""
        empty = {name: self._spark.createDataFrame([], bronze_schema(name)) for name in CORE_SOURCES}
        return build_star(self._spark, empty, self._as_of)

    def _write(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}/{uuid4().hex}"
        sources, repeated = read_bronze(self._spark, self._base_dir), None
        table = build_star(self._spark, sources, self._as_of)[name]
        if name == "factnetworkusage" and (repeated := repeated_keys(sources["nwk_usage"], "usage_id")) is not None:
            table = star_factnetworkusage(sources["nwk_usage"], repeated)
        if name in BUCKETED_BY:
            return write_bucketed(table, path, BUCKETED_BY[name], self._buckets)
        if name in MONTH_OF:
            day, cluster = MONTH_OF[name]
            stored = table.drop(*following_columns(name)).withColumn(MONTH, F.trunc(F.to_date(day), "month"))
            write_fact(stored, path, partition_by=[MONTH], cluster_by=[cluster])
            if repeated is not None:
                repeated.unpersist()
            return self._read(name, path)
        return write_dimension(table, path, table.columns[0])


def conform_star(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish the star; one summary row per table.

    The summary gives each table's rows and distinct keys, which are equal
    when the table holds one row per entity.
    """
    written = PublishedStar(spark, base_dir, as_of)
    parts = []
    for name in STAR_TABLES:
        df = written[name]
        key = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                             "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_conform_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_star(spark, base_dir)
