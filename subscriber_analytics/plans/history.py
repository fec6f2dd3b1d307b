"""Type-2 customer history: building, merging, change sets and seeding.

A history row is one *version* of a customer: the tracked columns as first
seen, a hash of them, and the validity interval.  Versions are derived from
extract rows ordered by ``updated_at``: a row whose hash differs from the
previous row's starts a new version; otherwise it extends the open one.

Merging is idempotent: the stored versions are turned back into the rows
that started them, unioned with the incoming rows, de-duplicated and
re-versioned.  Loading the same extract twice, or in two halves by
``updated_at``, gives the same history.  Each merge writes a new numbered
snapshot and marks it complete only when the write succeeds, so a stopped
run leaves the last complete snapshot current and a restart simply writes
the next one.

Scale notes: versions are windows partitioned by customer id, whose groups
hold a handful of rows each; NULL ids are excluded before any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions import cleansing as C
from subscriber_analytics.functions.dates import age_calculation, tenure_calculation
from subscriber_analytics.functions.exprs import lit_date, lit_ts
from subscriber_analytics.functions.keys import pipe_surrogate_key
from subscriber_analytics.plans.risk import segment_rules, tier_rules
from subscriber_analytics.session import AS_OF, input_tag, work_dir
from subscriber_analytics.sources.bronze import read_source

TRACKED_COLUMNS = ("first_name", "last_name", "email", "phone", "address_line1", "city", "state",
                   "zip_code", "customer_segment", "customer_tier", "status")
OPEN_END = dt.datetime(9999, 12, 31)
HISTORY_COLUMNS = ("customer_id",) + TRACKED_COLUMNS + ("row_hash", "effective_from", "effective_to",
                                                        "is_current")


def row_hash(columns=TRACKED_COLUMNS) -> F.Column:
    """MD5 hex of the tracked values joined by ``|``, NULL written as ``NULL``."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns]))


def extract_rows(customers: DataFrame) -> DataFrame:
    """Versionable rows: id, tracked columns, hash and ``updated_at``; copies once."""
    return (customers.filter(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
            .select("customer_id", *TRACKED_COLUMNS, "updated_at")
            .withColumn("row_hash", row_hash()).dropDuplicates())


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Collapse ordered rows into versions with validity intervals."""
    w = Window.partitionBy("customer_id").orderBy("updated_at", "row_hash")
    starts = (rows.withColumn("_prev", F.lag("row_hash").over(w))
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash"))))
    nxt = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at", "row_hash"))
    return starts.select(
        "customer_id", *TRACKED_COLUMNS, "row_hash", F.col("updated_at").alias("effective_from"),
        F.coalesce(nxt, lit_ts(OPEN_END)).alias("effective_to"), nxt.isNull().alias("is_current"))


def build_history(customers: DataFrame) -> DataFrame:
    return versions_from_rows(extract_rows(customers))


def merge_history(existing: DataFrame | None, customers: DataFrame) -> DataFrame:
    """Existing history merged with new extract rows; replaced versions are
    closed and new ones opened.  Re-merging the same rows changes nothing."""
    incoming = extract_rows(customers)
    if existing is None:
        return versions_from_rows(incoming)
    seeds = existing.select("customer_id", *TRACKED_COLUMNS,
                            F.col("effective_from").alias("updated_at"), "row_hash")
    return versions_from_rows(incoming.unionByName(seeds).dropDuplicates())


# ------------------------------------------------------- snapshot store
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _snapshots(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the complete snapshots under ``base`` (marked by _SUCCESS)."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_history(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest complete history snapshot, or None."""
    snaps = _snapshots(spark, base)
    if not snaps:
        return None
    return spark.read.parquet(f"{base.rstrip('/')}/snapshot={snaps[-1]:06d}")


def merge_into_store(spark: SparkSession, base: str, customers: DataFrame) -> DataFrame:
    """Merge extract rows into the history stored under ``base``.

    The merged history is written as the next snapshot (hash-distributed by
    customer) and read back.  A snapshot without its _SUCCESS marker, left
    by a stopped run, is never read and is overwritten by the next merge.
    """
    snaps = _snapshots(spark, base)
    existing = read_history(spark, base)
    merged = merge_history(existing, customers)
    target = f"{base.rstrip('/')}/snapshot={(snaps[-1] + 1 if snaps else 1):06d}"
    merged.repartition("customer_id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CUSTOMER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state, zip_code,
             customer_segment, customer_tier, status, updated_at,
             md5(concat_ws('|', coalesce(first_name, 'NULL'), coalesce(last_name, 'NULL'), coalesce(email, 'NULL'),
                 coalesce(phone, 'NULL'), coalesce(address_line1, 'NULL'), coalesce(city, 'NULL'), coalesce(state, 'NULL'),
                 coalesce(zip_code, 'NULL'), coalesce(customer_segment, 'NULL'), coalesce(customer_tier, 'NULL'),
                 coalesce(status, 'NULL'))) AS row_hash
           FROM crm_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
s AS (SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY updated_at, row_hash) AS prev FROM r),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev <> row_hash)
SELECT customer_id, first_name, last_name, email, phone, address_line1, city, state, zip_code, customer_segment,
  customer_tier, status, row_hash, updated_at AS effective_from,
  coalesce(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, row_hash), TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
  lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, row_hash) IS NULL AS is_current
FROM v
"""


def run_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the extract into the stored history in two loads: rows updated
    before 2024-01-01, then the whole extract."""
    customers = read_source(spark, base_dir, "crm_customers")
    base = work_dir(spark, "history", input_tag(base_dir), "customer_history")
    merge_into_store(spark, base, customers.filter(F.col("updated_at") < lit_ts(dt.datetime(2024, 1, 1))))
    return merge_into_store(spark, base, customers).select(*HISTORY_COLUMNS)


# ----------------------------------------------------------- change set
def customer_change_set(customers: DataFrame, cutoff=dt.datetime(2024, 1, 1),
                        as_of=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Type-2 change rows: new and changed keys open a version at ``as_of``;
    changed keys also close their replaced version at ``as_of``."""
    cut, now = lit_ts(cutoff), lit_ts(as_of)
    existing = (build_history(customers.filter(F.col("updated_at") < cut))
                .filter(F.col("is_current")))
    source = build_history(customers).filter(F.col("is_current"))
    ex = existing.select("customer_id", F.col("row_hash").alias("_old_hash"))
    j = source.join(ex, "customer_id", "left")
    opened = (j.filter(F.col("_old_hash").isNull() | (F.col("_old_hash") != F.col("row_hash")))
              .select("customer_id", *TRACKED_COLUMNS, "row_hash", now.alias("effective_from"),
                      lit_ts(OPEN_END).alias("effective_to"), F.lit(True).alias("is_current")))
    changed = source.select("customer_id", F.col("row_hash").alias("_new_hash"))
    closed = (existing.join(changed, "customer_id")
              .filter(F.col("_new_hash") != F.col("row_hash"))
              .select("customer_id", *TRACKED_COLUMNS, "row_hash", "effective_from",
                      now.alias("effective_to"), F.lit(False).alias("is_current")))
    return opened.unionByName(closed)


def _history_cte(name: str, where: str) -> str:
    return f"""{name}_r AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state, zip_code,
             customer_segment, customer_tier, status, updated_at,
             md5(concat_ws('|', coalesce(first_name, 'NULL'), coalesce(last_name, 'NULL'), coalesce(email, 'NULL'),
                 coalesce(phone, 'NULL'), coalesce(address_line1, 'NULL'), coalesce(city, 'NULL'), coalesce(state, 'NULL'),
                 coalesce(zip_code, 'NULL'), coalesce(customer_segment, 'NULL'), coalesce(customer_tier, 'NULL'),
                 coalesce(status, 'NULL'))) AS row_hash
           FROM crm_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL {where}),
{name}_s AS (SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY updated_at, row_hash) AS prev FROM {name}_r),
{name}_v AS (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, row_hash) AS nxt
             FROM {name}_s WHERE prev IS NULL OR prev <> row_hash),
{name} AS (SELECT * FROM {name}_v WHERE nxt IS NULL)"""


_TRACKED_SQL = ", ".join(TRACKED_COLUMNS)

CUSTOMER_CHANGE_SET_SQL = f"""
WITH {_history_cte('ex', "AND updated_at < TIMESTAMP '2024-01-01 00:00:00'")},
{_history_cte('src', '')}
SELECT src.customer_id, {', '.join('src.' + c for c in TRACKED_COLUMNS)}, src.row_hash,
  TIMESTAMP '2024-07-01 00:00:00' AS effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to, true AS is_current
FROM src LEFT JOIN ex ON src.customer_id = ex.customer_id
WHERE ex.customer_id IS NULL OR ex.row_hash <> src.row_hash
UNION ALL
SELECT ex.customer_id, {', '.join('ex.' + c for c in TRACKED_COLUMNS)}, ex.row_hash, ex.updated_at AS effective_from,
  TIMESTAMP '2024-07-01 00:00:00' AS effective_to, false AS is_current
FROM ex JOIN src ON ex.customer_id = src.customer_id WHERE ex.row_hash <> src.row_hash
"""


def run_customer_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_change_set(read_source(spark, base_dir, "crm_customers"))


# ---------------------------------------------------------- initial load
def customer_history_initial_load(customers: DataFrame, load_time=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Every extract row as a current version opened at ``load_time``."""
    lt = lit_ts(load_time)
    stamp = F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S"))
    version = F.md5(F.concat(F.coalesce(F.col("customer_id").cast("string"), F.lit("NULL")), F.lit("|"), stamp))
    return customers.select("*", lt.alias("effective_from"), lit_ts(OPEN_END).alias("effective_to"),
                            F.lit(True).alias("is_current"), lt.alias("created_at_load"),
                            lt.alias("updated_at_load"), version.alias("version_hash"))


CUSTOMER_HISTORY_INITIAL_LOAD_SQL = """
SELECT *, TIMESTAMP '2024-07-01 00:00:00' AS effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to,
  true AS is_current, TIMESTAMP '2024-07-01 00:00:00' AS created_at_load, TIMESTAMP '2024-07-01 00:00:00' AS updated_at_load,
  md5(coalesce(CAST(customer_id AS VARCHAR), 'NULL') || '|' || '2024-07-01 00:00:00') AS version_hash
FROM crm_customers
"""


def run_customer_history_initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_history_initial_load(read_source(spark, base_dir, "crm_customers"))


# ------------------------------------------------------ enriched dimension
def dim_customer_enriched(customers: DataFrame, accounts: DataFrame, as_of=AS_OF,
                          load_time=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Customers cleaned by the standardisation rules, with age, tenure,
    derived segment (one service assumed) and tier (payment score 85), and
    type-2 validity columns.  The account balance stands in for monthly
    revenue, as the project's example does; each account gives one row."""
    a = lit_date(as_of)
    acc = accounts.select("customer_id", "account_type", "account_balance")
    j = customers.join(acc, "customer_id", "left")
    revenue = C.amount_standardization("account_balance").cast("double")
    tenure = tenure_calculation("start_date", a, "months")
    base = j.select(
        pipe_surrogate_key("customer_id").alias("customer_key"), "customer_id",
        C.clean_text("first_name").alias("first_name"), C.clean_text("last_name").alias("last_name"),
        C.standardize_email("email").alias("email"), C.standardize_phone("phone").alias("phone"),
        C.coalesce_chain(["address_line1", "address_line2"], "No Address").alias("address"),
        "city", "state", "zip_code", "country", C.status_standardization("status").alias("status"),
        "account_type", revenue.alias("monthly_revenue"),
        age_calculation("date_of_birth", a).alias("age_years"), tenure.alias("tenure_months"),
        segment_rules(revenue, F.lit(1), F.col("account_type")).alias("derived_segment"),
        tier_rules(tenure, revenue, F.lit(85)).alias("derived_tier"))
    return customer_history_initial_load(base, load_time)


def run_dim_customer_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_customer_enriched(read_source(spark, base_dir, "crm_customers"),
                                 read_source(spark, base_dir, "crm_accounts"))
