"""Streaming and incremental jobs over arriving extract files.

Each streaming job reads a folder of parquet files as a stream (files are
taken oldest first), folds every micro-batch into a versioned state table
and publishes a versioned result table (see :mod:`tables`).  Jobs run as
scheduled ``availableNow`` queries by default and can run continuously.
A stop at any point followed by a restart from the same checkpoint gives
the same tables as an uninterrupted run.

* Outages per region and start hour: each outage counts once, from its
  earliest record, however late it arrives.  State holds one row per
  outage; the result is updated additively for the groups a batch adds to.
* Open-ticket backlog per priority: state holds the latest record of every
  ticket (upserted by id); the result is re-aggregated from that state.
* Daily usage totals: state holds the earliest read of every usage id, so
  each id counts once however far apart its reads arrive; the result is
  re-aggregated from that state.
* Incremental usage merge: a batch job that upserts rows newer than the
  stored high-water mark into a month-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.functions.exprs import lit_ts
from subscriber_analytics.sources.schemas import bronze_schema
from subscriber_analytics.streaming.tables import VersionedTable, stream_into


def read_arrivals(spark: SparkSession, landing_glob: str, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the parquet files under ``landing_glob`` with the source's schema."""
    return (spark.readStream.schema(bronze_schema(source))
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_glob))


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


# ---------------------------------------------------------------- outages
OUTAGE_KEYS = ("region", "hour_start")


def _outage_step(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    rows = batch.filter(F.col("outage_id").isNotNull() & F.col("start_time").isNotNull())
    first = (rows.groupBy("outage_id").agg(F.min(F.struct(
        "created_at", "region", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start"),
        (F.col("outage_type") == "Unplanned").alias("unplanned"),
        "impacted_customers_count")).alias("r"))
        .select("outage_id", "r.*", F.lit(True).alias("_new")))
    if previous is None:
        return first
    fresh = first.join(previous.select("outage_id"), "outage_id", "left_anti")
    return previous.withColumn("_new", F.lit(False)).unionByName(fresh)


def _outage_derive(batch: DataFrame, state: DataFrame, previous: DataFrame | None) -> DataFrame:
    added = (state.filter(F.col("_new")).groupBy(*OUTAGE_KEYS).agg(
        F.count(F.lit(1)).alias("outages"),
        F.count(F.when(F.coalesce(F.col("unplanned"), F.lit(False)), 1)).alias("unplanned"),
        F.sum("impacted_customers_count").alias("impacted")))
    if previous is None:
        return added
    j = _null_safe_join(previous.alias("p"), added.alias("a"), OUTAGE_KEYS, "full_outer")

    def plus(c):
        a, p = F.col(f"a.{c}"), F.col(f"p.{c}")
        return F.when(a.isNull(), p).when(p.isNull(), a).otherwise(a + p).alias(c)

    return j.select(*[F.coalesce(F.col(f"p.{k}"), F.col(f"a.{k}")).alias(k) for k in OUTAGE_KEYS],
                    F.coalesce(F.col("p.outages"), F.lit(0)) + F.coalesce(F.col("a.outages"), F.lit(0)),
                    F.coalesce(F.col("p.unplanned"), F.lit(0)) + F.coalesce(F.col("a.unplanned"), F.lit(0)),
                    plus("impacted")).toDF("region", "hour_start", "outages", "unplanned", "impacted")


def start_outage_region_hourly(spark: SparkSession, landing_glob: str, output_base: str,
                               checkpoint: str, trigger_once: bool = True):
    """Start the outage aggregation; returns the query."""
    stream = read_arrivals(spark, landing_glob, "nwk_outages")
    return stream_into(stream, VersionedTable(spark, f"{output_base}/state"), _outage_step, checkpoint,
                       VersionedTable(spark, f"{output_base}/result"), _outage_derive, trigger_once)


def outage_region_hourly_result(spark: SparkSession, output_base: str) -> DataFrame:
    """Latest published outage aggregation."""
    df = VersionedTable(spark, f"{output_base}/result").latest()
    return df.select("region", "hour_start", F.col("outages").cast("long"),
                     F.col("unplanned").cast("long"), F.col("impacted").cast("long"))


# ---------------------------------------------------------------- tickets
def _ticket_latest(df: DataFrame) -> DataFrame:
    packed = F.struct("updated_at", F.col("resolution_date").isNotNull().alias("_resolved"),
                      "priority", "created_date", "resolution_date")
    return df.groupBy("ticket_id").agg(F.max(packed).alias("r")).select("ticket_id", "r.*")


def _ticket_step(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    rows = batch.filter(F.col("ticket_id").isNotNull()).select(
        "ticket_id", "updated_at", "priority", "created_date", "resolution_date")
    latest = _ticket_latest(rows)
    if previous is None:
        return latest
    touched = latest.select("ticket_id")
    kept = previous.join(touched, "ticket_id", "left_anti")
    merged = _ticket_latest(previous.join(touched, "ticket_id", "left_semi").drop("_resolved")
                            .unionByName(latest.drop("_resolved")))
    return kept.unionByName(merged)


def _ticket_derive(batch: DataFrame, state: DataFrame, previous: DataFrame | None) -> DataFrame:
    open_ = F.col("resolution_date").isNull()
    return state.groupBy("priority").agg(
        F.count(F.when(open_, 1)).alias("open_tickets"), F.count(F.lit(1)).alias("total_tickets"),
        F.min(F.when(open_, F.col("created_date"))).alias("oldest_open_created"))


def start_ticket_open_backlog(spark: SparkSession, landing_glob: str, output_base: str,
                              checkpoint: str, trigger_once: bool = True):
    stream = read_arrivals(spark, landing_glob, "sup_tickets")
    return stream_into(stream, VersionedTable(spark, f"{output_base}/state"), _ticket_step, checkpoint,
                       VersionedTable(spark, f"{output_base}/result"), _ticket_derive, trigger_once)


def ticket_open_backlog_result(spark: SparkSession, output_base: str) -> DataFrame:
    df = VersionedTable(spark, f"{output_base}/result").latest()
    return df.select("priority", F.col("open_tickets").cast("long"), F.col("total_tickets").cast("long"),
                     "oldest_open_created")


# ------------------------------------------------------------------ usage
USAGE_FIELDS = ("created_at", "usage_date", "assignment_id", "data_consumed")


def _usage_first(df: DataFrame) -> DataFrame:
    """The earliest read of every usage id; missing values sort last."""
    ranked = [part for c in USAGE_FIELDS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = df.groupBy("usage_id").agg(F.min(F.struct(*ranked)).alias("r"))
    return first.select("usage_id", *[F.col(f"r.{c}").alias(c) for c in USAGE_FIELDS])


def _usage_step(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
    rows = (batch.filter(F.col("usage_id").isNotNull() & F.col("usage_date").isNotNull())
            .select("usage_id", *USAGE_FIELDS))
    return _usage_first(rows if previous is None else previous.unionByName(rows))


def _usage_derive(batch: DataFrame, state: DataFrame, previous: DataFrame | None) -> DataFrame:
    return state.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("assignment_id").alias("assignments"),
        F.sum("data_consumed").cast("decimal(28,2)").alias("total_volume"))


def start_usage_daily_totals(spark: SparkSession, landing_glob: str, output_base: str,
                             checkpoint: str, trigger_once: bool = True, files_per_batch: int = 1):
    """Daily usage totals in which every usage id counts once, however late its reads arrive.

    The state keeps the earliest read of each id, so a repeat is recognised
    after any time, and reads without a creation time count too.  Every batch
    writes the state anew, so take many ``files_per_batch`` where files are small.
    """
    stream = read_arrivals(spark, landing_glob, "nwk_usage", files_per_batch)
    return stream_into(stream, VersionedTable(spark, f"{output_base}/state"), _usage_step, checkpoint,
                       VersionedTable(spark, f"{output_base}/result"), _usage_derive, trigger_once)


def usage_daily_totals_result(spark: SparkSession, output_base: str) -> DataFrame:
    return VersionedTable(spark, f"{output_base}/result").latest().select(
        "usage_date", "reads", "assignments", "total_volume")


# ------------------------------------------------------ incremental merge
_HWM_SCHEMA = T.StructType([T.StructField("high_water_mark", T.TimestampNTZType(), True),
                            T.StructField("run", T.LongType(), False)])


# Folder name of meter reads without a usage date, and how many tasks write one month.
UNDATED = "undated"
TASKS_PER_MONTH = 16


def _latest_usage(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "usage_id"]
    order = ["updated_at", "created_at"] + [c for c in cols if c not in ("updated_at", "created_at")]
    best = df.groupBy("usage_id").agg(F.max(F.struct(*order)).alias("r"))
    return best.select("usage_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def _month_of_use() -> Column:
    return F.coalesce(F.date_format("usage_date", "yyyy-MM"), F.lit(UNDATED))


def _current_months(spark: SparkSession, target_base: str, below: int | None = None) -> dict[str, int]:
    """Run that wrote the current files of each usage month."""
    index = VersionedTable(spark, f"{target_base}/months").latest(below=below)
    return {} if index is None else {r["usage_month"]: r["run"] for r in index.collect()}


def _read_months(spark: SparkSession, target_base: str, months: dict[str, int]) -> DataFrame:
    schema = bronze_schema("nwk_usage")
    if not months:
        return spark.createDataFrame([], schema)
    table = VersionedTable(spark, f"{target_base}/table")
    return spark.read.schema(schema).parquet(*[f"{table.folder(run)}/usage_month={m}" for m, run in months.items()])


def incremental_usage_merge(spark: SparkSession, source: DataFrame, target_base: str,
                            until=None) -> DataFrame:
    """One load: rows created after the stored high-water mark (and at or
    before ``until`` when given) are upserted by usage id into the target.

    A row replaces the stored one when its ``updated_at`` is later, or equal
    with a later ``created_at``.  Only the usage months that the new rows or
    their replaced versions live in are written, each by several tasks; an
    index names the run that holds each month's current files, so the other
    months stay as they are and earlier results stay readable.  The
    high-water mark is written last, so a stopped run is redone in full by
    the next one.
    """
    marks = VersionedTable(spark, f"{target_base}/high_water_mark")
    runs = marks.versions()
    prev_mark = marks.latest()
    mark_value = prev_mark.first()["high_water_mark"] if prev_mark is not None else None
    run = (runs[-1] + 1) if runs else 1
    rows = source.filter(F.col("usage_id").isNotNull())
    if mark_value is not None:
        rows = rows.filter(F.col("created_at") > lit_ts(mark_value))
    if until is not None:
        in_range = F.col("created_at") <= F.lit(until).cast("timestamp_ntz")
        if mark_value is None:
            # Rows without a creation time are loaded by the first run.
            in_range = in_range | F.col("created_at").isNull()
        rows = rows.filter(in_range)
    columns = [f.name for f in bronze_schema("nwk_usage").fields]
    new = _latest_usage(rows.select(*columns)).persist()
    months = _current_months(spark, target_base, below=run)
    replaced = _read_months(spark, target_base, months).join(new.select("usage_id"), "usage_id", "left_semi")
    # One row per calendar month reaches the driver.
    touched = {r["m"] for r in new.select(_month_of_use().alias("m"))
               .union(replaced.select(_month_of_use().alias("m"))).distinct().collect()}
    if touched:
        stored = _read_months(spark, target_base, {m: r for m, r in months.items() if m in touched})
        merged = _latest_usage(stored.select(*columns).unionByName(new)).withColumn("usage_month", _month_of_use())
        part = F.pmod(F.xxhash64("usage_id"), F.lit(TASKS_PER_MONTH))
        written = VersionedTable(spark, f"{target_base}/table").write(
            merged.repartition("usage_month", part), run, partition_by=["usage_month"])
        months = {m: r for m, r in months.items() if m not in touched} | {
            r["m"]: run for r in written.select(_month_of_use().alias("m")).distinct().collect()}
    new.unpersist()
    VersionedTable(spark, f"{target_base}/months").write(
        spark.createDataFrame(list(months.items()), "usage_month string, run int"), run)
    top = rows.agg(F.max("created_at").alias("m")).first()["m"]
    new_mark = top if top is not None and (mark_value is None or top > mark_value) else mark_value
    marks.write(spark.createDataFrame([(new_mark, run)], _HWM_SCHEMA), run)
    return _read_months(spark, target_base, months)


def usage_merge_result(spark: SparkSession, target_base: str) -> DataFrame:
    marks = VersionedTable(spark, f"{target_base}/high_water_mark").versions()
    return _read_months(spark, target_base, _current_months(spark, target_base, below=marks[-1] + 1 if marks else 0))


# Load boundaries of the registered run: one load per quarter of creation
# time, then a final load of everything left.
MERGE_LOADS = ("2022-04-01", "2022-07-01", "2022-10-01", "2023-01-01", "2023-04-01", "2023-07-01",
               "2023-10-01", "2024-01-01", "2024-04-01", "2024-07-01")


def run_usage_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly incremental loads of the usage extract, then a final one,
    into a fresh target under the shared work folder."""
    import uuid

    from subscriber_analytics.session import work_dir
    from subscriber_analytics.sources.bronze import read_source
    source = read_source(spark, base_dir, "nwk_usage")
    target = work_dir(spark, "incremental", f"usage_merge_{uuid.uuid4().hex[:12]}")
    for until in MERGE_LOADS:
        incremental_usage_merge(spark, source, target, until=f"{until} 00:00:00")
    incremental_usage_merge(spark, source, target)
    return usage_merge_result(spark, target)


USAGE_INCREMENTAL_MERGE_SQL = """
SELECT usage_id, assignment_id, usage_date, usage_type, data_consumed, usage_unit, usage_peak, usage_cost, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        assignment_id DESC NULLS LAST, usage_date DESC NULLS LAST, usage_type DESC NULLS LAST, data_consumed DESC NULLS LAST,
        usage_unit DESC NULLS LAST, usage_peak DESC NULLS LAST, usage_cost DESC NULLS LAST) AS rn
      FROM nwk_usage WHERE usage_id IS NOT NULL)
WHERE rn = 1
"""
