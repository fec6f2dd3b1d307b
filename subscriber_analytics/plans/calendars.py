"""Calendar tables and date enrichment.

* ``calendar_dimension``: one wide row per day between two dates: day,
  Sunday-week, ISO-week, month, quarter and year attributes and bounds,
  with prior-year twins (one year back and 364 days back).
* ``fiscal_calendar``: 52/53-week fiscal years whose last week is the week
  starting in the year-end month that ends nearest that month's end, with
  fiscal weeks, 4-5-4 periods and quarters.
* ``ticket_date_enrichment``: fiscal, calendar, week and business-day
  attributes per support ticket.

Calendars are generated from one-row date bounds, so their size follows
the date span.  The registered runs take the span from the data they
describe, so the calendar always covers every dated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.dates import week_start
from subscriber_analytics.functions.exprs import lit_date, weeks_diff
from subscriber_analytics.sources.bronze import read_source


def day_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive, from a one-row frame.

    Reversed bounds give no rows (a bare ``sequence`` would count down).
    """
    return (bounds.filter(F.col(hi) >= F.col(lo))
            .select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("date_day")))


def _bounds(spark: SparkSession, start, end) -> DataFrame:
    return spark.range(1).select(lit_date(start).alias("lo"), lit_date(end).alias("hi"))


def week_of_year(day) -> F.Column:
    """Week from 1 to 53, the first one starting on January 1 whatever its weekday."""
    return F.ceil(F.dayofyear(day) / 7).cast("int")


def calendar_columns(days: DataFrame) -> DataFrame:
    d = F.col("date_day")
    ws = week_start(d)
    iso_ws = F.trunc(d, "week")
    prior_year = F.add_months(d, -12)
    return days.select(
        "date_day", F.date_sub(d, 1).alias("prior_date_day"), F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"), F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"), (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"), F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        ws.alias("week_start_date"), F.date_add(ws, 6).alias("week_end_date"),
        week_start(F.date_sub(d, 364)).alias("prior_year_week_start_date"),
        week_of_year(d).alias("week_of_year"),
        iso_ws.alias("iso_week_start_date"), F.date_add(iso_ws, 6).alias("iso_week_end_date"),
        F.trunc(F.date_sub(d, 364), "week").alias("prior_year_iso_week_start_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        week_of_year(F.date_sub(d, 364)).alias("prior_year_week_of_year"),
        F.weekofyear(F.date_sub(d, 364)).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"), F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"), F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"), F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"))


def calendar_dimension(spark: SparkSession, start_date, end_date) -> DataFrame:
    """Wide calendar for every day from ``start_date`` to ``end_date`` inclusive."""
    return calendar_columns(day_spine(_bounds(spark, start_date, end_date)))


def fiscal_calendar(days: DataFrame, year_end_month: int = 12, week_start_day: int = 1) -> DataFrame:
    """52/53-week fiscal calendar over the given days.

    ``week_start_day`` is ISO (Monday 1 to Sunday 7).  Each fiscal year ends
    on the last day of the week that starts in ``year_end_month`` and ends
    nearest that month's last day; the year is numbered by the calendar
    year in which it ends.  Days before the first complete fiscal year
    (whose start is unknown) are dropped.  Periods follow a 4-5-4 pattern
    per quarter, and week 53 joins period 12.
    """
    d = F.col("date_day")
    iso_dow = F.weekday(d) + 1
    # Year-end candidates: week starts inside the year-end month.  Years are
    # few, so this table is tiny; it reaches two years back and one ahead so
    # that every day finds both the year end after it and that year's start.
    span = days.agg(F.min(F.year(d)).alias("y0"), F.max(F.year(d)).alias("y1"))
    years = span.select(F.explode(F.sequence(F.col("y0") - 2, F.col("y1") + 1)).alias("y"))
    month_days = years.select("y", F.explode(F.sequence(
        F.make_date(F.col("y"), F.lit(year_end_month), F.lit(1)),
        F.last_day(F.make_date(F.col("y"), F.lit(year_end_month), F.lit(1))))).alias("s"))
    starts = month_days.filter((F.weekday("s") + 1) == week_start_day)
    ends = (starts.withColumn("e", F.date_add("s", 6))
            .withColumn("dist", F.abs(F.datediff("e", F.last_day("s"))))
            .groupBy("y").agg(F.min_by("e", F.struct("dist", "e")).alias("fy_end")))
    w_prev = ends.select(F.col("y"), "fy_end")
    prev = ends.select((F.col("y") + 1).alias("y"), F.col("fy_end").alias("prev_end"))
    years_tbl = w_prev.join(prev, "y").select(
        "y", F.date_add("prev_end", 1).alias("fy_start"), "fy_end")
    # A day belongs to the fiscal year ending in its calendar year, or the
    # next one when it falls after that year's end: an equi-join on a year.
    tagged = days.withColumn("_y", F.year(d))
    this_year = years_tbl.select(F.col("y").alias("_y"), F.col("fy_end").alias("_end_this"))
    tagged = tagged.join(F.broadcast(this_year), "_y", "left").withColumn(
        "fiscal_year_number", F.when(d <= F.col("_end_this"), F.col("_y")).otherwise(F.col("_y") + 1))
    tagged = tagged.join(F.broadcast(years_tbl.withColumnRenamed("y", "fiscal_year_number")),
                         "fiscal_year_number")
    week = (F.floor(F.datediff(d, F.col("fy_start")) / 7) + 1).cast("int")
    in_quarter = F.pmod(week - 1, F.lit(13)) + 1
    period_in_quarter = F.when(in_quarter <= 4, 1).when(in_quarter <= 9, 2).otherwise(3)
    quarter = F.least(F.lit(4), F.floor((week - 1) / 13) + 1).cast("int")
    period = F.when(week == 53, 12).otherwise((quarter - 1) * 3 + period_in_quarter).cast("int")
    return tagged.filter(d >= F.col("fy_start")).select(
        "date_day", iso_dow.alias("day_of_week_iso"), "fiscal_year_number",
        F.col("fy_start").alias("fiscal_year_start_date"), F.col("fy_end").alias("fiscal_year_end_date"),
        week.alias("fiscal_week_of_year"), period.alias("fiscal_period_number"),
        quarter.alias("fiscal_quarter_number"),
        (F.datediff(F.col("fy_end"), F.col("fy_start")) + 1 == 371).alias("is_53_week_year"))


def ticket_date_enrichment(tickets: DataFrame, fiscal_year_start_month: int = 1) -> DataFrame:
    """Fiscal year, calendar labels, week bounds and business days per ticket."""
    d = F.to_date("created_date")
    r = F.to_date("resolution_date")
    fy = F.when(F.month(d) >= fiscal_year_start_month, F.year(d)).otherwise(F.year(d) - 1)
    quarter_name = F.coalesce(F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "),
                                       F.year(d).cast("string")), F.lit("Unknown Quarter"))
    month_name = F.coalesce(F.date_format(d, "MMMM"), F.lit("Unknown Month"))
    business = (F.when(d.isNull() | r.isNull(), F.lit(None))
                .when(r < d, 0)
                .otherwise(F.datediff(r, d) - 2 * weeks_diff(d, r)
                           - F.when(F.dayofweek(d) == 1, 1).otherwise(0)
                           - F.when(F.dayofweek(r) == 7, 1).otherwise(0)))
    rounded = F.date_trunc("day", F.timestamp_add("HOUR", F.lit(12), F.col("created_date"))).cast("timestamp_ntz")
    return tickets.select(
        "ticket_id", fy.cast("int").alias("fiscal_year"), quarter_name.alias("quarter_name"),
        month_name.alias("month_name"), (F.weekday(d) + 1).cast("int").alias("iso_day_of_week"),
        F.dayofyear(d).cast("int").alias("day_of_year"), week_start(d).alias("week_start"),
        F.trunc(d, "week").alias("iso_week_start"), F.weekofyear(d).cast("int").alias("iso_week_of_year"),
        business.cast("int").alias("business_days_to_resolve"), rounded.alias("created_rounded"))


TICKET_DATE_ENRICHMENT_SQL = """
WITH t AS (SELECT ticket_id, created_date, CAST(created_date AS DATE) AS d, CAST(resolution_date AS DATE) AS r FROM sup_tickets)
SELECT ticket_id, CAST(year(d) AS INTEGER) AS fiscal_year,
  coalesce('Q' || quarter(d) || ' ' || year(d), 'Unknown Quarter') AS quarter_name,
  coalesce(monthname(d), 'Unknown Month') AS month_name, CAST(isodow(d) AS INTEGER) AS iso_day_of_week,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start,
  CAST(date_trunc('week', d) AS DATE) AS iso_week_start, CAST(weekofyear(d) AS INTEGER) AS iso_week_of_year,
  CAST(CASE WHEN d IS NULL OR r IS NULL THEN NULL WHEN r < d THEN 0
       ELSE (r - d) - 2 * (((r - CAST(dayofweek(r) AS INTEGER)) - (d - CAST(dayofweek(d) AS INTEGER))) // 7)
            - CASE WHEN dayofweek(d) = 0 THEN 1 ELSE 0 END - CASE WHEN dayofweek(r) = 6 THEN 1 ELSE 0 END END AS INTEGER)
    AS business_days_to_resolve,
  date_trunc('day', created_date + INTERVAL 12 HOUR) AS created_rounded
FROM t
"""


# ----------------------------------------------------------- run forms
def _activity_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day of invoice, usage and ticket activity."""
    inv = read_source(spark, base_dir, "bil_invoices").select(F.col("invoice_date").alias("d"))
    use = read_source(spark, base_dir, "nwk_usage").select(F.col("usage_date").alias("d"))
    tk = read_source(spark, base_dir, "sup_tickets").select(F.to_date("created_date").alias("d"))
    return inv.unionByName(use).unionByName(tk).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def run_calendar_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar over the span of invoice, usage and ticket dates."""
    return calendar_columns(day_spine(_activity_bounds(spark, base_dir)))


def run_fiscal_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal calendar over the span of invoice, usage and ticket dates."""
    return fiscal_calendar(day_spine(_activity_bounds(spark, base_dir)))


def run_ticket_date_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_date_enrichment(read_source(spark, base_dir, "sup_tickets"))


__all__ = ["calendar_dimension", "fiscal_calendar", "ticket_date_enrichment", "day_spine"]
