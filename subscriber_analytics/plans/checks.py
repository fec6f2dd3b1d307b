"""Column tests and expectations over the raw sources.

Every check is an aggregate that returns failure counts (one row per rule)
or a one-row verdict, so checks over the largest tables cost one scan and
a partial aggregation.  Membership and relationship tests are semi/anti
joins on keys reduced to distinct values first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import full_match, hours_diff, lit_date, lit_ts
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source
from subscriber_analytics.sources.schemas import CORE_SOURCES

# Shapes the validation suite accepts.
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_FORMAT = r"\+?[1-9][0-9]{0,15}"


def _union(parts):
    return reduce(lambda a, b: a.unionByName(b), parts)


def _status(fails):
    return F.when(fails == 0, "PASS").otherwise("FAIL")


def customer_validation_report(customers: DataFrame) -> DataFrame:
    """Null, duplicate, email, phone and row-count rules on customers."""
    stats = customers.agg(
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("id_null"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("id_dup"),
        F.count(F.when(F.col("email").isNotNull() & ~full_match("email", EMAIL_FORMAT), 1)).alias("email_bad"),
        F.count(F.when(F.col("phone").isNotNull() & ~full_match("phone", PHONE_FORMAT), 1)).alias("phone_bad"),
        F.when(F.count(F.lit(1)) < 1, 1).otherwise(0).alias("too_few"))
    rules = [("customer_id", "not_null", "id_null"), ("customer_id", "unique", "id_dup"),
             ("email", "email_format", "email_bad"), ("phone", "phone_format", "phone_bad"),
             ("*", "min_count", "too_few")]
    return _union([stats.select(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                                F.col(v).cast("long").alias("fail_count"), _status(F.col(v)).alias("status"))
                   for c, k, v in rules])


CUSTOMER_VALIDATION_REPORT_SQL = r"""
WITH s AS (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS id_null,
                  count(*) - count(DISTINCT customer_id) AS id_dup,
                  count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS email_bad,
                  count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\+?[1-9][0-9]{0,15}')) AS phone_bad,
                  CASE WHEN count(*) < 1 THEN 1 ELSE 0 END AS too_few FROM crm_customers)
SELECT 'customer_id' AS column_name, 'not_null' AS check_name, CAST(id_null AS BIGINT) AS fail_count, CASE WHEN id_null = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM s
UNION ALL SELECT 'customer_id', 'unique', id_dup, CASE WHEN id_dup = 0 THEN 'PASS' ELSE 'FAIL' END FROM s
UNION ALL SELECT 'email', 'email_format', email_bad, CASE WHEN email_bad = 0 THEN 'PASS' ELSE 'FAIL' END FROM s
UNION ALL SELECT 'phone', 'phone_format', phone_bad, CASE WHEN phone_bad = 0 THEN 'PASS' ELSE 'FAIL' END FROM s
UNION ALL SELECT '*', 'min_count', too_few, CASE WHEN too_few = 0 THEN 'PASS' ELSE 'FAIL' END FROM s
"""


def customer_text_pattern_checks(customers: DataFrame) -> DataFrame:
    """Failing rows per text-shape expectation; NULL passes every one."""
    seg = F.col("customer_segment")
    # Counted per segment text first, so mixed casings are found on a handful of rows.
    forms = (customers.filter(seg.isNotNull()).groupBy(seg).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(F.lower(seg)).agg(F.count(F.lit(1)).alias("forms"), F.sum("n").alias("n")))
    casing = forms.agg(F.coalesce(F.sum(F.when(F.col("forms") > 1, F.col("n"))), F.lit(0)).alias("segment_casing"))
    stats = with_scalars(customers.agg(
        F.count(F.when(~F.length("zip_code").isin(5, 10), 1)).alias("zip_length"),
        F.count(F.when(~F.col("email").rlike(EMAIL_FORMAT), 1)).alias("email_regex"),
        F.count(F.when(~F.col("phone").like("___-___-____"), 1)).alias("phone_like"),
        F.count(F.when(F.col("email").like("%@localhost%"), 1)).alias("email_not_localhost"),
        F.count(F.when(~full_match("country", "[A-Z]{2}"), 1)).alias("country_two_capitals")), casing)
    names = ["zip_length", "email_regex", "phone_like", "email_not_localhost", "country_two_capitals",
             "segment_casing"]
    return _union([stats.select(F.lit(n).alias("expectation"), F.col(n).cast("long").alias("failures"))
                   for n in names])


CUSTOMER_TEXT_PATTERN_CHECKS_SQL = r"""
WITH m AS (SELECT lower(customer_segment) AS low FROM crm_customers WHERE customer_segment IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT customer_segment) > 1),
s AS (SELECT
  count(*) FILTER (WHERE length(zip_code) NOT IN (5, 10)) AS zip_length,
  count(*) FILTER (WHERE NOT regexp_matches(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS email_regex,
  count(*) FILTER (WHERE NOT phone LIKE '___-___-____') AS phone_like,
  count(*) FILTER (WHERE email LIKE '%@localhost%') AS email_not_localhost,
  count(*) FILTER (WHERE NOT regexp_full_match(country, '[A-Z]{2}')) AS country_two_capitals,
  count(*) FILTER (WHERE customer_segment IS NOT NULL AND lower(customer_segment) IN (SELECT low FROM m)) AS segment_casing
  FROM crm_customers)
SELECT 'zip_length' AS expectation, CAST(zip_length AS BIGINT) AS failures FROM s
UNION ALL SELECT 'email_regex', email_regex FROM s
UNION ALL SELECT 'phone_like', phone_like FROM s
UNION ALL SELECT 'email_not_localhost', email_not_localhost FROM s
UNION ALL SELECT 'country_two_capitals', country_two_capitals FROM s
UNION ALL SELECT 'segment_casing', segment_casing FROM s
"""

# Value sets the outage domain check compares against.
OUTAGE_VALUE_SETS = (("outage_type", D.OUTAGE_TYPES), ("cause", D.OUTAGE_CAUSES))


def value_set_check(df: DataFrame, column: str, allowed) -> DataFrame:
    """Rows and distinct values outside ``allowed``, and members never seen."""
    c = F.col(column)
    per_value = df.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.sum(F.when(F.col("v").isNull() | ~F.col("v").isin(list(allowed)), F.col("n")).otherwise(0))
         .cast("long").alias("rows_outside"),
        F.count(F.when(F.col("v").isNull() | ~F.col("v").isin(list(allowed)), 1)).cast("long").alias("distinct_outside"),
        (F.lit(len(allowed)) - F.count_distinct(F.when(F.col("v").isin(list(allowed)), F.col("v"))))
         .cast("long").alias("missing_members")).select(
        F.lit(column).alias("column_name"), F.coalesce("rows_outside", F.lit(0)).alias("rows_outside"),
        "distinct_outside", "missing_members")


def outage_value_set_checks(outages: DataFrame) -> DataFrame:
    return _union([value_set_check(outages, c, s) for c, s in OUTAGE_VALUE_SETS])


OUTAGE_VALUE_SET_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in s)})) AS rows_outside, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({', '.join(repr(v) for v in s)})) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_outside, "
    f"{len(s)} - count(DISTINCT {c}) FILTER (WHERE {c} IN ({', '.join(repr(v) for v in s)})) AS missing_members FROM nwk_outages"
    for c, s in OUTAGE_VALUE_SETS)


# Stock column tests: (table, column) pairs per test.
KEY_COLUMNS = (("crm_customers", "customer_id"), ("bil_invoices", "invoice_id"), ("nwk_usage", "usage_id"),
               ("nwk_outages", "outage_id"), ("sup_tickets", "ticket_id"),
               ("prv_service_assignments", "assignment_id"))
ACCEPTED_VALUES = (("bil_invoices", "status", D.INVOICE_STATUSES),
                   ("prv_service_assignments", "status", D.ASSIGNMENT_STATUSES),
                   ("sup_tickets", "priority", D.TICKET_PRIORITIES),
                   ("nwk_usage", "usage_type", ("Upload", "Download", "Total")))
RELATIONSHIPS = (("bil_invoices", "customer_id", "crm_customers", "customer_id"),
                 ("nwk_usage", "assignment_id", "prv_service_assignments", "assignment_id"),
                 ("mkt_campaign_targets", "campaign_id", "mkt_campaigns", "campaign_id"))
NON_NEGATIVE = (("nwk_usage", "data_consumed"), ("bil_invoices", "total_amount"))
CHECKED_TABLES = ("crm_customers", "bil_invoices", "nwk_usage", "nwk_outages", "sup_tickets",
                  "prv_service_assignments", "mkt_campaigns", "mkt_campaign_targets")


def _check_row(df_agg: DataFrame, table: str, column: str, check: str) -> DataFrame:
    return df_agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))


def source_column_checks(tables: dict) -> DataFrame:
    """Stock column tests.  Row-local tests (not_null, accepted_values,
    positive_values) of one table share a single scan and aggregate;
    uniqueness and relationships each need one shuffle on their key."""
    local: dict[str, list] = {}
    for t, c in KEY_COLUMNS:
        local.setdefault(t, []).append((c, "not_null", F.col(c).isNull()))
    for t, c, values in ACCEPTED_VALUES:
        local.setdefault(t, []).append((c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
    for t, c in NON_NEGATIVE:
        local.setdefault(t, []).append((c, "positive_values", F.col(c) < 0))
    parts = []
    for t, checks_ in local.items():
        agg = tables[t].agg(*[F.count(F.when(bad, 1)).alias(f"f{i}") for i, (_, _, bad) in enumerate(checks_)])
        for i, (c, name, _) in enumerate(checks_):
            parts.append(_check_row(agg.select(F.col(f"f{i}").alias("failures")), t, c, name))
    for t, c in KEY_COLUMNS:
        dup = (tables[t].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count(F.when(F.col("n") > 1, 1)).alias("failures")))
        parts.append(_check_row(dup, t, c, "unique"))
    for t, c, parent, pc in RELATIONSHIPS:
        keys = tables[parent].select(F.col(pc).alias(c)).filter(F.col(c).isNotNull()).distinct()
        orphans = (tables[t].select(c).filter(F.col(c).isNotNull()).join(keys, c, "left_anti")
                   .agg(F.count(F.lit(1)).alias("failures")))
        parts.append(_check_row(orphans, t, c, "relationships"))
    return _union(parts)


def _source_column_checks_sql() -> str:
    q = []
    for t, c in KEY_COLUMNS:
        q.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}")
        q.append(f"SELECT '{t}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    for t, c, values in ACCEPTED_VALUES:
        vs = ", ".join(repr(v) for v in values)
        q.append(f"SELECT '{t}', '{c}', 'accepted_values', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vs})) FROM {t}")
    for t, c, parent, pc in RELATIONSHIPS:
        q.append(f"SELECT '{t}', '{c}', 'relationships', count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)")
    for t, c in NON_NEGATIVE:
        q.append(f"SELECT '{t}', '{c}', 'positive_values', count(*) FILTER (WHERE {c} < 0) FROM {t}")
    body = "\nUNION ALL\n".join(q)
    return f"SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n{body}\n)"


SOURCE_COLUMN_CHECKS_SQL = _source_column_checks_sql()


def source_freshness(tables: dict, as_of=AS_OF, max_age_hours: int = 24, min_rows: int = 1) -> DataFrame:
    """Row count and hours since the latest update per source."""
    a = lit_ts(as_of)
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                     F.max(F.when(F.col("updated_at") <= a, F.col("updated_at"))).alias("latest_update"))
        age = hours_diff(F.col("latest_update"), a)
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "row_count", "latest_update", age.cast("long").alias("age_hours"),
            F.when(F.col("row_count") >= min_rows, "PASS").otherwise("FAIL").alias("count_status"),
            F.when(age <= max_age_hours, "PASS").otherwise("FAIL").alias("freshness_status")))
    return _union(parts)


SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, max(updated_at) FILTER (WHERE updated_at <= TIMESTAMP '2024-07-01 00:00:00') AS latest_update, "
    f"CAST((epoch(TIMESTAMP '2024-07-01 00:00:00') - epoch(date_trunc('hour', max(updated_at) FILTER (WHERE updated_at <= TIMESTAMP '2024-07-01 00:00:00')))) // 3600 AS BIGINT) AS age_hours, "
    f"CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS count_status, "
    f"CASE WHEN (epoch(TIMESTAMP '2024-07-01 00:00:00') - epoch(date_trunc('hour', max(updated_at) FILTER (WHERE updated_at <= TIMESTAMP '2024-07-01 00:00:00')))) // 3600 <= 24 THEN 'PASS' ELSE 'FAIL' END AS freshness_status "
    f"FROM {t}" for t in CORE_SOURCES)

# Expected share of each usage type.
EXPECTED_USAGE_SHARES = {"Total": 0.6, "Download": 0.2, "Upload": 0.2}


def usage_type_distribution_check(usage: DataFrame, expected=None, tolerance: float = 0.1) -> DataFrame:
    """Actual share per usage type against the expected share."""
    expected = expected or EXPECTED_USAGE_SHARES
    spark = usage.sparkSession
    exp = spark.createDataFrame([(k, float(v)) for k, v in expected.items()],
                                "value string, expected_percentage double")
    total = usage.agg(F.count(F.lit(1)).alias("_total"))
    actual = usage.groupBy(F.col("usage_type").alias("value")).agg(F.count(F.lit(1)).alias("actual_count"))
    actual = with_scalars(actual, total).withColumn(
        "actual_percentage", F.col("actual_count") / F.col("_total")).drop("_total")
    j = actual.join(exp, actual.value.eqNullSafe(exp.value), "full_outer").select(
        F.coalesce(actual.value, exp.value).alias("value"), "actual_count", "actual_percentage",
        F.when(actual.value.isNull() & exp.value.isNotNull() & F.col("actual_count").isNull(), exp.expected_percentage)
         .otherwise(F.coalesce(exp.expected_percentage, F.lit(0.0))).alias("expected_percentage"))
    diff = F.abs(F.col("actual_percentage") - F.col("expected_percentage"))
    return j.select("value", "actual_count", "actual_percentage", "expected_percentage",
                    diff.alias("percentage_diff"),
                    F.when(diff <= tolerance, "PASS").otherwise("FAIL").alias("test_result"))


USAGE_TYPE_DISTRIBUTION_CHECK_SQL = """
WITH e AS (SELECT * FROM (VALUES ('Total', 0.6), ('Download', 0.2), ('Upload', 0.2)) v(value, expected_percentage)),
a AS (SELECT usage_type AS value, count(*) AS actual_count, count(*)::DOUBLE / (SELECT count(*) FROM nwk_usage) AS actual_percentage
      FROM nwk_usage GROUP BY usage_type),
j AS (SELECT coalesce(a.value, e.value) AS value, a.actual_count, a.actual_percentage,
             CASE WHEN a.actual_count IS NULL THEN e.expected_percentage ELSE coalesce(e.expected_percentage, 0.0) END::DOUBLE AS expected_percentage
      FROM a FULL JOIN e ON a.value IS NOT DISTINCT FROM e.value)
SELECT value, actual_count, actual_percentage, expected_percentage, abs(actual_percentage - expected_percentage) AS percentage_diff,
  CASE WHEN abs(actual_percentage - expected_percentage) <= 0.1 THEN 'PASS' ELSE 'FAIL' END AS test_result
FROM j
"""


def usage_trend_check(usage: DataFrame, as_of=AS_OF, direction: str = "increasing") -> DataFrame:
    """Correlation of monthly mean volume with time over the last six months.

    The correlation is covariance over the product of deviations with a
    guarded division, so a flat series gives NULL instead of an error.
    """
    a = lit_date(as_of)
    monthly = (usage.filter(F.col("usage_date") >= F.add_months(a, -6))
               .groupBy(F.trunc("usage_date", "month").alias("m"))
               .agg(F.avg(F.col("data_consumed").cast("double")).alias("y")))
    # A month without amounts has no mean and takes no part in the correlation.
    x = F.when(F.col("y").isNotNull(), F.unix_date(F.col("m")).cast("double") * 86400.0)
    stats = monthly.agg(F.count(F.lit(1)).alias("month_count"),
                        F.covar_samp(x, F.col("y")).alias("cov"),
                        F.stddev_samp(x).alias("sx"), F.stddev_samp("y").alias("sy"))
    corr = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    c = F.col("correlation")
    test = {"increasing": c > 0.5, "decreasing": c < -0.5, "stable": F.abs(c) < 0.3}[direction]
    return stats.select(F.lit(direction).alias("expected_trend"), "month_count", corr.alias("correlation")) \
        .select("expected_trend", "month_count", "correlation",
                F.when(F.coalesce(test, F.lit(False)), "PASS").otherwise("FAIL").alias("test_result"))


USAGE_TREND_CHECK_SQL = """
WITH m AS (SELECT date_trunc('month', usage_date)::DATE AS m, avg(data_consumed::DOUBLE) AS y
           FROM nwk_usage WHERE usage_date >= DATE '2024-01-01' GROUP BY 1),
s AS (SELECT count(*) AS month_count,
        covar_samp(epoch(m::TIMESTAMP), y) / nullif(stddev_samp(epoch(m::TIMESTAMP)) FILTER (WHERE y IS NOT NULL) * stddev_samp(y), 0) AS correlation FROM m)
SELECT 'increasing' AS expected_trend, month_count, correlation,
  CASE WHEN correlation > 0.5 THEN 'PASS' ELSE 'FAIL' END AS test_result FROM s
"""


def usage_daily_anomalies(usage: DataFrame, as_of=AS_OF, k: float = 2.0) -> DataFrame:
    """Days of the last 30 whose mean volume lies beyond k sample deviations."""
    a = lit_date(as_of)
    daily = (usage.filter(F.col("usage_date") >= F.date_sub(a, 30))
             .groupBy("usage_date").agg(F.avg(F.col("data_consumed").cast("double")).alias("d")))
    stats = daily.agg(F.avg("d").alias("mu"), F.stddev_samp("d").alias("sd"))
    flagged = with_scalars(daily, stats)
    out = (F.col("d") > F.col("mu") + k * F.col("sd")) | (F.col("d") < F.col("mu") - k * F.col("sd"))
    res = flagged.agg(F.count(F.lit(1)).alias("total_days"),
                      F.count(F.when(F.coalesce(out, F.lit(False)), 1)).alias("anomaly_days"))
    share = F.try_divide(F.col("anomaly_days").cast("double"), F.col("total_days"))
    return res.select("total_days", "anomaly_days", share.alias("anomaly_percentage"),
                      F.when(share > 0.1, "INVESTIGATE").otherwise("NORMAL").alias("alert_status"))


USAGE_DAILY_ANOMALIES_SQL = """
WITH d AS (SELECT usage_date, avg(data_consumed::DOUBLE) AS d FROM nwk_usage WHERE usage_date >= DATE '2024-06-01' GROUP BY 1),
s AS (SELECT avg(d) AS mu, stddev_samp(d) AS sd FROM d),
r AS (SELECT count(*) AS total_days,
        count(*) FILTER (WHERE d.d > s.mu + 2 * s.sd OR d.d < s.mu - 2 * s.sd) AS anomaly_days FROM d, s)
SELECT total_days, anomaly_days, anomaly_days::DOUBLE / nullif(total_days, 0) AS anomaly_percentage,
  CASE WHEN anomaly_days::DOUBLE / nullif(total_days, 0) > 0.1 THEN 'INVESTIGATE' ELSE 'NORMAL' END AS alert_status FROM r
"""


# ----------------------------------------------------------- run forms
def run_customer_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_validation_report(read_source(spark, base_dir, "crm_customers"))


def run_customer_text_pattern_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_text_pattern_checks(read_source(spark, base_dir, "crm_customers"))


def run_outage_value_set_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_value_set_checks(read_source(spark, base_dir, "nwk_outages"))


def run_source_column_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_column_checks({t: read_source(spark, base_dir, t) for t in CHECKED_TABLES})


def run_source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_freshness({t: read_source(spark, base_dir, t) for t in CORE_SOURCES})


def run_usage_type_distribution_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_type_distribution_check(read_source(spark, base_dir, "nwk_usage"))


def run_usage_trend_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_trend_check(read_source(spark, base_dir, "nwk_usage"))


def run_usage_daily_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_daily_anomalies(read_source(spark, base_dir, "nwk_usage"))


CHECKS = ("customer_validation_report", "customer_text_pattern_checks", "outage_value_set_checks",
          "source_column_checks", "source_freshness", "usage_type_distribution_check",
          "usage_trend_check", "usage_daily_anomalies")


# ------------------------------------------------------ expectation suite
SUITE_TABLES = ("crm_customers", "bil_invoices", "bil_invoice_items", "nwk_usage", "nwk_outages", "sup_tickets")


def expectation_suite_other(tables: dict) -> DataFrame:
    """Distinct-count and row-count bounds, cross-table row-count and set
    equality, null proportions, constant columns, multi-column sums,
    uniqueness within records and across tuples, casing and frequency."""
    from subscriber_analytics.operators import expectations as X
    cu, inv, items = tables["crm_customers"], tables["bil_invoices"], tables["bil_invoice_items"]
    usage, outages, tickets = tables["nwk_usage"], tables["nwk_outages"], tables["sup_tickets"]
    return X.suite([
        X.distinct_count_between(cu, "crm_customers", "customer_id", lo=1),
        X.distinct_count_between(outages, "nwk_outages", "region", hi=5),
        X.row_count_between(usage, "nwk_usage", lo=1),
        X.row_count_equal_other_table(items, "bil_invoice_items", inv, "bil_invoices", factor=2),
        X.distinct_count_equal_other_table(items, "bil_invoice_items", "invoice_id", inv, "bil_invoices",
                                           "invoice_id"),
        X.distinct_values_equal_set(usage, "nwk_usage", "usage_type", ("Upload", "Download", "Total")),
        X.null_proportion_between(cu, "crm_customers", "email", 0, 0.05),
        X.null_proportion_between(tickets, "sup_tickets", "resolution_date", 0, 0.5),
        X.column_is_constant(cu, "crm_customers", "country"),
        X.multicolumn_sum_equal(inv, "bil_invoices", ["tax_amount", "discount_amount"], 0),
        X.unique_within_record(cu, "crm_customers", ["address_line1", "address_line2"]),
        X.compound_columns_unique(usage, "nwk_usage", ["assignment_id", "usage_date", "usage_type"]),
        X.column_pair_greater(tickets, "sup_tickets", "resolution_date", "created_date", or_equal=True),
        X.consistent_casing(cu, "crm_customers", "customer_segment"),
        X.value_lengths_between(cu, "crm_customers", "zip_code", 5, 10),
        X.values_in_set(outages, "nwk_outages", "outage_type", D.OUTAGE_TYPES),
        X.most_common_value_in_set(usage, "nwk_usage", "usage_type", ("Total",)),
    ])


def run_expectation_suite_other(spark: SparkSession, base_dir: str) -> DataFrame:
    return expectation_suite_other({t: read_source(spark, base_dir, t) for t in SUITE_TABLES})
