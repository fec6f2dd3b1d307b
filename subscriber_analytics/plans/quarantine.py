"""Raw rows that the silver facts refuse, kept with the reason instead of lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import domains as D
from subscriber_analytics.functions.exprs import full_match, in_domain
from subscriber_analytics.session import input_tag, work_dir
from subscriber_analytics.sources.bronze import read_source
from subscriber_analytics.streaming.tables import VersionedTable


def silver_rules() -> dict[str, dict[str, Column]]:
    """Per table, the condition each checked column must meet; NULL breaks every one."""
    def present(*names):
        return {n: F.col(n).isNotNull() for n in names}

    def not_negative(*names):
        return {n: F.col(n) >= 0 for n in names}

    return {
        "bil_invoices": present("invoice_id") | not_negative("total_amount", "tax_amount") | {
            "currency_code": full_match("currency_code", "[A-Z]{3}"), "status": in_domain("status", D.INVOICE_STATUSES)},
        "bil_invoice_items": present("invoice_id") | not_negative("quantity", "unit_price", "tax_rate", "discount_rate",
                                                                  "line_total"),
        "nwk_usage": present("usage_id", "assignment_id", "usage_date")
        | not_negative("data_consumed", "usage_peak", "usage_cost")
        | {"usage_type": in_domain("usage_type", D.USAGE_TYPES), "usage_unit": in_domain("usage_unit", D.USAGE_UNITS)},
        "nwk_outages": present("outage_id") | not_negative("impacted_customers_count")
        | {"outage_type": in_domain("outage_type", D.OUTAGE_TYPES)},
        "sup_tickets": present("ticket_id", "created_date"),
    }


def rejected_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows that break a rule, with all their columns and ``broken_columns`` in table order."""
    broken = F.concat_ws(",", *[F.when(~F.coalesce(rules[c], F.lit(False)), F.lit(c)) for c in df.columns if c in rules])
    return df.withColumn("broken_columns", broken).filter(F.col("broken_columns") != "")


def quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Add rejects to the quarantine table at ``path``; those it already holds are not added
    again.  Copies within one extract are all kept."""
    table = VersionedTable(spark, path)
    held = table.latest()
    version = (table.versions() or [0])[-1] + 1
    if held is None:
        table.write(rejects, version)
        return
    added = rejects.exceptAll(held)
    if not added.isEmpty():
        table.write(held.unionByName(added), version)


def silver_reject_quarantine(spark: SparkSession, tables: dict[str, DataFrame], target_base: str) -> DataFrame:
    """Quarantine the rejects of every table; returns one row per reject with its id and broken columns."""
    found = []
    for name, rules in silver_rules().items():
        rejects = rejected_rows(tables[name], rules)
        quarantine(spark, rejects, f"{target_base}/{name}")
        found.append(rejects.select(F.lit(name).alias("table_name"), F.col(rejects.columns[0]).alias("record_id"),
                                    "broken_columns"))
    return reduce(DataFrame.unionByName, found)


_BAD = "CASE WHEN ({ok}) IS NOT TRUE THEN '{name}' END"


def _reject_sql(table: str, record: str, **rules: str) -> str:
    parts = ", ".join(_BAD.format(ok=ok, name=name) for name, ok in rules.items())
    return (f"SELECT * FROM (SELECT '{table}' AS table_name, {record} AS record_id, concat_ws(',', {parts}) AS broken_columns "
            f"FROM {table}) WHERE broken_columns <> ''")


SILVER_REJECT_QUARANTINE_SQL = " UNION ALL ".join([
    _reject_sql("bil_invoices", "invoice_id", invoice_id="invoice_id IS NOT NULL", total_amount="total_amount >= 0",
                tax_amount="tax_amount >= 0", currency_code="regexp_full_match(currency_code, '[A-Z]{3}')",
                status="status IN ('Issued', 'Paid', 'Overdue', 'Cancelled')"),
    _reject_sql("bil_invoice_items", "item_id", invoice_id="invoice_id IS NOT NULL", quantity="quantity >= 0",
                unit_price="unit_price >= 0", tax_rate="tax_rate >= 0", discount_rate="discount_rate >= 0",
                line_total="line_total >= 0"),
    _reject_sql("nwk_usage", "usage_id", usage_id="usage_id IS NOT NULL", assignment_id="assignment_id IS NOT NULL",
                usage_date="usage_date IS NOT NULL", usage_type="usage_type IN ('Upload', 'Download', 'Total')",
                data_consumed="data_consumed >= 0", usage_unit="usage_unit IN ('KB', 'MB', 'GB', 'TB')",
                usage_peak="usage_peak >= 0", usage_cost="usage_cost >= 0"),
    _reject_sql("nwk_outages", "outage_id", outage_id="outage_id IS NOT NULL",
                outage_type="outage_type IN ('Planned', 'Unplanned')", impacted_customers_count="impacted_customers_count >= 0"),
    _reject_sql("sup_tickets", "ticket_id", ticket_id="ticket_id IS NOT NULL", created_date="created_date IS NOT NULL"),
])


def run_silver_reject_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {name: read_source(spark, base_dir, name) for name in silver_rules()}
    return silver_reject_quarantine(spark, tables, work_dir(spark, "quarantine", input_tag(base_dir)))
