"""Invariants of the star and the marts: one row per entity, revenue that
adds up, dashboard sections that stack, and layer builds that a rerun
leaves unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from subscriber_analytics.plans import customer_marts, layers, network_marts, star


def test_star_holds_one_row_per_entity(spark, odd_dir):
    st = star.star_from_dir(spark, odd_dir)
    for name, df in st.items():
        key = df.columns[0]
        assert df.count() == df.select(key).distinct().count(), name


def test_customer_360_revenue_adds_up(spark, sf_dir):
    st = star.star_from_dir(spark, sf_dir)
    c360 = customer_marts.customer_360(st)
    assert c360.count() == st["dimcustomer"].count()
    keys = c360.select("customer_key")
    direct = (st["fact_invoice"].filter(F.col("date_key").isNotNull()).join(keys, "customer_key", "left_semi")
              .agg(F.sum("total_amount")).first()[0])
    assert c360.agg(F.sum("total_revenue")).first()[0] == direct


def test_dashboard_stacks_its_sections(spark, sf_dir):
    st = star.star_from_dir(spark, sf_dir)
    dash = network_marts.network_dashboard(st)
    counts = {r["metric_category"]: r["count"] for r in dash.groupBy("metric_category").count().collect()}
    assert counts["Regional Performance"] == network_marts.regional_network_performance(st).count()
    assert counts["Service Type Performance"] == network_marts.service_type_performance(st).count()
    assert counts["Monthly Trends"] == network_marts.monthly_network_trends(st).count()


def test_silver_rebuild_is_repeatable(spark, small_dir, tmp_path):
    out = str(tmp_path / "silver")
    first = {r.table_name: r.row_count for r in layers.silver_layer_build(spark, small_dir, out).collect()}
    again = {r.table_name: r.row_count for r in layers.silver_layer_build(spark, small_dir, out).collect()}
    assert first == again and len(first) == 10
