"""Dimensions over optional sources, on rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subscriber_analytics.plans import silver
from subscriber_analytics.sources.schemas import bronze_schema


def test_opportunity_and_article_rules(spark):
    opp = spark.createDataFrame([
        (1, 10, "Negotiation", None, Decimal("100.00"), Decimal("0.50"), dt.date(2024, 5, 1), "rep", None, None, None, None),
        (2, 10, "negotiation", None, Decimal("100.00"), Decimal("0.50"), dt.date(2024, 5, 1), "rep", None, None, None, None),
        (3, 10, "Closed Won", None, Decimal("-1.00"), Decimal("0.50"), dt.date(2024, 5, 1), "rep", None, None, None, None),
        (4, 10, "Closed Won", None, Decimal("5.00"), Decimal("1.50"), None, "rep", None, None, None, None)],
        bronze_schema("crm_opportunities"))
    assert [r.opportunity_id for r in silver.dim_opportunity(opp).collect()] == [1]
    art = spark.createDataFrame([
        (7, " Reset router ", "text", "Technical", "a", "1", None, dt.datetime(2024, 1, 1), None, None),
        (8, "x", "text", "Misc", "a", "1", None, dt.datetime(2024, 1, 1), None, None)],
        bronze_schema("sup_kb_articles"))
    rows = silver.dim_knowledge_article(art).collect()
    assert len(rows) == 1 and rows[0].title == "Reset router" and rows[0].kb_article_key >= 0


def test_unknown_member_joins_a_dimension(spark):
    dim = spark.createDataFrame([("5", "Fiber")], "service_key string, name string")
    both = dim.unionByName(silver.unknown_member(spark, "dim_service", "service_key"), allowMissingColumns=True)
    keys = {r.service_key: r.name for r in both.collect()}
    assert keys == {"5": "Fiber", "-1": "Unknown"}
