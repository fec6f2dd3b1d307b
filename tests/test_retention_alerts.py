"""Retention alerts on hand-worked scores (customers and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from subscriber_analytics.plans.star import star_dimcustomer
from subscriber_analytics.sources.schemas import bronze_schema

AS_OF = dt.date(2024, 7, 10)
MONTH, LAST_MONTH = dt.date(2024, 6, 1), dt.date(2024, 5, 1)


def test_malformed_contacts_do_not_remove_customers(spark):
    names = bronze_schema("crm_customers").fieldNames()
    row = dict.fromkeys(names) | {"customer_id": 1, "customer_segment": "SMB", "customer_tier": "Gold", "status": "Active",
                                  "start_date": dt.date(2023, 1, 1), "email": "x_at_example.com", "phone": "5550100",
                                  "zip_code": "1234", "country": "USA"}
    customers = spark.createDataFrame([tuple(row[n] for n in names)], bronze_schema("crm_customers"))
    accounts = spark.createDataFrame([], bronze_schema("crm_accounts"))
    found = star_dimcustomer(customers, accounts).collect()
    assert [(r.customer_id, r.email, r.phone, r.zip_code, r.country) for r in found] == [(1, None, None, None, None)]
