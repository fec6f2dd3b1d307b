"""Telecom subscriber analytics on Spark.

Turns raw CRM, billing, provisioning, network, support and marketing extracts
into a cleaned star schema, and computes revenue and retention KPIs, churn-risk
scores and alerts, customer-360 and churn-feature tables, network reliability
and outage analyses, and data-quality reports.  Every job is a plain function
from DataFrames to a DataFrame, so Catalyst plans the whole pipeline.
"""

from subscriber_analytics.session import AS_OF, build_session, work_dir

__all__ = ["AS_OF", "build_session", "work_dir"]
