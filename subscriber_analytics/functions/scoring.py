"""Classification expressions: amount categories, contract status, risk points.

Each rule ladder is a single CASE expression, evaluated top to bottom.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import ColumnOrName, col


def categorize_amount(amount: ColumnOrName, low_threshold=100, high_threshold=1000) -> Column:
    """Unknown, Zero or Negative, Low, Medium or High by two thresholds."""
    a = col(amount)
    return (F.when(a.isNull(), F.lit("Unknown"))
            .when(a <= 0, F.lit("Zero or Negative"))
            .when(a <= low_threshold, F.lit("Low"))
            .when(a <= high_threshold, F.lit("Medium"))
            .otherwise(F.lit("High")))


def contract_status(start: ColumnOrName, end: ColumnOrName, as_of: Column) -> Column:
    """Unknown, Future, Expired, Expiring Soon (30 days), Expiring (90) or Active."""
    s, e = col(start), col(end)
    left = F.datediff(e, as_of)
    return (F.when(s.isNull() | e.isNull(), F.lit("Unknown"))
            .when(as_of < s, F.lit("Future"))
            .when(as_of > e, F.lit("Expired"))
            .when(left <= 30, F.lit("Expiring Soon"))
            .when(left <= 90, F.lit("Expiring"))
            .otherwise(F.lit("Active")))
