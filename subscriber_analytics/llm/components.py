"""Connected components of a graph of links, as distributed joins.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones.  Each step
halves long chains, so the number of rounds grows with the logarithm of the
longest chain.  Every step keeps one row per link at most, and nothing is
gathered by node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import work_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours to the smallest known node.  ``links`` holds (a, b) with a > b."""
    if larger:
        around = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` that is not smallest itself.

    ``links`` has two columns of comparable ids, in either order.  Self-links
    and repeats are allowed, links with a null end are ignored.  Returns
    ``(node, root)``.
    """
    spark = links.sparkSession
    work_dir(spark)
    one, other = (F.col(f"`{c}`") for c in links.columns[:2])
    links = (links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
             .filter(one.isNotNull() & other.isNotNull() & (one != other)).distinct().checkpoint())
    seen = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
