"""Order-dependent operators that stay distributed when a group is huge.

``previous_in_group`` gives each row the values of the row before it in
its group.  A plain ``lag`` window sends a whole group to one task; here
the window is partitioned by the group *and* a bucket of the sort key, and
the first row of each bucket takes the last row of the group's previous
non-empty bucket, found by a second, much smaller window over one summary
row per bucket.

``exact_quantiles`` gives exact continuous percentiles (linear
interpolation) without sorting or collecting the whole column: a quantile
sketch brackets each target rank, rows below the bracket are counted, and
only the distinct values inside the bracket (a small slice whose size is
bounded by the sketch's rank error) are ordered to pick the exact
order statistics.

``number_rows`` numbers the rows of each group without gaps from ranges that
are sorted side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.session import work_dir


def _sort_cols(order_cols, nulls_last: bool):
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in order_cols]


def previous_in_group(df: DataFrame, group_cols, order_cols, value_cols, bucket: Column,
                      prefix: str = "prev_", nulls_last: bool = True) -> DataFrame:
    """Add ``prefix + c`` for each value column: its value on the previous row
    of the group in ``order_cols`` order (NULL on the group's first row).

    ``bucket`` must be a non-decreasing function of the sort order (for
    example the month of a date sort key, with NULL keys mapped to the
    largest bucket when NULLs sort last).  Group keys match NULL to NULL.
    """
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    rows = df.withColumn("_bucket", bucket)
    # NULL-safe group identity: wrap keys in a struct, which groups NULLs together.
    rows = rows.withColumn("_grp", F.struct(*[F.col(c) for c in group_cols]))
    order = _sort_cols(order_cols, nulls_last)
    inner = Window.partitionBy("_grp", "_bucket").orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(inner))
    for c in value_cols:
        rows = rows.withColumn(f"{prefix}{c}", F.lag(c).over(inner))
    # Last row of each bucket, then the previous non-empty bucket's last row.
    last_key = F.struct(*[F.struct(F.col(c).isNull() if nulls_last else F.col(c).isNotNull(),
                                   F.col(c)).alias(f"k{i}") for i, c in enumerate(order_cols)],
                        *[F.col(c).alias(f"v{i}") for i, c in enumerate(value_cols)])
    tails = rows.groupBy("_grp", "_bucket").agg(F.max(last_key).alias("_tail"))
    outer = Window.partitionBy("_grp").orderBy("_bucket")
    tails = tails.select("_grp", "_bucket", F.lag("_tail").over(outer).alias("_prev_tail"))
    rows = rows.join(tails, ["_grp", "_bucket"], "left")
    for i, c in enumerate(value_cols):
        from_tail = F.col("_prev_tail").getField(f"v{i}")
        rows = rows.withColumn(f"{prefix}{c}", F.when(F.col("_pos") == 1, from_tail)
                               .otherwise(F.col(f"{prefix}{c}")))
    rows = rows.withColumn("_is_first", (F.col("_pos") == 1) & F.col("_prev_tail").isNull())
    return rows.drop("_bucket", "_grp", "_pos", "_prev_tail")


def exact_quantiles(values: DataFrame, value_col: str, qs, accuracy: int = 1_000_000) -> DataFrame:
    """Exact continuous percentiles of one numeric column; one row per q.

    For rank position p = q * (n - 1), the result is
    ``v[floor(p)] + (p - floor(p)) * (v[ceil(p)] - v[floor(p)])`` over the
    sorted non-NULL values.  Output columns: ``q`` and ``value`` (NULL when
    the column has no values).

    One sketch pass brackets every target rank, one pass counts the rows
    below each bracket, and only the distinct values inside the brackets
    are ordered, per bracket.
    """
    qs = [float(q) for q in qs]
    v = values.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    # The bracket must cover the sketch's rank error plus two ranks on each
    # side; the row count is one scalar job.
    n_rows = max(v.count(), 1)
    margin = 3.0 / accuracy + 2.0 / n_rows
    bounds = []
    for q in qs:
        bounds += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", bounds, accuracy).alias("b"))
    lo = [F.col("b")[2 * i] for i in range(len(qs))]
    hi = [F.col("b")[2 * i + 1] for i in range(len(qs))]
    tagged = with_scalars(v, stats)
    below = tagged.agg(*[F.count(F.when(F.col("v") < lo[i], 1)).alias(f"below{i}") for i in range(len(qs))])
    hits = F.array_compact(F.array(*[F.when((F.col("v") >= lo[i]) & (F.col("v") <= hi[i]), F.lit(i))
                                     for i in range(len(qs))]))
    inside = (tagged.select("v", F.explode(hits).alias("i"))
              .groupBy("i", "v").agg(F.count(F.lit(1)).alias("c")))
    # Each bracket holds few distinct values, so this ordered window is small.
    w = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    params = with_scalars(below, stats.select("n"))
    q_arr = F.array(*[F.lit(q) for q in qs])
    below_arr = F.array(*[F.col(f"below{i}") for i in range(len(qs))])
    ranked = with_scalars(inside, params).select(
        "i", "v", (F.sum("c").over(w) + F.element_at(below_arr, F.col("i") + 1)).alias("_cum"),
        (F.element_at(q_arr, F.col("i") + 1) * (F.col("n") - 1)).alias("p"))
    picks = ranked.groupBy("i").agg(
        F.min(F.when(F.col("_cum") > F.floor("p"), F.col("v"))).alias("v_lo"),
        F.min(F.when(F.col("_cum") > F.ceil("p"), F.col("v"))).alias("v_hi"),
        F.first("p").alias("p"))
    value = F.col("v_lo") + (F.col("p") - F.floor(F.col("p"))) * (F.col("v_hi") - F.col("v_lo"))
    wanted = values.sparkSession.createDataFrame([(i, q) for i, q in enumerate(qs)], "i int, q double")
    return wanted.join(picks.select(F.col("i").cast("int"), value.alias("value")), "i", "left").select("q", "value")


def grouped_quantiles(df: DataFrame, group_cols, value_col: str, quantiles: dict, bucket_width: float) -> DataFrame:
    """Exact continuous percentiles per group: the group columns plus one double
    column per entry of ``quantiles`` (name to fraction).  NULL values are skipped;
    groups without values have no row.

    Values are counted first.  Running totals over buckets of ``bucket_width``
    find the bucket that holds each wanted rank, and only those buckets are
    ordered value by value, so a huge group is never sorted in one task.
    """
    group = F.struct(*[F.col(c) for c in group_cols]).alias("_g")
    counts = (df.filter(F.col(value_col).isNotNull()).groupBy(group, F.col(value_col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", F.floor(F.col("_v").cast("double") / bucket_width)))
    whole = Window.partitionBy("_g")
    buckets = (counts.groupBy("_g", "_b").agg(F.sum("_c").alias("_in"))
               .withColumn("_before", F.sum("_in").over(whole.orderBy("_b")) - F.col("_in"))
               .withColumn("_n", F.sum("_in").over(whole)))
    wanted = []
    for name, q in quantiles.items():
        at = F.lit(float(q)) * (F.col("_n") - 1)
        part = at - F.floor(at)
        wanted += [F.struct(F.lit(name).alias("q"), F.floor(at).alias("rank"), (1 - part).alias("weight")),
                   F.struct(F.lit(name).alias("q"), F.ceil(at).alias("rank"), part.alias("weight"))]
    hits = (buckets.select("_g", "_b", "_before", "_in", F.explode(F.array(*wanted)).alias("_w"))
            .filter((F.col("_w.rank") >= F.col("_before")) & (F.col("_w.rank") < F.col("_before") + F.col("_in")))
            .groupBy("_g", "_b", "_before").agg(F.collect_list("_w").alias("_ws")))
    inside = counts.join(hits, ["_g", "_b"]).withColumn(
        "_to", F.col("_before") + F.sum("_c").over(Window.partitionBy("_g", "_b").orderBy("_v")))
    picked = (inside.select("_g", "_v", "_c", "_to", F.explode("_ws").alias("_w"))
              .filter((F.col("_w.rank") < F.col("_to")) & (F.col("_w.rank") >= F.col("_to") - F.col("_c"))))
    value = F.col("_v").cast("double") * F.col("_w.weight")
    out = picked.groupBy("_g").agg(*[F.sum(F.when(F.col("_w.q") == n, value)).alias(n) for n in quantiles])
    return out.select("_g.*", *quantiles)


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, size: str | None = None) -> DataFrame:
    """Number each group's rows from 0 without gaps, in ``order`` (nulls first).

    Rows are sorted in ranges over all groups together, so a group of any size
    is spread over several tasks.  A row's number is its place within its range
    plus the group's rows in earlier ranges.  ``size`` names an optional column
    with the group's number of rows.
    """
    work_dir(df.sparkSession)
    keys = [F.asc_nulls_first(c) for c in [*groups, *order]]
    group = F.struct(*groups) if groups else F.struct(F.lit(0))
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_group", group).withColumn("_range", F.shiftright("_place", 33)))
    ranges = placed.groupBy("_group", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    ranges = ranges.select("_group", "_range", (earlier - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(whole).alias("_size"))
    numbered = placed.join(ranges, ["_group", "_range"]).withColumn(name, F.col("_place") + F.col("_shift"))
    if size:
        numbered = numbered.withColumn(size, F.col("_size"))
    return numbered.drop("_group", "_range", "_place", "_shift", "_size")
