"""Table reshaping operators: unpivot, pivot, union by name, safe arithmetic,
equal-width buckets and URL parts.

All are DataFrame-to-DataFrame transformations.  Unpivot and union are
narrow; pivot is one grouped aggregation with a fixed value list, so Spark
needs no extra pass to discover the pivot values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import ColumnOrName, col


def unpivot(df: DataFrame, exclude, field_name: str = "field_name",
            value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Melt every column not in ``exclude`` into (field, value) rows.

    Values are cast to ``cast_to`` so columns of different types share one
    value column; NULLs are kept.
    """
    exclude = list(exclude)
    fields = [c for c in df.columns if c not in exclude]
    cast = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return cast.unpivot(exclude, fields, field_name, value_name)


def pivot_sum(df: DataFrame, group_cols, pivot_col: str, values, value_col: str,
              prefix: str = "", default=0) -> DataFrame:
    """Sum ``value_col`` per group into one column per listed pivot value.

    Each value gets its own conditional sum, so map-side partial
    aggregation applies and values outside the list are ignored.
    """
    aggs = []
    for v in values:
        hit = F.when(F.col(pivot_col) == F.lit(v), F.col(value_col))
        total = F.sum(hit)
        if default is not None:
            total = F.coalesce(total, F.lit(default))
        aggs.append(total.alias(f"{prefix}{v}"))
    return df.groupBy(*group_cols).agg(*aggs)


def union_relations(relations, names=None, source_column_name: str = "_source_relation") -> DataFrame:
    """Stack tables by column name.

    Output columns are the first table's columns, then each later table's
    new columns, in order; a column missing from a table is NULL there and a
    shared column keeps the type of its first appearance.  A label column
    names each row's source.
    """
    relations = list(relations)
    names = list(names or [f"relation_{i}" for i in range(len(relations))])
    order: list[str] = []
    types: dict[str, object] = {}
    for rel in relations:
        for field in rel.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
    parts = []
    for rel, name in zip(relations, names):
        present = set(rel.columns)
        cols = [(F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                for c in order]
        parts.append(rel.select(*cols, F.lit(name).alias(source_column_name)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _nz(c: ColumnOrName) -> Column:
    return F.coalesce(col(c), F.lit(0))


def safe_add(df: DataFrame, columns, alias: str) -> DataFrame:
    """Sum of the columns with NULL read as 0."""
    return df.withColumn(alias, reduce(lambda a, b: a + b, [_nz(c) for c in columns]))


def safe_subtract(df: DataFrame, columns, alias: str) -> DataFrame:
    """First column minus the rest, with NULL read as 0."""
    cs = [_nz(c) for c in columns]
    return df.withColumn(alias, reduce(lambda a, b: a - b, cs))


def safe_divide(df: DataFrame, numerator: str, denominator: str, alias: str, default=None) -> DataFrame:
    """Double ratio; ``default`` (NULL unless given) when the divisor is 0 or NULL."""
    den = F.col(denominator)
    ratio = F.col(numerator).cast("double") / den.cast("double")
    zero = den.isNull() | (den == 0)
    return df.withColumn(alias, F.when(zero, F.lit(default).cast("double")).otherwise(ratio))


def width_bucket(value: ColumnOrName, min_value, max_value, num_buckets: int) -> Column:
    """Equal-width bucket number: 0 below the range, ``num_buckets + 1`` at or
    above its top, else ``1 + floor((v - min) / width)``; NULL stays NULL."""
    v = col(value)
    width = (max_value - min_value) / num_buckets
    inside = (F.floor((v - F.lit(min_value)) / F.lit(width)) + 1).cast("long")
    return (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(v < min_value, F.lit(0).cast("long"))
            .when(v >= max_value, F.lit(num_buckets + 1).cast("long"))
            .otherwise(inside))


# Scheme prefixes removed before taking the host.
HOST_PREFIXES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before taking the path.
PATH_PREFIXES = ("http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: ColumnOrName) -> Column:
    """Text before the first ``/`` then the first ``?``, schemes removed."""
    stripped = _strip(col(url), HOST_PREFIXES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: ColumnOrName) -> Column:
    """Text after the first ``/`` up to the first ``?``; '' when only a ``?``
    follows the host; the whole text when neither occurs."""
    s = _strip(col(url), PATH_PREFIXES)
    slash = F.instr(s, "/")
    quest = F.instr(s, "?")
    rest = (F.when(slash > 0, s.substr(slash + 1, F.lit(1 << 30)))
            .when(quest > 0, s.substr(quest, F.lit(1 << 30)))
            .otherwise(s))
    return F.split_part(rest, F.lit("?"), F.lit(1))


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL if absent or empty."""
    u = col(url)
    key = f"{name}="
    pos = F.instr(u, key)
    value = F.split_part(u.substr(pos + len(key), F.lit(1 << 30)), F.lit("&"), F.lit(1))
    return F.nullif(F.when(pos > 0, value), F.lit(""))


def enrich_urls(df: DataFrame, url_column: str, parameters) -> DataFrame:
    """Add ``host``, ``path`` and one ``param_<name>`` column per parameter."""
    out = df.withColumn("host", url_host(url_column)).withColumn("path", url_path(url_column))
    for p in parameters:
        out = out.withColumn(f"param_{p}", url_parameter(url_column, p))
    return out


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (``df.agg(...)`` with no grouping),
    so it holds exactly one row whatever the input size; it is broadcast and
    attached by an equi-join on a constant key.
    """
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key).drop(key)


def select_except(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except a case-blind list, optionally renamed with a prefix and suffix."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])


# Earth radius in miles used by the great-circle distance, and miles per kilometre factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName,
                       unit: str = "mi") -> Column:
    """Great-circle distance in miles (``mi``) or kilometres (``km``)."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles


def generate_series(spark, upper_bound: int) -> DataFrame:
    """Table of ``generated_number`` 1..n; n must be positive."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def union_by_pattern(spark, table_pattern: str, database: str | None = None, exclude: str | None = None,
                     source_column_name: str = "_source_relation") -> DataFrame:
    """Union by name of the catalogue tables whose names match a case-blind
    ``LIKE`` pattern (``%`` and ``_``), minus an optional exclusion pattern."""
    import fnmatch

    def to_glob(p):
        return p.lower().replace("%", "*").replace("_", "?")

    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if fnmatch.fnmatchcase(t.name.lower(), to_glob(table_pattern))
                   and not (exclude and fnmatch.fnmatchcase(t.name.lower(), to_glob(exclude))))
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    qualified = [f"{database}.{n}" if database else n for n in names]
    return union_relations([spark.table(q) for q in qualified], names=names, source_column_name=source_column_name)
