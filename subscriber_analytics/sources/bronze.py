"""Reading raw sources and seeds with an enforced schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.sources.schemas import bronze_schema


class SourceSchemaError(ValueError):
    """A raw source lacks a declared column."""


def source_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def enforce_schema(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    A missing column is an error rather than a silent NULL column.  Casts
    between equal types vanish in the optimised plan, so enforcing costs
    nothing when the files already carry the right types.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SourceSchemaError(f"{name} lacks columns {missing}")
    cols = []
    for field in schema.fields:
        actual = present[field.name.lower()]
        current = df.schema[actual].dataType
        col = F.col(actual)
        if current != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw source (parquet) with its declared schema.

    Later filters and projections reach the parquet scan as pushed filters
    and a pruned read schema.
    """
    df = spark.read.parquet(source_path(base_dir, name))
    return enforce_schema(df, bronze_schema(name), name)


def read_sources(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Scan several raw sources, keyed by name."""
    return {name: read_source(spark, base_dir, name) for name in names}


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a CSV seed file with a header as a typed table."""
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=False)
