"""Table profiles computed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: its name in lower case and how many rows hold null there.

    All counts come from a single aggregate over the table; the one-row result is
    then unpivoted into (column_name, null_count).  NaN and empty strings are
    values, not nulls.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"c{i}")
                      for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"c{i}").alias("null_count"))
             for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*pairs)))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def first_distinct_keys(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The n smallest distinct values of ``key`` (a repeatable pick of a few ids)."""
    return df.select(key).distinct().orderBy(key).limit(n)


def first_rows(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first n rows in ``order``: a top-n, not a full sort."""
    return df.orderBy(*order).limit(n)
