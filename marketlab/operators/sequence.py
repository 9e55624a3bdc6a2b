"""Order-dependent operators made parallel: dense row index, forward fill, running counts.

Rows are ordered by a group column (a file name, a topic partition) and a
position inside the group (a line number, an offset).  A single window over the
whole order would run in one task, and a window per group would put a whole
file in one task.  Instead every row is assigned to a *bucket*: a fixed range of
``bucket_size`` positions within its group.

1. One shuffle by (group, bucket) and a window per bucket compute the local
   result (row number, last value, running sum); no task sees more than the
   buckets hashed to it, so a huge file spreads over many tasks.
2. A plain aggregate of the input gives one row per bucket with its count, sum or
   last value.  It shrinks before it is shuffled, so the rows themselves are
   shuffled only once.  A window over it carries values across bucket boundaries.  For global positions the carry is two-level: within each
   group, then over the (few) groups.
3. The bucket table is joined back on (group, bucket).  It has
   ``rows / bucket_size`` rows; adaptive execution broadcasts it when it is
   small and otherwise shuffles only it, since the big side is already
   partitioned by the join keys.

All results depend only on the data, never on how the input was split into
partitions or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 1 << 16
BUCKET = "_bucket"


def bucket_size_for(rows: int, parallelism: int) -> int:
    """Positions per bucket for ``rows`` rows: about four buckets per core, so the
    windows spread over the cluster, kept within [1024, 2^20] so the one-row-per-
    bucket table stays small."""
    return max(1024, min(1 << 20, -(-rows // max(4 * parallelism, 1))))


def with_bucket(df: DataFrame, pos: str, bucket_size: int) -> DataFrame:
    """Add the bucket of each row: ``floor(pos / bucket_size)`` within its group."""
    return df.withColumn(BUCKET, F.floor(F.col(pos) / F.lit(bucket_size)).cast("bigint"))


def _in_bucket(group: str, order: list[str]):
    return Window.partitionBy(group, BUCKET).orderBy(*order)


def _starts(totals: DataFrame, group: str, weight: str) -> DataFrame:
    """Exclusive running total of ``weight`` over (group, bucket) order, two-level.

    Within a group the sum runs over that group's buckets; the groups' own
    totals (one row per group) are then summed in group order.
    """
    earlier = Window.partitionBy(group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    within = totals.withColumn("_within", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    per_group = totals.groupBy(group).agg(F.sum(weight).alias("_group_total"))
    # One row per group: a single ordered window over it is cheap at any scale.
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_group.withColumn(
        "_group_start", F.coalesce(F.sum("_group_total").over(before), F.lit(0)))
    return (within.join(offsets.select(group, "_group_start"), group)
            .select(group, BUCKET,
                    (F.col("_group_start") + F.col("_within")).cast("bigint").alias("_start")))


def dense_index(df: DataFrame, group: str, pos: str, out: str = "row_idx",
                bucket_size: int = DEFAULT_BUCKET_SIZE, then: list[str] | None = None) -> DataFrame:
    """Number rows 0..n-1 in (group, pos, *then) order, which must be unique.

    ``pos`` is numeric and decides the bucket; ``then`` breaks ties within a
    position (for example a row's order inside a file split).
    """
    rows = with_bucket(df, pos, bucket_size)
    local = rows.withColumn(
        "_local", F.row_number().over(_in_bucket(group, [pos] + (then or []))) - 1)
    sizes = rows.groupBy(group, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    return (local.join(_starts(sizes, group, "_n"), [group, BUCKET])
            .withColumn(out, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop(BUCKET, "_start", "_local"))


def fill_forward(df: DataFrame, group: str, pos: str, value: Column | str, out: str,
                 bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each row within its group.

    ``value`` may be any expression, a struct included.  Rows before the first
    non-null value of their group get null.
    """
    v = F.col(value) if isinstance(value, str) else value
    frame = _in_bucket(group, [pos]).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_bucket(df, pos, bucket_size).withColumn("_v", v)
    local = rows.withColumn("_local", F.last("_v", ignorenulls=True).over(frame)).drop("_v")
    ends = rows.groupBy(group, BUCKET).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(pos))).alias("_end"))
    earlier = Window.partitionBy(group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(group, BUCKET, F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carry, [group, BUCKET])
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop(BUCKET, "_local", "_carry"))


def running_count(df: DataFrame, group: str, pos: str, flag: Column | str, out: str,
                  bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """``out`` = number of rows with ``flag`` true at or before each row, over the
    whole (group, pos) order (groups in ascending order)."""
    f = F.col(flag) if isinstance(flag, str) else flag
    frame = _in_bucket(group, [pos]).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_bucket(df, pos, bucket_size).withColumn("_w", F.when(f, 1).otherwise(0))
    local = rows.withColumn("_local", F.sum("_w").over(frame)).drop("_w")
    totals = rows.groupBy(group, BUCKET).agg(F.sum("_w").alias("_n"))
    return (local.join(_starts(totals, group, "_n"), [group, BUCKET])
            .withColumn(out, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop(BUCKET, "_start", "_local"))


def every_nth(indexed: DataFrame, n: int, idx: str = "row_idx") -> DataFrame:
    """Systematic sample: rows whose dense index is a multiple of ``n``."""
    return indexed.where(F.col(idx) % F.lit(n) == 0)
