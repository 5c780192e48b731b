"""Running values along an order within groups, without one task per group.

Questions such as "the previous distinct minute of this station" or "the
largest time seen before this row" are window functions over a whole group.
A busy station or a hot song would put its entire history into one task, so
each group is cut into buckets of the ordering value: windows run within a
(group, bucket) - bounded by the bucket width - and a small table with one row
per (group, bucket) carries the value over from earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def previous_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Add `out`: the `order` value of the row just before, within `keys`.

    `order` must be unique within a group (use distinct rows) and `bucket`
    must not decrease along `order`. The first row of a group gets null.
    """
    keys = list(keys)
    rows = _bucketed(df, bucket).withColumn("_order", order)
    within = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    rows = rows.withColumn("_prev_in", F.lag("_order").over(within))
    last = rows.groupBy(*keys, "_bucket").agg(F.max("_order").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.withColumn("_prev_bucket", F.lag("_last").over(earlier)).select(
        *keys, "_bucket", "_prev_bucket"
    )
    return (
        rows.join(carried, [*keys, "_bucket"])
        .withColumn(out, F.coalesce("_prev_in", "_prev_bucket"))
        .drop("_bucket", "_order", "_prev_in", "_prev_bucket")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    bucket: Column,
    out: str,
    include_current: bool,
) -> DataFrame:
    """Add `out`: the largest `value` of the group's rows up to this row in `order`.

    With `include_current` false only strictly earlier rows count; null when
    there are none. `order` must be unique within a group.
    """
    keys = list(keys)
    rows = _bucketed(df, bucket).withColumn("_value", value)
    end = Window.currentRow if include_current else -1
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    rows = rows.withColumn("_max_in", F.max("_value").over(within))
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_max_before", F.max("_bucket_max").over(earlier)).select(
        *keys, "_bucket", "_max_before"
    )
    return (
        rows.join(carried, [*keys, "_bucket"])
        .withColumn(out, F.greatest("_max_in", "_max_before"))
        .drop("_bucket", "_value", "_max_in", "_max_before")
    )


def day_bucket(seconds: str) -> Column:
    """Whole days since the epoch: a bucket holds at most 1,440 minutes."""
    return F.floor(F.col(seconds) / F.lit(DAY))


def seq_bucket(df: DataFrame, seq: str = "seq") -> Column:
    """Buckets of consecutive seq values, about the square root of the seq range wide.

    Rows per bucket and buckets per group then both stay near sqrt(rows).
    """
    bounds = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    width = max(4096, int((hi - lo + 1) ** 0.5) + 1)
    return F.floor((F.col(seq) - F.lit(lo)) / F.lit(width))


def exact_median(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median of `value` per group, the mean of the two middle values for even counts.

    Values are first counted per (group, value), so a group with millions of
    equal values is one row per distinct value, then located by running counts.
    """
    keys = list(keys)
    hist = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    hist = hist.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_total", F.sum("_n").over(total))
    k1 = F.floor((F.col("_total") + 1) / 2)
    k2 = F.floor(F.col("_total") / 2) + 1
    before = F.col("_cum") - F.col("_n")

    def at(k):
        return (before < k) & (k <= F.col("_cum"))

    return hist.groupBy(*keys).agg(
        ((F.min(F.when(at(k1), F.col(value))) + F.min(F.when(at(k2), F.col(value)))) / 2).alias("median")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add `out`: the 1-based position of the row within its group in `order`."""
    keys = list(keys)
    rows = _bucketed(df, bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    rows = rows.withColumn("_pos_in", F.row_number().over(within))
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn(
        "_rows_before", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0))
    ).select(*keys, "_bucket", "_rows_before")
    return (
        rows.join(carried, [*keys, "_bucket"])
        .withColumn(out, F.col("_rows_before") + F.col("_pos_in"))
        .drop("_bucket", "_pos_in", "_rows_before")
    )


def width_bucket_of(df: DataFrame, column: str, minimum: int = 4096) -> Column:
    """Buckets about sqrt(range) wide over a non-negative integer column."""
    hi = df.agg(F.max(column)).first()[0] or 0
    width = max(minimum, int((hi + 1) ** 0.5) + 1)
    return F.floor(F.col(column) / F.lit(width))
