"""Dense, gap-free ids in a given order, without moving all rows to one task.

A global `row_number()` needs one partition holding every row. Instead rows
are range-partitioned on the order, sorted within each partition and given
their position there; the positions are frozen by writing the rows out (range
bounds are sampled, so a re-evaluation could move rows between partitions). The per-partition counts - one row per partition - give each
partition its offset, which is broadcast back. Two shuffles of the keyed rows
and one tiny aggregate, at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.scratch import stored


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    base: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = base + 1, base + 2, ... following `order`.

    The order must be total (unique) over the rows for the ids to be
    reproducible; callers order by a unique sequence value or a full key.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_columns(order)
    ranged = (
        df.repartitionByRange(parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_id_part", F.spark_partition_id())
        .withColumn("_id_pos", F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "ids")
    sizes = ranged.groupBy("_id_part").agg(
        F.count(F.lit(1)).alias("_id_rows"), F.min("_id_pos").alias("_id_first")
    )
    before = Window.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_id_offset", F.coalesce(F.sum("_id_rows").over(before), F.lit(0))
    ).select("_id_part", "_id_offset", "_id_first")
    # `offsets` has one row per partition, so broadcasting it is bounded.
    return (
        ranged.join(F.broadcast(offsets), "_id_part")
        .withColumn(
            id_col,
            F.lit(base).cast("long")
            + F.col("_id_offset")
            + (F.col("_id_pos") - F.col("_id_first"))
            + F.lit(1),
        )
        .drop("_id_part", "_id_pos", "_id_first", "_id_offset")
    )


def max_id(df: DataFrame, column: str) -> int:
    """The largest stored id, 0 for an empty table: one scalar to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
