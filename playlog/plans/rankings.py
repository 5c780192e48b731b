"""Top-k and full rankings with a 1-based `rank` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.ids import dense_ids

# Above this many rows a ranking is numbered with distributed dense ids rather
# than sorted into one task after the limit.
LOCAL_RANK_LIMIT = 100_000


def ranked(df: DataFrame, order: Sequence[Column], limit: int, rank_col: str = "rank") -> DataFrame:
    """The first `limit` rows of `df` in `order`, numbered from 1.

    A negative limit keeps every row; 0 keeps none. `order` must be total.
    """
    if limit == 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("int"))
    if 0 < limit <= LOCAL_RANK_LIMIT:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    numbered = dense_ids(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    if limit > 0:
        numbered = numbered.where(F.col(rank_col) <= limit)
    return numbered
