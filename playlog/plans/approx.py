"""Approximate summaries of the play feed that stay cheap on very long histories."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.load import valid_plays
from playlog.plans.feed import airings
from playlog.sources.scratch import stored

SONG = ["band_name", "song_name"]


def approx_distinct_songs(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct songs per station (HyperLogLog++) beside the exact valid rows."""
    valid = valid_plays(plays)
    return valid.groupBy("station").agg(
        F.approx_count_distinct(F.struct(*SONG), rsd).alias("songs"),
        F.count(F.lit(1)).alias("airings"),
    )


def approx_play_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station, the median and upper quantiles of airings per song (rank error 1/accuracy)."""
    per_song = airings(plays).groupBy("station", *SONG).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_song.groupBy("station").agg(F.count(F.lit(1)).alias("songs"), q.alias("_q")).select(
        "station", "songs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def _reduce(counts: pa.Table, capacity: int) -> pa.Table:
    """Misra-Gries reduction: subtract the (capacity + 1)-th largest count, keep what stays positive."""
    if counts.num_rows <= capacity:
        return counts
    n = counts["n"].to_numpy()
    left = n - np.partition(n, -capacity - 1)[-capacity - 1]
    return counts.set_column(counts.column_names.index("n"), "n", pa.array(left)).filter(pa.array(left > 0))


def _summaries(capacity: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            seen = pa.Table.from_batches([batch]).append_column("n", pa.array(np.ones(batch.num_rows, np.int64)))
            both = seen if counts is None else pa.concat_tables([counts, seen])
            summed = both.group_by(SONG).aggregate([("n", "sum")])
            counts = _reduce(summed.select([*SONG, "n_sum"]).rename_columns([*SONG, "n"]), capacity)
        if counts is not None:
            yield from counts.to_batches()

    return summarise


def approx_top_songs(plays: DataFrame, share: float = 0.001) -> DataFrame:
    """Songs holding at least `share` of all valid rows, in one pass of bounded memory.

    Each partition keeps a Misra-Gries summary of at most ceil(2 / share)
    counters, folded batch by batch; the summaries are summed and reduced once
    more. A count is then never overestimated and underestimated by at most
    share / 2 of all rows, so every song at `share` or more is returned and
    none below share / 2.
    """
    capacity = int(-(-2 // share))
    valid = valid_plays(plays).select(*SONG)
    total = valid.count()
    partial = valid.mapInArrow(_summaries(capacity), "band_name string, song_name string, n long")
    # Stored because it is read twice, and making it reads the whole feed.
    merged = stored(partial.groupBy(*SONG).agg(F.sum("n").alias("n")), "top-songs")
    cut = merged.select("n").orderBy(F.col("n").desc()).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("k"), F.min("n").alias("cut")
    ).first()
    offset = cut["cut"] if cut["k"] > capacity else 0
    floor = share / 2 * total
    return merged.select(*SONG, (F.col("n") - F.lit(offset)).alias("plays")).where(F.col("plays") >= F.lit(floor))
