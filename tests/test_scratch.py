from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlog.plans import approx, graphs
from playlog.session import checkpoint_dir
from playlog.sources.scratch import stored

PLAYS = "station string, seq long, band_name string, song_name string, broadcast_datetime long"


def test_large_rows_are_not_held_together(spark):
    rows = spark.range(0, 12, 1, 1).select("id", F.sequence(F.expr("id << 20"), F.expr("(id + 1 << 20) - 1")).alias("numbers"))
    table = stored(rows, "large-rows")
    found = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in table.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in found for i in range(m.num_row_groups)]
    assert sum(m.num_rows for m in found) == 12
    assert max(sizes) < 64 << 20


def test_song_rank_keeps_no_round_on_disk(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    plays = spark.createDataFrame([("a", i, "Band", f"Song {i * i % 7}", 60 * i) for i in range(40)], PLAYS)
    before = set(folder.iterdir())
    ranks = graphs.song_transition_rank(plays).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    assert len(set(folder.iterdir()) - before) < 10


def test_top_songs_are_summarised_once(spark):
    rows = [("a", i, "Band", "Hit" if i % 2 else f"Song {i}", 60 * i) for i in range(100)]
    found = approx.approx_top_songs(spark.createDataFrame(rows, PLAYS), share=0.1)
    assert [tuple(r)[:2] for r in found.collect()] == [("Band", "Hit")]
    assert "MapIn" not in found._jdf.queryExecution().toString()
