from pyspark.sql import functions as F
from playlog.operators.ids import dense_ids
from playlog.plans import reports
from playlog.session import scratch_path
from playlog.sources.store import create_store, existing_tables, open_store

PLAYS_SCHEMA = "station string, seq long, band_name string, song_name string, broadcast_datetime long"


def odd_plays(spark):
    # Made-up feed rows: copies, a null name, an empty artist, a second song in a taken minute.
    rows = [
        ("s1", 1, "A", "x", 60),
        ("s1", 2, "A", "x", 60),
        ("s1", 3, "B", "y", 60),
        ("s1", 4, None, "z", 120),
        ("s1", 5, "", "Untitled", 180),
        ("s2", 6, "a", "x", 60),
        ("s1", 7, "B", "y", 240),
        ("s1", 8, "C", "w", None),
        ("s2", 9, "A", "x", 30),
    ]
    return spark.createDataFrame(rows, PLAYS_SCHEMA)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("key"))
    expected = sorted((k, i + 1) for i, k in enumerate(sorted(r.key for r in df.collect())))
    for parts in (1, 3, 16):
        got = sorted(tuple(r) for r in dense_ids(df.repartition(parts), ["key"], "id", num_partitions=parts).collect())
        assert got == expected


def test_store_creation_is_idempotent(spark):
    store_dir = scratch_path(spark, "test-create")
    first = create_store(spark, store_dir).collect()
    second = create_store(spark, store_dir).collect()
    assert first == second
    assert [r.rows for r in first] == [0] * len(first)
    assert reports.most_common_songs(open_store(spark, store_dir)).count() == 0


def test_only_missing_tables_are_created(spark):
    folder, store_dir = scratch_path(spark, "test-flat"), scratch_path(spark, "test-rest")
    spark.createDataFrame([(1, "A"), (2, "B")], "band_id long, band_name string").write.parquet(f"{folder}/band.parquet")
    existing = existing_tables(spark, folder)
    assert [*existing] == ["band"]
    counts = {r.table_name: r.rows for r in create_store(spark, store_dir, existing).collect()}
    assert counts == {"band": 2, "song": 0, "broadcast": 0, "song_broadcast": 0}
