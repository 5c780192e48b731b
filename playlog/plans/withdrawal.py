"""Taking a load back out of the store, as if it had never been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.operators.ids import dense_ids
from playlog.operators.load import stored_band_ids, stored_song_ids
from playlog.plans.loading import append_plays, batch_of_seq, claimed_in_store
from playlog.sources.scratch import stored
from playlog.sources.store import Store, last_committed_batch, open_store, withdrawals, write_batch

MINUTE = ["station", "broadcast_datetime"]


def withdraw_load(spark: SparkSession, store_dir: str, batch_id: int, base: Store | None = None) -> bool:
    """Withdraw batch `batch_id` of a store folder; False if it holds no such batch any more.

    Each minute the batch held goes to the first play that another batch offered
    for it, or becomes free. Its artists and songs stay only where another batch
    mentions them, under the ids they had. All batches must have been loaded as
    `revocable`.

    Nothing is deleted: a new batch brings what is to stay and withdraws the old
    one as it is committed. It replaces earlier withdrawing batches too, so loads
    can be withdrawn in any order. A stream numbers its batches by its own
    progress, so it must continue from a new checkpoint afterwards.
    """
    last, earlier = last_committed_batch(spark, store_dir), withdrawals(spark, store_dir)
    dead = {batch for batches in earlier.values() for batch in batches}
    if not 0 < batch_id <= last or batch_id in dead | set(earlier):
        return False
    gone = [batch_id, *(set(earlier) - dead)]
    store = open_store(spark, store_dir, keep_batch=True, base=base)

    def held(table: DataFrame) -> DataFrame:
        return table.where(F.col("batch_id").isin(gone)).drop("batch_id")

    def staying(table: DataFrame) -> DataFrame:
        return table.where(~F.col("batch_id").isin(gone)).drop("batch_id")

    def kept_beside(name: str) -> DataFrame:
        return spark.read.parquet(f"{store_dir}/{name}").where((F.col("batch_id") <= last) & ~F.col("batch_id").isin([*dead, *gone]))

    mentions = kept_beside("mentions").select("band_name", "song_name").distinct()
    bands = held(store.band).join(mentions, "band_name", "left_semi")
    names = staying(store.band).unionByName(bands)
    songs = held(store.song).join(names, "band_id").join(mentions, ["band_name", "song_name"], "left_semi").drop("band_name")

    offers = kept_beside("offers").join(held(store.broadcast), MINUTE)
    first = offers.groupBy("broadcast_id", *MINUTE).agg(F.min(F.struct("batch_id", "seq", "band_name", "song_name")).alias("play"))
    first = first.select("broadcast_id", *MINUTE, F.col("play.batch_id").cast("long").alias("origin"), "play.band_name", "play.song_name")
    first = stored(first, "regained")  # three tables are made from it
    song_ids = stored_song_ids(staying(store.song).unionByName(songs)).join(stored_band_ids(names), "band_id")
    rows = {
        "regained": first.select("broadcast_id", "origin"),
        "band": bands.select("band_id", "band_name"),
        "song": songs.select("song_id", "song_name", "band_id"),
        "broadcast": first.select("broadcast_id", *MINUTE),
        "song_broadcast": first.join(song_ids, ["band_name", "song_name"]).select("song_id", "broadcast_id"),
    }
    write_batch(spark, store_dir, last + 1, rows, gone)
    return True


def in_batches(plays: DataFrame, batches: int = 4) -> DataFrame:
    """Plays with the `batch` they belong to: equal shares of the rows in `seq` order.

    Only the seq values are numbered. Copies of a play on both sides of a border
    are told apart by counting them.
    """
    numbered = dense_ids(plays.select("seq"), ["seq"], "_n")
    share = F.floor((F.col("_n") - 1) * batches / F.lit(max(numbered.count(), 1)))
    labels = numbered.withColumn("batch", (share + 1).cast("int"))
    found = plays.withColumn("batch", batch_of_seq(labels))
    borders = [r[0] for r in labels.groupBy("batch").agg(F.min("seq")).collect()]
    copies = labels.where(F.col("seq").isin(borders)).groupBy("seq").agg(F.min("_n").alias("_first"), F.countDistinct("batch").alias("_batches"))
    split = {r["seq"]: r["_first"] for r in copies.where("_batches > 1").collect()}
    if not split:
        return found
    first = F.element_at(F.create_map(*(F.lit(v) for pair in split.items() for v in pair)), F.col("seq"))
    apart = F.coalesce(F.col("seq").isin(list(split)), F.lit(False))
    counted = plays.where(apart).withColumn("_n", first + F.row_number().over(Window.partitionBy("seq").orderBy("seq")) - 1)
    return found.where(~apart).unionByName(counted.withColumn("batch", (share + 1).cast("int")).drop("_n"))


def load_and_withdraw(spark: SparkSession, store_dir: str, labelled: DataFrame, base: Store, withdrawn: int, batches: int = 4) -> DataFrame:
    """Load batches 1 to `batches` in turn into an empty folder, then withdraw one: the minutes held after that.

    (station, broadcast_datetime, band_name, song_name, batch, regained), where
    `batch` is that of the play and `regained` marks minutes the withdrawn batch held.
    """
    for batch in range(1, batches + 1):
        append_plays(spark, store_dir, labelled.where(F.col("batch") == batch).drop("batch"), batch, base, revocable=True)
    withdraw_load(spark, store_dir, withdrawn, base)
    regained = spark.read.parquet(f"{store_dir}/regained").select("broadcast_id", "origin")
    claimed = claimed_in_store(spark, store_dir, 0, base, keep_batch=True)
    return claimed.join(regained, "broadcast_id", "left").select(
        *MINUTE, "band_name", "song_name", F.coalesce("origin", "batch_id").cast("int").alias("batch"), F.col("origin").isNotNull().alias("regained")
    )


WITHDRAW_SECOND_LOAD_SQL = """
WITH numbered AS (
  SELECT *, (row_number() OVER (ORDER BY seq) - 1) * 4 // count(*) OVER () + 1 AS batch FROM plays),
free AS (
  SELECT * FROM numbered p
  WHERE band_name IS NOT NULL AND song_name IS NOT NULL AND broadcast_datetime IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM broadcast b WHERE b.station = p.station AND b.broadcast_datetime = p.broadcast_datetime)),
held AS (
  SELECT *, first_value(batch) OVER (PARTITION BY station, broadcast_datetime ORDER BY seq) = 2 AS regained FROM free)
SELECT station, broadcast_datetime, band_name, song_name, CAST(batch AS INTEGER) AS batch, regained
FROM held WHERE batch <> 2
QUALIFY row_number() OVER (PARTITION BY station, broadcast_datetime ORDER BY seq) = 1
"""
