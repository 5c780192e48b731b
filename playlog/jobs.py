"""Ready-made jobs: each reads the tables of a folder and returns one result.

Every function takes a session and the folder holding the input tables
(`<name>.parquet`) and returns a lazy DataFrame; the caller decides whether to
show, collect or write it. Parameters keep the defaults documented beside
each plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import audit, extract, load
from playlog.plans import approx, compare, feed, graphs, history, listeners, loading, models, pages, reports, similar, withdrawal
from playlog.sources import pages as page_source
from playlog.session import prepare, scratch_path
from playlog.sources.store import create_store as create_store_tables
from playlog.sources.store import empty_store, existing_tables, open_store, read_flat_store
from playlog.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str):
    prepare(spark)
    return read_flat_store(spark, tables_dir)


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "plays")


# Store reports ------------------------------------------------------------

def song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.song_plays(_store(spark, tables_dir))


def artist_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_songs(_store(spark, tables_dir))


def song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.song_play_counts(_store(spark, tables_dir))


def artist_song_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_song_counts(_store(spark, tables_dir))


def artist_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_play_counts(_store(spark, tables_dir))


def most_common_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_common_songs(_store(spark, tables_dir))


def least_common_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.least_common_songs(_store(spark, tables_dir))


def most_common_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_common_artists(_store(spark, tables_dir))


def least_common_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.least_common_artists(_store(spark, tables_dir))


def results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.results_report(_store(spark, tables_dir))


def new_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_songs(_store(spark, tables_dir))


def query_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the four store tables as SQL views and answers one ad hoc query."""
    _store(spark, tables_dir).register_views()
    return spark.sql(reports.STORE_OVERVIEW_SQL)


def create_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the store tables that the folder lacks, in a new folder, and describes all four."""
    prepare(spark)
    return create_store_tables(spark, scratch_path(spark, "store"), existing_tables(spark, tables_dir))


# Loading --------------------------------------------------------------------

def _load(spark: SparkSession, tables_dir: str):
    store = _store(spark, tables_dir)
    plays = read_table(spark, tables_dir, "plays")
    return plays, store, loading.plan_load(plays, store)


def _write_load(spark: SparkSession, plays: DataFrame, base, rejects: DataFrame | None = None) -> DataFrame:
    """Writes what one load adds over `base` to a new store folder, rejects included; returns the claims."""
    path = scratch_path(spark, "store")
    loading.append_plays(spark, path, plays, base=base, extra=None if rejects is None else {"rejects": rejects})
    return loading.claimed_in_store(spark, path, base=base)


def play_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed over the given store and returns the station minutes it claimed."""
    return _write_load(spark, _plays(spark, tables_dir), _store(spark, tables_dir))


def new_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.new_bands(load.valid_plays(_plays(spark, tables_dir)), _store(spark, tables_dir).band)


def new_catalogue_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, result = _load(spark, tables_dir)
    return result.new_songs.select("song_id", "song_name", "band_id", "first_seq")


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays, _, result = _load(spark, tables_dir)
    return load.resolve_keys(plays, result)


def claim_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    claimed = load.claim_slots(load.valid_plays(_plays(spark, tables_dir)), _store(spark, tables_dir).broadcast)
    return claimed.select("broadcast_id", "station", "broadcast_datetime", "seq")


def link_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, result = _load(spark, tables_dir)
    return result.links


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.assign_ids(_plays(spark, tables_dir))


def replay_and_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed's quarters in the order 1, 2, 2, 4, 3; returns the minutes each claimed."""
    store, path = _store(spark, tables_dir), scratch_path(spark, "replay")
    loading.seq_quartiles(_plays(spark, tables_dir)).write.partitionBy("batch").parquet(f"{path}/batches")
    labelled = spark.read.parquet(f"{path}/batches")
    return loading.replay_and_late(spark, f"{path}/store", labelled, store)


def withdraw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed in four batches and takes the second back out; returns the minutes then held."""
    store, path = _store(spark, tables_dir), scratch_path(spark, "withdraw")
    withdrawal.in_batches(_plays(spark, tables_dir)).write.partitionBy("batch").parquet(f"{path}/batches")
    return withdrawal.load_and_withdraw(spark, f"{path}/store", spark.read.parquet(f"{path}/batches"), store, withdrawn=2)


def publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the play history, loads the feed and brings the changed station months up to date."""
    base, path = _store(spark, tables_dir), scratch_path(spark, "history")
    history.publish_history(open_store(spark, f"{path}/store", True, base), f"{path}/history")
    loading.append_plays(spark, f"{path}/store", _plays(spark, tables_dir), base=base)
    history.publish_history(open_store(spark, f"{path}/store", True, base), f"{path}/history", after=0)
    return history.history_months(history.read_history(spark, f"{path}/history"), after=0)


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed and returns what that changed in the printed report."""
    base, path = _store(spark, tables_dir), scratch_path(spark, "store")
    loading.append_plays(spark, path, _plays(spark, tables_dir), base=base)
    return compare.report_changes(base, open_store(spark, path, True, base), 0)


# Store checks ----------------------------------------------------------------

def store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the offending rows per rule to a new folder and returns the counts."""
    store = _store(spark, tables_dir)
    path = scratch_path(spark, "audit")
    audit.store_violations(store).write.partitionBy("rule").parquet(path)
    written = spark.read.schema("table_name string, row string, rule string").parquet(path)
    return audit.audit_counts(written)


def store_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the repaired tables and id mappings to a new folder; returns the links."""
    store = _store(spark, tables_dir)
    path = scratch_path(spark, "repair")
    for name, df in audit.repair_store(store).items():
        df.write.parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/song_broadcast").select("broadcast_id", "song_id")


def slot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    return audit.slot_conflicts(load.valid_plays(read_table(spark, tables_dir, "plays")), store)



# Pages --------------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "playlist_pages")


def _extracted(spark: SparkSession, tables_dir: str, selected: DataFrame | None = None, roll_back_year: bool = False) -> DataFrame:
    """Parse the pages once and write the result to a new folder for the queries to filter."""
    chosen = _pages(spark, tables_dir) if selected is None else selected
    stations = read_table(spark, tables_dir, "stations")
    return extract.materialize(
        extract.extract_pages(chosen, stations, roll_back_year), scratch_path(spark, "extracted")
    )


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_source.scan_pages(_pages(spark, tables_dir))


def lookback_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_source.scan_pages(page_source.lookback_pages(_pages(spark, tables_dir))).select(
        "page_id", "station", "url_offset", "fetched_at"
    )


def page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.page_status(_pages(spark, tables_dir))


def page_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_dates(_extracted(spark, tables_dir))


def schedule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.schedule_rows(_extracted(spark, tables_dir))


def track_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.track_split(_extracted(spark, tables_dir))


def row_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.row_times(_extracted(spark, tables_dir))


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parse_pages(_extracted(spark, tables_dir))


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.reject_rows(_extracted(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.reject_summary(_extracted(spark, tables_dir))


def future_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.future_plays(_extracted(spark, tables_dir))


def year_rollback_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.year_rollback_plays(_extracted(spark, tables_dir, roll_back_year=True))


def refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.refetch_changes(_extracted(spark, tables_dir))


def _load_extracted(spark: SparkSession, extracted: DataFrame, base, drop_live: bool = False) -> DataFrame:
    return _write_load(spark, extract.plays_of(extracted, drop_live), base, extract.rejects_of(extracted))


def weekly_page_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly run over the given store: lookback pages, extracted and loaded."""
    chosen = page_source.lookback_pages(_pages(spark, tables_dir))
    return _load_extracted(spark, _extracted(spark, tables_dir, chosen), _store(spark, tables_dir))


def page_archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole archive loaded into an empty store in fetch order."""
    return _load_extracted(spark, _extracted(spark, tables_dir), empty_store(spark))


def backfill_without_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive loaded without rows marked Live, whose time is only that of the fetch."""
    return _load_extracted(spark, _extracted(spark, tables_dir), empty_store(spark), drop_live=True)


def load_page_files(spark: SparkSession, folder: str, listing: DataFrame, stations: DataFrame) -> DataFrame:
    """Loads pages saved as HTML files into a new store and reports what each expected file gave."""
    prepare(spark)
    found = page_source.read_page_files(spark, folder, listing).where("html is not null")
    extracted = extract.materialize(extract.extract_pages(found, stations), scratch_path(spark, "extracted"))
    plays, rejects = extract.plays_of(extracted), extract.rejects_of(extracted)
    result = loading.append_plays(spark, scratch_path(spark, "store"), plays, base=empty_store(spark), extra={"rejects": rejects})
    return pages.page_outcomes(listing, extracted, result.claimed)


def weekly_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly run, then for every listener the newly aired songs they do not know."""
    return listeners.weekly_discovery(
        listeners.newly_aired(weekly_page_load(spark, tables_dir), _store(spark, tables_dir)), _heard(spark, tables_dir)
    )


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    page_plays = extract.plays_of(_extracted(spark, tables_dir))
    return compare.source_agreement(page_plays, _plays(spark, tables_dir), _stations(spark, tables_dir))


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return page_source.page_coverage(read_table(spark, tables_dir, "stations"), _pages(spark, tables_dir))


# Feed analyses --------------------------------------------------------------------

def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def station_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.station_top_songs(_plays(spark, tables_dir))


def weekly_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.weekly_chart(_plays(spark, tables_dir))


def hourly_play_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.hourly_play_profile(_plays(spark, tables_dir), _stations(spark, tables_dir))


def station_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.station_day_summary(_plays(spark, tables_dir), _stations(spark, tables_dir))


def song_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.song_lifespan(_plays(spark, tables_dir))


def station_exclusives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.station_exclusives(_plays(spark, tables_dir))


def daily_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.daily_song_plays(_plays(spark, tables_dir))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_health(_plays(spark, tables_dir))


def airtime_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.airtime_gaps(_plays(spark, tables_dir))


def back_to_back_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.back_to_back_repeats(_plays(spark, tables_dir))


def repeat_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.repeat_interval(_plays(spark, tables_dir))


def station_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.station_sessions(_plays(spark, tables_dir))


def station_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.station_lead(_plays(spark, tables_dir))


def new_songs_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    catalogue = reports.artist_songs(store).select("band_name", "song_name")
    return feed.new_songs_by_week(_plays(spark, tables_dir), catalogue)


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.name_variants(read_table(spark, tables_dir, "band"), _plays(spark, tables_dir))


def sample_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.sample_plays(_plays(spark, tables_dir))


# Listeners ------------------------------------------------------------------------

def _heard(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "heard")


def unheard_songs(spark: SparkSession, tables_dir: str, listener_id: int | None = None) -> DataFrame:
    """Catalogue songs unknown to `listener_id`, by default the lowest listener id in the lists."""
    heard = _heard(spark, tables_dir)
    if listener_id is None:
        listener_id = heard.agg(F.min("listener_id")).first()[0]
    return listeners.unheard_songs(heard, _store(spark, tables_dir), listener_id)


def unheard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.unheard_counts(_heard(spark, tables_dir), _store(spark, tables_dir))


def unheard_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.unheard_top_songs(_heard(spark, tables_dir), _store(spark, tables_dir))


def heard_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.heard_matching(_heard(spark, tables_dir), _store(spark, tables_dir))


def listener_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.listener_overlap(_heard(spark, tables_dir), _store(spark, tables_dir))


def station_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.station_similarity(load.valid_plays(_plays(spark, tables_dir)))


# Approximate summaries ------------------------------------------------------------

def approx_distinct_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_songs(_plays(spark, tables_dir))


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_songs(_plays(spark, tables_dir))


def approx_play_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_play_quantiles(_plays(spark, tables_dir))


# Streams ---------------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    from playlog import schemas
    from playlog.streaming.sources import stream_parquet

    return stream_parquet(spark, tables_dir, schemas.TABLES[name], file_name=f"{name}.parquet")


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_play_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the play feed into a new store layered over the given one; returns the claims."""
    from playlog.streaming.ingest import ingest_plays

    base = _store(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-plays")
    offset = ingest_plays(spark, _stream(spark, tables_dir, "plays"), out, checkpoint, base)
    return loading.claimed_in_store(spark, out, offset, base)


def stream_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the saved pages into a new store layered over the given one; returns the claims."""
    from playlog.streaming.ingest import ingest_pages

    base = _store(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-pages")
    stations = read_table(spark, tables_dir, "stations")
    offset = ingest_pages(spark, _stream(spark, tables_dir, "playlist_pages"), stations, out, checkpoint, base)
    return loading.claimed_in_store(spark, out, offset, base)


def stream_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-top")
    return live.stream_top_songs(spark, _stream(spark, tables_dir, "plays"), out, checkpoint)


def stream_hourly_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-hourly")
    return live.stream_hourly_plays(spark, _stream(spark, tables_dir, "plays"), out, checkpoint)


def stream_first_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-first")
    return live.stream_first_plays(spark, _stream(spark, tables_dir, "plays"), out, checkpoint)


def stream_artist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-alerts")
    return live.stream_artist_alerts(spark, _stream(spark, tables_dir, "plays"), _heard(spark, tables_dir), out, checkpoint)


def stream_dedup_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-dedup")
    return live.stream_dedup_plays(spark, _stream(spark, tables_dir, "plays"), out, checkpoint)


def stream_station_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-sessions")
    return live.stream_station_sessions(spark, _stream(spark, tables_dir, "plays"), out, checkpoint)


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from playlog.streaming import live

    out, checkpoint = _stream_dirs(spark, "stream-rejects")
    stations = read_table(spark, tables_dir, "stations")
    return live.stream_reject_counts(spark, _stream(spark, tables_dir, "playlist_pages"), stations, out, checkpoint)


# Graphs ---------------------------------------------------------------------------

def artist_transition_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.artist_transition_components(_plays(spark, tables_dir))


def song_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.song_transition_rank(_plays(spark, tables_dir))


def near_duplicate_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.near_duplicate_songs(_store(spark, tables_dir))


# Models ---------------------------------------------------------------------------

def recommend_unheard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations per listener, made from the stored model; its held-out score is kept beside it."""
    heard = _heard(spark, tables_dir)
    songs, score = models.fit_recommender(heard, _store(spark, tables_dir))
    path = scratch_path(spark, "recommend")
    songs.write.parquet(f"{path}/songs")
    spark.createDataFrame([*score.items()], "name string, value double").write.parquet(f"{path}/score")
    return models.recommend_unheard(heard, spark.read.parquet(f"{path}/songs"), score["artist_weight"])


def song_transition_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.song_transition_pairs(_plays(spark, tables_dir))


def next_song_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.next_song_model(_plays(spark, tables_dir))


def play_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.play_forecast(_plays(spark, tables_dir))


def station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.station_clusters(_plays(spark, tables_dir))
