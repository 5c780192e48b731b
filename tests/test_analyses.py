"""Queries without a SQL statement, checked against brute force or their stated bounds."""

import math
import os
from collections import defaultdict

import numpy as np
from playlog.plans import approx, feed, graphs, similar
from playlog.sources.store import Store
from playlog.sources.tables import read_table
from tests.conftest import duck

PLAYS_SCHEMA = "station string, seq long, band_name string, song_name string, broadcast_datetime long"


def valid_rows(con):
    return con.execute(
        "SELECT station, seq, band_name, song_name, broadcast_datetime FROM plays "
        "WHERE band_name IS NOT NULL AND song_name IS NOT NULL AND broadcast_datetime IS NOT NULL"
    ).fetchall()


def test_approximate_summaries_keep_their_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plays = read_table(spark, tables, "plays")
    rows = valid_rows(duck(tables))
    songs, count = defaultdict(set), defaultdict(int)
    for station, _, band, song, _ in rows:
        songs[station].add((band, song))
        count[station] += 1
    got = {r.station: r for r in approx.approx_distinct_songs(plays).collect()}
    assert set(got) == set(songs)
    for station, distinct in songs.items():
        assert abs(got[station].songs - len(distinct)) <= 0.02 * len(distinct) + 1
        assert got[station].airings == count[station]

    total = len(rows)
    exact = defaultdict(int)
    for _, _, band, song, _ in rows:
        exact[(band, song)] += 1
    top = {(r.band_name, r.song_name): r.plays for r in approx.approx_top_songs(plays, share=0.002).collect()}
    assert {k for k, v in exact.items() if v >= 0.002 * total} <= set(top)
    for key, estimate in top.items():
        assert exact[key] >= 0.001 * total
        assert exact[key] - 0.001 * total <= estimate <= exact[key]

    per_song = defaultdict(lambda: defaultdict(int))
    for station, _, band, song in {(r[0], r[4], r[2], r[3]) for r in rows}:
        per_song[station][(band, song)] += 1
    quantiles = {r.station: r for r in approx.approx_play_quantiles(plays).collect()}
    for station, counts in per_song.items():
        ordered = np.sort(np.array(list(counts.values())))
        n = len(ordered)
        row = quantiles[station]
        assert row.songs == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_is_reproducible_and_near_its_fraction(spark, data_root):
    plays = read_table(spark, os.path.join(data_root, "sf0.01"), "plays")
    first = sorted(r.seq for r in feed.sample_plays(plays, 0.01, seed=3).collect())
    again = sorted(r.seq for r in feed.sample_plays(plays.repartition(7), 0.01, seed=3).collect())
    assert first == again
    per_station = {r.station: r["count"] for r in plays.groupBy("station").count().collect()}
    kept = {r.station: r["count"] for r in feed.sample_plays(plays, 0.01, seed=3).groupBy("station").count().collect()}
    for station, rows in per_station.items():
        sd = math.sqrt(rows * 0.01 * 0.99)
        assert abs(kept.get(station, 0) - 0.01 * rows) <= 4 * sd + 1


def brute_transitions(rows):
    by_station = defaultdict(set)
    for station, _, band, song, minute in rows:
        by_station[station].add((minute, band, song))
    edges = []
    for aired in by_station.values():
        ordered = sorted(aired)
        for before, after in zip(ordered, ordered[1:]):
            if after[0] - before[0] <= 600:
                edges.append(((before[1], before[2]), (after[1], after[2])))
    return edges


def test_components_and_rank_match_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plays = read_table(spark, tables, "plays")
    rows = valid_rows(duck(tables))
    edges = brute_transitions(rows)

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for row in rows:
        find(row[2])
    for (a, _), (b, _) in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for name in list(parent):
        groups[find(name)].append(name)
    expected = {name: (min(members), len(members)) for members in groups.values() for name in members}
    got = {r.band_name: (r.component, r.size) for r in graphs.artist_transition_components(plays).collect()}
    assert got == expected

    nodes = sorted({(r[2], r[3]) for r in rows})
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    weights, out = defaultdict(float), defaultdict(float)
    for a, b in edges:
        weights[(index[a], index[b])] += 1
        out[index[a]] += 1
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n) + 0.85 * sum(rank[i] for i in range(n) if out[i] == 0) / n
        for (i, j), w in weights.items():
            nxt[j] += 0.85 * rank[i] * w / out[i]
        done = np.abs(nxt - rank).sum() < 1e-14
        rank = nxt
        if done:
            break
    got = {(r.band_name, r.song_name): r.rank for r in graphs.song_transition_rank(plays).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[node] - rank[index[node]]) for node in nodes) < 1e-9


def test_near_duplicates_are_exact(spark):
    band = spark.createDataFrame([(1, "Nova Drift"), (2, "Echo"), (3, None)], "band_id long, band_name string")
    # Made-up titles: edits, a case-only variant, short and null titles, a repeated title.
    titles = [
        (10, "Low Orbit (Radio Edit)", 1), (11, "Low Orbit (Radio Edit) ", 1), (12, "low orbit (radio edit)", 1),
        (13, "Re-Entry", 1), (14, "Re-Entry - Live Cut", 1), (15, "ab", 1), (16, None, 1),
        (17, "Low Orbit (Radio Edit)", 1), (20, "Low Orbit (Radio Edit)", 2), (30, "Low Orbit (Radio Edit)!", 3),
    ]
    song = spark.createDataFrame(titles, "song_id long, song_name string, band_id long")
    empty = spark.createDataFrame([], "song_id long, broadcast_id long")
    store = Store(band, song, spark.createDataFrame([], "broadcast_id long, station string, broadcast_datetime long"), empty)

    def grams(text):
        text = text.lower()
        return {text[i:i + 3] for i in range(len(text) - 2)}

    by_band = defaultdict(list)
    for song_id, title, band_id in titles:
        if title is not None and band_id in (1, 2):
            by_band[band_id].append((song_id, title))
    expected = set()
    for items in by_band.values():
        for a_id, a in items:
            for b_id, b in items:
                if a_id < b_id and a != b and grams(a) and grams(b):
                    sim = len(grams(a) & grams(b)) / len(grams(a) | grams(b))
                    if sim >= 0.8:
                        expected.add((a_id, b_id, round(sim, 12)))
    got = {(r.song_id_a, r.song_id_b, round(r.similarity, 12)) for r in similar.near_duplicate_songs(store).collect()}
    assert got == expected and len(got) >= 3
