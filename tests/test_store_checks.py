"""A store that breaks every rule, its repair, ad hoc queries, and pages that arrive in several files."""

from playlog import schemas
from playlog.operators import audit
from playlog.sources.store import Store


def broken_store(spark):
    rows = {
        "band": [(1, "A"), (2, "B"), (3, None), (4, "A"), (5, "E"), (5, "F")],
        "song": [(1, "x", 1), (2, "y", 1), (3, None, 1), (4, "z", None), (5, "w", 99), (6, "x", 1), (7, "p", 2), (7, "q", 2)],
        "broadcast": [(1, "s", 0), (2, "s", 60), (3, "s", 60), (4, "s", 120), (4, "s", 180), (5, "s", 240)],
        "song_broadcast": [(1, 1), (1, 1), (2, 2), (1, 2), (50, 3), (1, 77), (1, 4)],
    }
    return Store(*(spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in schemas.STORE_TABLES))


def counts(store):
    return {r.rule: r.violations for r in audit.audit_counts(audit.store_violations(store)).collect()}


def test_every_broken_rule_is_counted(spark):
    assert counts(broken_store(spark)) == {
        "band_id_repeated": 2, "band_name_null": 1, "band_name_repeated": 2, "song_id_repeated": 2, "song_name_null": 1, "song_band_null": 1,
        "song_pair_repeated": 2, "song_band_orphan": 1, "broadcast_id_repeated": 2, "broadcast_minute_repeated": 2, "link_repeated": 2,
        "link_song_orphan": 1, "link_broadcast_orphan": 1, "broadcast_many_songs": 1, "broadcast_unlinked": 1,
    }
