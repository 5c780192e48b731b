import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from playlog.llm import bloom
from playlog.llm.dedup import drop_exact_duplicates, exact_duplicates
from playlog.llm.jaccard import drop_similar, similar_documents
from playlog.llm.texts import row_name
from tests.llm.made import ODD_TEXTS, frame

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def folded(text):
    return (text or "").translate(UPPER)


def keep_of(ids):
    return max((x for x in ids if x is not None), default=None)


def test_exact_duplicates_match_plain_grouping(spark):
    made = [*ODD_TEXTS, "Same Text", "same text", "SAME TEXT", "É same", "é same", "İ", "i̇"] + ["hot copy"] * 200
    rows = [*enumerate(made), (14, "same text"), (2, "same id, own text"), (None, "no id"), (None, "hot copy")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[folded(text)].append(i)
    want = []
    for i, text in rows:
        ids = groups[folded(text)]
        keep = keep_of(ids)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(folded(text).encode()).hexdigest()))
    docs = frame(spark, rows)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=repr) == sorted(want, key=repr)

    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    found = left.collect()
    assert {(r["_maybe"], r["n"]) for r in found} == {("kept", 7)}
    assert sorted((r["doc_id"] for r in found), key=repr) == sorted((keep_of(g) for g in groups.values()), key=repr)
    assert exact_duplicates(frame(spark, [])).count() == drop_exact_duplicates(frame(spark, [])).count() == 0


def shingles(text, size):
    words = [w for w in folded(text).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def components(rows, percent, size):
    """The smallest id that each document reaches, comparing every pair."""
    sets = [(i, shingles(t, size)) for i, t in rows if i is not None]
    label = {i: i for i, _ in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((top(i), top(j)))
                label[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


def near_copies(seed):
    """Chains and groups of made-up texts that differ in a few words, under one shared passage."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = draw.choices(words, k=30)
    made = []
    for _ in range(25):
        text = draw.choices(words, k=draw.choice([3, 8, 20, 60, 150]))
        if draw.random() < 0.5:
            text = shared + text
        for _ in range(draw.choice([1, 1, 2, 6, 15])):
            made.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randrange(3)):
                text[draw.randrange(len(text))] = draw.choice(words)
    draw.shuffle(made)
    return made


def test_similar_documents_match_all_pairs(spark):
    for seed, percent, size in ((0, 85, 4), (1, 80, 5)):
        made = near_copies(seed) + ODD_TEXTS + ["Only Three words", "only three WORDS", "b a", "a b"]
        rows = [*enumerate(made), (5, made[5])]
        want = components(rows, percent, size)
        docs = frame(spark, rows)
        found = similar_documents(docs, percent=percent, size=size).collect()
        assert len(found) == len(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    left = drop_similar(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_similar_documents_without_ids_or_rows(spark):
    rows = [(None, "a b c d e f g"), (4, "a b c d e f g"), (None, None), (9, None)]
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_documents(frame(spark, rows)).collect()}
    assert found == {(None, 4, 4), (4, 4, 4), (None, 0, None), (9, 0, 9)}
    assert similar_documents(frame(spark, [])).count() == drop_similar(frame(spark, [])).count() == 0


def test_false_positives_of_the_filter_change_nothing(spark, monkeypatch):
    docs = frame(spark, [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "b"), (4, None), (4, None)])
    named = docs.select(row_name("doc_id", "text").alias("row"), "doc_id").distinct()
    judged = named.where("doc_id in (2, 3)").select("row", (F.col("doc_id") == 2).alias("kept"))
    for passes in (bloom.may_contain, lambda spark, found, key: F.lit(True)):
        monkeypatch.setattr(bloom, "may_contain", passes)
        left = bloom.without_rows(docs, judged, "doc_id", "text").collect()
        assert sorted(r["doc_id"] for r in left) == [1, 1, 2, 4, 4]
