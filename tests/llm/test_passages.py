import random
import re

from playlog.llm.decontaminate import EDIT_SHARE, Q, benchmark_passages, drop_contaminated
from playlog.llm.licenses import NOTICES, PHRASES, license_scan
from tests.llm.made import ODD_TEXTS, frame, texts


def word_list(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_license_phrases_match_a_plain_search(spark):
    phrases = " ".join(p for _, p in PHRASES).split()
    draw = random.Random(2)
    mixes = [" ".join(draw.choices([*phrases, "é", "MIT License", "CC-BY", "GNU General Public License"], k=draw.randrange(60))) for _ in range(80)]
    rows = [*enumerate(ODD_TEXTS + mixes + ["apache license " * 3000, "gnu general public license"]), (20, mixes[7]), (None, "MIT license")]
    found = license_scan(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    want = []
    for i, text in rows:
        words = word_list(text)
        places = [(at, label) for label, p in PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places] or [None]
        want.append((i, len(words), len(places), min(starts), max(starts), ",".join(sorted({n for _, n in places}))))
    got = [tuple(r[c] for c in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1 for r in found)
    assert license_scan(frame(spark, [])).count() == 0


def test_notices_are_found_with_words_changed_and_added(spark):
    rows, want = [], {}
    for k, (label, notice) in enumerate(NOTICES):
        words = notice.split()
        words[len(words) // 2] = "changed"
        if len(words) > 12:
            words.insert(3, "added")
        rows += [(2 * k, "before it " + " ".join(words).upper() + " after"), (2 * k + 1, " ".join(words[: len(words) // 3]))]
        want |= {2 * k: label, 2 * k + 1: None}
    found = {r["doc_id"]: {s["label"]: (s["first"], s["last"]) for s in r["spans"]} for r in license_scan(frame(spark, rows)).collect()}
    for i, label in want.items():
        if label is None:
            assert not [s for s in found[i] if s.endswith("notice")]
        else:
            first, last = found[i][label]
            assert abs(first - 2) <= 1 and abs(last - first - len(word_list(rows[i][1])) + 3) <= 2


def edits(item, text):
    """The fewest edits between `item` and any part of `text`."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def levelled(text):
    return re.sub(r"[^a-z0-9\x80-\xff]+", " ", (text or "").encode().lower().decode("latin-1"))


def test_benchmark_passages_match_a_full_alignment(spark):
    draw = random.Random(5)
    letters = "abcdefghij   "
    made = lambda n: "".join(draw.choices(letters, k=n))
    items = [(i, made(draw.choice([14, 40, 90, 150]))) for i in range(12)] + [(12, None), (None, "an item without an id here"), (13, "short"), (14, "")]
    docs = [*ODD_TEXTS[:10], *texts(5, 40)]
    for _ in range(60):
        text = list(items[draw.randrange(12)][1])
        for _ in range(draw.randrange(0, 1 + len(text) // 10)):
            at = draw.randrange(len(text))
            text[at : at + draw.choice([0, 1, 1, 2])] = draw.choice(["", "x", "y", "zz"])
        docs.append(made(draw.randrange(80)) + "".join(text).upper() + made(draw.randrange(80)))
    rows = [*enumerate(docs), (30, docs[30])]
    want = set()
    for i, text in rows:
        for k, item in items[:12]:
            item = levelled(item)
            budget = min(int(len(item) * EDIT_SHARE), len(item) // Q - 1)
            if edits(item, levelled(text)) <= budget:
                want.add((i, k))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(frame(spark, rows), benchmark, block_chars=300)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 20
    left = drop_contaminated(frame(spark, rows), benchmark)
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in want}
    assert benchmark_passages(frame(spark, rows), benchmark.limit(0)).count() == 0
    assert benchmark_passages(frame(spark, []), benchmark).count() == 0
    assert drop_contaminated(frame(spark, rows), benchmark.limit(0)).count() == len({(i, t) for i, t in rows}) + 1


def test_long_runs_of_one_letter_give_one_match_per_place(spark):
    rows = [(1, "0" * 100_000), (2, "0" * 299 + " end"), (3, "0" * 200)]
    found = benchmark_passages(frame(spark, rows), spark.createDataFrame([(7, "0" * 300)], "item_id long, text string")).collect()
    places = sorted((r["first_byte"], r["last_byte"]) for r in found if r["doc_id"] == 1)
    assert 300 < len(places) <= 100_000 // 280 and sum(r["doc_id"] == 2 for r in found) == 1 and not any(r["doc_id"] == 3 for r in found)
    assert all(b - a < 40 for (_, a), (b, _) in zip(places, places[1:]))
