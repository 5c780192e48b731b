"""Near words and their forms against comparing all pairs by hand."""

import random
import re
from collections import Counter

import pytest

from playlog.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = {w: n for w, n in Counter(w for t in lowered for w in re.findall("[a-zA-ZÀ-ÿ]+", t) if len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def slip(word, draw):
    at = draw.randrange(len(word) + 1)
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("abéÉ") + word[at:], word[:at] + draw.choice("abß") + word[at + 1 :]])


@pytest.mark.parametrize("tile_words", [3, 4000])
def test_variants_agree_with_comparing_all_pairs(spark, tile_words):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé", k=draw.randrange(7, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "q" * 64, "q" * 63 + "w"]
    texts = []
    for word in words:
        often = draw.choice([2, 30, 400])
        texts.append(" ".join([word.upper() if word.isascii() else word] * often))
        once = [slip(word, draw) for _ in range(4)]
        texts += ["-".join([w, w, *[slip(w, draw)] * draw.randrange(30)]) for w in once]
    texts += [None, "", "short 12345678 ÀÀÀÀÀÀÀ ÀÀÀÀÀÀÀ", "x" * 5000 + " " + "x" * 5000, "x" * 4999 + " " + "x" * 4999]
    texts += ["longestword " * 300, "longestwrd " * 25, "longstwrd " * 2]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    found = [tuple(r) for r in spelling_variants(docs, tile_words=tile_words).collect()]
    assert set(found) == by_hand(texts)
    assert len(found) == len(set(found)) and any(row[1] != row[2] for row in found if row[1])


def test_every_near_pair_is_found_once(spark):
    letters = "abcd"
    words = {f"{a}{b}{c}{d}stem" for a in letters for b in letters for c in letters for d in ("", *letters)}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), tile_words=20).select("word", "near").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {(a, b) for a in words for b in words if a != b and abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
