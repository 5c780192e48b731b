"""Phrases against counting by hand, and the filters that count them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from playlog.llm.collocations import collocations
from playlog.llm.quotients import GramKeys, QuotientFilter


def by_hand(rows, least, most):
    words, grams = {}, {}
    for lang, text in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                for i in range(len(found) - size + 1):
                    grams.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
            words[lang] = words.get(lang, 0) + len(found)
    out = set()
    for lang, f in grams.items():
        picked = []
        for gram, a in f.items():
            longer = [n for g, n in f.items() if len(g) > len(gram) and n >= least and gram in (g[:2], g[1:])]
            if len(gram) == 1 or a < least or any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(10**6 * a * a // (f[gram[:k]] * f[gram[k:]]), k) for k in range(1, len(gram))]
            score, k = min(cuts)
            picked.append((-score, -a, " ".join(gram).encode(), f[gram[:k]], f[gram[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(picked)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def made_rows():
    draw = random.Random(3)
    vocabulary = ["New", "york", "city", "a", "b", "of", "the", "é\x01", "x y", "É", "漢字", "\x0b", ".", ", ", "\t", "\r\n", "it's"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(700)]
    texts += ["new york city"] * 30 + [None, "", " ", "...", "the " * 3000]
    return [(draw.choice(["en", "de", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("most", [7, 2000])
def test_phrases_agree_with_counting_by_hand(spark, most):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, g, "x", 1) for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, word string, f int")
    found = [tuple(r) for r in collocations(docs.repartition(5), most=most).collect()]
    assert set(found) == by_hand(rows, 10, most)
    assert len(found) == len(set(found)) > 20


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


@pytest.mark.parametrize("size,bits,fixed", [(2, 1, 1), (2, 7, 3), (3, 20, 4), (3, 31, 6), (4, 31, 2)])
def test_filters_give_every_count_back(size, bits, fixed):
    draw, keys = np.random.default_rng(size * bits), GramKeys(size, bits)
    columns = [draw.integers(max(0, (1 << bits) - 12), 1 << bits, 40_000) for _ in range(size)]
    halves = [keys.counted([c[part::2] for c in columns]) for part in (0, 1)]
    counts = keys.merged(halves)
    assert {tuple(i): n for i, n in zip(keys.ids(*counts[:2]).tolist(), counts[2].tolist())} == Counter(zip(*(c.tolist() for c in columns)))
    for prefix in range(1 << fixed):
        inside = counts[0] >> np.uint64(keys.widths[0] - fixed) == prefix
        part = tuple(x[inside] for x in counts)
        back = QuotientFilter.encode(keys, fixed, part).decode(keys, fixed, prefix)
        assert all((x == y).all() for x, y in zip(part, back))
