"""Language-model scores against counting and mixing by hand."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm.scoring import LEVELS, PackCounts, learn_weights, score_texts


def tokens(text):
    return [*re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "END"]


def made_texts():
    """Made-up texts in which some words mostly follow each other."""
    draw = random.Random(11)
    follow = {w: draw.choices("abcdefghij", k=2) for w in "abcdefghij"}
    texts = []
    for _ in range(300):
        words = [draw.choice("abcdefghij")]
        while len(words) < draw.randrange(1, 80):
            words.append(draw.choice(follow[words[-1]] if words[-1] in follow and draw.random() < 0.9 else "abcdefghijÉé\xa0"))
        texts.append(draw.choice([" ", "\n", "\t \r"]).join(words))
    return texts + [None, "", " \n", "A b\x0b\x0cC", "漢字 unseen" * 3, texts[0], texts[0], "a " * 5000]


def scored(spark, texts, held_out):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    return {r["doc_id"]: r for r in score_texts(docs.repartition(4), held_out).collect()}


def test_counts_and_base_scores_agree_with_counting_by_hand(spark):
    texts = made_texts()
    found = scored(spark, texts, F.col("doc_id") % 7 == 2)
    counts = Counter(t for i, text in enumerate(texts) if i % 7 != 2 for t in tokens(text))
    total = sum(counts.values())
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens(text)), sum(t in counts for t in tokens(text)), total)
        assert row["base_score"] == pytest.approx(base)
    held = [r for i, r in found.items() if i % 7 == 2 and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_probabilities_of_all_next_words_sum_to_one():
    text = [0, 1, 2, 1, 1, 3, 0, 2, 2, 0]  # words by number, all learned from, and 4, which was not
    pairs = Counter(zip(text, text[1:]))
    cells = np.array([[1, -3, -9, 5], [2, 1, -8, 7], [3, -1, -7, 9]])
    model = learn_weights(cells, len(text) - 1, 4)
    for before in range(4):
        ids, follows = np.arange(5), sum(n for (u, _), n in pairs.items() if u == before)
        words = np.array([*np.bincount(text[1:]), 0])
        found = PackCounts(ids, words, np.array([pairs[before, v] for v in range(5)]), ids, np.full(5, before))
        assert follows == words[before]
        assert (10 ** model.log10(found)).sum() == pytest.approx(1)


def test_weights_maximise_the_likelihood_of_held_back_counts():
    draw = np.random.default_rng(1)
    cells = np.stack([np.repeat([0, 3], 200), -draw.integers(0, 30, 400), -draw.integers(4, 40, 400), draw.integers(1, 900, 400)], axis=1)
    cells[:200, 1] = 1
    model = learn_weights(cells, 1000, 99)

    def likelihood(weights, bucket):
        part = cells[cells[:, 0] == bucket]
        pair = np.where(part[:, 1] > 0, 0, 2.0 ** (part[:, 1] / LEVELS))
        mixed = weights[0] * pair + weights[1] * 2.0 ** (part[:, 2] / LEVELS) + weights[2] / 100
        return (part[:, 3] * np.log(mixed)).sum()

    assert np.allclose(model.weights.sum(axis=1), 1) and (model.weights[:, 2] > 0).all() and model.weights[0, 0] == 0
    for bucket in (0, 3):
        best = likelihood(model.weights[bucket], bucket)
        for other in draw.dirichlet([1, 1, 1], 300):
            other = other if bucket else np.r_[0, other[1:] / other[1:].sum()]
            assert likelihood(other, bucket) <= best + 1e-3 * abs(best)


def test_nothing_to_learn_from(spark):
    found = scored(spark, ["a b", None], F.lit(True))
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for _, r in sorted(found.items())] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []
