"""The discriminant against its formula, and on held-out texts made up for the test."""

import math
import random

import numpy as np

from kelp.llm.quality import STATISTICS, Discriminant, classify, fit, text_statistics


def made_up(r, good):
    words = [r.choice("river stone morning letter walking under with the and of".split()) for _ in range(r.randint(3, 80))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + r.choice(["!!", "$$$", " |"]) for w in words)


def test_scores_follow_the_densities():
    mean, deviation = np.array([[0.0, 1.0], [2.0, 0.0]]), np.array([[1.0, 2.0], [3.0, 0.5]])
    model = Discriminant(mean, np.array([np.diag(1 / d) for d in deviation]), -np.log(deviation).sum(axis=1))
    x = np.array([0.3, -0.7])
    log = [sum(-((x[j] - mean[c, j]) ** 2) / 2 / deviation[c, j] ** 2 - math.log(deviation[c, j]) for j in (0, 1)) for c in (0, 1)]
    assert math.isclose(model.scores(x[None])[0], 1 / (1 + math.exp(log[0] - log[1])))


def test_statistics_are_finite():
    for text in ("", " ", "\n", "A", "|" * 100_000, "é ñ"):
        values = text_statistics(text)
        assert len(values) == len(STATISTICS) and all(map(math.isfinite, values))


def test_held_out_accuracy(spark):
    r = random.Random(5)
    rows = [(i, made_up(r, i % 3 > 0), None) for i in range(400)] + [(900, None, 1.0), (900, None, 1.0), (901, "", 1.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(7000, None)], "doc_id long, quality int")
    scores = [(x.doc_id, x.score) for x in classify(documents, labels).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    right = [(s >= 0.5) == (i % 3 > 0) for i, s in scores if i < 400 and i % 2]
    assert sum(right) / len(right) > 0.97


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert fit(spark.createDataFrame([], ", ".join(f"{s} double" for s in STATISTICS) + ", c int"), "c") is None
    assert [tuple(x) for x in classify(documents, labels).collect()] == [(1, 0.5)]
    assert classify(documents.limit(0), labels).count() == 0
