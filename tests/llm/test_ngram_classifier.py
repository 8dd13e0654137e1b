"""The n-gram classifier on made-up good and bad texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from servicelens.llm import ngram_classifier as classifier
from servicelens.llm.text import slices


def _rows(n: int) -> list:
    """(doc_id, text, label): invented prose, and invented junk of three kinds."""
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 7)))
    out = []
    for i in range(n):
        words = [word() for _ in range(r.randint(5, 80))]
        text = " ".join(words) + "."
        if i % 4 == 0:
            text = r.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words) + " |",
                             " ".join(w + " " + w + " " + w for w in words)])
        out.append((i, text, int(i % 4 > 0)))
    return out


def test_unseen_texts_are_told_apart(spark, table):
    rows = _rows(900)
    docs = table([(i, text, "s") for i, text, _ in rows])
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 600] + [(3, None), (None, 1), (99999, 0)],
                                   "doc_id long, label int")
    found = {r.doc_id: r.score for r in classifier.scores(docs, classifier.trained(docs, labels)).collect()}
    right = [(found[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 600]
    assert len(found) == 900 and sum(right) / len(right) > 0.97
    # A bounded choice of the labels serves as well.
    some = classifier.scores(docs, classifier.trained(docs, labels, most=300))
    assert some.where("(score >= 0.5) = (doc_id % 4 > 0)").count() > 850


def test_odd_rows_are_scored(spark, table):
    docs = table([(1, None, "s"), (2, "", "s"), (None, "some words", None), (4, "x" * 100_000, "s"), (4, "again", "s")])
    weights = np.zeros(classifier.BUCKETS, dtype=np.float32)
    weights[0] = 2
    rows = classifier.scores(docs, weights).collect()
    assert len(rows) == 5 and len({r.score for r in rows if r.doc_id in (1, 2)}) == 1
    none = classifier.trained(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert not none.any()
    assert classifier.scores(docs.limit(0), none).count() == 0


def test_features_have_unit_length():
    import pyarrow as pa
    part = next(slices(pa.array(["One two two, 3 THREE", "", "ein Wort"])))
    _, value, bounds = classifier.features(part)
    assert np.allclose([(value[a:b] ** 2).sum() for a, b in zip(bounds, bounds[1:])], 1)
