"""Toxicity scores. The words are random letters and the "insults" are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from gridlens.llm import toxicity

INSULTS = ("grobnik", "flarnish", "zumpert")


def _texts(seed: int, count: int) -> list[tuple[str, bool]]:
    """Texts of 30 to 200 words; every eighth holds two insults."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(800)]
    found = []
    for number in range(count):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        if number % 8 == 0:
            words[:2] = [w.title() + "!" for w in rng.sample(INSULTS, k=2)]
        rng.shuffle(words)
        found.append((" ".join(words), number % 8 == 0))
    return found


def test_learns_from_examples_and_unlabelled_texts(spark):
    rows = _texts(1, 1600)
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, (t, _) in enumerate(rows)], "doc_id long, text string, body string, score double")
    # Half of the toxic texts are confirmed; clean labels only tell how common toxic ones are.
    labels = spark.createDataFrame([(i, int(x)) for i, (_, x) in enumerate(rows) if i % 16 < 8], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, classifiers=2, most_unlabelled=700)
    assert model.weights.shape[1] == 2
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = [(scores[i] >= 0.7, x) for i, (_, x) in enumerate(rows) if i % 16 >= 8]
    assert np.mean([found for found, x in unseen if x]) > 0.95
    assert np.mean([found for found, x in unseen if not x]) < 0.02


def test_odd_rows(spark):
    rows = _texts(2, 400)
    docs = spark.createDataFrame(
        [(i, t) for i, (t, _) in enumerate(rows)] + [(500, None), (501, ""), (None, "zumpert"), (0, rows[0][0]), (502, "abc " * 300_000)],
        "doc_id long, text string",
    )
    labels = spark.createDataFrame([(i, int(x)) for i, (_, x) in enumerate(rows)] + [(None, 1), (1, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, classifiers=1)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    scores = {}
    for r in found:
        scores.setdefault(r.doc_id, set()).add(r.score)
    assert scores[500] == scores[501] and len(scores[0]) == 1
    assert max(scores[500]) < 0.5 and max(scores[502]) < 0.5


def test_without_examples_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels) is None
    assert toxicity.learn_toxicity(docs, labels.limit(0)) is None
    assert [r.score for r in toxicity.score_toxicity(docs, None).collect()] == [0.0, 0.0]
    # Labels of texts that aren't there leave nothing to learn from.
    empty = toxicity.learn_toxicity(docs.limit(0), labels.withColumn("toxic", labels.toxic + 1))
    assert toxicity.score_toxicity(docs.limit(0), empty).count() == 0


def test_risk_that_turns_negative_steps_back():
    """Unlabelled texts without any toxic one: the examples may not be learned by heart."""
    signs, weights = toxicity.train(["foo bar"] * 3, ["baz qux"] * 50, 0.5)
    assert np.isfinite(weights).all() and len(weights) == len(signs) + 1
