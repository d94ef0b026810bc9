"""Toxicity scores from few confirmed examples and much unlabelled text.

Clean text is rarely labelled as such, so nothing is learned from negative labels. Numpy
classifiers see confirmed toxic texts and unlabelled ones, of which a known share (the
class prior) is toxic too. Their risk estimate takes that share out again:

    prior * risk(toxic as toxic) + max(0, risk(unlabelled as clean) - prior * risk(toxic as clean))

The second part can't be negative for a real classifier; where it is, the classifier has
begun to learn the examples by heart, and it takes a step back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(5, 11)  # lengths of word beginnings that count as signs, for languages that build long words
SIGNS = 2048  # signs that one classifier weighs
ENOUGH = 4  # different words of a text that carry a sign; more say no more
EVIDENCE = 4.0  # least log-likelihood ratio of a sign; chance alone rarely gives as much
STEPS, RATE, DECAY = 300, 0.1, 1e-4
REMEMBERED = 1 << 18  # words whose signs a task keeps at hand


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def signs_of(word: str) -> list[str]:
    """What a word may be known by: itself, closed by a blank, and its beginnings."""
    return [f"{word} ", *(word[:n] for n in STEMS if n < len(word))]


def count_signs(text: str | None) -> Counter[str]:
    """How many different words of a text carry each sign."""
    return Counter(s for word in distinct_words(text) for s in signs_of(word))


def choose_signs(toxic: list[str | None], unlabelled: list[str | None], most: int = SIGNS) -> list[str]:
    """The signs that toxic texts carry more often than chance explains, strongest first."""
    inside = Counter(s for text in toxic for s in count_signs(text))
    inside = {s: n for s, n in inside.items() if n >= 3}
    outside = Counter(s for text in unlabelled for s in count_signs(text).keys() & inside.keys())
    evidence = {}
    for sign, n in inside.items():
        expected = (outside[sign] + 0.5) / (len(unlabelled) + 1) * len(toxic)
        if n > expected:
            evidence[sign] = n * np.log(n / expected) - (n - expected)  # log-likelihood ratio of two rates
    return sorted((s for s, e in evidence.items() if e >= EVIDENCE), key=lambda s: (-evidence[s], s))[:most]


def _table(texts: list[str | None], signs: list[str]) -> np.ndarray:
    """One row a text, one column a sign, and a last column of ones."""
    column = {sign: i for i, sign in enumerate(signs)}
    found = np.zeros((len(texts), len(signs) + 1), np.float32)
    for row, text in enumerate(texts):
        counts = count_signs(text)
        for sign in counts.keys() & column.keys():
            found[row, column[sign]] = min(counts[sign], ENOUGH)
    found[:, -1] = 1
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(toxic: list[str | None], unlabelled: list[str | None], prior: float) -> tuple[list[str], np.ndarray]:
    """Signs, and the weights of a linear classifier that minimise the non-negative risk.

    The last weight is added for every text.
    """
    signs = choose_signs(toxic, unlabelled)
    known, mixed = _table(toxic, signs), _table(unlabelled, signs)
    weights = np.zeros(len(signs) + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        # Logistic loss. Its slope is the score where the label is clean, and the score less 1 where toxic.
        a, b = known @ weights, mixed @ weights
        as_toxic = (_sigmoid(a) - 1) @ known / len(known)
        as_clean = _sigmoid(b) @ mixed / len(mixed) - prior * (_sigmoid(a) @ known) / len(known)
        clean_risk = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        slope = (prior * as_toxic + as_clean if clean_risk >= 0 else -as_clean) + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return signs, weights


@dataclass
class ToxicityModel:
    """Signs with one weight for each classifier, and what each adds for every text."""

    signs: list[str]
    weights: np.ndarray
    always: np.ndarray


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, classifiers: int = 3, most_toxic: int = 2000, most_unlabelled: int = 5000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel | None:
    """Classifiers from texts labelled 1 and from unlabelled ones; None without any of the former.

    ``labels`` has ids and labels. All of them count for the class prior, the share labelled 1;
    otherwise labels other than 1 go unused. Each classifier is trained by a task of its own, on
    at most ``most_toxic`` examples and ``most_unlabelled`` texts of its own, both drawn by hash.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    if not prior:
        return None
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).withColumn("draw", F.xxhash64("id", "body"))
    drawn = known.filter("toxic = 1").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most_toxic)
    toxic = rows.join(F.broadcast(drawn), "id", "left_semi").orderBy("draw").limit(most_toxic)
    wanted = classifiers * most_unlabelled
    # A little more than wanted passes the filter, so that few rows are sorted.
    share = min(1.0, 1.2 * wanted / max(1, docs.count()))
    some = rows.filter(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).orderBy("draw").limit(wanted)
    every = F.explode(F.sequence(F.lit(0), F.lit(classifiers - 1)))
    own = F.pmod(F.xxhash64("draw"), F.lit(classifiers)).cast("int")
    lessons = toxic.select(every.alias("number"), F.lit(True).alias("toxic"), "body").union(
        some.select(own.alias("number"), F.lit(False).alias("toxic"), "body")
    )

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        is_toxic = table["toxic"].to_pylist()
        texts = table["body"].to_pylist()
        known, mixed = ([t for t, x in zip(texts, is_toxic, strict=True) if x is side] for side in (True, False))
        if not known or not mixed:
            signs, weights = [], [np.log(prior / (1 - prior)) if prior < 1 else 30.0]
        else:
            signs, weights = train(known, mixed, min(prior, 0.99))
        number = pa.array([key[0].as_py()] * len(weights), pa.int32())
        return pa.table({"number": number, "sign": pa.array([*signs, None], pa.string()), "weight": pa.array(weights, pa.float64())})

    # At most SIGNS rows a classifier.
    found = lessons.groupBy("number").applyInArrow(run, "number int, sign string, weight double").collect()
    signs = sorted({r.sign for r in found if r.sign is not None})
    place = {s: i for i, s in enumerate(signs)}
    numbers = {n: i for i, n in enumerate(sorted({r.number for r in found}))}
    weights, always = np.zeros((len(signs), len(numbers))), np.zeros(len(numbers))
    for r in found:
        if r.sign is None:
            always[numbers[r.number]] = r.weight
        else:
            weights[place[r.sign], numbers[r.number]] = r.weight
    return ToxicityModel(signs, weights, always)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score) of every whole text: the classifiers' mean, 0 to 1, higher for toxic ones.

    Null and empty texts get the score of a text without any sign. Without a model all
    scores are 0. Equal rows give equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {s: i for i, s in enumerate(model.signs)} if model else {}

        @lru_cache(maxsize=REMEMBERED)
        def places(word: str) -> list[int]:
            return [place[s] for s in signs_of(word) if s in place]

        def score(text: str | None) -> float:
            at = [i for word in distinct_words(text) for i in places(word)]
            counts = np.minimum(np.bincount(np.array(at, np.int64), minlength=len(place)), ENOUGH)
            return float(_sigmoid(counts @ model.weights + model.always).mean())

        for batch in batches:
            scores = [score(t.as_py()) if model else 0.0 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
