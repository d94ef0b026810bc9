"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Rows lie in buckets of similar length, and each bucket keeps its unit vectors' coordinates in
sorted lists. A score to reach becomes an angle for a whole bucket; that angle allows only a range
of values for each coordinate. The ranges of an anchor's few largest (focus) coordinates are cut
out of the sorted lists and intersected, and only what is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.common import stored

BUCKETS = 8  # of length
PART_ROWS = 1 << 15  # rows that one task indexes
ANCHOR_ROWS = 1 << 16  # anchors that one task asks for
FOCUS = 4  # coordinates whose ranges are intersected
MANY = 0.25  # share of rows from which on one matrix product is cheaper than picking rows
PRODUCTS = 128  # anchors in one matrix product
FOUND = "anchor_id long, goal long, id long, score long"


def labelled_vectors(
    vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, label, vector): whole numbers ``floor(scale * x)``.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    Of rows that share an id the smallest by label, then vector, counts.
    """
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(F.lit(scale) * x))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    rows = rows.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class CoordinateLists:
    """The unit vectors of a bucket, with a sorted list for each coordinate that is asked for."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.unit = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _sorted(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate], kind="stable")
            self.lists[coordinate] = self.unit[order, coordinate], order
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that may have at least this cosine with a unit vector, by their focus coordinates."""
        slack = 1e-9
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        # At an angle of a to a coordinate's axis, rows within an angle of g lie between a - g and a + g.
        a, g = np.arccos(np.clip(anchor[focus], -1, 1)), np.arccos(min(cosine, 1.0))
        low, high = np.cos(np.minimum(a + g, np.pi)) - slack, np.cos(np.maximum(a - g, 0)) + slack
        ranges = []
        for coordinate, least, most in zip(focus.tolist(), low, high, strict=True):
            values, order = self._sorted(coordinate)
            ranges.append(order[np.searchsorted(values, least) : np.searchsorted(values, most, side="right")])
        at = min(ranges, key=len)
        return at[((self.unit[at[:, None], focus] >= low) & (self.unit[at[:, None], focus] <= high)).all(axis=1)]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole-number inner products; floating point is used only where it is exact."""
    if np.linalg.norm(anchors, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0) < 2.0**52:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties going to smaller ids."""
    at = np.arange(len(ids))
    if len(at) > count:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - count)[len(at) - count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _search(count: int, low: int, high: int):
    """The best rows for each anchor of a block in one part of a bucket.

    Anchors without ``goals`` look for rows of their own label. Others look, for each goal, for
    rows of other labels that score from ``low`` to ``high`` percent of it.
    """

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int | None, np.ndarray, np.ndarray]] = []
        if anchors.num_rows and rows.num_rows:
            size = rows["size"][0].as_py()
            vectors, asked = _matrix(rows["vector"], size), _matrix(anchors["vector"], size)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            goals, least = anchors["goals"].to_pylist(), anchors["least"].to_pylist()
            lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
            lists, longest = CoordinateLists(vectors, lengths), lengths.max()

            def verify(one: int, at: np.ndarray, scores: np.ndarray) -> None:
                fits = (labels[at] == anchor_labels[one]) == (goals[one] is None)
                fits &= (ids[at] != anchor_ids[one]) & (scores >= (np.iinfo(np.int64).min if least[one] is None else least[one]))
                at, scores = at[fits], scores[fits]
                for goal in [None] if goals[one] is None else goals[one]:
                    near = slice(None) if goal is None else (100 * scores >= low * goal) & (100 * scores <= high * goal)
                    best = _best(ids[at[near]], scores[near], count)
                    found.append((anchor_ids[one], goal, ids[at[near]][best], scores[near][best]))

            rest = []
            for one in range(len(asked)):
                # A score of 0 or less says nothing about angles.
                if least[one] is None or least[one] <= 0 or not reach[one] or not longest:
                    rest.append(one)
                elif (cosine := least[one] / (reach[one] * longest)) <= 1 + 1e-9:
                    at = lists.candidates(asked[one] / reach[one], cosine)
                    if len(at) > MANY * len(ids):
                        rest.append(one)
                    elif len(at):
                        verify(one, at, _scores(asked[one : one + 1], vectors[at])[0])
            every = np.arange(len(ids))
            for start in range(0, len(rest), PRODUCTS):
                block = rest[start : start + PRODUCTS]
                for one, scores in zip(block, _scores(asked[block], vectors), strict=True):
                    verify(one, every, scores)
        sizes = [len(f[2]) for f in found]
        column = lambda i: np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)])
        return pa.table({
            "anchor_id": pa.array(np.repeat(np.array([f[0] for f in found], np.int64), sizes)),
            "goal": pa.array([f[1] for f, n in zip(found, sizes, strict=True) for _ in range(n)], pa.int64()),
            "id": pa.array(column(2)), "score": pa.array(column(3)),
        })

    return run


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    Both sides are (id, label, vector) with unique ids, as ``labelled_vectors`` gives them. An
    anchor's positives are the other rows of its label with the highest inner products. For each,
    the ``negatives`` highest-scoring rows of other labels are returned whose score is from ``low``
    to ``high`` percent of the positive's: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score). Ties go to the smaller id. Vectors of different sizes don't
    compare, empty ones take no part, and positives that score below 0 have no negatives.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x.cast("double")))
    measured = lambda df: df.filter(F.size("vector") > 0).select(
        "id", "label", "vector", F.size("vector").alias("size"), length.alias("length")
    )
    rows = stored(measured(vectors), "vectors")
    asked = stored(measured(anchors), "anchors")
    edges = sorted(set(rows.approxQuantile("length", [i / BUCKETS for i in range(1, BUCKETS)], 0.2 / BUCKETS)))
    bucket = F.size(F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e <= F.col("length")))
    rows = rows.withColumn("bucket", bucket)
    # One row a bucket: its longest row, and the parts that tasks index.
    sizes = {r.bucket: (r.longest, r.n // PART_ROWS + 1) for r in rows.groupBy("bucket").agg(F.max("length").alias("longest"), F.count("*").alias("n")).collect()}
    blocks = asked.count() // ANCHOR_ROWS + 1

    def search(asked: DataFrame, buckets: list[int], count: int) -> DataFrame:
        """Anchors go only to the buckets where they can reach the score they need."""
        if not buckets:
            return asked.sparkSession.createDataFrame([], FOUND)
        catalogue = F.array(*[
            F.struct(F.lit(b).alias("bucket"), F.lit(sizes[b][0]).alias("longest"), F.lit(sizes[b][1]).alias("parts")) for b in buckets
        ])
        within = F.filter(catalogue, lambda b: F.coalesce(F.col("least") <= F.col("length") * b["longest"] * (1 + 1e-9), F.lit(True)))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
        left = asked.select("*", block, F.explode(within).alias("b")).select(
            "*", F.col("b.bucket").alias("bucket"), F.explode(F.sequence(F.lit(0), F.col("b.parts") - 1)).alias("part")
        ).drop("b")
        parts = F.element_at(F.create_map(*[F.lit(x) for b in buckets for x in (b, sizes[b][1])]), F.col("bucket"))
        right = rows.filter(F.col("bucket").isin(buckets)).select(
            "*", F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
        keys = ["size", "bucket", "part", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(count, low, high), FOUND)

    def best(asked: DataFrame, count: int, label: str) -> DataFrame:
        """The longest rows come first; the scores found there are what all others must reach."""
        rank = F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id"))
        top = max(sizes, default=0)
        first = stored(search(asked, [top] if sizes else [], count).withColumn("rank", rank).filter(F.col("rank") <= count), label)
        last = first.filter(F.col("rank") == count).groupBy("anchor_id").agg(F.min("score").alias("last"), F.count("*").alias("full"))
        # A score counts only where the anchor has as many results as asked for every goal.
        goals = F.when(F.col("goals").isNull(), 1).otherwise(F.size("goals"))
        raised = asked.join(last, asked["id"] == last["anchor_id"], "left").withColumn(
            "least", F.when(F.col("full") == goals, F.greatest("least", "last")).otherwise(F.col("least"))
        ).select(*asked.columns)
        others = search(raised, [b for b in sorted(sizes) if b != top], count)
        return first.drop("rank").union(others).withColumn("rank", rank).filter(F.col("rank") <= count)

    none = F.lit(None)
    nearest = stored(
        best(asked.withColumns({"goals": none.cast("array<long>"), "least": none.cast("long")}), positives, "nearest"), "positives"
    )
    goals = nearest.filter("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_set("score")).alias("goals"))
    least = F.ceil(F.col("goals")[0] * F.lit(low) / 100 - 1e-6)
    aimed = asked.join(goals, asked["id"] == goals["anchor_id"]).select(*asked.columns, "goals", least.cast("long").alias("least"))
    hard = best(aimed, negatives, "hard")
    pairs = nearest.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
    return pairs.join(hard, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("goal").alias("positive_score"), F.col("score").alias("negative_score"),
    )
