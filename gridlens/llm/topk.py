"""Exact search for the largest inner products, by buckets of vector length.

Candidates are grouped by length. A query's best scores among the longest vectors give
it a threshold, which becomes a cosine to reach in every other bucket. A cosine over 1
skips the bucket for that query; a high one prunes by single coordinates, a low one by
length. What is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.common import stored

LENGTHS = 8  # buckets of vector length
BLOCK_ROWS = 4096
FOCUS = 4  # coordinates compared before a product is worked out
STEEP = 0.6  # cosines from which on coordinates prune better than lengths
RESULT = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector): whole numbers ``floor(scale * x)``; rows with null or non-finite components are left out."""
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(F.lit(scale) * x))
    return vectors.filter(F.col(vector_col).isNotNull()).filter(usable).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector")
    )


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, size)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Whole-number inner products; floating point is used only where it is exact."""
    reach = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(candidates, axis=1).max(initial=0)
    if reach < 2.0**52:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _best(query_ids, ids, scores, allowed, k) -> list[np.ndarray]:
    """Each query's ``k`` best of its allowed candidates: highest scores, then smallest ids."""
    found = []
    for row in range(len(query_ids)):
        at = np.flatnonzero(allowed[row])
        if len(at) > k:
            worst = np.partition(scores[row, at], len(at) - k)[len(at) - k]
            at = at[scores[row, at] >= worst]
        at = at[np.lexsort((ids[at], -scores[row, at]))[:k]]
        found.append(np.stack([np.full(len(at), query_ids[row]), ids[at], scores[row, at]]))
    return found


def _search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        size = left["size"][0].as_py()
        queries, rows = _matrix(left["vector"], size), _matrix(right["vector"], size)
        query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
        allowed = query_ids[:, None] != ids[None, :]
        least = left["least"].to_numpy(zero_copy_only=False).astype(np.float64)  # NaN: no threshold yet
        lengths, query_lengths = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
        longest = lengths.max()
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = least / (query_lengths * longest)
            needed = least / query_lengths
        # A negative threshold says nothing about lengths, nor does a query of length 0.
        pruning = np.isfinite(cosine) & (cosine > 0)
        slack = 1e-9
        allowed[pruning & (cosine > 1 + slack)] = False
        by_length = pruning & (cosine <= STEEP)
        allowed[by_length] &= lengths[None, :] >= needed[by_length, None] * (1 - slack)
        for row in np.flatnonzero(pruning & (cosine > STEEP) & (cosine <= 1 + slack)):
            # With q and p of length 1 and q.p >= c, each coordinate of p lies within
            # q c +- sqrt((1 - q^2)(1 - c^2)) or further towards q.
            unit, c = queries[row] / query_lengths[row], min(cosine[row], 1.0)
            for focus in np.argsort(-np.abs(unit))[:FOCUS]:
                q = abs(unit[focus])
                low = q * c - np.sqrt(max(0.0, (1 - q * q) * (1 - c * c)))
                allowed[row] &= rows[:, focus] * np.sign(unit[focus]) >= low * lengths - slack * longest
        some, any_row = np.flatnonzero(allowed.any(axis=1)), allowed.any(axis=0)
        if not len(some):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        scores = _products(queries[some], rows[any_row])
        found = _best(query_ids[some], ids[any_row], scores, allowed[np.ix_(some, any_row)], k)
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    return run


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` largest inner products: (query_id, rank, vec_id, score).

    Both sides are (id, vector) of whole numbers. A query never meets its own id, equal
    scores go to the smaller id, and vectors of different sizes don't compare. A query
    with fewer than ``k`` candidates returns them all.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x.cast("double")))
    size = F.size("vector").alias("size")
    rows = stored(candidates.filter(F.size("vector") > 0).select("id", "vector", size, length.alias("length")), "vectors")
    asked = queries.filter(F.size("vector") > 0).select("id", "vector", size)
    bounds = rows.approxQuantile("length", [i / LENGTHS for i in range(1, LENGTHS)], 0.2 / LENGTHS)
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<double>")
    rows = rows.withColumn("bucket", F.size(F.filter(edges, lambda b: b <= F.col("length"))))
    top = rows.agg(F.max("bucket")).first()[0] or 0
    blocks = rows.count() // (LENGTHS * BLOCK_ROWS) + 1
    query_blocks = asked.count() // BLOCK_ROWS + 1

    def search(asked: DataFrame, buckets: list[int]) -> DataFrame:
        """Queries in blocks against the buckets' rows in blocks; each pair of blocks is one task's."""
        if not buckets:
            return asked.sparkSession.createDataFrame([], RESULT)
        own = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block")
        left = asked.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        left = left.withColumn("bucket", F.explode(F.array(*[F.lit(b) for b in buckets])))
        right = rows.filter(F.col("bucket").isin(buckets)).select(
            "id", "vector", "size", "bucket", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        )
        keys = ["size", "query_block", "bucket", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), RESULT)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(best_first)
    first = stored(
        search(asked.withColumn("least", F.lit(None).cast("double")), [top])
        .withColumn("rank", rank).filter(F.col("rank") <= k), "products",
    )
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    rest = search(asked.join(least, "id", "left"), list(range(top)))
    both = first.drop("rank").union(rest).withColumn("rank", rank).filter(F.col("rank") <= k)
    return both.select("query_id", "rank", "vec_id", "score")
