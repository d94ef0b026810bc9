"""Near-duplicate documents by SimHash.

Fingerprints are linked through an inverted index over their eight bytes. With at
most ``distance`` differing bits at least ``8 - distance`` bytes stand unchanged,
so two linked fingerprints share one of a few chosen byte triples. Pairs that meet
under a triple are tallied for equal bytes, and those reaching the minimum are
verified by their differing bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
BLOCK = 20_000  # fingerprints under one key that a single task compares


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half the shingles' hashes."""
    found = WORD.findall(text.lower())  # bytes.lower() changes A to Z only
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(found))
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([digest(line[a:b], HASH_SEED) for a, b in spans]), np.uint8)
    places = hashes.reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(places)).tobytes(), "big")


def with_fingerprints(
    docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint) of every document; texts without a word get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "fingerprint"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def covering_sets(distance: int) -> list[tuple[int, ...]]:
    """Few sets of up to three byte positions, one of them inside every ``8 - distance`` positions."""
    least = 8 - distance
    size = min(3, least)
    chosen: list[tuple[int, ...]] = []
    open_sets = {frozenset(c) for c in combinations(range(8), least)}
    while open_sets:
        best = max(combinations(range(8), size), key=lambda k: sum(set(k) <= s for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= s}
    return chosen


def _close(one: np.ndarray, many: np.ndarray, distance: int) -> np.ndarray:
    """Count filter over equal bytes, then the exact number of differing bits."""
    differing = one ^ many
    equal = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    near = equal >= 8 - distance
    near[near] = np.bitwise_count(differing[near]) <= distance
    return near


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs would.

    A fingerprint reached from its group leaves the rest, so a dense group of
    near copies costs about one pass rather than one per pair.
    """
    rest, ones, others = np.unique(prints), [], []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _close(one, rest, distance)
            found = rest[near]
            ones.append(np.full(len(found), one))
            others.append(found)
            queue.extend(found)
            rest = rest[~near]
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *ones]), np.concatenate([empty, *others])


def _link_sorted(distance: int):
    """Links among rows that share a key; rows come sorted by key."""

    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(heads, len(keys)))
        pair = heads[sizes == 2]
        near = _close(prints[pair], prints[pair + 1], distance) if len(pair) else np.empty(0, bool)
        a.append(prints[pair][near])
        b.append(prints[pair + 1][near])
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            one, other = spanning_links(prints[head : head + size], distance)
            a.append(one)
            b.append(other)
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)]
        return pa.record_batch(columns, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty((0,), np.int64), np.empty(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            k = batch.column(0).to_numpy(zero_copy_only=False)
            p = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(k):
                continue
            waiting.append((k, p))
            cut = int(np.searchsorted(k, k[-1]))  # the last key may go on in the next batch
            if cut or k[0] != waiting[0][0][0]:
                keys, prints = (np.concatenate(x) for x in zip(*waiting, strict=True))
                last = int(np.searchsorted(keys, keys[-1]))
                waiting = [(keys[last:], prints[last:])]
                if last:
                    yield link(keys[:last], prints[:last])
        if waiting:
            keys, prints = (np.concatenate(x) for x in zip(*waiting, strict=True))
            yield link(keys, prints)

    return run


def fingerprint_links(prints: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect every two fingerprints of at most ``distance`` differing bits.

    ``prints`` holds distinct values in ``fingerprint``. A byte set with over ``block`` of them
    is divided, and each two of its parts are compared in a task of their own.
    """
    value = F.col("fingerprint")
    keys = []
    for number, positions in enumerate(covering_sets(distance)):
        mask = sum(0xFF << (8 * p) for p in positions)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask))))
    keyed = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    crowded = (
        keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > block)
        .select("key", F.ceil(F.col("n") / block).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    routed = keyed.join(crowded, "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("key"),
        "fingerprint",
    )
    sorted_keys = routed.repartition("key").sortWithinPartitions("key")
    return sorted_keys.mapInArrow(_link_sorted(distance), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): the connected component of each linked node, named by its smallest node.

    That smallest node itself has no row.

    Each round sends larger neighbours to the smallest one, then hangs every node
    under the smallest of its smaller neighbours, until nothing changes. Rounds grow
    with the logarithm of the longest chain of links.
    """
    edges = stored(links.select("a", "b").filter("a <> b"), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
            .union(down.select("a", F.col("m").alias("b"))).distinct()
        )
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and group: (id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most ``distance`` of
    64 bits, and ``component_id`` is the smallest id reachable over links. Texts
    without a word share fingerprint 0. Equal rows give equal results.
    """
    prints = stored(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    owners = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(fingerprint_links(owners.select("fingerprint"), distance))
    owners = owners.join(roots, owners["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = owners.join(owners.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
