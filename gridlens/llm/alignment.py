"""Alignment of two tokenizers over a corpus, scored by how often their tokens end together.

Both encode every text, and where a token of each ends at the same byte the two are linked. An
inverted index keeps, for each pair of linked ids and each block of documents, a compressed bitmap
of the documents that hold the pair, and bitmaps for the binary digits of how often it occurs there
beyond once. Their set bits give the pair's documents and links in the whole corpus. The same
bitmaps then carry these counts back to the documents.

Neither tokenizer joins the end of a word with the blank after it, so both end a token there.
Words are therefore aligned by themselves, and each distinct word once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.llm.common import stored

TEXTS = 256  # texts encoded at once
BATCH_CHARS = 1 << 22  # and their characters, but for a single longer text
WORD_CHARS = 1 << 22  # characters of words whose alignment a task keeps at hand
RUN = 256  # words encoded as one text
BLOCK_DOCS = 1 << 16  # documents under one set of bitmaps, so that positions fit two bytes
BLOCK_LINKS = 1 << 22  # links from which on a block is closed
FULL = BLOCK_DOCS // 8  # bytes of an uncompressed bitmap
IDS = 32  # bits for the second id in a pair's key

INDEX = (
    "block long, doc_id long, position int, n_a long, n_b long, n_links long, groups string, "
    "pair long, bitmaps array<binary>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class _Side:
    """A tokenizer with the bytes of each of its ids."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def matches(self, ids: Iterable[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


def _byte_symbols() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _byte_level(definition: bytes) -> _Side:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    symbols, special = _byte_symbols(), {t["content"] for t in json.loads(definition).get("added_tokens", [])}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = token.encode() if token in special else bytes(symbols[c] for c in token)

    sizes = np.array([len(t) for t in tokens], np.int64)

    def encode(words: list[str]) -> list[list[int]]:
        # Words that end with white space would mix with that of the next one.
        calm = 0 if any(w[-1:].isspace() for w in words) else len(words)
        runs = [words[i : i + RUN] for i in range(0, calm, RUN)] or [[w] for w in words]
        found = []
        for run, e in zip(runs, tokenizer.encode_batch_fast([f" {' '.join(r)}" for r in runs], add_special_tokens=False), strict=True):
            ids = e.ids
            if len(run) == 1:
                found.append(ids)
                continue
            ends, wanted = np.cumsum(sizes[ids]), np.cumsum([len(w.encode()) + 1 for w in run])
            cuts = np.searchsorted(ends, wanted)
            if cuts[-1] < len(ends) and (ends[cuts] == wanted).all():
                cuts = [0, *(cuts + 1).tolist()]
                found += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                found += [e.ids for e in tokenizer.encode_batch_fast([f" {w}" for w in run], add_special_tokens=False)]
        return found

    return _Side(encode, tokens)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> _Side:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    byte = re.compile("<0x([0-9A-F]{2})>")
    tokens = [bytes.fromhex(m[1]) if (m := byte.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
    return _Side(lambda texts: processor.encode(texts, num_threads=1), tokens)


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py() or ""
            if texts and (len(texts) == TEXTS or size + len(text) > BATCH_CHARS):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(number.as_py())
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


def _order(ends: tuple[np.ndarray, np.ndarray], linked: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each side's tokens stand when every group lists the first side's, then the second's."""
    (a, b), (link_a, link_b) = ends, linked
    group_a = np.searchsorted(link_a, np.arange(len(a)))
    group_b = np.searchsorted(link_b, np.arange(len(b)))
    before = np.concatenate([[0], link_b + 1])
    return np.arange(len(a)) + before[group_a], np.arange(len(b)) + link_a[group_b] + 1


# A blank that ends a word. Further blanks, and those at the end of a text, belong to words.
# Piece tokenizers take the sign ▁ for a blank.
WORD_END = re.compile(r" (?<=[^\s▁] )(?=.)", re.DOTALL)
JOINED = re.compile(rb"[^ ] ")


class _Words:
    """Words aligned so far, by number: their tokens, links and groups."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.sides = _byte_level(byte_level), _pieces(pieces)
        # Ids as text with what follows them: inside a group, and as the last of their side.
        self.signs = [f"{i}{after}" for side, last in zip(self.sides, "|;", strict=True) for after in ("," + last) for i in range(len(side.tokens))]
        # Pieces that go on after a word's end leave only whole texts to align.
        self.apart = not any(map(JOINED.search, self.sides[1].tokens))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars, self.groups = 0, []
        self.sizes, self.pairs = np.empty((0, 4), np.int64), np.empty(0, np.int64)  # whole, n_a, n_b, n_links
        self.starts = np.empty(0, np.int64)

    def split(self, text: str) -> list[str]:
        return WORD_END.split(text) if self.apart else [text]

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't known yet; all of ``words`` are known afterwards."""
        new = list(words - self.numbers.keys())
        if self.chars + sum(map(len, new)) > WORD_CHARS:
            self.forget()
            new = list(words)
        if not new:
            return
        self.chars += sum(map(len, new))
        new.sort(key=lambda w: w[-1:].isspace())
        tail = next((n for n, w in enumerate(reversed(new)) if not w[-1:].isspace()), len(new))
        parts = [p for p in (new[: len(new) - tail], new[len(new) - tail :]) if p]
        ids = [[i for p in parts for i in side.encode(p)] for side in self.sides]
        data = [f" {w}".encode() for w in new]
        whole = [True] * len(new)
        for side, i in zip(self.sides, ids, strict=True):
            ends = np.cumsum([0, *side.sizes[np.fromiter(chain.from_iterable(i), np.int64)].tolist()])
            if (ends[np.cumsum(list(map(len, i)))] != np.cumsum(list(map(len, data)))).any() or not side.matches(chain.from_iterable(i), b"".join(data)):
                whole = [w and side.matches(x, d) for w, x, d in zip(whole, i, data, strict=True)]
        counts = [np.array(list(map(len, i)), np.int64) * whole for i in ids]
        flat = [np.fromiter(chain.from_iterable(compress(i, whole)), np.int64) for i in ids]
        # Words follow each other here; each ends both sides at the same byte.
        ends = tuple(np.cumsum(side.sizes[f]) for side, f in zip(self.sides, flat, strict=True))
        _, *linked = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = np.bincount(np.searchsorted(np.cumsum(counts[0]), linked[0], side="right"), minlength=len(new))
        written = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        firsts = 0, 2 * len(self.sides[0].tokens)
        for side, first, f, at, last in zip(self.sides, firsts, flat, _order(ends, linked), linked, strict=True):
            written[at] = first + f
            written[at[last]] += len(side.tokens)
        cuts = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        self.groups += ["".join(map(self.signs.__getitem__, written[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(links) - links])
        self.pairs = np.concatenate([self.pairs, (flat[0][linked[0]] << IDS) | flat[1][linked[1]]])
        self.sizes = np.concatenate([self.sizes, np.stack([np.array(whole, np.int64), *counts, links], axis=1)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Each text's (n_a, n_b, n_links) and groups; then each link's pair, and its text's place."""
        split = [self.split(t) if t else [] for t in texts]
        self.learn(set().union(*split))
        numbers = [list(map(self.numbers.__getitem__, words)) for words in split]
        flat = np.fromiter(chain.from_iterable(numbers), np.int64)
        text_of = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        # A text that a tokenizer changed anywhere counts as without tokens.
        kept = np.bincount(text_of, self.sizes[flat, 0] == 0, len(texts)) == 0
        flat, text_of = flat[kept[text_of]], text_of[kept[text_of]]
        sizes = np.stack([np.bincount(text_of, self.sizes[flat, c], len(texts)).astype(np.int64) for c in (1, 2, 3)])
        groups = ["".join(map(self.groups.__getitem__, n))[:-1] if k else "" for n, k in zip(numbers, kept.tolist(), strict=True)]
        links = self.sizes[flat, 3]
        at = np.repeat(self.starts[flat] - np.cumsum(links) + links, links) + np.arange(links.sum())
        return sizes, groups, self.pairs[at], np.repeat(text_of, links)


@lru_cache(maxsize=1)
def _words(byte_level: bytes, pieces: bytes) -> _Words:
    return _Words(byte_level, pieces)


def _bitmap(positions: np.ndarray) -> bytes:
    """Positions below ``BLOCK_DOCS`` as a list of two-byte numbers or, if no longer, as bits."""
    if 2 * len(positions) < FULL:
        return positions.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCS, np.uint8)
    bits[positions] = 1
    return np.packbits(bits).tobytes()


def _positions(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < FULL:
        return np.frombuffer(bitmap, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _bits(bitmap: Column) -> Column:
    """How many documents a bitmap holds."""
    return F.when(F.octet_length(bitmap) < FULL, F.octet_length(bitmap) / 2).otherwise(F.bitmap_count(bitmap)).cast("long")


def _postings(pairs: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Each pair with its documents' bitmap and one for each binary digit of their further links."""
    order = np.lexsort((positions, pairs))
    pairs, positions = pairs[order], positions[order]
    heads = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (positions[1:] != positions[:-1])])[: len(pairs)])
    more = np.diff(np.append(heads, len(pairs))) - 1
    pairs, positions = pairs[heads], positions[heads]
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    found = []
    bounds = [*starts.tolist(), len(pairs)]
    for start, end in zip(bounds, bounds[1:]):
        at, extra = positions[start:end], more[start:end]
        digits = int(extra.max()).bit_length()
        found.append([_bitmap(at), *(_bitmap(at[extra >> digit & 1 == 1]) for digit in range(digits))])
    return pairs[starts], found


def _index(byte_level: bytes, pieces: bytes, digest: bool):
    """Rows of documents and, after each block of them, of its pairs."""
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_level, pieces)
        block, docs, links = TaskContext.get().partitionId() << 32, 0, 0
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def rows(count: int, **columns) -> pa.RecordBatch:
            values = {"block": np.full(count, block), **columns}
            arrays = [pa.array(values[f.name], f.type) if f.name in values else pa.nulls(count, f.type) for f in schema]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        def close() -> Iterator[pa.RecordBatch]:
            pairs, bitmaps = _postings(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            for start in range(0, len(pairs), 1 << 14):
                part = pairs[start : start + (1 << 14)]
                yield rows(len(part), pair=part, bitmaps=bitmaps[start : start + (1 << 14)])

        for doc_ids, texts in _few_texts(batches):
            if docs + len(texts) > BLOCK_DOCS or links > BLOCK_LINKS:
                yield from close()
                block, docs, links, waiting = block + 1, 0, 0, []
            (n_a, n_b, n_links), groups, pairs, text_of = words.align(texts)
            waiting.append((pairs, docs + text_of))
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield rows(
                len(texts), doc_id=doc_ids, position=np.arange(docs, docs + len(texts)), groups=groups,
                n_a=n_a, n_b=n_b, n_links=n_links,
            )
            docs, links = docs + len(texts), links + len(text_of)
        if waiting:
            yield from close()

    return run


def _return_scores(index: pa.Table, scores: pa.Table) -> pa.Table:
    """A block's documents with the corpus-wide counts that their pairs' bitmaps bring them."""
    is_doc = index["pair"].is_null()
    docs, postings = index.filter(is_doc), index.filter(pc.invert(is_doc))
    known = scores["linked"].to_numpy()
    order = np.argsort(known)
    at = order[np.searchsorted(known, postings["pair"].to_numpy(), sorter=order)] if len(known) else np.empty(0, np.int64)
    links, best = scores["links"].to_numpy()[at], scores["best"].to_numpy(zero_copy_only=False)[at]
    total, n_best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
    for bitmaps, count, is_best in zip(postings["bitmaps"], links.tolist(), best.tolist(), strict=True):
        for digit, bitmap in enumerate(bitmaps):
            here, times = _positions(bitmap.as_py()), 1 << max(0, digit - 1)
            total[here] += times * count
            if is_best:
                n_best[here] += times
    place = docs["position"].to_numpy()
    return pa.table({
        "doc_id": docs["doc_id"], "n_a": docs["n_a"], "n_b": docs["n_b"], "n_groups": docs["n_links"],
        "n_links": docs["n_links"], "n_best": n_best[place], "count_sum": total[place], "groups": docs["groups"],
    })


def index_alignment(
    docs: DataFrame, byte_level: bytes, pieces: bytes, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The written index: a row for each document, and one for each pair of ids in a block.

    ``byte_level`` is the JSON definition of a byte-level tokenizer, which encodes a blank and
    the text; ``pieces`` is the model of a piece tokenizer, which adds that blank itself.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    return stored(rows.mapInArrow(_index(byte_level, pieces, digest), INDEX), "alignment")


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) of every pair of ids linked in the corpus.

    ``best`` marks the pairs with the most links of all pairs of their ``b``, ties included.
    """
    # The first bitmap and the lowest digit both stand for one link.
    times = lambda digit: F.pow(F.lit(2), F.greatest(digit - 1, F.lit(0))).cast("long")
    links = F.transform("bitmaps", lambda bitmap, digit: _bits(bitmap) * times(digit))
    counted = index.filter("pair IS NOT NULL").select(
        "pair", _bits(F.col("bitmaps")[0]).alias("documents"), F.aggregate(links, F.lit(0).cast("long"), lambda a, b: a + b).alias("links")
    )
    pairs = counted.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    pairs = pairs.select(
        F.shiftright("pair", IDS).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << IDS) - 1)).cast("int").alias("b"),
        "documents", "links",
    )
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(
    docs: DataFrame, byte_level: bytes, pieces: bytes, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the corpus.

    Returns (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups). Links are pairs of tokens
    that end together, and cut the tokens into groups, written as ``a1,a2|b1;a3|b2,b3``; with
    ``digest`` the SHA-256 of that stands in its place. ``count_sum`` adds up the corpus-wide links
    of each link's pair, and ``n_best`` counts the links whose pair is the best of its b. Texts that
    are null, empty or changed by a tokenizer count as without tokens. Equal rows give equal results.
    """
    index = index_alignment(docs, byte_level, pieces, digest, id_col, text_col)
    pair = F.shiftleft(F.col("a").cast("long"), IDS).bitwiseOR(F.col("b").cast("long"))
    scores = pair_counts(index).select(pair.alias("linked"), "links", "best")
    back = index.filter("pair IS NOT NULL").select(F.col("block").alias("home"), F.col("pair").alias("linked")).join(scores, "linked")
    aligned = index.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(_return_scores, RESULT)
    return aligned.withColumnRenamed("doc_id", id_col)
