"""Byte-level BPE encoding and decoding.

Long texts are cut into overlapping chunks. Each chunk is split into pre-tokens on its
own; two neighbours agree again wherever both have a boundary inside their overlap, and
there they are stitched. The text between stitches is then encoded on its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 9
ROWS = 256  # texts held as Python objects at once
LONG = 1 << 17  # characters; the tokenizer's own splitter fails on about a million blanks in a row
WHOLE = r"(?s:.+)"


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


@lru_cache(maxsize=4)
def _encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _boundaries(split: regex.Pattern, text: str, start: int, end: int, low: int, high: int) -> set[int]:
    """Ends of the pre-tokens of ``text[start:end]`` from ``low`` to ``high`` that white space doesn't precede."""
    return {
        m.end() for m in split.finditer(text, start, end)
        if low <= m.end() <= high and not text[m.end() - 1].isspace()
    }


def stitches(text: str, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Places where a text may be cut without changing its tokens, 0 and its length included.

    Where neighbouring chunks share no boundary, as in one endless word, they stay together.
    """
    cuts = [0]
    split = regex.compile(pattern)
    for start in range(chunk, len(text) - overlap, chunk):
        low, high = start + 1, start + overlap
        # The earlier chunk is read from its own last stitch, hence in step with the whole text.
        # A pre-token that reaches the end of what is read might go on, so ends stay below it.
        right = _boundaries(split, text, start, min(high + overlap, len(text)), low, high)
        if not right:  # an endless word or blank is not read again from its start
            continue
        left = _boundaries(split, text, cuts[-1], min(high + overlap, len(text)), low, high)
        if common := left & right:
            cuts.append(min(common))
    return [*cuts, len(text)]


def _part_ids(vocabulary: bytes, pattern: str, part: str) -> list[int]:
    """Token ids of the text between two stitches; pre-tokens of a long one are encoded one by one."""
    if len(part) <= LONG:
        return _encoding(vocabulary, pattern).encode_ordinary(part)
    whole = _encoding(vocabulary, WHOLE)
    return [i for token in regex.finditer(pattern, part) for i in whole.encode_ordinary(token[0])]


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes, pattern: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """(id, token_ids) for batches of ids and texts."""
    for batch in _few_rows(batches):
        sizes, ids = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            cuts = stitches(text, pattern, chunk, overlap)
            parts = [_part_ids(vocabulary, pattern, text[a:b]) for a, b in zip(cuts, cuts[1:])]
            sizes.append(sum(map(len, parts)))
            ids += [np.array(p, np.int32) for p in parts]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
        yield pa.record_batch([batch.column(0), lists], names=["id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes, pattern: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    """The batches' columns and ``decoded``."""
    encoding = _encoding(vocabulary, pattern)
    for batch in _few_rows(batches):
        lists = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
        texts = pa.array([encoding.decode_bytes(ids or []) for ids in lists], pa.binary())
        names = [n for n in batch.schema.names if n != "decoded"]
        yield pa.record_batch([*(batch.column(n) for n in names), texts], names=[*names, "decoded"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))


def encode(
    docs: DataFrame, vocabulary: bytes, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, token_ids) of every whole text; null texts and empty ones have no tokens.

    ``vocabulary`` is the content of a rank file: a base64 token and its rank a line.
    Special tokens are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, vocabulary, pattern, chunk, overlap)

    return _texts(docs, id_col, text_col).mapInArrow(run, "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary: bytes, pattern: str = PATTERN, ids_col: str = "token_ids") -> DataFrame:
    """The rows of ``tokens`` with ``decoded``: the bytes of their tokens, joined."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in tokens.schema if f.name != 'decoded')}, decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(batches, vocabulary, pattern, ids_col)

    return tokens.mapInArrow(run, schema)


def encode_and_decode(
    docs: DataFrame, vocabulary: bytes, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, token_ids, decoded): what ``decode`` gives for the rows of ``encode``.

    Both steps share one Python process for each task. One after the other they would take
    two, each with the vocabulary and its own batches in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, vocabulary, pattern, chunk, overlap), vocabulary, pattern, "token_ids")

    coded = _texts(docs, id_col, text_col).mapInArrow(run, "id long, token_ids array<int>, decoded binary")
    return coded.withColumnRenamed("id", id_col)
