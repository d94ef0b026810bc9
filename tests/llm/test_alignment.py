"""Token alignment against a plain count of links. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridlens.llm import alignment
from gridlens.llm.queries import BYTE_LEVEL, PIECES, read_vocabulary

DOCS = "doc_id long, text string, pair string, block int"


def _ends(sizes):
    at, found = 0, []
    for size in sizes:
        at += size
        found.append(at)
    return found


def _brute_force(texts, a_file, b_file):
    """Each text's (n_a, n_b, n_groups, n_links, n_best, count_sum, groups), one link at a time."""
    one = Tokenizer.from_str(a_file.decode())
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_proto=b_file)
    links, groups, sizes = [], [], []
    for text in texts:
        links.append([])
        groups.append("")
        sizes.append((0, 0))
        if not text:
            continue
        a = one.encode(f" {text}", add_special_tokens=False)
        b = two.encode(text)
        pieces = [two.id_to_piece(i) for i in b]
        b_bytes = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if b"".join(b_bytes) != f" {text}".encode():
            continue
        a_ends, b_ends = _ends(len(one.id_to_token(i)) for i in a.ids), _ends(map(len, b_bytes))
        sizes[-1] = len(a.ids), len(b)
        links[-1] = [(a.ids[i], b[b_ends.index(end)]) for i, end in enumerate(a_ends) if end in b_ends]
        common, start, parts = sorted(set(a_ends) & set(b_ends)), 0, []
        for end in common:
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end)
            parts.append(f"{inside(a.ids, a_ends)}|{inside(b, b_ends)}")
            start = end
        groups[-1] = ";".join(parts)
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (*s, g.count("|"), len(f), sum(counts[p] == most[p[1]] for p in f), sum(counts[p] for p in f), g)
        for s, f, g in zip(sizes, links, groups, strict=True)
    ], counts, links


def _texts():
    rng = random.Random(5)
    words = ["the", "café", "naïve", "x" * 30, "\U0001f600\U0001f468‍\U0001f469", "12345", "<|endoftext|>", "<s>", "中文字", "end.", "é", "­"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    return [*texts, None, "", " ", "  two  blanks ", "a▁b", "line\nbreak\ttab", "\x00", "ﬁ ½", texts[0], "the " * 3000]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "TEXTS", 7)
    files = read_vocabulary(name=BYTE_LEVEL), read_vocabulary(name=PIECES)
    texts = _texts()
    want, counts, links = _brute_force(texts, *files)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert sum(w[0] == 0 for w in want) < 10
    pairs = alignment.pair_counts(alignment.index_alignment(docs, *files, digest=True)).collect()
    assert {(r.a, r.b): r.links for r in pairs} == counts
    holds = Counter(pair for found in links for pair in set(found))
    assert {(r.a, r.b): r.documents for r in pairs} == holds


def test_bitmaps_of_any_size():
    rng = random.Random(1)
    for size in (0, 1, 4095, 4096, 30_000, 65_536):
        chosen = sorted(rng.sample(range(alignment.BLOCK_DOCS), size))
        packed = alignment._bitmap(np.array(chosen, int))
        assert alignment._positions(packed).tolist() == chosen and len(packed) <= alignment.FULL


def test_crowded_pairs_and_empty_tables(spark):
    files = read_vocabulary(name=BYTE_LEVEL), read_vocabulary(name=PIECES)
    docs = spark.range(9000).selectExpr("if(id % 2 = 0, id, null) AS doc_id", "'yes yes' AS text").coalesce(1)
    found = alignment.align_tokens(docs, *files).groupBy("n_links", "n_best", "count_sum").count().collect()
    assert [tuple(r) for r in found] == [(2, 2, 36_000, 9000)]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
    assert alignment.align_tokens(docs.limit(3).withColumn("text", docs.text.substr(9, 1)), *files).count() == 3


def test_each_word_is_encoded_once_whatever_surrounds_it(spark, monkeypatch):
    files = read_vocabulary(name=BYTE_LEVEL), read_vocabulary(name=PIECES)
    rng = random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "▁", "the", "café", "12", "'s", "!", "中文", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    words = alignment._Words(*files)
    encoded = []
    for side in words.sides:
        monkeypatch.setattr(side, "encode", lambda new, encode=side.encode: encoded.append(list(new)) or encode(new))
    for start in range(0, 300, 50):
        sizes, groups, _, _ = words.align(texts[start : start + 50])
        want, _, _ = _brute_force(texts[start : start + 50], *files)
        assert [(*map(int, s), g) for s, g in zip(sizes.T, groups, strict=True)] == [(w[0], w[1], w[3], w[6]) for w in want]
    assert len(sum(encoded, [])) == 2 * len(words.numbers)
    encoded.clear()
    words.align(["the café the café 12"] * 9)
    words.align(["12 café the the"])
    assert len(sum(encoded, [])) <= 2 * 3
