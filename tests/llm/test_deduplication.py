"""Repeats and near duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridlens.llm import repeats, run_index, simhash

DOCS = "doc_id long, text string, kept string"
WORDS = ["stone", "river", "été", "of", "a", "lantern", "Über", "quiet"]


def _texts():
    rng = random.Random(5)
    phrase = lambda n: " ".join(rng.choices(WORDS, k=n))
    shared = phrase(40)
    texts = [phrase(rng.randint(0, 60)) for _ in range(30)]
    texts += [f"{phrase(5)} {shared} {phrase(5)}" for _ in range(10)] + [shared, shared, None, "", " \n ", "a" * 400, "a" * 300]
    return [(i * 3 % 101, t, "clash") for i, t in enumerate(texts)]


def _cut(rows, span):
    first = {}
    for number, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - span + 1):
            first.setdefault(data[i : i + span], number)
    for number, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            if first[data[i : i + span]] < number:
                gone[i : i + span] = b"\1" * span
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        yield number, kept, len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__()


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2, 12])
@pytest.mark.parametrize("group_bytes", [1 << 24, 2000])
def test_repeats_match_brute_force(spark, monkeypatch, group_bytes, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = _texts()
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), span=50, group_bytes=group_bytes)
    assert got.columns == ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    found = sorted((r[0], bytes(r[1]), *r[2:]) for r in got.collect())
    assert found == sorted(_cut(rows, 50))
    assert sum(r[3] for r in found) > 0


def test_a_passage_of_all_documents_is_not_led_to_one_task(spark, monkeypatch, tmp_path):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30))
    passage = word() + word() + word()
    rows = [(i, f"{word()} {passage} {word()}", "") for i in range(3000)]
    indexed = repeats._repeated_spans

    def logged(span):
        run = indexed(span)

        def count(table):
            (tmp_path / str(table["piece_group"][0])).write_text(str(sum(len(c.as_py()) for c in table["content"])))
            return run(table)

        return count

    monkeypatch.setattr(repeats, "_repeated_spans", logged)
    monkeypatch.setattr(repeats, "CROWD", 200)
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), group_bytes=60_000).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got) == sorted(_cut(rows, 50))
    sizes = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert len(sizes) > 20 and max(sizes) < 3 * sum(sizes) / len(sizes)


def test_repeats_of_nothing(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_matching_statistics_match_brute_force():
    rng = random.Random(2)
    for _ in range(40):
        pieces = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 20))) for _ in range(5)]
        text = run_index.join_pieces(pieces)
        order = run_index.suffix_order(text, run_index._ends_after(text), run_index.eight_symbols(text))
        index = run_index.RunIndex.build(text, order)
        pattern = bytes(rng.choices(b"abc", k=15))
        lengths, _, _ = index.matching_statistics(run_index.join_pieces([pattern]))
        for i in range(len(pattern)):
            most = max(n for n in range(len(pattern) - i + 1) if any(pattern[i : i + n] in p for p in pieces))
            assert lengths[i] == most


def test_strings_of_earlier_owners_match_brute_force():
    rng = random.Random(3)
    for _ in range(100):
        pieces = [bytes(rng.choices(b"abc", k=rng.randint(0, 14))) for _ in range(rng.randint(1, 20))]
        owners = [rng.randint(1, 9) for _ in pieces]
        _, found = run_index.repeated_starts(pieces, np.array(owners), np.zeros(len(pieces), np.uint32), 4)
        both = list(zip(pieces, owners, strict=True))
        assert found.tolist() == [
            len(p) - i >= 4 and any(o < owner and p[i : i + 4] in q for q, o in both)
            for p, owner in both for i in range(len(p) + 1)
        ]


def _groups(prints, distance):
    root = {k: k for k in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in prints}


def test_near_duplicates_match_brute_force(spark):
    rows = _texts()
    rows += [(200 + i, f"{rows[35][1]} {w}", "") for i, w in enumerate(WORDS)]
    prints = {n: simhash.fingerprint((t or "").encode(), 4) for n, t, _ in rows}
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == _groups(prints, 4)
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprint_by_single_bits():
    text = "One two  THREE four\tfive été"
    words = "one two three four five été".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text.encode(), 4) == want
    assert simhash.fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("block", [20_000, 40])
def test_links_connect_dense_groups(spark, block):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(300):
        value = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 6)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4, block)
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    want = _groups({x: x % 2**64 for x in signed}, 4)
    assert {x: roots.get(x, x) for x in signed} == want
    assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 4).count() == 0
