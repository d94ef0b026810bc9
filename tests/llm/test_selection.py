"""Mixing, product search, quality, URL rules and languages. All inputs are made up for the tests."""

from __future__ import annotations

import random
import re

from gridlens.llm import language, mixing, quality, topk, urls

DOCS = "doc_id long, text string, source string, lang string, size string"
WORD = r"[^\x20\x09-\x0D]+"


def _docs(spark, texts, source=lambda i: f"s{i % 4}", lang="en"):
    return spark.createDataFrame([(i, t, source(i), lang, "clash") for i, t in enumerate(texts)], DOCS)


def test_targets_are_reshared():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 1.0, 2) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 100], [5, 2, 1], 1.0, 2) == [20.0, 190 * 2 / 3, 190 / 3]
    assert mixing.targets([], [], 1.5, 2) == []


def test_mix_nears_its_targets(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["w " * rng.randint(0, 30) for _ in range(600)] + [None, "", "a\x0bb c"]
    docs = _docs(spark, texts, lambda i: None if i % 5 == 0 else f"s{i % 5}")
    results = []
    for rows in (10_000, 50):  # ranges of any size give the same mix
        monkeypatch.setattr(mixing, "RANGE_ROWS", rows)
        results.append(sorted(map(tuple, mixing.mix_sources(docs).collect())))
    assert results[0] == results[1]
    rows = results[0]
    assert len(rows) == len(texts)
    taken = {}
    for number, size, source_size, target, copies, words in rows:
        assert size == len(re.findall(WORD, texts[number] or "")) and words == copies * size <= 2 * size
        total = taken.setdefault(number % 5, [0, target])
        total[0] += words
    assert all(abs(words - target) <= 60 for words, target in taken.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 10)
    rng = random.Random(6)
    vectors = {i: [rng.randint(-9, 9) * rng.choice([1, 1, 4]) for _ in range(rng.choice([3, 3, 2, 0]))] for i in range(200)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    want = []
    for query, one in vectors.items():
        if query % 20 == 0 and one:
            others = [(-sum(a * b for a, b in zip(one, v, strict=True)), i) for i, v in vectors.items() if i != query and len(v) == len(one)]
            want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(others)[:5])]
    got = topk.top_products(table, table.filter("id % 20 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_vectors_that_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.scaled_vectors(table, 64.0).collect()] == [(1, [32, -1])]


def _counts(text):
    words = re.findall(WORD, text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + n for at in places.values() if len(at) > 1 for i in at for n in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["the ", "of\n", "é ", "x ", "# ", "\n", " "], k=rng.randint(0, 90))) for _ in range(80)]
    texts += [None, "", "one", "a b c d e f g h " * 2, "a b c d e f g h " * 9, "%%% " * 80]
    got = {r["doc_id"]: tuple(r)[1:7] for r in quality.judge_quality(_docs(spark, texts)).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_quality_keeps_prose_and_drops_signs(spark):
    rng = random.Random(9)
    nouns = [f"{a}{b}" for a in ("riv", "sto", "lan", "mead") for b in ("er", "ne", "tern", "ow", "ing")]
    prose = [" ".join(rng.choice(["the", "of", "and", *nouns]) for _ in range(120)) for _ in range(60)]
    signs = [" ".join(f"{w}%%%" for w in prose[0].split())]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(_docs(spark, prose + signs)).collect()}
    assert kept == {i: i < 60 for i in range(61)}


def test_quality_tells_which_common_words_stand_in_a_text(spark):
    rng = random.Random(10)
    common = quality.COMMON_WORDS["en"]
    write = lambda known: " ".join(
        rng.choice(known) if rng.random() < 0.4 else "".join(rng.choices("aeinorst", k=6)) for _ in range(300)
    )
    docs = _docs(spark, [write(common) for _ in range(60)] + [write(["the"])])
    counts = quality.text_features(docs).orderBy("id").first()["common"]
    words = docs.first()["text"].split()
    assert counts == [*[words.count(w) for w in quality.COMMON], sum(w not in quality.COMMON for w in words)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).collect()}
    assert kept == {i: i < 60 for i in range(61)}


def test_url_rules(spark):
    cases = {
        "http://ORG/x": ("org", "/x", "org/", "allow"),
        "https://a.example.org/en/19?b": ("a.example.org", "/en/19", "example.org/en/1", "block"),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://x.com/de/#t": ("x.com", "/de/", "com/de/", "block"),
        "http://borg/": ("borg", "/", None, "allow"),
        "http://x.net/wp-login.php": ("x.net", "/wp-login.php", None, "block"),
        "http://ads.x.net/": ("ads.x.net", "/", None, "block"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, "http://borg/"]], "url string, verdict string")
    got = urls.filter_urls(pages).collect()
    assert len(got) == len(cases) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    stems = {"aa": ["kivo", "tal", "umri", "sef"], "bb": ["ngolo", "wapi", "zenu", "hadd"]}
    write = lambda name, n: " ".join("".join(rng.choices(stems[name], k=2)) for _ in range(n))
    rows = [(i, write(name, 80), None, name, "") for i, name in enumerate(["aa", "bb"] * 40)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, DOCS))
    asked = [(i, write(name, 60), None, None, "") for i, name in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, None, None, ""), (101, "12 – 4", None, None, ""), (102, "", None, None, "")]
    got = {r["doc_id"]: r for r in language.identify_language(spark.createDataFrame(asked + odd, DOCS), learned).collect()}
    assert [got[i]["lang_pred"] for i in range(40)] == ["aa", "bb"] * 20
    assert all(got[i]["lang_pred"] == "und" and got[i]["rejected"] and got[i]["score"] == 0 for i in (100, 101, 102))
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_letters_without_a_language_are_rejected(spark):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 10)))
    known = {name: [word(letters) for _ in range(400)] for name, letters in (("aa", "aeikmnorstu"), ("bb", "abdeghilnowz"))}
    write = lambda name, n: " ".join(rng.choices(known[name], k=n))
    learned = language.learn_dictionaries(
        spark.createDataFrame([(i, write(name, 80), None, name, "") for i, name in enumerate(["aa", "bb"] * 40)], DOCS)
    )
    texts = [" ".join(word("abcdefghijklmnopqrstuvwxyz") for _ in range(400)) for _ in range(20)]
    texts += [write(name, n) for n in (8, 80, 5000) for name in known]
    judged = language.identify_language(_docs(spark, texts, lang=None), learned)
    assert {r["doc_id"]: r["rejected"] for r in judged.collect()} == {i: i < 20 for i in range(26)}
