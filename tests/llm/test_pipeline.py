"""The corpus pipeline's stages on small documents. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from gridlens.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = {
    "en": "the of and to in is that it was for with his they at be this from have water river house green".split(),
    "de": "der die und das nicht ist ein mit auf sich des dem von wie haben wasser fluss haus gruen zwischen".split(),
}


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "clash") for i, t, lang in rows], DOCS)


def _text(rng, lang, size=40):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice("abcdefghij") for _ in range(size))


def _ids(docs):
    return Counter(r["doc_id"] for r in docs.collect())


def test_language_drops_only_texts_without_one(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(20)]
    docs = _docs(spark, [*rows, (20, None, "en"), (21, "", None), (22, "12 34", None)])
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert _ids(kept) == Counter(range(20))


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(2)
    one, two, three = (_text(rng, "en", 200) for _ in range(3))
    docs = _docs(spark, [(1, one, "en"), (1, one, "en"), (2, one, "en"), (3, two, "en"), (3, three, "en"), (None, two, "en"), (None, one[::-1], "en")])
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert _ids(kept) == {1: 1, 3: 2, None: 1}


def test_repeats_leave_whole_characters(spark):
    passage = "é" * 30 + "x" * 30
    docs = _docs(spark, [(1, "a" + passage, "en"), (2, "ü" + passage[1:] + "ß", "en"), (3, "kept � as is", None), (4, None, None)])
    cut = {r["doc_id"]: r for r in pipeline.without_repeats(spark, docs, "").collect()}
    assert [cut[i]["text"] for i in (1, 2, 3, 4)] == ["a" + passage, "üß", "kept � as is", ""]
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values())


def test_mix_takes_each_row_by_itself(spark):
    docs = _docs(spark, [(None if i % 3 else i // 2, "some words here", "en") for i in range(40)])
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    # 40 rows of 3 words and a share of 150 % make 180 words.
    assert 58 <= mixed.count() <= 61 and mixed.filter("doc_id IS NULL").count() > 20


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES[:-1]])
def test_rows_of_null_or_equal_ids_and_clashing_columns(spark, stage):
    """Nothing clean is lost, whatever the ids are and the other columns are called."""
    rng = random.Random(7)
    names = "row kept copies copy input component_id fingerprint n_removed size body id rejected".split()
    rows = [(None if i % 4 == 0 else i // 2, _text(rng, "en", 60), "en", "web", 1, *names) for i in range(24)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, columns)
    kept = dict(pipeline.STAGES)[stage](spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {r["text"] for r in found} == {r[1] for r in rows}
    assert all(r[n] == n for r in found for n in names)
    assert dict(pipeline.STAGES)[stage](spark, docs.limit(0), "").count() == 0


def test_replacement_characters_of_a_cut_text_stay(spark):
    passage = "é" * 30 + "x" * 30
    docs = _docs(spark, [(None, "none " + passage, "en"), (1, "a" + passage, "en"), (2, "price 5\ufffd here" + passage, "en")])
    cut = {r["doc_id"]: r["text"] for r in pipeline.without_repeats(spark, docs, "").collect()}
    assert cut == {None: "none ", 1: "a" + passage, 2: "price 5\ufffd here"}


def test_all_stages_in_turn(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, _text(rng, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(30)]
    _docs(spark, [*rows, (40, rows[0][1], "de"), (41, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    result = pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids", "decoded_sha256"]
    assert set(_ids(result)) <= set(range(30))
    assert all(r["token_ids"] for r in result.collect())


def test_each_task_of_a_stage_needs_one_python_process(spark):
    docs = _docs(spark, [(1, "some words here", "en"), (2, None, None)])
    coded = pipeline.tokenised(spark, docs, "")
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    want = {1: hashlib.sha256(b"some words here").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in coded.collect()} == want


def test_source_facts_start_no_python_process(spark, tmp_path):
    _docs(spark, [(i, "some words here", "en") for i in range(9)]).write.parquet(f"{tmp_path}/docs")
    mix = mixing.mix_sources(spark.read.parquet(f"{tmp_path}/docs"))
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
