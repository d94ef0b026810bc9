"""Corpus jobs over a data folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import alignment, hard_negatives, language, mixing, quality, repeats, simhash, tokens, topk, toxicity, urls

VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer's file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), span=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = topk.scaled_vectors(_table(spark, folder, "embeddings"), 64.0)
    return topk.top_products(vectors, vectors.filter(F.col("id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(5.0, 2.0, 1.0), share=1.5, repeats=2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    return urls.filter_urls(_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def learned_languages(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from the documents that aren't held out for measuring accuracy."""
    return language.learn_dictionaries(docs.filter(~held_out()))


def held_out():
    """A third of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs, learned_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as digests."""
    coded = tokens.encode_and_decode(_table(spark, folder, "documents"), read_vocabulary())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document."""
    both = read_vocabulary(name=BYTE_LEVEL), read_vocabulary(name=PIECES)
    return alignment.align_tokens(_table(spark, folder, "documents"), *both, digest=True).withColumnRenamed("groups", "groups_sha256")


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Five hard negatives for each of the five nearest neighbours of every hundredth vector.

    Every seventh row moves to the next label first, so that labels disagree with vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.labelled_vectors(_table(spark, folder, "embeddings").withColumn("label", label), 256.0)
    return hard_negatives.mine_negatives(vectors, vectors.filter(F.col("id") % 100 == 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document's text is, with classifiers that never saw the held-out labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out()))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
