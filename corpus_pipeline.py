"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes (spark, docs, folder) and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import language, mixing, queries, repeats, simhash, tokens
from gridlens.llm.common import stored
from gridlens.session import new_run_dir

GROUP_BYTES = 4 << 20  # text that a task searches for repeats at a time, beside what earlier stages left in memory


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text, source, input): written rows with a key of their own.

    Ids may be null or repeat, so decisions are brought back by this key. ``input`` holds the
    other columns, whose names can't clash with those of results there.
    """
    used = [c for c in ("doc_id", "text", "source") if c in docs.columns]
    rest = F.struct(F.lit(None).alias("none"), *[F.col(c) for c in docs.columns if c not in used])
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), *used, rest.alias("input")), "rows")


def _columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from keyed rows."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text", "source") else F.col("input")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the others go. Each row is judged by its own text."""
    found = language.identify_language(docs, language.learn_dictionaries(docs), carry="input")
    return found.filter("NOT rejected").select(*[F.col("input")[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Null ids come last, and of rows with equal ids one stays.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, shingle=4, distance=4, id_col="row").select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return _columns(rows.join(firsts.select("row"), "row", "left_semi"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that an earlier document holds; null texts become empty.

    Characters that a cut would split go as a whole; all others stay as they are.
    """
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("input")
    rows = docs.select("doc_id", "text", rest)
    cut = repeats.remove_repeats(rows, span=50, group_bytes=GROUP_BYTES, whole_characters=True)
    text = F.col("kept").cast("string")
    made = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[(made[c] if c in made else F.col("input")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    rows = _keyed(docs)
    mix = mixing.mix_sources(rows, id_col="row").filter("copies > 0").select("row", "copies")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return _columns(rows.join(mix, "row").select(*rows.columns, copies), docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the SHA-256 of the text that they decode to."""
    coded = tokens.encode_and_decode(docs, queries.read_vocabulary())
    return coded.select("doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = new_run_dir(spark, name)
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
