"""Language identification by compression.

A text compresses best with a dictionary of its own language. The dictionaries are
raw content: sample texts of each language, as zstandard takes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gridlens.llm.common import few_rows

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
CHUNK = 16_384  # bytes compressed at once, so that long texts don't become their own dictionary
# Letters without a language save less than this against the runner-up; of labelled texts whose
# language was told rightly, one in 200 does.
MIN_MARGIN = 0.015
# Short matches count, as word endings tell languages apart.
SETTINGS = {
    "window_log": 17, "chain_log": 15, "hash_log": 16, "search_log": 3, "min_match": 4,
    "strategy": zstd.STRATEGY_GREEDY, "write_content_size": False,
}


def learn_dictionaries(
    labelled: DataFrame, sample: int = 64, piece: int = 2048,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> dict[str, bytes]:
    """One raw-content dictionary per language of ``labelled``.

    Each is built from at most ``sample`` texts, chosen by a hash of their id, with up
    to ``piece`` characters of each. Rows without a language or text teach nothing.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    luck = F.xxhash64(F.col(id_col).cast("string"))
    share = (luck.cast("double") / 2.0**64 + 0.5) * F.col("n")
    few = (
        rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body"), luck.alias("luck"), id_col)
        .join(F.broadcast(counts), "lang").filter(share <= 4 * sample + 16)
        .select("lang", "luck", F.substring("body", 1, piece).alias("body"))
    )
    first = Window.partitionBy("lang").orderBy("luck", "body")
    chosen = few.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= sample)
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").select("lang", "body").collect():
        texts.setdefault(row["lang"], []).append(row["body"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN,
    id_col: str = "doc_id", text_col: str = "text", carry: str | None = None,
) -> DataFrame:
    """(id, lang_pred, score, rejected) of every document, from its text alone.

    With ``carry``, a column of that name holds the input's whole row, so that the
    verdict needs no join to take effect, whatever the ids are.

    The language whose dictionary gives the fewest bytes wins; equal sizes go to the
    first by name. ``score`` is the saving against the runner-up as a share of its size,
    mapped to 0..1 as ``1 - exp(-20 * saving)``. Savings of at most ``min_margin`` are
    rejected, as are texts that are null or hold no letter, which get ``und`` and 0.
    With a single language there is no runner-up, and the score is 1.
    """
    names = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presses = []
        settings = zstd.ZstdCompressionParameters(**SETTINGS)
        for name in names:
            known = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            presses.append(zstd.ZstdCompressor(compression_params=settings, dict_data=known))
        for batch in few_rows(batches):
            langs, scores, rejected = [], [], []
            bodies = batch.column(1).field(text_col) if carry else batch.column(1)
            for text in (body.as_py() for body in bodies):  # one at a time, as texts may be long
                if text is None or not names or not LETTER.search(text):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                data = memoryview(text.lower().encode())
                chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
                sizes = np.array([sum(len(p.compress(c)) for c in chunks) for p in presses])
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=2**62)
                saving = 1 - sizes[best] / second
                langs.append(names[best])
                scores.append(float(1 - np.exp(-20 * saving)))
                rejected.append(bool(saving <= min_margin))
            carried = [batch.column(1)] if carry else []
            yield pa.record_batch(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_()), *carried],
                names=["id", "lang_pred", "score", "rejected", *([carry] if carry else [])],
            )

    body = F.struct(*[F.col(c) for c in docs.columns]).alias(carry) if carry else F.col(text_col).alias("body")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), body)
    out = T.StructType.fromDDL("id long, lang_pred string, score double, rejected boolean")
    out = T.StructType([*out.fields, *([rows.schema[carry]] if carry else [])])
    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
