"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.common import BLANKS, stored

RANGE_ROWS = 10_000  # rows of one range, whose running totals one task adds up


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null: the places where a word begins."""
    marked = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.size(F.array_remove(F.split(marked, " +"), "")).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, repeats: int) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are divided by weight. A source gives at most ``repeats``
    times its size; what it can't give is divided again among the others.
    """
    goal = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / weight >= repeats * sizes[i]}
        if not full:
            for i in open_sources:
                goal[i] = left * weights[i] / weight
            break
        for i in full:
            goal[i] = float(repeats * sizes[i])
            left -= goal[i]
        left = max(left, 0.0)
        open_sources -= full
    return goal


def _running_total(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """Add the sum of ``size`` up to each row, within ``by``, over ranges numbered ``range``.

    Ranges are summed first, so no task sorts more than one of them.
    """
    sums = df.groupBy(*by, "range").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*by, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(before, [*by, "range"]).withColumn(name, F.col("before") + F.sum("size").over(inside)).drop("before")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, repeats: int = 2,
    seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: (id, size, source_size, target, copies, taken).

    Sources in code point order, null last, weigh ``weights`` in turn. Each source is
    shuffled by a hash of its ids. A document's finish time is its source's words up to
    and with it, divided by the source's target; a second copy follows after the whole
    source, and so on up to ``repeats``. All copies are sorted by finish time and taken
    until the total of all targets is reached. Documents without words are never taken.
    Rows with equal ids are each counted; reruns give the same result.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("luck"),
        ),
        "sizes",
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = targets(
        [r["words"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], share, repeats
    )
    # As an Arrow table the few rows become part of the plan; a list would start Python workers.
    facts = docs.sparkSession.createDataFrame(pa.table({
        "source_no": pa.array(range(len(sources)), pa.int32()),
        "name": pa.array([r["source"] for r in sources], pa.string()),
        "source_size": pa.array([r["words"] for r in sources], pa.int64()),
        "target": pa.array(goal, pa.float64()),
        "ranges": pa.array([r["n"] // RANGE_ROWS + 1 for r in sources], pa.int64()),
    }))
    # Luck is even over 64 bits, so equal ranges of it hold about equally many rows.
    part = F.floor((F.col("luck") / 2.0**64 + 0.5) * F.col("ranges"))
    placed = rows.join(facts, F.col("source").eqNullSafe(F.col("name"))).withColumn("range", part)
    queued = _running_total(placed, ["source_no"], ["luck", "id", "size"], "served").drop("range")

    def turn(copy: int) -> Column:
        finish = (F.col("served") + copy * F.col("source_size")) / F.col("target")
        return F.struct(finish.alias("finish"), "source_no", "luck", "id", "size", F.lit(copy).alias("copy"))

    turns = queued.filter("size > 0").select(
        F.explode(F.array(*[turn(c) for c in range(repeats)])).alias("turn")
    )
    # Each source's words are spread evenly over finish times, so ranges of them are even, too.
    ranges = sum(r["n"] for r in sources) // RANGE_ROWS + 1
    turns = turns.select("turn", F.col("turn.size").alias("size"), F.lit(0).alias("all")).withColumn(
        "range", F.floor(F.col("turn.finish") * ranges)
    )
    served = _running_total(turns, ["all"], ["turn"], "total")
    beyond = served.filter(F.col("total") > sum(goal)).agg(F.min("turn").alias("turn")).first()["turn"]

    def taken(copy: int) -> Column:
        before = F.lit(True) if beyond is None else turn(copy) < F.struct(*map(F.lit, beyond)).cast(served.schema["turn"].dataType)
        return F.when((F.col("size") > 0) & before, 1).otherwise(0)

    copies = sum((taken(c) for c in range(repeats)), F.lit(0)).cast("int")
    return queued.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
    )
