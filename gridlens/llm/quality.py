"""Quality rules over whole texts, with nothing but built-in column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import stored, words

SYMBOLS = "[#*$%&|<>]"
# Frequent words of running text, by language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "das", "von", "zu", "mit", "sich", "ist", "nicht", "ein"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "por", "con"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
}
COMMON = sorted({w for group in COMMON_WORDS.values() for w in group})
FIRST_CODE = ord("0")
CLASSES = ("[A-Z]+", "[0-9]+", r"[!-/:-@\[-`{-~]+")  # capitals, digits, punctuation; then blanks and the rest


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _run_hashes(tokens: Column, doublings: int) -> Column:
    """A hash of the ``2 ** doublings`` words from each place on; fewer at the end."""
    if doublings == 0:
        return F.transform(tokens, lambda word: F.xxhash64(word))
    step = 2 ** (doublings - 1)
    pairs = _with(_run_hashes(tokens, doublings - 1), lambda runs: F.transform(
        runs, lambda run, i: F.xxhash64(run, F.get(runs, i + step))
    ))
    return pairs


def repeated_words(tokens: Column, doublings: int = 3) -> Column:
    """Words covered by runs of ``2 ** doublings`` words that the text holds at least twice."""
    window = 2**doublings
    hashes = F.slice(_run_hashes(tokens, doublings), 1, F.greatest(F.size(tokens) - (window - 1), F.lit(0)))

    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda pair, other: F.coalesce(pair["h"] == other["h"], F.lit(False))
        again = _with(pairs, lambda all_: F.filter(
            all_, lambda p, n: same(p, F.get(all_, n - 1)) | same(p, F.get(all_, n + 1))
        ))
        places = F.sort_array(F.transform(again, lambda p: p["i"]))
        return _with(places, lambda at: F.aggregate(
            F.transform(at, lambda i, n: F.least(F.lit(window), F.coalesce(F.get(at, n + 1) - i, F.lit(window)))),
            F.lit(0), lambda total, new: total + new,
        ))

    count = _with(hashes, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0))
    return F.when(F.size(tokens) > window, count).otherwise(0).cast("long")


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts that the rules need, and histograms of character classes and common words.

    The latter has one bin for each common word and one for all others.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("body")
    ).withColumn("tokens", words(F.col("body")))
    without = lambda pattern: F.length("body") - F.length(F.regexp_replace("body", pattern, ""))
    lines = F.filter(F.split("body", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    # One character for each common word found, so that counting a word means counting a character.
    common = F.array(*[F.lit(w) for w in COMMON])
    codes = F.transform(F.filter("tokens", lambda w: w.isin(COMMON)), lambda w: F.char(F.array_position(common, w) + FIRST_CODE - 1))
    rows = rows.withColumn("found", F.array_join(codes, ""))
    count = lambda i: F.length("found") - F.length(F.replace("found", F.lit(chr(FIRST_CODE + i)), F.lit("")))
    rows = rows.select(
        "id", "lang", F.length("body").alias("n_chars"), F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        without(SYMBOLS + "+").cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        F.array(*[without(c) for c in CLASSES]).alias("classes"), "found",
        F.array(*[count(i) for i in range(len(COMMON))]).alias("common"),
    )
    blanks = F.col("n_chars") - F.col("word_chars").cast("int")
    named = F.aggregate("classes", blanks, lambda a, b: a + b)
    other_words = F.col("n_words").cast("int") - F.length("found")
    return rows.withColumn("classes", F.concat("classes", F.array(blanks, F.col("n_chars") - named))).withColumn(
        "common", F.concat("common", F.array(other_words))
    ).drop("found")


def _distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, between a histogram and shares that sum to 1."""
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    def term(count: Column, share: Column) -> Column:
        return _with(count / total, lambda p: (part(p, (p + share) / 2) + part(share, (p + share) / 2)) / 2)

    terms = F.zip_with(counts, F.array(*[F.lit(float(s)) for s in reference]), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge_quality(
    docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.27, least_words: int = 50,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Counts and verdict of every text: (id, n_words, ..., base_failed, kept).

    ``base_failed`` marks texts under 20 words or with over 30% of their words in repeated
    runs. Others are compared with each language's reference, the summed histograms of all
    texts labelled with it. A text of at least ``least_words`` words is dropped when its
    character classes or common words are too far from those of every language; shorter
    ones say too little and stay. Null texts count as empty.
    """
    features = stored(text_features(docs, id_col, text_col, lang_col), "features")
    sizes = {"classes": len(CLASSES) + 2, "common": len(COMMON) + 1}
    sums = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in sizes.items()]
    references = features.filter("lang IS NOT NULL AND n_words > 0").groupBy("lang").agg(*sums).collect()
    distances = {}
    for name in sizes:
        shares = [[x / sum(r[name]) for x in r[name]] for r in references]
        # least() skips nulls, so one more makes it work for a single language or none.
        null = F.lit(None).cast("double")
        distances[name] = F.least(null, null, *[_distance(F.col(name), s) for s in shares])
    far = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > max_word_distance)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = features.withColumns({
        "class_distance": F.when(F.col("n_words") > 0, distances["classes"]),
        "word_distance": F.when(F.col("n_words") > 0, distances["common"]),
        "base_failed": failed,
    })
    kept = ~F.col("base_failed") & ~((F.col("n_words") >= least_words) & F.coalesce(far, F.lit(False)))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"), "class_distance", "word_distance",
    )
