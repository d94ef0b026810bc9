"""Tool calls of chats: linked to their results, ordered, validated and written as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import stored

KEYS = ["conv_id", "call_id"]
REFERENCE = r'"\$ref"\s*:\s*"([^"]+)"'
# Kinds of values that fit each JSON type of a schema. A reference to a result fits any.
KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}
REFERENCE_KIND = r"OBJECT<`?\$ref`?: STRING>"


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no spare white space; null unless the text is one JSON value."""
    # The parser ignores what follows a value, which no text can hide from both brackets.
    value = F.to_json(F.try_parse_json(text))
    in_list = F.to_json(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_object.isNotNull() & (in_list == F.concat(F.lit("["), value, F.lit("]"))), value)


def _depths(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): 0 for calls that need no other, else one more than the deepest needed.

    Each round settles the calls that wait for nothing open. Calls left when a round settles
    none wait for each other in a circle and get no row.
    """
    waiting, depth, settled = calls.select(*KEYS), 0, None
    open_needs = needs
    while True:
        ready = stored(waiting.join(open_needs, KEYS, "left_anti").withColumn("depth", F.lit(depth)), "ready")
        if ready.isEmpty():
            return ready if settled is None else settled
        settled = ready if settled is None else settled.union(ready)
        waiting = stored(waiting.join(ready, KEYS, "left_anti"), "waiting")
        done = ready.select("conv_id", F.col("call_id").alias("needed"))
        open_needs = stored(open_needs.join(done, ["conv_id", "needed"], "left_anti").select(*KEYS, "needed"), "needs")
        depth += 1


def _faults(schemas: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call's arguments, by the schema of its tool; empty if nothing is."""
    values = F.transform_values(F.from_json("arguments", "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    kinds = F.coalesce(values, F.create_map().cast("map<string,string>"))
    found = F.when(F.col("canonical").isNull(), F.array(F.lit("arguments are not JSON")))
    found = found.when(~F.startswith("canonical", F.lit("{")), F.array(F.lit("arguments are not an object")))
    for tool, fields in sorted(schemas.items()):
        checks = []
        for field, (kind, required) in sorted(fields.items()):
            given = F.element_at(kinds, field)
            fits = F.regexp_like(given, F.lit(f"^(?:{KINDS[kind]}|{REFERENCE_KIND})$"))
            if required:
                checks.append(F.when(given.isNull(), F.lit(f"missing {field}")))
            checks.append(F.when(given.isNotNull() & ~fits, F.lit(f"{field} is not of type {kind}")))
        names = F.array(*[F.lit(f) for f in sorted(fields)]).cast("array<string>")
        unknown = F.transform(F.array_except(F.map_keys(kinds), names), lambda f: F.concat(F.lit("unknown "), f))
        wrong = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
        found = found.when(F.col("name") == tool, F.concat(wrong, F.array_sort(unknown)))
    return found.otherwise(F.array(F.lit("unknown tool")))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per tool call with its result, in an order that respects what calls need.

    ``messages`` has conv_id, turn, role, call_id, name, arguments (JSON) and content. Rows of
    role ``assistant`` with a call_id are calls; those of role ``tool`` are results. Arguments
    may refer to an earlier result as ``{"$ref": "<call_id>"}``. ``schemas`` gives each tool's
    fields with their JSON type and whether they are required.

    Returns conv_id, call_id, depth, turn, name, status, faults and json. Sorting a chat by
    depth, then turn, puts each call after those it needs. ``status`` is ``linked``,
    ``unanswered``, ``orphan`` (a result without a call), ``missing`` (it refers to no call of
    the chat) or ``circular`` (no depth). Of calls or results that repeat an id the first by
    turn, then content, counts. Rows without a conv_id or call_id are no calls or results.
    """
    rows = messages.filter("conv_id IS NOT NULL AND call_id IS NOT NULL")
    first = lambda *columns: F.min(F.struct("turn", *columns)).alias("first")
    calls = stored(
        rows.filter("role = 'assistant'").groupBy(*KEYS).agg(first("name", "arguments")).select(*KEYS, "first.*"), "calls"
    )
    results = rows.filter("role = 'tool'").groupBy(*KEYS).agg(first("content")).select(
        *KEYS, F.col("first.turn").alias("result_turn"), F.col("first.content").alias("content")
    )
    references = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))
    needs = calls.select(*KEYS, F.explode(references).alias("needed"))
    present = calls.select("conv_id", F.col("call_id").alias("needed"))
    missing = needs.join(present, ["conv_id", "needed"], "left_anti").select(*KEYS).distinct().withColumn("missing", F.lit(True))
    depths = _depths(calls, needs.join(present, ["conv_id", "needed"], "left_semi").select(*KEYS, "needed"))

    linked = calls.withColumn("called", F.lit(True)).join(results, KEYS, "full").join(depths, KEYS, "left").join(missing, KEYS, "left")
    linked = linked.withColumn("canonical", canonical_json(F.col("arguments")))
    status = (
        F.when(F.col("called").isNull(), "orphan").when(F.col("missing"), "missing")
        .when(F.col("depth").isNull(), "circular").when(F.col("result_turn").isNull(), "unanswered").otherwise("linked")
    )
    quoted = lambda c: F.coalesce(F.to_json(F.col(c).cast("variant")), F.lit("null"))
    json = F.concat(
        F.lit('{"arguments":'), F.coalesce("canonical", F.lit("null")), F.lit(',"id":'), quoted("call_id"),
        F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("content"), F.lit("}"),
    )
    faults = F.when(F.col("called"), _faults(schemas)).otherwise(F.array().cast("array<string>"))
    return linked.select(
        *KEYS, "depth", F.coalesce("turn", "result_turn").alias("turn"), "name", status.alias("status"),
        faults.alias("faults"), json.alias("json"),
    )
