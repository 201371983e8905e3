"""Tool calls of conversations linked with their results, ordered, checked, serialised.

Calls and results meet by identifier. A call that builds on another's result comes
after it: its depth is the number of calls it rests on, and (conv_id, depth, turn,
call_id) is a topological order. Arguments are checked against the tool's
parameters, and every call becomes one line of canonical JSON: keys sorted, no
spare white space, equal values written alike. Arguments that aren't JSON stay text.

Nothing is dropped. What is wrong with a call stands in its ``problems``: several calls
or results under one identifier (the earliest counts), a result without a call, a
call without identifier, a missing parent, a cycle, or arguments that don't fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.llm.positions import stored

KEY = ["conv_id", "call_id"]

# How the type of a JSON value starts in Spark, and its JSON Schema name.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "BOOLEAN": "boolean", "BIGINT": "integer", "STRING": "string", "VOID": "null"}

# JSON text falls into strings, numbers, and what stands between them.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def plain_number(number: Column) -> Column:
    """A JSON number as digits without an exponent, or zeros that say nothing: ``1e2`` and
    ``100.0`` both become ``100``."""
    sign, whole, part, power = (F.regexp_extract(number, NUMBER, i) for i in range(1, 5))
    power = F.coalesce(power.try_cast("int"), F.lit(0))
    none = F.lit("")
    # The point moves by ``power`` digits, over zeros where there are no others.
    left = F.concat(F.repeat(F.lit("0"), F.greatest(-power, F.lit(0))), whole)
    right = F.concat(part, F.repeat(F.lit("0"), F.greatest(power, F.lit(0))))
    digits, point = F.concat(left, right), F.length(left) + power
    above = F.regexp_replace(F.substring(digits, F.lit(1), point), "^0+(?=.)", "")
    below = F.regexp_replace(F.substring(digits, point + 1, F.length(digits)), "0+$", "")
    above = F.when(above == "", "0").otherwise(above)
    zero = (above == "0") & (below == "")
    return F.concat(F.when(zero, none).otherwise(sign), above, F.when(below == "", none).otherwise(F.concat(F.lit("."), below)))


def plain_numbers(json: Column) -> Column:
    """JSON text with every number in its one form; strings stay as they are."""
    tokens = F.regexp_extract_all(json, F.lit(JSON_TOKEN), F.lit(0))
    return F.array_join(F.transform(tokens, lambda x: F.when(x.rlike("^-?[0-9]"), plain_number(x)).otherwise(x)), "")


def json_type(value: Column) -> Column:
    """The JSON Schema type of a JSON value; a number that isn't whole is ``number``."""
    kind, found = F.schema_of_variant(value), F.lit("number")
    for start, name in JSON_TYPES.items():
        found = F.when(kind.startswith(start), F.lit(name)).otherwise(found)
    number = F.when(kind.startswith("DECIMAL") | kind.startswith("DOUBLE"), F.try_variant_get(value, "$", "double"))
    return F.when(number == F.rint(number), F.lit("integer")).otherwise(found)


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What doesn't fit in a JSON object of arguments. ``parameters`` maps each name to
    ``(type, required)``; it is null for an unknown tool."""
    given = arguments.try_cast("map<string,variant>")
    missing = F.filter(F.map_entries(parameters), lambda p: p.value.required & ~F.map_contains_key(given, p.key))

    def misfit(x: Column) -> Column:
        wanted, actual = F.element_at(parameters, x.key).type, json_type(x.value)
        fits = (wanted == actual) | ((wanted == "number") & (actual == "integer"))
        return F.when(wanted.isNull(), F.concat(F.lit("unexpected "), x.key)).when(~fits, F.concat(x.key, F.lit(" is not "), wanted))

    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p.key)),
        F.array_compact(F.transform(F.map_entries(given), misfit)),
    )
    not_object = F.when(given.isNull(), F.array(F.lit("arguments are not an object")))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(F.coalesce(not_object, F.sort_array(found)))


def depths(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)`` for calls with a ``parent_id``; null for calls in, or
    resting on, a cycle. Parents that don't exist count as none.

    Each round doubles how far up a call looks, so rounds grow with the logarithm of
    the longest chain. When a round completes no call, cycles are all that is left.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("up"))
    known = calls.select("conv_id", "call_id", F.col("parent_id").alias("up")).where("up is not null").join(ids, ["conv_id", "up"])
    roots = calls.select(*KEY).join(known, KEY, "left_anti").select(*KEY, F.lit(0).alias("depth"), F.lit(None).cast("string").alias("up"))
    paths = stored(roots.unionByName(known.select(*KEY, F.lit(1).alias("depth"), "up")))
    left = paths.where("up is not null").count()
    while left:
        above = paths.select("conv_id", F.col("call_id").alias("up"), F.col("depth").alias("more"), F.col("up").alias("next"))
        longer = paths.where("up is not null").join(above, ["conv_id", "up"]).select(*KEY, (F.col("depth") + F.col("more")).alias("depth"), F.col("next").alias("up"))
        paths = stored(paths.where("up is null").unionByName(longer))
        before, left = left, paths.where("up is not null").count()
        if left == before:
            break
    return paths.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def linked_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth, turn, name, valid, problems, json)``, one row per
    identifier in a conversation and one per call or result without any.

    ``calls``: conv_id, call_id, parent_id, turn, name, arguments (JSON text).
    ``results``: conv_id, call_id, turn, content. ``parameters``: name, parameter,
    type (of JSON Schema), required.
    """
    order = F.struct("turn", "name", "arguments", "parent_id")
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    one = calls.where(has_key).groupBy(*KEY).agg(F.min(order).alias("c"), F.count("*").alias("n_calls"))
    one = stored(one.select(*KEY, "c.*", "n_calls"))
    answers = results.where(has_key).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"), F.count("*").alias("n_results"))
    rows = one.join(depths(one), KEY).join(answers, KEY, "full")
    loose = calls.where(~has_key).select(*KEY, "turn", "name", "arguments", "parent_id", F.lit(1).alias("n_calls"), F.lit(0).alias("depth"))
    alone = results.where(~has_key).select(*KEY, F.struct("turn", "content").alias("result"), F.lit(1).alias("n_results"))
    rows = rows.unionByName(loose, allowMissingColumns=True).unionByName(alone, allowMissingColumns=True)

    entry = F.struct("parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required")))
    tools = parameters.where("name is not null and parameter is not null").groupBy("name", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
    tools = tools.groupBy("name").agg(F.map_from_entries(F.collect_list(entry)).alias("parameters"))
    rows = rows.join(tools, "name", "left").withColumn("given", F.try_parse_json("arguments"))
    parents = one.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("has_parent"))
    rows = rows.join(parents, ["conv_id", "parent_id"], "left")

    called, answered = F.col("n_calls").isNotNull(), F.col("n_results").isNotNull()
    tests = {
        "result without a call": ~called,
        "no identifier": ~has_key,
        "repeated call": F.col("n_calls") > 1,
        "no result": called & ~answered,
        "repeated result": F.col("n_results") > 1,
        "result before the call": F.col("result.turn") < F.col("turn"),
        "unknown parent": F.col("parent_id").isNotNull() & F.col("has_parent").isNull(),
        "cycle": called & F.col("depth").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    problems = F.concat(found, F.when(called, argument_problems(F.col("given"), F.col("parameters"))).otherwise(F.array().cast("array<string>")))
    unread = F.when(F.col("given").isNull(), F.col("arguments")).alias("arguments_text")
    content = F.struct(F.col("given").alias("arguments"), unread, F.col("call_id").alias("id"), "name", F.col("result.content").alias("result"))
    rows = rows.withColumn("problems", problems).withColumn("json", plain_numbers(F.to_json(content)))
    turn = F.coalesce("turn", "result.turn").alias("turn")
    return rows.select(*KEY, "depth", turn, "name", (F.size("problems") == 0).alias("valid"), "problems", "json")
