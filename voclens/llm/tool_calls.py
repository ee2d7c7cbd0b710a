"""Tool calls of chat transcripts, linked, ordered, checked and serialised.

A call and its result are separate messages that share an identifier. A call
may also name the call whose result it uses. Training needs them together, each
call behind what it builds on, with arguments that its tool accepts, and every
equal call written the same way.
"""

import json
from math import ceil, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voclens.llm.staging import staged

_TYPES = {
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, int | float) and not isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def canonical_json(value: object) -> str:
    """One way to write a value: sorted keys, no spaces, no escapes but the needed ones."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_error(value: object, schema: dict, path: str = "arguments") -> str | None:
    """The first departure of ``value`` from a schema that uses type, enum, properties, required, additionalProperties and items.

    A schema that is none, for instance with an unknown type, raises ValueError, TypeError, KeyError or AttributeError.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_TYPES[k](value) for k in kinds):
        return f"{path}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{path}.{name}: unknown"
            if name in known and (error := schema_error(value[name], known[name], f"{path}.{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{path}[{i}]"))), None)
    return None


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one behind the other: ``conv_id``, ``call_id``, ``depth``.

    ``depth`` is null for calls that wait for each other in a circle. A call
    that names one that does not exist builds on nothing. Each round doubles
    the distance looked back, so long chains take few rounds, and no
    conversation has to fit in one task.
    """
    keys = ["conv_id", "call_id"]
    there = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(1).alias("step"))
    state = staged(calls.select(*keys, F.col("after").alias("up")).join(there, ["conv_id", "up"], "left").select(*keys, F.when(F.col("step") == 1, F.col("up")).alias("up"), F.coalesce("step", F.lit(0)).cast("long").alias("depth")))
    for _ in range(ceil(log2(state.count() + 2)) + 1):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = staged(state.join(above, ["conv_id", "up"], "left").select(*keys, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
    return state.select(*keys, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def check_call(call_id: str, name: str, arguments: object, schema: object, result: object) -> tuple[str | None, str | None]:
    """What is wrong with a call, or else its message. ``schema`` and ``arguments`` are JSON; nulls count as missing."""
    if not isinstance(schema, str):
        return "unknown tool", None
    try:
        value = json.loads(arguments or "")
        # Half of a character made of two escapes is no text.
        canonical_json(value).encode()
    except (ValueError, RecursionError, TypeError):
        return "arguments: not JSON", None
    try:
        problem = schema_error(value, json.loads(schema))
    except (ValueError, RecursionError, TypeError, KeyError, AttributeError):
        return "tool: broken schema", None
    return problem, None if problem else canonical_json({"call": {"arguments": value, "id": call_id, "name": name}, "result": result if isinstance(result, str) else None})


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call: ``conv_id``, ``call_id``, ``depth``, ``turn``, ``problem`` and ``message``.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON) and after (a
    call_id or null); ``results`` has conv_id, call_id, turn and content;
    ``tools`` has name and schema (JSON), each name once. Sorted by depth, turn
    and call_id, the calls of a conversation are in topological order. Of
    repeated calls or results the earliest counts. Calls without conv_id or
    call_id are left out. ``problem`` is null for a call that is fit for use,
    else what is wrong with it: its message is then null.
    """
    earliest = lambda df, *columns: df.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *columns)).alias("m")).select("conv_id", "call_id", "m.*")
    calls = staged(earliest(calls, "name", "arguments", "after"))
    results = earliest(results, "content").select("conv_id", "call_id", "content", F.lit(True).alias("answered"))
    found = calls.join(call_depths(calls), ["conv_id", "call_id"]).join(results, ["conv_id", "call_id"], "left").join(tools.select("name", "schema"), "name", "left")

    @F.pandas_udf("problem string, message string")
    def serialise(call_id: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = [check_call(*row) for row in zip(call_id, name, arguments, schema, content, strict=True)]
        return pd.DataFrame(rows, columns=["problem", "message"])

    found = found.withColumn("s", serialise(F.col("call_id").cast("string"), "name", "arguments", "schema", "content"))
    problem = F.when(F.col("depth").isNull(), "circular").when(F.col("answered").isNull(), "no result").otherwise(F.col("s.problem"))
    found = found.select("conv_id", "call_id", "depth", "turn", problem.alias("problem"), "s.message")
    return found.withColumn("message", F.when(F.col("problem").isNull(), F.col("message")))
