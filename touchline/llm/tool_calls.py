"""Chat transcripts with tool calls: each call linked to its result, in dependency order, as canonical JSON.

Calls and results are hash-joined by their identifier. An argument of the form "$id" takes the result of
another call, so a call comes after the calls it refers to and a result after its call. The order is found by
rounds of joins over the references, never by gathering a conversation in one task: a conversation may hold
any share of all messages. The output has one row per message, sorted by (conv_id, turn, depth, call_id).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import written

TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None),
}
REFERENCE = r'"\$([^"$\s]+)"'


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; equal values have equal texts. Infinite numbers are refused."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problem(value: object, schema: dict, path: str = "") -> str | None:
    """The first place where a value breaks its schema, or None. References to other results fit any type."""
    if isinstance(value, str) and re.fullmatch(REFERENCE, f'"{value}"'):
        return None
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return f"{path or '/'}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path or '/'}: not allowed"
    if isinstance(value, int | float) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path or '/'}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", ())) - set(value)):
            return f"{path}/{missing[0]}: missing"
        if schema.get("additionalProperties") is False and (extra := sorted(set(value) - set(known))):
            return f"{path}/{extra[0]}: unknown"
        inner = ((v, known[k], f"{path}/{k}") for k, v in sorted(value.items()) if k in known)
    elif isinstance(value, list) and "items" in schema:
        inner = ((v, schema["items"], f"{path}/{i}") for i, v in enumerate(value))
    else:
        return None
    return next((found for part in inner if (found := problem(*part))), None)


def _depths(calls: DataFrame) -> DataFrame:
    """Turn and depth at which each call can run: after every call it refers to. Null for a call in or behind a cycle.

    A round settles the calls whose references are settled, so there are as many rounds as the longest chain has calls.
    """
    needs = calls.select("conv_id", "call_id", F.explode("references").alias("needed"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("known"))
    needs = written(needs.join(known, ["conv_id", "needed"]).drop("known"))  # references to unknown calls bind nothing
    waiting = needs.select("conv_id", "call_id").distinct()
    settled = written(
        calls.join(waiting, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.col("turn").alias("at"), F.lit(0).alias("depth"))
    )
    while True:
        before = settled.select("conv_id", F.col("call_id").alias("needed"), "at", "depth")
        ready = (
            needs.join(settled.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
            .join(before, ["conv_id", "needed"], "left")
            .groupBy("conv_id", "call_id")
            .agg(F.every(F.col("at").isNotNull()).alias("ready"), F.max(F.struct("at", "depth")).alias("last"))
            .where("ready")
            .join(calls.select("conv_id", "call_id", "turn"), ["conv_id", "call_id"])
            .select(
                "conv_id",
                "call_id",
                F.greatest("turn", "last.at").alias("at"),
                F.when(F.col("turn") > F.col("last.at"), 0).otherwise(F.col("last.depth") + 1).alias("depth"),
            )
        )
        ready = written(ready)
        if ready.isEmpty():
            return settled
        settled = written(settled.union(ready))


def linked_transcripts(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message and per call: conv_id, turn, depth, call_id, status, json.

    `messages` has conv_id, turn, role, text; `calls` conv_id, turn, call_id, name, arguments (JSON text);
    `results` conv_id, call_id, content; `tools` maps a tool's name to the JSON schema of its arguments.
    A call's JSON holds its result. Its status is "ok", "no result", "unknown tool", "invalid: <where>" or
    "cycle"; nothing is dropped. Of calls or results that repeat an identifier within a conversation the first
    counts, by turn and text. Calls without an identifier and results without a call are left out; null texts are empty.
    Arguments that are no JSON, are nested too deeply or hold half a character are invalid and stay as they came.
    """
    calls = calls.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id")
    calls = calls.agg(F.min(F.struct("turn", "name", "arguments")).alias("first")).select("conv_id", "call_id", "first.*")
    calls = written(calls.withColumn("references", F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE)))))
    results = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = calls.join(results, ["conv_id", "call_id"], "left").join(_depths(calls), ["conv_id", "call_id"], "left")
    rows = linked.select(
        "conv_id", F.coalesce("at", "turn").alias("turn"), F.coalesce(F.col("depth") + 1, F.lit(-1)).alias("depth"), "call_id",
        F.lit("tool").alias("role"), F.col("content").alias("text"), "name", "arguments", F.coalesce("answered", F.lit(False)).alias("answered"),
    )
    none = F.lit(None).cast("string")
    said = messages.select(
        "conv_id", "turn", F.lit(0).alias("depth"), none.alias("call_id"), "role", "text", none.alias("name"), none.alias("arguments"), F.lit(False).alias("answered")
    )

    def serialised(call_id: str | None, depth: int, role: str, text: str | None, name: str, arguments: str, answered: bool) -> tuple[str, str]:
        if call_id is None:
            return "ok", canonical({"role": role or "", "content": text or ""})
        try:
            given = json.loads(arguments or "")
            canonical(given).encode()
        except (ValueError, RecursionError):
            given, wrong = arguments, "/: not JSON"
        else:
            wrong = problem(given, tools[name]) if name in tools else None
        status = (
            "cycle" if depth < 0 else "unknown tool" if name not in tools else f"invalid: {wrong}" if wrong else "ok" if answered else "no result"
        )
        call = {"id": call_id, "name": name, "arguments": given}
        return status, canonical({"role": "tool", "call": call} | ({"result": text or ""} if answered else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: c.to_pylist() for n, c in zip(batch.schema.names, batch.columns, strict=True)}
            fields = (columns[n] for n in ("call_id", "depth", "role", "text", "name", "arguments", "answered"))
            made = [serialised(*row) for row in zip(*fields, strict=True)]
            texts = [pa.array([row[i] for row in made], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *texts], names=["conv_id", "turn", "depth", "call_id", "status", "json"])

    kinds = dict(said.dtypes)
    return said.unionByName(rows).mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, depth int, call_id string, status string, json string"
    )
