"""The schema that payloads really have, from every value of every message.

JSON values keep details that Spark's own parsers drop, such as whether a
number was written with a fraction, so each task walks its messages once and
sums up what it saw per path; Spark merges these sums.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamload.functions.text import utf8_text
from streamload.operators.records import distinct_messages

# What values at a path were, one bit each; bits of all messages are joined by OR.
STRUCT, ARRAY, BOOLEAN, INTEGER, LONG, DOUBLE, STRING = (1 << i for i in range(7))


def _refuse(constant: str):
    raise ValueError(f"not JSON: {constant}")


def _kind(value) -> int:
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, int):
        return INTEGER if -(1 << 31) <= value < 1 << 31 else LONG if -(1 << 63) <= value < 1 << 63 else DOUBLE
    return {dict: STRUCT, list: ARRAY, float: DOUBLE}.get(type(value), STRING)


def _walk(document: dict) -> dict[tuple[str, ...], int]:
    """The kinds of the non-null values at every path, a path being its own text after those of its parents."""
    found: dict[tuple[str, ...], int] = {}
    todo = [((name,), value) for name, value in document.items()]
    while todo:
        path, value = todo.pop()
        if value is None:
            continue
        found[path] = found.get(path, 0) | _kind(value)
        if isinstance(value, dict):
            todo += [((*path, f"{path[-1]}.{name}"), inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [((*path, f"{path[-1]}[]"), inner) for inner in value]
    return found


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, kinds = Counter(), Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            try:
                document = json.loads(text, parse_constant=_refuse)
            except (ValueError, RecursionError):
                continue
            if isinstance(document, dict):
                for path, kind in _walk(document).items():
                    counts[path] += 1
                    kinds[path] |= kind
    if counts:
        yield pa.RecordBatch.from_arrays([
            pa.array([p[-1] for p in counts]), pa.array([list(p[:-1]) for p in counts], pa.list_(pa.string())),
            pa.array([kinds[p] for p in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())],
            ["path", "parents", "kinds", "n"])


def narrowest(kinds: Column) -> Column:
    """The narrowest type that all kinds of values fit."""
    alone = {STRUCT: "struct", ARRAY: "array", BOOLEAN: "boolean", INTEGER: "integer"}
    named = F.lit(None)
    for kind, name in alone.items():
        named = F.when(kinds == kind, F.lit(name)).otherwise(named)
    other = F.when(kinds.bitwiseAND(~(INTEGER | LONG)) == 0, "long").when(kinds.bitwiseAND(~(INTEGER | LONG | DOUBLE)) == 0, "double")
    return F.coalesce(named, other, F.lit("string"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Every path that holds a value in some message: ``path``, ``data_type`` and ``n_messages``.

    Messages that are not one JSON object are left out.  Names are joined by
    dots and the elements of an array have its path and ``[]``.  Below a path of
    type string nothing is listed.  JSON nested deeper than about a thousand
    levels counts as damaged.
    """
    texts = distinct_messages(records.where(F.col("value").isNotNull()), [utf8_text(F.col("value")).alias("text")]).select("text")
    seen = texts.mapInArrow(_seen, "path string, parents array<string>, kinds int, n long")
    fields = seen.groupBy("path", "parents").agg(F.bit_or("kinds").alias("kinds"), F.sum("n").alias("n_messages"))
    fields = fields.select("path", "parents", narrowest(F.col("kinds")).alias("data_type"), "n_messages")
    opaque = fields.where("data_type = 'string'").select(F.col("path").alias("parent"))
    hidden = fields.select("path", F.explode("parents").alias("parent")).join(opaque, "parent").select("path").distinct()
    return fields.join(hidden, "path", "left_anti").select("path", "data_type", "n_messages")


def schema_document(fields: Iterable[tuple[str, str]]) -> dict:
    """The fields as a payload schema document, from rows of (path, data_type); arrays that were always empty hold strings."""
    types = dict(fields)

    def node(path: str):
        kind = types.get(path, "string")
        if kind == "array":
            return {"type": "array", "elementType": node(f"{path}[]")}
        return structure(f"{path}.") if kind == "struct" else kind

    def structure(prefix: str) -> dict:
        names = [p[len(prefix):] for p in types if p.startswith(prefix)]
        return {"type": "struct", "fields": [{"name": n, "type": node(prefix + n)} for n in names if "." not in n and not n.endswith("[]")]}
    return structure("")
