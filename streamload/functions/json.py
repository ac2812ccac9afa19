"""Typing JSON payloads against a declared schema document.

The schema is Spark's own JSON schema layout (``StructType.jsonValue()``), as
payload schemas are stored.  Parsing is ``from_json`` in PERMISSIVE mode with a
corrupt-record column, so a message never fails the job: syntax errors give an
all-NULL struct, a wrongly typed leaf gives NULL for that leaf only.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Leaf types a payload schema may declare.
_LEAF_TYPES = {"string", "integer", "long", "float", "double", "boolean"}


def _normalise(node):
    """Fill the defaults Spark's parser needs (nullable, metadata, containsNull)."""
    if isinstance(node, str):
        if node not in _LEAF_TYPES:
            raise ValueError(f"unsupported leaf type in payload schema: {node}")
        return node
    kind = node.get("type")
    if kind == "struct":
        return {
            "type": "struct",
            "fields": [
                {
                    "name": f["name"],
                    "type": _normalise(f["type"]),
                    "nullable": f.get("nullable", True),
                    "metadata": f.get("metadata", {}),
                }
                for f in node.get("fields", [])
            ],
        }
    if kind == "array":
        return {
            "type": "array",
            "elementType": _normalise(node["elementType"]),
            "containsNull": node.get("containsNull", True),
        }
    raise ValueError(f"unsupported type in payload schema: {kind}")


def schema_from_document(doc: str | dict) -> T.StructType:
    """Build a StructType from a schema document (text or parsed)."""
    node = json.loads(doc) if isinstance(doc, str) else doc
    return T.StructType.fromJson(_normalise(node))


def prune_schema(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """Keep only the fields on the given dotted paths; arrays are transparent.

    Parsing fewer leaves is cheaper and keeps type errors in unused leaves from
    marking a record corrupt.  Unknown paths are ignored.
    """
    tree: dict = {}
    for p in paths:
        node = tree
        for step in p.split("."):
            node = node.setdefault(step, {})

    def keep(dt: T.DataType, sub: dict) -> T.DataType | None:
        if isinstance(dt, T.ArrayType):
            inner = keep(dt.elementType, sub)
            return None if inner is None else T.ArrayType(inner, dt.containsNull)
        if isinstance(dt, T.StructType):
            if not sub:
                return dt
            fields = []
            for f in dt.fields:
                if f.name in sub:
                    kept = keep(f.dataType, sub[f.name])
                    if kept is not None:
                        fields.append(T.StructField(f.name, kept, f.nullable, f.metadata))
            return T.StructType(fields) if fields else None
        return dt if not sub else None

    out = keep(schema, tree)
    return out if isinstance(out, T.StructType) else T.StructType([])


def leaf_paths(schema: T.DataType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every field path of a schema with its type, arrays transparent, parents first."""
    out: list[tuple[str, T.DataType]] = []
    dt = schema
    while isinstance(dt, T.ArrayType):
        dt = dt.elementType
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            out.append((path, f.dataType))
            out.extend(leaf_paths(f.dataType, path))
    return out


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Type JSON text with a schema; the struct carries ``_corrupt_record`` when anything failed."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(text, with_corrupt, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def is_strict_json(text: Column) -> Column:
    """True when the text begins with JSON in which names and texts stand in double quotes and hold no raw control characters."""
    schema = T.StructType([T.StructField("unused", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    inside = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.from_json(inside, schema, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})[CORRUPT].isNull()


def has_one_value(text: Column) -> Column:
    """True when the text is one value and nothing after it, by a parser that is lenient about quotes.

    As the only element of an array the value must end where the text does.  A
    closing bracket in the text could end that array early, so the text must
    also leave room for a second element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing after it."""
    return has_one_value(text) & (~text.rlike("['\\x00-\\x1F]") | is_strict_json(text))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object.

    The parser stops at the end of the first value, so the text is scanned
    again for anything after it.  Text that the parser flagged, perhaps only for
    the type of a leaf, is also parsed without types.
    """
    flagged = F.startswith(F.get_json_object(text, "$"), F.lit("{")) & is_strict_json(text)
    typed = F.when(parsed[CORRUPT].isNotNull(), flagged).otherwise(F.lit(True))
    return parsed.isNotNull() & F.coalesce(typed & has_one_value(text), F.lit(False))


def array_elements(text: Column, name: str, element: T.DataType) -> Column:
    """The objects of the top-level array ``name``, each typed by itself; other elements are NULL.

    For texts whose array the parser gave up because an element is no object.
    """
    raw = F.from_json(text, T.StructType([T.StructField(name, T.ArrayType(T.StringType()))]), {"allowSingleQuotes": "false"})[name]
    # An element that is a text could look like an object; at the start of the array, where it matters, the array's own text tells.
    starts = F.startswith(F.get_json_object(text, f"$.{name}"), F.lit("[{"))
    return F.transform(raw, lambda e, i: F.when(
        F.startswith(e, F.lit("{")) & ((i > 0) | starts), F.from_json(e, element, {"allowSingleQuotes": "false"})))


def leaf_mistyped(text: Column, parsed: Column, json_path: str, typed: Column) -> Column:
    """True when the leaf at ``json_path`` is present (not null) but could not be typed.

    ``typed`` is the parsed value of the same leaf.  The raw text is consulted
    only when the parser flagged the record.
    """
    return (
        parsed[CORRUPT].isNotNull()
        & typed.isNull()
        & F.get_json_object(text, json_path).isNotNull()
    )


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Inside a lambda, Spark computes an expression anew wherever it stands; only
    the lambda's own argument is kept.  Nested documents would be read again at
    every level and for every leaf.
    """
    return F.get(F.transform(F.array(value), use), 0)


def first_element(arr: Column) -> Column:
    """Element 0 of an array; NULL for a NULL or empty array, never an error."""
    return F.get(arr, 0)


def field(base: Column, dotted: str) -> Column:
    """Follow a dotted path of struct fields (NULL anywhere gives NULL)."""
    col = base
    for step in dotted.split("."):
        col = col.getField(step)
    return col
