"""A plain-Python model of the payload rules, used as the expected side of tests.

It reads each message with the standard ``json`` module and applies the
rules for decoding, typing, quarantine and limits directly, with no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})")

COLUMNS = [
    ("gender", "gender", "string", 10), ("name_title", "name.title", "string", 20),
    ("name_first", "name.first", "string", 50), ("name_last", "name.last", "string", 50),
    ("street_number", "location.street.number", "int", None), ("street_name", "location.street.name", "string", 100),
    ("city", "location.city", "string", 50), ("state", "location.state", "string", 50),
    ("country", "location.country", "string", 50), ("postcode", "location.postcode", "string", 20),
    ("email", "email", "string", 100), ("uuid", "login.uuid", "string", 100),
    ("dob_date", "dob.date", "timestamp", None), ("age", "dob.age", "int", None),
    ("phone", "phone", "string", 20), ("cell", "cell", "string", 20), ("picture_large", "picture.large", "string", None),
]
NAMES = [c[0] for c in COLUMNS]
NOT_JSON = object()


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def load(text):
    try:
        return json.loads(text)
    except ValueError:
        return NOT_JSON


def raw(node, path):
    """The JSON value at a dotted path, None when missing, null or below a non-object."""
    for step in path.split("."):
        if not isinstance(node, dict):
            return None
        node = node.get(step)
    return node


def is_int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def instant(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def typed(node, path, kind):
    v = raw(node, path)
    if kind == "int":
        return v if is_int32(v) else None
    if kind == "timestamp":
        return instant(v)
    return as_text(v)


def profile(node):
    return {name: typed(node, path, kind) for name, path, kind, _ in COLUMNS}


def first_profile(doc):
    results = doc.get("results") if isinstance(doc, dict) else None
    if isinstance(results, list) and results and isinstance(results[0], dict):
        return results[0]
    return None


def limits_of(contract_rows):
    """Column limits from rows of a column contract table (name -> max_length or None)."""
    return {r["column_name"]: r["max_length"] for r in contract_rows}


def classify(value, limits=None):
    """(status, violations, columns) of one message value; ``limits`` overrides the default limits."""
    if value is None:
        return "null_value", None, None
    doc = load(decode(value))
    if doc is NOT_JSON or not isinstance(doc, dict):
        return "malformed_json", None, None
    r0 = first_profile(doc)
    for name, path, kind, _ in COLUMNS:
        if kind == "int":
            v = raw(r0, path)
            if v is not None and not is_int32(v):
                return "malformed_json", None, None
    if r0 is None:
        return "no_results", None, None
    cols = profile(r0)
    lim = limits or {name: limit for name, _, _, limit in COLUMNS}
    bad = [name for name, _, _, _ in COLUMNS
           if lim.get(name) is not None and cols[name] is not None and len(cols[name]) > lim[name]]
    return ("rejected" if bad else "loadable"), bad, cols


def flatten_first(value):
    """The target columns of results[0]; all NULL when the text is not one JSON object."""
    doc = load(decode(value))
    r0 = first_profile(doc) if isinstance(doc, dict) else None
    return profile(r0) if r0 is not None else {n: None for n in NAMES}
