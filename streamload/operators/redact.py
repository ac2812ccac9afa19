"""Removing login secrets from raw payloads before they are archived or shared."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamload.functions.json import once
from streamload.functions.text import utf8_text
from streamload.operators.records import distinct_messages

# Fields of a profile's login object that hold secrets.
LOGIN_SECRETS = ("password", "salt", "md5", "sha1", "sha256")
OBJECT = "map<string,variant>"


def redact_payload(text: Column, secrets: Sequence[str] = LOGIN_SECRETS, root: str = "results",
                   holder: str = "login") -> Column:
    """JSON text without the secret fields of every ``login`` object inside every ``results`` element.

    Everything else is kept as parsed JSON, unknown fields included.  NULL when
    the text is not one JSON object.
    """
    def rewritten(v: Column, kind: str, change: Callable[[Column], Column]) -> Column:
        """``v`` after ``change``, or as it is when it's of another kind."""
        return once(F.try_variant_get(v, "$", kind), lambda x: F.when(x.isNull(), v).otherwise(F.to_variant_object(change(x))))

    def member(name: str, change: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda fields: F.transform_values(fields, lambda k, x: F.when(k == name, change(x)).otherwise(x))

    def bare(login: Column) -> Column:
        return rewritten(login, OBJECT, lambda fields: F.map_filter(fields, lambda k, _: ~k.isin(*secrets)))

    def profile(element: Column) -> Column:
        return rewritten(element, OBJECT, member(holder, bare))

    def profiles(results: Column) -> Column:
        return rewritten(results, "array<variant>", lambda elements: F.transform(elements, profile))
    top = F.try_variant_get(F.try_parse_json(text), "$", OBJECT)
    return once(top, lambda fields: F.when(fields.isNotNull(), F.to_json(F.to_variant_object(member(root, profiles)(fields)))))


def redact_records(records: DataFrame) -> DataFrame:
    """One row per non-NULL message: whether it parsed as a JSON object, and its redacted text."""
    msgs = distinct_messages(records.where(F.col("value").isNotNull()),
                             [redact_payload(utf8_text(F.col("value"))).alias("redacted")])
    return msgs.select("partition", "offset", F.col("redacted").isNotNull().alias("parsed"), "redacted")
