"""Parsing profile envelopes and sorting every message into one outcome.

A message's value is decoded as UTF-8 and typed with the payload schema.
Its outcome is one of:

``null_value``      the value is NULL (dropped before anything else);
``malformed_json``  the text is not one JSON object, or an integer column's
                    leaf of ``results[0]`` is present but not a 32-bit integer;
``no_results``      ``results`` is missing, not an array, empty, or its first
                    element is null (names match case-sensitively);
``rejected``        a column is longer, in characters, than the target allows;
``loadable``        everything else: one row of the target table.

Only the leaves the target table needs are parsed, and the raw text is looked
at again only for records the parser already flagged, so good records cost
one pass of the JSON parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.json import (
    CORRUPT, array_elements, field, first_element, is_json_object, leaf_mistyped, parse_json, prune_schema,
)
from streamload.functions.text import ANY_CASE_UUID, email_domain, utf8_text
from streamload.functions.time import parse_instant
from streamload.operators.records import distinct_messages
from streamload.sources.tables import ColumnSpec

NULL_VALUE = "null_value"
MALFORMED = "malformed_json"
NO_RESULTS = "no_results"
REJECTED = "rejected"
LOADABLE = "loadable"
QUARANTINE_REASONS = (MALFORMED, NO_RESULTS)

ROOT = "results"


def data_columns(contract: Sequence[ColumnSpec]) -> list[ColumnSpec]:
    """Columns filled from a payload path, in position order."""
    return [c for c in contract if c.source_path]


# Optional target columns computed from another column rather than read from the payload:
# name -> (source column, derivation).
DERIVED = {"email_domain": ("email", email_domain)}


def target_columns(contract: Sequence[ColumnSpec]) -> list[ColumnSpec]:
    """Columns the target table receives: payload columns plus known derived ones, in position order."""
    return [c for c in contract if c.source_path or c.name in DERIVED]


def column_names(contract: Sequence[ColumnSpec]) -> list[str]:
    return [c.name for c in target_columns(contract)]


def payload_schema(schema: T.StructType, contract: Sequence[ColumnSpec], extra_paths: Sequence[str] = ()) -> T.StructType:
    """The part of the payload schema that the columns (and any extra paths) need."""
    paths = [f"{ROOT}.{c.source_path}" for c in data_columns(contract)] + [f"{ROOT}.{p}" for p in extra_paths]
    return prune_schema(schema, paths)


def with_parsed(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_text`` (decoded value), ``_doc`` (typed struct) and ``_r0`` (first profile).

    One odd element makes the parser give up the whole array of profiles, so
    records flagged without profiles have each element typed by itself.
    """
    doc = F.col("_doc")
    given_up = doc[CORRUPT].isNotNull() & doc[ROOT].isNull()
    repaired = doc.withField(ROOT, array_elements(F.col("_text"), ROOT, schema[ROOT].dataType.elementType))
    return (records.withColumn("_text", utf8_text(F.col("value")))
            .withColumn("_doc", parse_json(F.col("_text"), schema))
            .withColumn("_doc", F.when(given_up, repaired).otherwise(doc))
            .withColumn("_r0", first_element(doc[ROOT])))


def typed_leaf(base: Column, spec: ColumnSpec) -> Column:
    """The value of one target column taken below ``base`` (a profile struct)."""
    raw = field(base, spec.source_path)
    if spec.data_type == "int":
        return raw.try_cast("int")
    if spec.data_type == "timestamp":
        return parse_instant(raw.cast("string"))
    return raw.cast("string")


def profile_columns(base: Column, contract: Sequence[ColumnSpec]) -> list[Column]:
    by_name = {c.name: c for c in data_columns(contract)}
    cols = []
    for c in target_columns(contract):
        if c.source_path:
            cols.append(typed_leaf(base, c).alias(c.name))
        else:
            source, derive = DERIVED[c.name]
            cols.append(derive(typed_leaf(base, by_name[source])).alias(c.name))
    return cols


def malformed(contract: Sequence[ColumnSpec]) -> Column:
    """Flag of a parsed record (see module doc) that is not one JSON object or mistypes an integer leaf."""
    text, doc, r0 = F.col("_text"), F.col("_doc"), F.col("_r0")
    bad = ~is_json_object(text, doc)
    for c in data_columns(contract):
        if c.data_type == "int":
            bad = bad | leaf_mistyped(text, doc, f"$.{ROOT}[0].{c.source_path}", field(r0, c.source_path))
    return bad


def violations(contract: Sequence[ColumnSpec], check_uuid: bool = False, uuid_column: str = "uuid") -> Column:
    """Names of the columns over their length limit, in position order; empty when none."""
    hits = []
    for c in target_columns(contract):
        over = None
        if c.max_length is not None:
            over = F.char_length(F.col(c.name)) > F.lit(c.max_length)
        if check_uuid and c.name == uuid_column:
            bad_form = ~F.col(c.name).rlike(ANY_CASE_UUID)
            over = bad_form if over is None else (over | bad_form)
        if over is not None:
            hits.append(F.when(over, F.lit(c.name)))
    if not hits:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*hits))


def classify(records: DataFrame, schema: T.StructType, contract: Sequence[ColumnSpec],
             check_uuid: bool = False, keep: Sequence[str] = ("timestamp",),
             raw_text: bool = True, extra: dict[str, Column] | None = None, dedupe: bool = True) -> DataFrame:
    """One row per message with its ``status``, ``violations``, the target columns and ``raw_value``.

    ``raw_value`` (the decoded text) is only kept for quarantined messages, so
    the de-duplicating shuffle carries payloads of bad records only.  ``keep``
    lists record columns to carry along; ``extra`` adds named expressions over
    the parsed record (``_text``, ``_doc``, ``_r0``).  Streams pass
    ``dedupe=False`` and remove copies with a watermark instead.
    """
    parsed = with_parsed(records, payload_schema(schema, contract))
    names = column_names(contract)
    flat = parsed.select(
        "topic", "partition", "offset", *keep,
        F.col("value").isNull().alias("_null"),
        malformed(contract).alias("_malformed"),
        F.col("_r0").isNull().alias("_no_r0"),
        F.col("_text").alias("_raw"),
        *profile_columns(F.col("_r0"), contract),
        *[e.alias(n) for n, e in (extra or {}).items()],
    )
    status = (F.when(F.col("_null"), F.lit(NULL_VALUE))
              .when(F.col("_malformed"), F.lit(MALFORMED))
              .when(F.col("_no_r0"), F.lit(NO_RESULTS)))
    flat = flat.withColumn("violations", F.when(status.isNull(), violations(contract, check_uuid)))
    flat = flat.withColumn(
        "status", F.coalesce(status, F.when(F.size("violations") > 0, F.lit(REJECTED)).otherwise(F.lit(LOADABLE))))
    flat = flat.withColumn(
        "raw_value", F.when(F.col("status").isin(*QUARANTINE_REASONS), F.col("_raw")) if raw_text else F.lit(None).cast("string"))
    cols = ["topic", "partition", "offset", *keep, "status", "violations", "raw_value", *names, *(extra or {})]
    out = flat.select(*cols)
    return distinct_messages(out) if dedupe else out


def loadable_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == LOADABLE)


def quarantined(classified: DataFrame) -> DataFrame:
    """Unusable payloads with their position, timestamp, raw text and reason."""
    return (classified.where(F.col("status").isin(*QUARANTINE_REASONS))
            .select("partition", "offset", "timestamp", "raw_value", F.col("status").alias("reason")))


def rejects(classified: DataFrame, contract: Sequence[ColumnSpec]) -> DataFrame:
    """Rows set aside for breaking the target table's limits, with the violated columns."""
    return (classified.where(F.col("status") == REJECTED)
            .select("partition", "offset", "timestamp", "violations", *column_names(contract)))


def flatten_first(records: DataFrame, schema: T.StructType, contract: Sequence[ColumnSpec]) -> DataFrame:
    """Every non-NULL message as one row of the target columns from ``results[0]``.

    Bad payloads give all-NULL rows: this is the projection alone, without
    quarantine or limits.
    """
    parsed = with_parsed(records.where(F.col("value").isNotNull()), payload_schema(schema, contract))
    return distinct_messages(parsed.select("topic", "partition", "offset", *profile_columns(F.col("_r0"), contract)))


def flatten_all(records: DataFrame, schema: T.StructType, contract: Sequence[ColumnSpec]) -> DataFrame:
    """Every non-null profile of every envelope, with its 0-based position ``idx``."""
    parsed = with_parsed(records.where(F.col("value").isNotNull()), payload_schema(schema, contract))
    msgs = distinct_messages(parsed.select("topic", "partition", "offset", F.col("_doc").getField(ROOT).alias("_results")))
    exploded = msgs.select("topic", "partition", "offset", F.posexplode("_results").alias("idx", "_p"))
    return exploded.where(F.col("_p").isNotNull()).select(
        "topic", "partition", "offset", F.col("idx").cast("int").alias("idx"), *profile_columns(F.col("_p"), contract))


def project_nested(records: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """For each message with a ``results`` array: the leaf at ``path`` of every element, in order."""
    parsed = with_parsed(records.where(F.col("value").isNotNull()), prune_schema(schema, [f"{ROOT}.{path}"]))
    leaves = F.transform(F.col("_doc").getField(ROOT), lambda e: field(e, path).cast("string"))
    out = parsed.where(F.col("_doc").getField(ROOT).isNotNull()).select(
        "topic", "partition", "offset", leaves.alias("leaves"))
    return distinct_messages(out)
