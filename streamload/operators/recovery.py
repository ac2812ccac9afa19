"""Profiles that quarantine can still give.

A message may be set aside although its first profile is whole: the envelope
is a bare array, the name of the array is written in other letters, or a
number came as text.  These are read again with that much allowance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.json import field, is_one_json_value
from streamload.operators import payloads
from streamload.sources.tables import ColumnSpec
from streamload.workspace import exists


def _first_object(text: Column, path: Column | str) -> Column:
    """Element 0 of the array at a path, as JSON; NULL unless it is an object."""
    path = F.lit(path) if isinstance(path, str) else path

    def at(suffix: str) -> Column:
        return F.call_function("get_json_object", text, F.concat(path, F.lit(suffix)))
    return F.when(F.startswith(at(""), F.lit("[{")), at("[0]"))


def whole_profile(text: Column) -> Column:
    """The first profile of an envelope as JSON, wherever it stands; NULL if there is none or the text is damaged."""
    names = F.filter(F.json_object_keys(text), lambda n: F.lower(n) == payloads.ROOT)
    spelled = F.filter(F.transform(names, lambda n: _first_object(text, F.concat(F.lit("$['"), n, F.lit("']")))), lambda p: p.isNotNull())
    found = F.coalesce(_first_object(text, "$"), _first_object(text, f"$.{payloads.ROOT}"), F.get(spelled, 0))
    return F.when(is_one_json_value(text), found)


def _numbers_as_text(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _numbers_as_text(f.dataType)) for f in kind.fields])
    return T.StringType() if isinstance(kind, (T.IntegerType, T.LongType)) else kind


def recovered(quarantine: DataFrame, schema: T.StructType, contract: Sequence[ColumnSpec]) -> DataFrame:
    """The quarantined messages that load after all: position and target columns.

    ``quarantine`` has ``partition``, ``offset`` and ``raw_value``.  A number
    column also takes text of ASCII digits; anything else that is no 32-bit
    integer is NULL there.  Rows without any value or over a limit stay behind.
    """
    element = payloads.payload_schema(schema, contract)[payloads.ROOT].dataType.elementType
    found = quarantine.select("partition", "offset", whole_profile(F.col("raw_value")).alias("_text")).where(F.col("_text").isNotNull())
    parsed = found.withColumn("_p", F.from_json("_text", element)).withColumn("_t", F.from_json("_text", _numbers_as_text(element)))

    def column(spec: ColumnSpec) -> Column:
        value = payloads.typed_leaf(F.col("_p"), spec)
        if spec.data_type == "int":
            text = field(F.col("_t"), spec.source_path)
            value = F.coalesce(value, F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int")))
        return value.alias(spec.name)
    specs = payloads.data_columns(contract)
    rows = parsed.select("partition", "offset", *map(column, specs))
    filled = F.coalesce(*[F.col(s.name).cast("string") for s in specs]).isNotNull()
    return rows.where(filled & (F.size(payloads.violations(specs)) == 0))


def append_new(rows: DataFrame, path: str) -> DataFrame:
    """Append the rows whose (partition, offset) the table at ``path`` lacks; a rerun adds nothing."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("partition", "offset"), ["partition", "offset"], "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
