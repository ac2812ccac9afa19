"""Schema documents: every supported type, defaults filled in, unsupported types refused, pruning."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.json import CORRUPT, leaf_paths, parse_json, prune_schema, schema_from_document

DOC = {"type": "struct", "fields": [
    {"name": "s", "type": "string"}, {"name": "i", "type": "integer"}, {"name": "l", "type": "long"},
    {"name": "f", "type": "float"}, {"name": "d", "type": "double"}, {"name": "b", "type": "boolean"},
    {"name": "a", "type": {"type": "array", "elementType": "integer"}},
    {"name": "o", "type": {"type": "struct", "fields": [{"name": "x", "type": "string"}]}},
]}


def test_every_supported_type_and_defaults():
    schema = schema_from_document(json.dumps(DOC))
    types = {f.name: f.dataType for f in schema.fields}
    assert types["s"] == T.StringType() and types["i"] == T.IntegerType() and types["l"] == T.LongType()
    assert types["f"] == T.FloatType() and types["d"] == T.DoubleType() and types["b"] == T.BooleanType()
    assert types["a"] == T.ArrayType(T.IntegerType(), True)
    assert types["o"] == T.StructType([T.StructField("x", T.StringType(), True)])
    assert all(f.nullable for f in schema.fields)


@pytest.mark.parametrize("bad", ["decimal(10,2)", "date", "timestamp", "binary",
                                 {"type": "map", "keyType": "string", "valueType": "string", "valueContainsNull": True}])
def test_unsupported_types_are_refused(bad):
    with pytest.raises(ValueError):
        schema_from_document({"type": "struct", "fields": [{"name": "x", "type": bad}]})


def test_parse_with_document(spark):
    schema = schema_from_document(DOC)
    row = {"s": 5, "i": 7, "l": 2 ** 40, "f": 1.5, "d": 2.25, "b": True, "a": [1, 2], "o": {"x": "y"}, "extra": 1}
    df = spark.createDataFrame([(json.dumps(row),)], "t string")
    got = df.select(parse_json(F.col("t"), schema).alias("p")).first().p
    assert got.s == "5" and got.i == 7 and got.l == 2 ** 40 and got.f == 1.5 and got.d == 2.25 and got.b is True
    assert list(got.a) == [1, 2] and got.o.x == "y" and got[CORRUPT] is None


def test_prune_keeps_only_requested_paths():
    schema = schema_from_document({"type": "struct", "fields": [
        {"name": "results", "type": {"type": "array", "elementType": {"type": "struct", "fields": [
            {"name": "a", "type": "string"},
            {"name": "b", "type": {"type": "struct", "fields": [{"name": "c", "type": "integer"}, {"name": "d", "type": "string"}]}}]}}},
        {"name": "info", "type": "string"}]})
    pruned = prune_schema(schema, ["results.b.c"])
    assert [p for p, _ in leaf_paths(pruned)] == ["results", "results.b", "results.b.c"]
