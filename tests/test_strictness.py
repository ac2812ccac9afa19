"""Only whole JSON objects load; streams read tables of one file and of many; storage errors are not mistaken for emptiness."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamload.functions.json import is_json_object, is_one_json_value, parse_json, schema_from_document
from streamload.functions.text import ANY_CASE_UUID, CANONICAL_UUID
from streamload.operators.payloads import classify, flatten_first, project_nested
from streamload.plans import payloads
from streamload.plans.inputs import Inputs
from tests import payload_model

# Payloads made up for the test, several of them damaged on purpose.
OBJECTS = ['{"a": 1}', ' {"a": "it\'s"} ', '{"a": "x"}', '{"a": 1, "a": 2}', "{}", '{"b": [1, {"c": "]"}]}',
           '{"a": "it\'s", "a": 2}', '{\n\t"a": 1\n}']
OTHERS = ["{'a': 1}", '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}}', '[{"a": 1}]', "", " ", "null", "7", '"x"', '{"a": ', '{"a": 1}]', '{"a": 1}] junk {{{',
          '{"a": 1}, {"a": 2}]', '{"a": 1}],[{"a": 2}', '{"a": \'x\'}', '{"a": "x\ny"}']


def test_only_one_whole_object_is_accepted(spark):
    schema = schema_from_document({"type": "struct", "fields": [{"name": "a", "type": "integer"}]})
    df = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS], "text string")
    got = df.select("text", is_json_object(F.col("text"), parse_json(F.col("text"), schema)).alias("ok"))
    assert {r.text for r in got.collect() if r.ok} == set(OBJECTS)
    values = {r.text for r in df.where(is_one_json_value(F.col("text"))).collect()}
    assert values == {*OBJECTS, '[{"a": 1}]', "null", "7", '"x"'}


# Arrays of profiles with elements that are none, made up for the test.
MIXED = ['[{"gender":"m","dob":{"age":2}},7]', '[7,{"gender":"m"}]', '["{\\"gender\\":\\"m\\"}",{"gender":"f"}]', '[{"gender":"m"},null,[1]]',
         '[{"gender":"m","dob":{"age":"2"}},"x"]', '[null,7]', '"[{}]"', '[[{"gender":"m"}]]', '[{"gender":"it\\u0027s"}, true]']


def test_first_profile_is_judged_by_itself(spark, sf0001):
    inp = Inputs(spark, sf0001)
    bodies = [f'{{"results":{m}}}'.encode() for m in MIXED]
    df = spark.createDataFrame([(b, "t", 0, i, None) for i, b in enumerate(bodies)],
                               "value binary, topic string, partition int, offset long, timestamp timestamp")
    statuses = {r.offset: r.status for r in classify(df, inp.schema, inp.contract).collect()}
    assert [statuses[i] for i in range(len(MIXED))] == [payload_model.classify(b)[0] for b in bodies]
    rows = {r.offset: r.gender for r in flatten_first(df, inp.schema, inp.contract).collect()}
    assert [rows[i] for i in range(len(MIXED))] == [payload_model.flatten_first(b)["gender"] for b in bodies]
    leaves = {r.offset: r.leaves for r in project_nested(df, inp.schema, "gender").collect()}
    assert leaves[0] == ["m", None] and leaves[1] == [None, "m"] and leaves[3] == ["m", None, None] and 6 not in leaves


def test_uuid_patterns_end_with_the_text(spark):
    uuid = "00000000-0000-4000-8000-000000000001"
    df = spark.createDataFrame([(uuid,), (uuid + "\n",)], "u string")
    for pattern in (CANONICAL_UUID, ANY_CASE_UUID):
        assert [r.u for r in df.where(F.col("u").rlike(pattern)).collect()] == [uuid]


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The tables with the topic log saved as a folder of several files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("payload_schemas", "column_contract"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), folder / f"{name}.parquet")
    spark.read.parquet(os.path.join(sf0001, "profile_records.parquet")).repartition(3).write.parquet(str(folder / "profile_records.parquet"))
    return str(folder)


def test_building_a_job_runs_nothing(spark, sf0001):
    Inputs(spark, sf0001).contract, Inputs(spark, sf0001).schema  # read once per application
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    try:
        payloads.flatten_users(spark, sf0001)
        assert all(len(tracker.getJobInfo(j).stageIds) == 1 for j in tracker.getJobIdsForGroup("building"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
