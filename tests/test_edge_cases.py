"""One case per kind of payload the loader must handle; all payload values are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamload.operators import payloads
from streamload.sources.tables import TOPIC_SCHEMA, ColumnSpec
from streamload.functions.json import schema_from_document

PROFILE = {
    "gender": "female",
    "name": {"title": "Dr", "first": "Inés", "last": "Ejemplo"},
    "location": {"street": {"number": 42, "name": "Calle Uno"}, "city": "Villanueva", "state": "Norte",
                 "country": "Spain", "postcode": 28001},
    "email": "ines@Example.org",
    "login": {"uuid": "00000000-0000-4000-8000-000000000001"},
    "dob": {"date": "1990-04-05T06:07:08.123Z", "age": 34},
    "phone": "555-0100", "cell": "555-0101",
    "picture": {"large": "https://example.org/1.jpg"},
    "nat": "ES",
}

CONTRACT = [
    ColumnSpec(1, "gender", "gender", "string", 10, False), ColumnSpec(2, "name_title", "name.title", "string", 20, False),
    ColumnSpec(3, "name_first", "name.first", "string", 50, False), ColumnSpec(4, "name_last", "name.last", "string", 50, False),
    ColumnSpec(5, "street_number", "location.street.number", "int", None, False),
    ColumnSpec(6, "street_name", "location.street.name", "string", 100, False),
    ColumnSpec(7, "city", "location.city", "string", 50, False), ColumnSpec(8, "state", "location.state", "string", 50, False),
    ColumnSpec(9, "country", "location.country", "string", 50, False),
    ColumnSpec(10, "postcode", "location.postcode", "string", 20, False),
    ColumnSpec(11, "email", "email", "string", 100, False), ColumnSpec(12, "uuid", "login.uuid", "string", 100, False),
    ColumnSpec(13, "dob_date", "dob.date", "timestamp", None, False), ColumnSpec(14, "age", "dob.age", "int", None, False),
    ColumnSpec(15, "phone", "phone", "string", 20, False), ColumnSpec(16, "cell", "cell", "string", 20, False),
    ColumnSpec(17, "picture_large", "picture.large", "string", None, False),
]

SCHEMA_DOC = {"type": "struct", "fields": [
    {"name": "results", "type": {"type": "array", "elementType": {"type": "struct", "fields": [
        {"name": "gender", "type": "string"},
        {"name": "name", "type": {"type": "struct", "fields": [{"name": n, "type": "string"} for n in ("title", "first", "last")]}},
        {"name": "location", "type": {"type": "struct", "fields": [
            {"name": "street", "type": {"type": "struct", "fields": [{"name": "number", "type": "integer"}, {"name": "name", "type": "string"}]}},
            {"name": "city", "type": "string"}, {"name": "state", "type": "string"}, {"name": "country", "type": "string"},
            {"name": "postcode", "type": "string"}]}},
        {"name": "email", "type": "string"},
        {"name": "login", "type": {"type": "struct", "fields": [{"name": "uuid", "type": "string"}]}},
        {"name": "dob", "type": {"type": "struct", "fields": [{"name": "date", "type": "string"}, {"name": "age", "type": "integer"}]}},
        {"name": "phone", "type": "string"}, {"name": "cell", "type": "string"},
        {"name": "picture", "type": {"type": "struct", "fields": [{"name": "large", "type": "string"}]}},
    ]}}}]}


def envelope(*profiles, **extra):
    return json.dumps({"results": list(profiles), "info": {"seed": "fixture"}, **extra}, ensure_ascii=False)


def variant(**changes):
    p = json.loads(json.dumps(PROFILE))
    for path, v in changes.items():
        node = p
        steps = path.split("__")
        for s in steps[:-1]:
            node = node[s]
        if v is KeyError:
            node.pop(steps[-1])
        else:
            node[steps[-1]] = v
    return p


CASES = [
    ("null", None, "null_value"),
    ("empty", "", "malformed_json"),
    ("json null", "null", "malformed_json"),
    ("top-level array", "[1, 2]", "malformed_json"),
    ("truncated", '{"results":[{"gender":', "malformed_json"),
    ("error body", '{"error":"unavailable"}', "no_results"),
    ("empty results", '{"results":[]}', "no_results"),
    ("null first", '{"results":[null]}', "no_results"),
    ("upper-case key", json.dumps({"RESULTS": [PROFILE]}), "no_results"),
    ("sample", envelope(PROFILE), "loadable"),
    ("second profile", envelope(PROFILE, {"gender": "second"}), "loadable"),
    ("unknown field", envelope(variant(extra={"badge": 1})), "loadable"),
    ("no location", envelope(variant(location=KeyError)), "loadable"),
    ("postcode text", envelope(variant(location__postcode="K1A 0B1")), "loadable"),
    ("age text", envelope(variant(dob__age="old")), "malformed_json"),
    ("age fraction", envelope(variant(dob__age=34.5)), "malformed_json"),
    ("age too big", envelope(variant(dob__age=2 ** 33)), "malformed_json"),
    ("age null", envelope(variant(dob__age=None)), "loadable"),
    ("second profile bad age", envelope(PROFILE, variant(dob__age="old")), "loadable"),
    ("30 February", envelope(variant(dob__date="1990-02-30T06:07:08.123Z")), "loadable"),
    ("no milliseconds", envelope(variant(dob__date="1990-04-05T06:07:08Z")), "loadable"),
    ("offset", envelope(variant(dob__date="1990-04-05T06:07:08.123+02:00")), "loadable"),
    ("phone 20", envelope(variant(phone="9" * 20)), "loadable"),
    ("phone 21", envelope(variant(phone="9" * 21)), "rejected"),
]


@pytest.fixture(scope="module")
def classified(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode("utf-8"), "user-profiles", 0, i, t, 0) for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    out = payloads.classify(df, schema_from_document(SCHEMA_DOC), CONTRACT)
    return {r.offset: r for r in out.collect()}


@pytest.mark.parametrize("i,case", list(enumerate(CASES)), ids=[c[0] for c in CASES])
def test_outcome(classified, i, case):
    assert classified[i].status == case[2]


def test_sample_row(classified):
    r = classified[CASES.index(next(c for c in CASES if c[0] == "sample"))]
    assert r.postcode == "28001" and r.name_first == "Inés" and r.street_number == 42 and r.age == 34
    assert r.dob_date == dt.datetime(1990, 4, 5, 6, 7, 8, 123000)


def _row(classified, name):
    return classified[[c[0] for c in CASES].index(name)]


def test_leaf_rules(classified):
    assert _row(classified, "postcode text").postcode == "K1A 0B1"
    assert _row(classified, "30 February").dob_date is None
    assert _row(classified, "no milliseconds").dob_date is None
    assert _row(classified, "offset").dob_date == dt.datetime(1990, 4, 5, 4, 7, 8, 123000)
    assert _row(classified, "second profile").gender == "female"
    assert list(_row(classified, "phone 21").violations) == ["phone"]
    nl = _row(classified, "no location")
    assert nl.city is None and nl.street_number is None and nl.email == "ines@Example.org"


def test_quarantine_keeps_raw_text(classified):
    assert _row(classified, "truncated").raw_value == '{"results":[{"gender":'
    assert _row(classified, "sample").raw_value is None


def test_session_time_zone_does_not_move_instants(spark):
    from streamload.functions.time import parse_instant, utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = spark.createDataFrame([("1990-04-05T23:07:08.123-02:00",)], "t string").select(
            F.unix_micros(parse_instant(F.col("t"))).alias("us"), utc_date(parse_instant(F.col("t"))).alias("d")).first()
        assert r.us == int(dt.datetime(1990, 4, 6, 1, 7, 8, 123000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert r.d == dt.date(1990, 4, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
