"""Properties over generated payloads: parsing keeps what encoding wrote, outcomes follow the rules.

All profiles here are generated, made-up data.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamload.operators import payloads
from streamload.operators.records import encode_records
from streamload.sources.tables import TOPIC_SCHEMA
from tests import payload_model as model
from tests.compare import _norm
from tests.test_edge_cases import CONTRACT, SCHEMA_DOC
from streamload.functions.json import schema_from_document

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=25)
maybe_text = st.one_of(st.none(), text)
integer = st.one_of(st.none(), st.integers(min_value=-(2 ** 40), max_value=2 ** 40), text, st.floats(allow_nan=False, allow_infinity=False))
dob = st.one_of(st.none(), text,
                st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
                    lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}Z"))
profile = st.fixed_dictionaries({
    "gender": maybe_text, "name": st.fixed_dictionaries({"title": maybe_text, "first": maybe_text, "last": maybe_text}),
    "location": st.one_of(st.none(), st.fixed_dictionaries({
        "street": st.fixed_dictionaries({"number": integer, "name": maybe_text}),
        "city": maybe_text, "state": maybe_text, "country": maybe_text,
        "postcode": st.one_of(st.none(), text, st.integers(min_value=0, max_value=10 ** 9))})),
    "email": maybe_text, "login": st.fixed_dictionaries({"uuid": maybe_text}),
    "dob": st.fixed_dictionaries({"date": dob, "age": integer}),
    "phone": maybe_text, "cell": maybe_text, "picture": st.fixed_dictionaries({"large": maybe_text}),
})
envelope = st.one_of(
    st.lists(st.one_of(st.none(), profile), max_size=3).map(lambda rs: {"results": rs, "info": {"seed": "generated"}}),
    st.just({"error": "unavailable"}))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(envelope, st.booleans()), min_size=1, max_size=40))
def test_outcomes_and_columns_follow_the_rules(spark, docs):
    schema = schema_from_document(SCHEMA_DOC)
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    values = [json.dumps(d, ensure_ascii=ascii_only).encode("utf-8") for d, ascii_only in docs]
    df = spark.createDataFrame([(None, v, "user-profiles", 0, i, t, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)
    got = {r.offset: r for r in payloads.classify(df, schema, CONTRACT).collect()}
    limits = {c.name: c.max_length for c in CONTRACT}
    for i, v in enumerate(values):
        status, bad, cols = model.classify(v, limits)
        assert got[i].status == status, (json.loads(v), got[i].status)
        if cols is not None:
            assert list(got[i].violations) == bad
            for name in model.NAMES:
                assert _norm(got[i][name]) == _norm(cols[name]), (name, cols[name], got[i][name])


users_row = st.tuples(maybe_text, maybe_text, st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)),
                      st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1),
                                                        timezones=st.just(dt.timezone.utc))))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(users_row, min_size=1, max_size=30))
def test_encoding_round_trips(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "id long, uuid string, city string, age int, dob_date timestamp")
    enc = encode_records(df, ["city", "age", "dob_date"], key_column="uuid")
    back = enc.select("id", F.col("key").cast("string").alias("uuid"), F.from_json(
        F.col("value").cast("string"), "city string, age int, dob_date timestamp").alias("v")).select("id", "uuid", "v.*")
    assert sorted(tuple(_norm(x) for x in r) for r in back.collect()) == sorted(
        tuple(_norm(x) for x in r) for r in df.collect())
