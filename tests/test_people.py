"""Identity resolution, gender imputation and encoding against brute-force or round-trip checks."""

import json
import re

import pytest

from streamload.operators import people
from streamload.plans import users
from streamload.plans.inputs import Inputs
from tests.compare import _norm


def _union_find(rows):
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        if r.uuid is not None:
            keys.append("u:" + r.uuid.strip().lower().replace("-", ""))
        if r.email is not None:
            keys.append("e:" + r.email.strip().lower())
        digits = re.sub(r"[^0-9]", "", r.phone) if r.phone is not None else ""
        if len(digits) >= 6:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.id
    comp = {}
    for r in rows:
        root = find(r.id)
        comp.setdefault(root, []).append(r.id)
    return {i: min(ids) for ids in comp.values() for i in ids}


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_identity_resolution_matches_union_find(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = Inputs(spark, folder).loaded_users.collect()
    expected = _union_find(rows)
    got = {r.id: r.person_id for r in users.identity_resolution(spark, folder).collect()}
    assert got == expected


def test_identity_resolution_links_transitively(spark):
    # Made-up rows for the test: a chain linked by uuid, then email, then phone.
    rows = [(5, "A", "x@e.test", "111111"), (3, "a ", "y@e.test", "222222"), (9, "b", "Y@E.TEST ", "333333"),
            (7, "c", None, "333-333"), (2, "d", "z@e.test", "12")]
    df = spark.createDataFrame(rows, "id long, uuid string, email string, phone string")
    got = {r.id: r.person_id for r in people.resolve_identities(df).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 3, 2: 2}


def test_gender_imputation_beats_majority_on_held_out_rows(spark, sf001):
    base = Inputs(spark, sf001).loaded_users.where("gender is not null and name_first is not null")
    from pyspark.sql import functions as F
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = people.impute_gender(base, train=~held_out)
    test = model.join(base.where(held_out).select("id"), "id").where("predicted_gender is not null").collect()
    assert test, "no held-out row got a prediction"
    accuracy = sum(1 for r in test if r.predicted_gender == r.gender.strip().lower()) / len(test)
    genders = [r.gender for r in base.collect()]
    majority = max(genders.count(g) for g in set(genders)) / len(genders)
    assert accuracy > majority


def test_gender_imputation_fills_only_missing(spark, sf001):
    out = users.impute_gender_by_first_name(spark, sf001).collect()
    for r in out:
        if r.gender is not None:
            assert r.gender_filled == r.gender and r.source == "observed"
        elif r.predicted_gender is not None:
            assert r.gender_filled == r.predicted_gender and r.source == "imputed"
        else:
            assert r.gender_filled is None and r.source == "unknown"


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_encode_records_round_trip(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    inp = Inputs(spark, folder)
    src = {r.id: r for r in inp.loaded_users.collect()}
    for r in users.encode_users(spark, folder).collect():
        s = src[r.id]
        assert (r.key is None) == (s.uuid is None)
        if s.uuid is not None:
            assert bytes(r.key).decode("utf-8") == s.uuid
        doc = json.loads(bytes(r.value).decode("utf-8"))
        assert set(doc) == set(inp.columns)
        for c in inp.columns:
            if c == "dob_date" and doc[c] is not None:
                import datetime as dt
                assert dt.datetime.fromisoformat(doc[c]) == _norm(s[c])
            else:
                assert doc[c] == s[c], (r.id, c)


def _users_frame(spark, rows):
    import datetime as dt
    schema = "id long, uuid string, name_first string, name_last string, dob_date timestamp, age int"
    return spark.createDataFrame(
        [(i, u, f, l, None if d is None else dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc), a)
         for i, u, f, l, d, a in rows], schema)


def test_duplicate_candidates_pairs_only_different_uuids(spark):
    # Made-up people for the test.
    rows = [(1, "AAAA-1", "Ana ", "Ruiz", "1990-01-01T00:00:00", 30), (2, "aaaa1", "ana", "RUIZ", "1990-01-01T00:00:00", 30),
            (3, "bbbb", "Ana", "Ruiz", "1990-01-01T00:00:00", 30), (4, "cccc", "Ana", "Ruiz", "1991-01-01T00:00:00", 30),
            (5, "dddd", "ana", "ruiz", "1990-01-01T00:00:00", 30), (6, None, "Ana", "Ruiz", "1990-01-01T00:00:00", 30)]
    got = sorted((r.id_a, r.id_b) for r in people.duplicate_candidates(_users_frame(spark, rows)).collect())
    assert got == [(1, 3), (1, 5), (2, 3), (2, 5), (3, 5)]


def test_age_mismatch_counts_birthdays_and_leap_days(spark):
    # Made-up birth dates around the as-of day 2026-03-16.
    rows = [(1, "u", "a", "b", "2000-03-16T00:00:00", 26), (2, "u", "a", "b", "2000-03-17T00:00:00", 26),
            (3, "u", "a", "b", "2000-02-29T00:00:00", 26), (4, "u", "a", "b", "2000-03-17T00:00:00", 24),
            (5, "u", "a", "b", "2000-03-16T00:00:00", 28), (6, "u", "a", "b", None, 5)]
    got = {r.id: r.implied_age for r in people.age_mismatches(_users_frame(spark, rows)).collect()}
    assert got == {5: 26}
    leap = [(3, "u", "a", "b", "2000-02-29T00:00:00", 0)]
    assert people.age_mismatches(_users_frame(spark, leap), as_of="2027-02-28").collect()[0].implied_age == 26
    assert people.age_mismatches(_users_frame(spark, leap), as_of="2027-03-01").collect()[0].implied_age == 27
    assert people.age_mismatches(_users_frame(spark, leap), as_of="2028-02-29").collect()[0].implied_age == 28


def test_identity_resolution_long_chain(spark):
    # Made-up rows for the test: rows i and i + 1 share a uuid (i even) or an email (i odd),
    # so all of them form one chain whose smallest id sits at the far end.
    n = 300
    rows = [(10_000 - i, f"u{i // 2}", f"e{(i + 1) // 2}@chain.test", None) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, uuid string, email string, phone string")
    got = {r.id: r.person_id for r in people.resolve_identities(df).collect()}
    assert set(got.values()) == {10_000 - (n - 1)} and len(got) == n
