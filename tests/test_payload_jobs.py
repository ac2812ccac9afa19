"""Parse-based jobs against expectations built from the plain-Python model."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from streamload.plans import payloads, topic
from streamload.plans.inputs import Inputs
from tests import payload_model as model
from tests.compare import _norm, assert_same_rows, rows_of_spark

FOLDERS = ["odd", "sf001"]


def messages(spark, folder):
    """Distinct messages as dicts with the model's view of each."""
    seen = {}
    for r in Inputs(spark, folder).table("profile_records").collect():
        key = (r.topic, r.partition, r.offset)
        if key not in seen:
            seen[key] = r
    limits = model.limits_of(Inputs(spark, folder).table("column_contract").collect())
    out = []
    for key, r in seen.items():
        status, bad, cols = model.classify(r.value, limits)
        text = model.decode(r.value)
        doc = model.load(text) if text is not None else model.NOT_JSON
        out.append({"key": key, "partition": r.partition, "offset": r.offset, "timestamp": r.timestamp,
                    "value": None if r.value is None else bytes(r.value), "text": text, "doc": doc,
                    "status": status, "violations": bad, "cols": cols})
    return out


@pytest.fixture(scope="module")
def msgs(spark, request):
    cache = {}

    def get(name):
        if name not in cache:
            cache[name] = messages(spark, request.getfixturevalue(name))
        return cache[name]
    return get


def is_obj(m):
    return isinstance(m["doc"], dict)


def loadable(m):
    return m["status"] == "loadable"


def utc_day(ts):
    return _norm(ts).date()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_flatten_all_profiles(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    exp = []
    for m in msgs(folder_name):
        if m["value"] is None or not is_obj(m):
            continue
        res = m["doc"].get("results")
        if not isinstance(res, list):
            continue
        for i, p in enumerate(res):
            if isinstance(p, dict):
                cols = model.profile(p)
                exp.append((m["partition"], m["offset"], i, *[_norm(cols[n]) for n in model.NAMES]))
    got = payloads.flatten_all_profiles(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "flatten_all_profiles")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_project_nested_and_first_element(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    exp_nested, exp_first = [], []
    for m in msgs(folder_name):
        if m["value"] is None or not is_obj(m) or not isinstance(m["doc"].get("results"), list):
            continue
        res = m["doc"]["results"]
        exp_nested.append((m["partition"], m["offset"], tuple(model.typed(p, "location.city", "string") for p in res)))
        emails = [model.typed(p, "email", "string") for p in res]
        exp_first.append((m["partition"], m["offset"], emails[0] if emails else None, len(emails)))
    got = payloads.project_nested_job(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp_nested, "project_nested")
    got = payloads.first_element_job(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp_first, "first_element")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_typed_leaves(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    ints, dates, posts = [], [], []
    for m in msgs(folder_name):
        if m["value"] is None or not is_obj(m):
            continue
        r0 = model.first_profile(m["doc"])
        ints.append((m["partition"], m["offset"], model.typed(r0, "location.street.number", "int"), model.typed(r0, "dob.age", "int")))
        text = model.typed(r0, "dob.date", "string")
        dates.append((m["partition"], m["offset"], text, _norm(model.instant(model.raw(r0, "dob.date")))))
        pc = model.raw(r0, "location.postcode")
        was = True if isinstance(pc, (int, float)) and not isinstance(pc, bool) else (False if isinstance(pc, str) else None)
        posts.append((m["partition"], m["offset"], model.as_text(pc), was))
    for job, exp in [(payloads.cast_integer, ints), (payloads.parse_timestamp, dates), (payloads.postcode_text, posts)]:
        got = job(spark, folder)
        assert_same_rows(rows_of_spark(got, got.columns), exp, job.__name__)


def _coord(text, limit):
    if not isinstance(text, str) or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text.strip()):
        return None
    v = float(text.strip())
    return v if -limit <= v <= limit else None


def _tz(text):
    mt = re.fullmatch(r"([+-]?)(\d{1,2}):(\d{2})", text) if isinstance(text, str) else None
    if not mt:
        return None
    return (-1 if mt.group(1) == "-" else 1) * (int(mt.group(2)) * 60 + int(mt.group(3)))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_geo_extract(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    exp = []
    for m in msgs(folder_name):
        r0 = model.first_profile(m["doc"]) if m["value"] is not None and is_obj(m) else None
        if r0 is None:
            continue
        exp.append((m["partition"], m["offset"],
                    _norm(_coord(model.typed(r0, "location.coordinates.latitude", "string"), 90)),
                    _norm(_coord(model.typed(r0, "location.coordinates.longitude", "string"), 180)),
                    _tz(model.typed(r0, "location.timezone.offset", "string"))))
    got = payloads.geo_extract(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "geo_extract")


SECRETS = {"password", "salt", "md5", "sha1", "sha256"}


def _redact(doc):
    out = dict(doc)
    if isinstance(out.get("results"), list):
        res = []
        for e in out["results"]:
            if isinstance(e, dict) and isinstance(e.get("login"), dict):
                e = {**e, "login": {k: v for k, v in e["login"].items() if k not in SECRETS}}
            res.append(e)
        out["results"] = res
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_redact_login_secrets(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    exp = {}
    for m in msgs(folder_name):
        if m["value"] is None:
            continue
        exp[(m["partition"], m["offset"])] = _redact(m["doc"]) if is_obj(m) else None
    got = {(r.partition, r.offset): r for r in payloads.redact_login_secrets(spark, folder).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k].parsed == (e is not None), k
        if e is not None:
            assert json.loads(got[k].redacted) == e, k


def _drift(doc, known, path=""):
    found = set()
    if isinstance(doc, list):
        for x in doc:
            found |= _drift(x, known, path)
    elif isinstance(doc, dict):
        for k, v in doc.items():
            p = f"{path}.{k}" if path else k
            if p not in known:
                found.add(p)
            else:
                found |= _drift(v, known, p)
    return found


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_schema_drift_fields(spark, request, msgs, folder_name):
    from streamload.functions.json import leaf_paths
    folder = request.getfixturevalue(folder_name)
    known = {p for p, _ in leaf_paths(Inputs(spark, folder).schema)}
    stats = defaultdict(list)
    for m in msgs(folder_name):
        if m["value"] is not None and is_obj(m):
            for p in _drift(m["doc"], known):
                stats[p].append(_norm(m["timestamp"]))
    exp = [(p, len(ts), min(ts), max(ts)) for p, ts in stats.items()]
    got = payloads.schema_drift_fields(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "schema_drift_fields")


def _fits(v, node):
    if v is None:
        return True
    kind = node["type"] if isinstance(node, dict) else node
    if kind == "struct":
        return isinstance(v, dict) and all(_fits(v.get(f["name"]), f["type"]) for f in node["fields"])
    if kind == "array":
        return isinstance(v, list) and all(_fits(x, node["elementType"]) for x in v)
    if kind == "integer":
        return model.is_int32(v)
    return not isinstance(v, (dict, list))


def test_schema_version_parse(spark, sf001, msgs):
    rows = Inputs(spark, sf001).table("payload_schemas").collect()
    docs = [m["doc"] for m in msgs("sf001") if m["value"] is not None]
    exp = []
    for r in rows:
        schema = json.loads(r.schema_json)
        clean = sum(1 for d in docs if isinstance(d, dict) and _fits(d, schema))
        exp.append((r.schema_id, r.version, len(docs), clean, len(docs) - clean))
    got = payloads.schema_version_parse(spark, sf001)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "schema_version_parse")


def _first_bad(b):
    try:
        b.decode("utf-8")
        return None
    except UnicodeDecodeError as err:
        return err.start


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_utf8_jobs(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    bad = [(m["partition"], m["offset"], len(m["value"]), _first_bad(m["value"]))
           for m in msgs(folder_name) if m["value"] is not None and _first_bad(m["value"]) is not None]
    got = topic.invalid_utf8_records(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), bad, "invalid_utf8_records")
    dec = topic.decode_records_job(spark, folder)
    got = {(r.partition, r.offset): r for r in dec.collect()}
    for m in msgs(folder_name):
        r = got[(m["partition"], m["offset"])]
        assert r.value_text == m["text"]
        assert r.valid_utf8 == (m["value"] is None or _first_bad(m["value"]) is None)


def _loadable_rows(ms):
    return [m for m in ms if loadable(m)]


def _uuid_key(u):
    if u is None:
        return None
    k = u.strip().lower()
    return k or None


def _batches(spark, folder):
    seen = {}
    for b in Inputs(spark, folder).table("stream_batches").collect():
        seen[(b.batch_id, b.partition)] = b
    return list(seen.values())


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_quarantine_and_violations(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    ms = msgs(folder_name)
    quarantined = [(m["partition"], m["offset"], _norm(m["timestamp"]), m["text"], m["status"]) for m in ms
                   if m["status"] in ("malformed_json", "no_results")]
    got = payloads.quarantine_malformed(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), quarantined, "quarantine_malformed")
    per_day = Counter(utc_day(m["timestamp"]) for m in ms if m["value"] is not None)
    q = Counter((utc_day(m["timestamp"]), m["status"]) for m in ms if m["status"] in ("malformed_json", "no_results"))
    exp = [(d, r, n, round(n / per_day[d], 9)) for (d, r), n in q.items()]
    got = payloads.quarantine_reason_daily(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "quarantine_reason_daily")
    flat = [model.flatten_first(m["value"]) for m in ms if m["value"] is not None]
    limits = model.limits_of(Inputs(spark, folder).table("column_contract").collect())
    exp = []
    for f in flat:
        e = f["email"]
        f["email_domain"] = e.rsplit("@", 1)[1].lower() if e is not None and "@" in e and e.rsplit("@", 1)[1] else None
    for name in [*model.NAMES, "email_domain"]:
        limit = limits.get(name)
        if limit is None:
            continue
        lens = [len(f[name]) for f in flat if f[name] is not None]
        exp.append((name, limit, sum(1 for n in lens if n > limit), max(lens) if lens else None))
    got = payloads.contract_violation_counts(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "contract_violation_counts")
    uuid_re = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
    for check in (False, True):
        exp = []
        for m, f in zip([m for m in ms if m["value"] is not None], flat):
            bad = [name for name in model.NAMES
                   if f[name] is not None and ((limits.get(name) is not None and len(f[name]) > limits[name])
                                               or (check and name == "uuid" and not uuid_re.fullmatch(f[name])))]
            exp.append((m["partition"], m["offset"], not bad, tuple(bad)))
        got = payloads.enforce_table_contract(spark, folder, check_uuid=check)
        assert_same_rows(rows_of_spark(got, got.columns), exp, f"enforce_table_contract check_uuid={check}")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_uuid_sketches(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    keys = [(m, _uuid_key(model.typed(model.first_profile(m["doc"]), "login.uuid", "string")))
            for m in msgs(folder_name) if m["value"] is not None and is_obj(m)]
    keys = [(m, k) for m, k in keys if k is not None]
    n = len(keys)
    counts = Counter(k for _, k in keys)
    got = {r.uuid_key: r.n_messages for r in payloads.hot_uuid_detection(spark, folder).collect()}
    assert len(got) <= 10
    for k, c in counts.items():
        if c > n / 10:
            assert k in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n
    per_day = defaultdict(set)
    for m, k in keys:
        per_day[utc_day(m["timestamp"])].add(k)
    got = {r.day: r.n_distinct_est for r in payloads.approx_distinct_profiles_daily(spark, folder).collect()}
    assert set(got) == set(per_day)
    for d, s in per_day.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_payload_size_stats(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    sizes = defaultdict(list)
    for m in msgs(folder_name):
        if m["value"] is not None:
            sizes[utc_day(m["timestamp"])].append(len(m["value"]))
    got = {r.day: r for r in topic.payload_size_stats(spark, folder).collect()}
    assert set(got) == set(sizes)
    for d, s in sizes.items():
        r = got[d]
        s.sort()
        assert r.n_messages == len(s) and r.max_bytes == max(s)
        assert abs(r.mean_bytes - sum(s) / len(s)) < 1e-6
        rank = 0.99 * len(s)
        lo = sum(1 for x in s if x < r.p99_bytes)
        hi = sum(1 for x in s if x <= r.p99_bytes)
        assert lo - 0.01 * len(s) <= rank <= hi + 0.01 * len(s)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_parse_json(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.partition, r.offset): r for r in payloads.parse_json_job(spark, folder).collect()}
    ms = [m for m in msgs(folder_name) if m["value"] is not None]
    assert set(got) == {(m["partition"], m["offset"]) for m in ms}
    for m in ms:
        r = got[(m["partition"], m["offset"])]
        assert r.is_object == is_obj(m)
        if is_obj(m):
            r0 = model.first_profile(m["doc"])
            res = r.doc["results"] if r.doc is not None else None
            first = res[0] if res else None
            assert (first["email"] if first is not None else None) == model.typed(r0, "email", "string")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_set_aside_daily(spark, request, msgs, folder_name):
    folder = request.getfixturevalue(folder_name)
    ms = msgs(folder_name)
    per_day = Counter(utc_day(m["timestamp"]) for m in ms if m["value"] is not None)
    counts = Counter()
    for m in ms:
        d = utc_day(m["timestamp"])
        if m["status"] in ("malformed_json", "no_results"):
            counts[(d, "quarantine", m["status"])] += 1
        elif m["status"] == "rejected":
            for col in m["violations"]:
                counts[(d, "reject", col)] += 1
    exp = [(d, k, det, n, round(n / per_day[d], 9)) for (d, k, det), n in counts.items()]
    got = payloads.set_aside_daily(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), exp, "set_aside_daily")


def _years(born, as_of):
    leap = (as_of.year % 4 == 0 and as_of.year % 100 != 0) or as_of.year % 400 == 0
    bm, bd = (3, 1) if (born.month, born.day) == (2, 29) and not leap else (born.month, born.day)
    return as_of.year - born.year - (1 if (as_of.month, as_of.day) < (bm, bd) else 0)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_registration_before_birth(spark, request, msgs, folder_name):
    import datetime as _dt
    folder = request.getfixturevalue(folder_name)
    as_of = _dt.date(2026, 3, 16)
    exp = []
    for m in msgs(folder_name):
        r0 = model.first_profile(m["doc"]) if m["value"] is not None and is_obj(m) else None
        if r0 is None:
            continue
        born = model.instant(model.raw(r0, "dob.date"))
        reg = model.instant(model.raw(r0, "registered.date"))
        age = model.typed(r0, "registered.age", "int")
        implied = _years(reg.date(), as_of) if reg is not None else None
        issue = None
        if reg is not None and born is not None and reg < born:
            issue = "registered_before_birth"
        elif age is not None and implied is not None and abs(age - implied) > 1:
            issue = "registered_age_mismatch"
        if issue:
            exp.append((m["partition"], m["offset"], _profile_uuid_key(r0), born, reg, age, implied, issue))
    got = payloads.registration_before_birth(spark, folder)
    assert_same_rows(rows_of_spark(got, got.columns), [tuple(_norm(x) for x in e) for e in exp], "registration_before_birth")


def _profile_uuid_key(r0):
    return _uuid_key(model.typed(r0, "login.uuid", "string"))
