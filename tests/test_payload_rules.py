"""The Spark classifier and flattener against the plain-Python model, message by message."""

import pytest

from streamload.operators import payloads
from streamload.plans.inputs import Inputs
from tests import payload_model as model
from tests.compare import _norm


def _messages(spark, folder):
    rows = Inputs(spark, folder).table("profile_records").select("topic", "partition", "offset", "value").collect()
    return {(r.topic, r.partition, r.offset): r.value for r in rows}


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_classification_matches_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    inp = Inputs(spark, folder)
    got = {(r.topic, r.partition, r.offset): r for r in inp.classified().collect()}
    msgs = _messages(spark, folder)
    limits = model.limits_of(inp.table("column_contract").collect())
    assert set(got) == set(msgs)
    wrong = []
    for key, value in msgs.items():
        status, bad, cols = model.classify(value, limits)
        row = got[key]
        if row.status != status:
            wrong.append((key, status, row.status, model.decode(value)[:80] if value is not None else None))
            continue
        if status in ("loadable", "rejected"):
            if list(row.violations) != bad:
                wrong.append((key, "violations", bad, row.violations))
            for name in model.NAMES:
                if _norm(row[name]) != _norm(cols[name]):
                    wrong.append((key, name, cols[name], row[name]))
    assert not wrong, wrong[:10]


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_flatten_first_matches_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    inp = Inputs(spark, folder)
    got = {(r.topic, r.partition, r.offset): r for r in payloads.flatten_first(inp.records, inp.schema, inp.contract).collect()}
    msgs = {k: v for k, v in _messages(spark, folder).items() if v is not None}
    assert set(got) == set(msgs)
    wrong = []
    for key, value in msgs.items():
        cols = model.flatten_first(value)
        for name in model.NAMES:
            if _norm(got[key][name]) != _norm(cols[name]):
                wrong.append((key, name, cols[name], got[key][name]))
    assert not wrong, wrong[:10]
