"""Deletion requests, republishing and value drift, compared with plain Python over the stored tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from streamload.operators.drift import value_drift
from streamload.plans import api
from tests import payload_model as model

FOLDERS = pytest.mark.parametrize("name", ["odd", "sf001"])
# Uuids made up for the test.
ANN, BOB = "0123456789abcdef0123456789abcdef", "aaaaaaaabbbbccccddddeeeeeeeeeeee"
ANN_GROUPED = "01234567-89AB-cdef-0123-456789abcdef"


def _person(uuid):
    digits = uuid.strip().lower().replace("-", "") if isinstance(uuid, str) else ""
    return digits if re.fullmatch("[0-9a-f]{32}", digits) else None


def _names(text, people):
    found = re.findall("(?=([0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))", (text or "").lower())
    return any(f.replace("-", "") in people for f in found)


def _erased(key, value, people):
    """Key, value as parsed JSON where it was rewritten, profiles erased, changed."""
    text, n, new = model.decode(value), 0, value
    doc = model.load(text) if text is not None else None
    if isinstance(doc, dict) and isinstance(doc.get("results"), list):
        kept = [p for p in doc["results"] if _person(model.raw(p, "login.uuid")) not in people]
        n = len(doc["results"]) - len(kept)
        if n:
            new = doc | {"results": kept}
            text = json.dumps(new, ensure_ascii=False)
    lost_value, lost_key = _names(text, people), _names(model.decode(key), people)
    return None if lost_key else key, None if lost_value else new, n, bool(n or lost_value or lost_key)


def test_republishing_again_adds_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "topic")
    first = api.republish_lost_responses(spark, odd, path).count()
    assert first and api.republish_lost_responses(spark, odd, path).count() == first


def _drift(rows):
    """Rows (day, value) of one column: day, rows, share of NULLs, drift."""
    days = defaultdict(Counter)
    for day, value in rows:
        days[day][value] += 1
    for day, mix in days.items():
        base = sum((days[d] for d in list(days) if timedelta(0) < day - d <= timedelta(7)), Counter())
        if base:
            n, b = mix.total(), base.total()
            yield day, n, mix[None] / n, sum(abs(mix[v] / n - base[v] / b) for v in mix.keys() | base.keys()) / 2


def test_drift_between_same_and_disjoint_mixes(spark):
    days = [(f"2024-01-0{d} 12:00:00", v) for d, mix in ((1, "aab"), (2, "aabaab"), (3, "ccc")) for v in mix]
    rows = spark.createDataFrame(days + [("2024-02-01 00:00:00", None)], "timestamp string, c string").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    assert {r.day.day: r.drift for r in value_drift(rows, ["c"]).collect()} == {2: 0.0, 3: 1.0}
