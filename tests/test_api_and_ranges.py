"""Latency percentiles, bounded log slices and the HTTP fetch operator."""

from collections import defaultdict

import pytest

from streamload.plans import api, topic
from streamload.plans.inputs import Inputs
from streamload.sources.http import fetch
from tests.compare import _norm


def _within_rank(values, got, q, n):
    lo = sum(1 for x in values if x < got)
    hi = sum(1 for x in values if x <= got)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_latency_percentiles(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    seen = {}
    for r in Inputs(spark, folder).table("api_fetches").collect():
        seen.setdefault(r.request_id, r)
    groups = defaultdict(list)
    for r in seen.values():
        outcome = "ok" if r.http_status == 200 else ("no_response" if r.http_status is None else "http_error")
        groups[(_norm(r.requested_at).date(), outcome)].append(r.elapsed_ms)
    got = {(r.day, r.outcome): r for r in api.api_latency_percentiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        r = got[k]
        assert r.n_requests == len(vals)
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            assert _within_rank(vals, v, q, len(vals)), (k, q, v)


def test_offset_range_read_bounds(spark, sf001):
    msgs = {}
    for r in Inputs(spark, sf001).table("profile_records").collect():
        msgs.setdefault((r.topic, r.partition, r.offset), r)
    bounds = {0: (10, 50), 2: (0, 5)}
    got = sorted((r.partition, r.offset) for r in topic.offset_range_read(spark, sf001, bounds).collect())
    exp = sorted((p, o) for (_, p, o) in msgs
                 if p not in bounds or bounds[p][0] <= o < bounds[p][1])
    assert got == exp


def test_fetch_returns_one_row_per_request(spark):
    # Made-up requests; the transport answers without any network.
    reqs = spark.createDataFrame([(i, f"http://api.invalid/?results={i}") for i in range(20)], "request_id long, url string")

    def transport(request, timeout):
        if request["request_id"] % 5 == 0:
            return None, None, f"read timeout after {int(timeout * 1000)} ms"
        if request["request_id"] % 7 == 0:
            return 503, "<html>busy</html>", "HTTP 503"
        return 200, '{"results": []}', None

    got = {r.request_id: r for r in fetch(reqs.repartition(3), transport=transport, timeout=2.0).collect()}
    assert sorted(got) == list(range(20))
    assert got[5].http_status is None and got[5].error == "read timeout after 2000 ms"
    assert got[7].http_status == 503 and got[7].error == "HTTP 503"
    assert got[1].http_status == 200 and got[1].error is None and got[1].elapsed_ms >= 0
