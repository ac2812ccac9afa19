"""Retries, fallback, batch folders, replay and topic publishing."""

import json

import pytest

from streamload.operators import api as api_ops
from streamload.plans import api
from streamload.plans.inputs import Inputs


def _rows(spark):
    return spark.createDataFrame([(i, f"u{i}") for i in range(50)], "id long, uuid string")


class Flaky:
    """Fails its first ``n`` calls after writing part of the batch."""

    def __init__(self, path, n):
        self.path, self.n, self.calls = path, n, 0

    def __call__(self, df):
        self.calls += 1
        if self.calls <= self.n:
            df.limit(10).write.mode("overwrite").parquet(self.path)
            raise OSError("sink down")
        df.write.mode("overwrite").parquet(self.path)


@pytest.mark.parametrize("folder_name", ["odd", "sf001"])
def test_profiles_publish(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    fetches = {}
    for r in Inputs(spark, folder).table("api_fetches").collect():
        fetches.setdefault(r.request_id, r)
    expected = {}
    for rid, r in fetches.items():
        if r.http_status == 200 and r.body is not None:
            try:
                expected[rid] = json.loads(r.body)
            except ValueError:
                pass
    got = api.topic_publish(spark, folder).collect()
    assert sorted(r.request_id for r in got) == sorted(expected)
    assert len({(r.partition, r.offset) for r in got}) == len(got)
    for r in got:
        assert r.topic == "user-profiles" and r.key is None
        assert json.loads(bytes(r.value).decode("utf-8")) == expected[r.request_id]


def test_unpublished_requests_have_reasons(spark, sf001):
    decided = api_ops.publish_decision(Inputs(spark, sf001).fetches).collect()
    for r in decided:
        assert r.published == (r.reason is None)
        if r.http_status is None:
            assert r.reason == "no_response"
