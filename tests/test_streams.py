"""Streaming jobs over the stored topic table, checked against batch computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from streamload.plans.inputs import Inputs
from tests import payload_model as model


def _messages(spark, folder):
    seen = {}
    for r in Inputs(spark, folder).table("profile_records").collect():
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return list(seen.values())


def test_archive_rewrites_only_the_days_it_is_given(spark, sf0001, tmp_path):
    from streamload.functions.time import utc_date
    from streamload.operators import log

    path = str(tmp_path / "archive")
    records = Inputs(spark, sf0001).records
    first = log.archive(records, path)
    n = first.count()
    days = sorted(r[0] for r in first.select("event_date").distinct().collect())
    one_day = records.where(utc_date(F.col("timestamp")) == F.lit(days[0]))
    again = log.archive(one_day, path)
    assert again.count() == n
    assert again.select("topic", "partition", "offset").distinct().count() == n
