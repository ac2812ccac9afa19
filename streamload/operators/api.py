"""The producer's request log: outcomes, latencies and which responses become topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamload.functions.json import is_one_json_value
from streamload.functions.time import utc_date
from streamload.sinks.topic import HEADERS

PROFILE_TOPIC = "user-profiles"
TRACED_TOPIC = "user-profiles-traced"


def outcome(status) -> F.Column:
    return (F.when(status == 200, F.lit("ok")).when(status.isNotNull(), F.lit("http_error"))
            .otherwise(F.lit("no_response")))


def run_outcomes(fetches: DataFrame) -> DataFrame:
    """Per producer run and try: requests, successes, HTTP errors, missing responses and time span."""
    s = F.col("http_status")
    return fetches.groupBy("run_id", "try_number").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(s == 200).alias("n_ok"),
        F.count_if(s.isNotNull() & (s != 200)).alias("n_http_error"),
        F.count_if(s.isNull()).alias("n_no_response"),
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"))


def latency_percentiles(fetches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day and outcome: requests and approximate 50th, 95th and 99th percentile latency."""
    pct = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = fetches.groupBy(utc_date(F.col("requested_at")).alias("day"), outcome(F.col("http_status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_requests"), pct.alias("_p"))
    return agg.select("day", "outcome", "n_requests", *[F.col("_p")[i].cast("int").alias(n)
                                                          for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def publish_decision(fetches: DataFrame) -> DataFrame:
    """Each request with ``published`` and, for the others, the reason it was not published."""
    ok = F.col("http_status") == 200
    is_json = is_one_json_value(F.col("body"))
    reason = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
              .when(~ok, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
              .when(F.col("body").isNull(), F.lit("empty_body"))
              .when(~is_json, F.lit("not_json")))
    return fetches.withColumn("reason", reason).withColumn("published", F.col("reason").isNull())


def profile_records(fetches: DataFrame) -> DataFrame:
    """Unkeyed topic records for the successful JSON responses, request id carried as a header."""
    chosen = publish_decision(fetches).where("published")
    return chosen.select(
        "request_id", F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"),
        F.array(F.struct(F.lit("request_id").alias("key"),
                         F.col("request_id").cast("string").cast("binary").alias("value"))).cast(HEADERS).alias("headers"))
