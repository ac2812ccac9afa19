"""Jobs over the producer's request log, and the producer job itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.operators import api, delivery
from streamload.plans.inputs import Inputs
from streamload.sinks.topic import header, publish, read_topic_folder
from streamload.workspace import exists, run_folder


def api_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer run and try: how many requests succeeded, failed or got no response."""
    return api.run_outcomes(Inputs(spark, folder).fetches)


def api_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles per UTC day and outcome."""
    return api.latency_percentiles(Inputs(spark, folder).fetches)


def publish_profiles(spark: SparkSession, folder: str, topic_path: str, fmt: str = "parquet",
                     report_path: str | None = None) -> None:
    """Producer job: publish each successful JSON response once; report the requests left out."""
    fetches = Inputs(spark, folder).fetches
    publish(api.profile_records(fetches), api.PROFILE_TOPIC, path=topic_path, fmt=fmt)
    if report_path:
        (api.publish_decision(fetches).where(~F.col("published"))
         .select("request_id", "run_id", "try_number", "http_status", "reason")
         .write.mode("errorifexists").parquet(report_path))


def _published(spark: SparkSession, folder: str) -> DataFrame:
    topic_path = run_folder(spark, "profile-topic")
    publish_profiles(spark, folder, topic_path, report_path=f"{topic_path}-unpublished")
    return read_topic_folder(spark, topic_path).withColumn("request_id", header("request_id").cast("long"))


def profiles_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The records the producer published, read back from the topic."""
    return _published(spark, folder).select("request_id", "topic", "key", "value")


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Published records read back from the topic with the partition and offset it assigned."""
    return _published(spark, folder).select("request_id", "topic", "key", "value", "partition", "offset")


def publish_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how long API responses took to reach the topic."""
    inp = Inputs(spark, folder)
    return delivery.publish_latency(inp.fetches, inp.table("traced_records"))


def publish_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose responses were lost, published twice or should not have been published."""
    inp = Inputs(spark, folder)
    return delivery.publish_mismatches(inp.fetches, inp.table("traced_records"))


def republish_lost_responses(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Publish the good responses that no message carries, and list what was published that way.

    Each record carries its request id as a header.  Requests already under
    ``topic_path`` are not published again, so the job may be run at any time,
    also after a crash that left only some of its records there.
    """
    inp = Inputs(spark, folder)
    path = topic_path or run_folder(spark, "republished")
    request = header("request_id").cast("long").alias("request_id")
    sent = inp.table("traced_records").select("request_id")
    if exists(spark, path):
        sent = sent.unionByName(read_topic_folder(spark, path).select(request))
    publish(delivery.lost_responses(inp.fetches, sent), api.TRACED_TOPIC, path=path, fmt="parquet")
    return read_topic_folder(spark, path).select(request, "topic", "key", "value")


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.
API_FETCH_OUTCOMES_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM api_fetches)
SELECT run_id, try_number, count(*) AS n_requests,
       count(*) FILTER (WHERE http_status = 200) AS n_ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS n_http_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_response,
       min(requested_at) AS started_at, max(requested_at) AS ended_at
FROM f GROUP BY run_id, try_number
"""


def unpublished_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the producer left off the topic, with the reason: no response, an HTTP error, or a body that is not JSON."""
    decided = api.publish_decision(Inputs(spark, folder).fetches)
    return decided.where(~F.col("published")).select("request_id", "run_id", "try_number", "http_status", "reason")


UNPUBLISHED_REQUESTS_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM api_fetches)
SELECT request_id, run_id, try_number, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_status_' || CAST(http_status AS VARCHAR)
            WHEN body IS NULL THEN 'empty_body'
            ELSE 'not_json' END AS reason
FROM f WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)
"""


PUBLISH_LATENCY_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM api_fetches),
     m AS (SELECT request_id, min("timestamp") AS sent FROM traced_records WHERE request_id IS NOT NULL GROUP BY 1),
     l AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
                  CAST(floor((epoch_us(sent) - epoch_us(requested_at) - elapsed_ms * 1000) / 1000.0) AS BIGINT) AS ms FROM f JOIN m USING (request_id)),
     r AS (SELECT day, ms, count(*) OVER (PARTITION BY day ORDER BY ms) * 100 AS upto, count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, count(*) AS n_published, min(ms) FILTER (WHERE upto >= 50 * n) AS p50_ms, min(ms) FILTER (WHERE upto >= 95 * n) AS p95_ms,
       min(ms) FILTER (WHERE upto >= 99 * n) AS p99_ms, max(ms) AS max_ms
FROM r GROUP BY day
"""

PUBLISH_RECONCILIATION_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM api_fetches),
     m AS (SELECT request_id, count(DISTINCT (topic, "partition", "offset")) AS n FROM traced_records WHERE request_id IS NOT NULL GROUP BY 1),
     e AS (SELECT request_id, requested_at, CAST(coalesce(http_status = 200 AND json_valid(body), false) AS INTEGER) AS expected FROM f)
SELECT request_id, requested_at, coalesce(expected, 0) AS expected, coalesce(n, 0) AS n_messages
FROM e FULL JOIN m USING (request_id) WHERE coalesce(expected, 0) <> coalesce(n, 0)
"""

REPUBLISH_LOST_RESPONSES_SQL = """
WITH f AS (SELECT DISTINCT ON (request_id) * FROM api_fetches)
SELECT request_id, 'user-profiles-traced' AS topic, CAST(NULL AS BLOB) AS key, encode(body) AS value
FROM f ANTI JOIN traced_records USING (request_id) WHERE http_status = 200 AND json_valid(body)
"""
