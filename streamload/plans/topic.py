"""Jobs about the topic log itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamload.operators import log
from streamload.operators.records import decode_records, distinct_messages, drop_null_values
from streamload.plans.inputs import Inputs
from streamload.workspace import run_folder


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Record count, NULL values, offset and time bounds and payload bytes of each partition."""
    return log.partition_stats(Inputs(spark, folder).records)


def decode_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with key and value decoded as UTF-8 text and a validity flag."""
    return decode_records(distinct_messages(Inputs(spark, folder).records))


def drop_null_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is not NULL, unchanged."""
    msgs = distinct_messages(drop_null_values(Inputs(spark, folder).records), ["value"])
    return msgs.select("partition", "offset", "value")


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return log.offset_gaps(Inputs(spark, folder).records)


def late_records(spark: SparkSession, folder: str, threshold_seconds: int = 600) -> DataFrame:
    """Records well behind the newest timestamp seen at lower offsets of their partition."""
    return log.late_records(Inputs(spark, folder).records, threshold_seconds)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records beyond the consumer's commit log and the age of the oldest."""
    inp = Inputs(spark, folder)
    return log.consumer_lag(inp.records, inp.batches)


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The records a restarted consumer must process next: those outside every committed range."""
    inp = Inputs(spark, folder)
    return log.uncommitted(inp.records, inp.batches).select("partition", "offset", "timestamp", "value")


def offset_range_read(spark: SparkSession, folder: str, bounds: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """A bounded slice of the log: per partition, offsets from start (inclusive) to end (exclusive)."""
    return log.offset_range(Inputs(spark, folder).records, bounds)


def redelivery_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how many messages repeat an earlier message's exact value."""
    return log.redelivery_rate(Inputs(spark, folder).records)


def payload_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, count, mean, largest and 99th percentile size of message values."""
    return log.payload_sizes(Inputs(spark, folder).records)


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is not valid UTF-8, with the position of the first bad byte."""
    return log.invalid_utf8(Inputs(spark, folder).records)


def raw_topic_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The raw log landed as Parquet partitioned by UTC event date, read back."""
    return log.archive(Inputs(spark, folder).records, path or run_folder(spark, "raw-topic-archive"))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.
_MESSAGES = """WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM profile_records)"""

TOPIC_PARTITION_STATS_SQL = _MESSAGES + """
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM m GROUP BY topic, "partition"
"""

DROP_NULL_VALUES_SQL = _MESSAGES + """
SELECT "partition", "offset", value FROM m WHERE value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT "partition", "offset" FROM profile_records),
     n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM p)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_RECORDS_SQL = _MESSAGES + """,
     s AS (SELECT "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM m)
SELECT "partition", "offset", "timestamp", max_before,
       CAST(floor((epoch_us(max_before) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM s WHERE epoch_us(max_before) - epoch_us("timestamp") > 600 * 1000000
"""

_BATCHES = """b AS (SELECT DISTINCT ON (batch_id, "partition") * FROM stream_batches)"""

CONSUMER_LAG_SQL = _MESSAGES + ", " + _BATCHES + """,
     u AS (SELECT m.* FROM m WHERE NOT EXISTS (
             SELECT 1 FROM b WHERE b."partition" = m."partition" AND m."offset" >= b.start_offset AND m."offset" < b.end_offset)),
     parts AS (SELECT DISTINCT "partition" FROM m)
SELECT parts."partition",
       (SELECT count(*) FROM u WHERE u."partition" = parts."partition") AS n_uncommitted,
       (SELECT max(end_offset) FROM b WHERE b."partition" = parts."partition") AS committed_end,
       (SELECT min("timestamp") FROM u WHERE u."partition" = parts."partition") AS oldest_uncommitted
FROM parts
"""

CHECKPOINT_RESUME_SQL = _MESSAGES + ", " + _BATCHES + """
SELECT "partition", "offset", "timestamp", value FROM m WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b."partition" = m."partition" AND m."offset" >= b.start_offset AND m."offset" < b.end_offset)
"""

OFFSET_RANGE_READ_SQL = _MESSAGES + """
SELECT "partition", "offset", "timestamp", value FROM m
"""

REDELIVERY_RATE_DAILY_SQL = _MESSAGES + """,
     v AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS k
           FROM m WHERE value IS NOT NULL)
SELECT day, count(*) AS n_messages, count(*) FILTER (WHERE k > 1) AS n_redelivered,
       CAST(count(*) FILTER (WHERE k > 1) AS DOUBLE) / count(*) AS rate
FROM v GROUP BY day
"""

RAW_TOPIC_ARCHIVE_SQL = _MESSAGES + """
SELECT topic, "partition", "offset", key, value, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM m
"""
