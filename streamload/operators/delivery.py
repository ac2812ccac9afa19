"""From API response to topic to users table: what was lost or repeated on the way, and how long it took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamload.functions.json import is_one_json_value
from streamload.functions.time import utc_date
from streamload.operators.api import profile_records
from streamload.operators.percentiles import exact_percentiles
from streamload.operators.ranges import assign_ranges
from streamload.operators.records import distinct_messages
from streamload.sources.tables import MESSAGE_KEY


def publish_latency(fetches: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day, how many milliseconds after the end of its response a request's first message was stamped."""
    first = messages.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min("timestamp").alias("_sent"))
    ended = F.unix_micros("requested_at") + F.col("elapsed_ms").cast("long") * 1000
    waits = fetches.select("request_id", utc_date(F.col("requested_at")).alias("day"), ended.alias("_ended")).join(first, "request_id").select(
        "day", F.floor((F.unix_micros("_sent") - F.col("_ended")) / 1000).alias("ms"))
    return exact_percentiles(waits, "day", "ms", [50, 95, 99]).select(
        "day", F.col("n").alias("n_published"), *[F.col(c).alias(f"{c}_ms") for c in ("p50", "p95", "p99", "max")])


def publish_mismatches(fetches: DataFrame, messages: DataFrame) -> DataFrame:
    """Requests whose messages are not as many as they should be: one for a good response, none for any other."""
    sent = distinct_messages(messages.where(F.col("request_id").isNotNull()), ["request_id"]).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_messages"))
    good = F.coalesce((F.col("http_status") == 200) & is_one_json_value(F.col("body")), F.lit(False))
    due = fetches.select("request_id", "requested_at", good.cast("int").alias("expected"))
    both = due.join(sent, "request_id", "full").select(
        "request_id", "requested_at", F.coalesce("expected", F.lit(0)).alias("expected"), F.coalesce("n_messages", F.lit(0)).alias("n_messages"))
    return both.where("expected != n_messages")


def lost_responses(fetches: DataFrame, sent: DataFrame) -> DataFrame:
    """Topic records for the good responses whose ``request_id`` is not among ``sent``."""
    known = sent.where(F.col("request_id").isNotNull()).select("request_id").distinct()
    return profile_records(fetches).join(known, "request_id", "left_anti")


def freshness(loaded: DataFrame, batches: DataFrame) -> DataFrame:
    """Per UTC day of commit, how many seconds after its own time a loaded message reached the table.

    Where several written batches hold a message, the first commit counts.
    """
    written = assign_ranges(loaded.select(*MESSAGE_KEY, "timestamp"), batches.where("written"), keep=["committed_at"])
    first = written.groupBy(*MESSAGE_KEY, "timestamp").agg(F.min("committed_at").alias("_at"))
    delays = first.select(utc_date(F.col("_at")).alias("day"), F.floor((F.unix_micros("_at") - F.unix_micros("timestamp")) / 1_000_000).alias("s"))
    return exact_percentiles(delays, "day", "s", [50, 95, 99]).select(
        "day", F.col("n").alias("n_loaded"), *[F.col(c).alias(f"{c}_s") for c in ("p50", "p95", "p99", "max")])
