"""Analyses of the topic log itself: partitions, offsets, lateness, redeliveries, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.time import utc_date
from streamload.operators.ordered import neighbour, offset_bucket, prefix_aggregate
from streamload.operators.ranges import assign_ranges
from streamload.operators.records import distinct_messages, value_hash


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, NULL values, offset and time bounds, payload bytes."""
    msgs = distinct_messages(records, ["timestamp", F.octet_length("value").alias("_bytes")])
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_bytes").isNull()).alias("n_null_values"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between two present offsets of a partition."""
    present = records.select("partition", "offset").distinct().withColumn("_b", offset_bucket(F.col("offset")))
    nxt = neighbour(present, ["partition"], "_b", ["offset"], F.col("offset"), "_next", direction="next")
    return nxt.where(F.col("_next") > F.col("offset") + 1).select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("n_missing"),
    )


def late_records(records: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Records whose timestamp trails the newest timestamp at lower offsets by more than the threshold."""
    msgs = distinct_messages(records, ["timestamp"]).withColumn("_b", offset_bucket(F.col("offset")))
    scanned = prefix_aggregate(msgs, ["topic", "partition"], "_b", ["offset"], "timestamp", "max",
                               "max_before", include_current=False)
    lag_us = F.unix_micros("max_before") - F.unix_micros("timestamp")
    return scanned.where(lag_us > F.lit(threshold_seconds * 1_000_000)).select(
        "partition", "offset", "timestamp", "max_before",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def uncommitted(records: DataFrame, batches: DataFrame, columns=("timestamp", "value")) -> DataFrame:
    """Messages whose offset lies in no committed range of their partition."""
    msgs = distinct_messages(records, list(columns))
    return assign_ranges(msgs, batches, keep=[], how="left_anti")


def consumer_lag(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Per partition: records beyond the commit log, the committed end and the oldest waiting record."""
    msgs = distinct_messages(records, ["timestamp"])
    waiting = (assign_ranges(msgs, batches, keep=[], how="left_anti")
               .groupBy("partition").agg(F.count(F.lit(1)).alias("n_uncommitted"),
                                         F.min("timestamp").alias("oldest_uncommitted")))
    ends = batches.groupBy("partition").agg(F.max("end_offset").alias("committed_end"))
    parts = msgs.select("partition").distinct()
    return (parts.join(waiting, "partition", "left").join(ends, "partition", "left")
            .select("partition", F.coalesce("n_uncommitted", F.lit(0)).cast("long").alias("n_uncommitted"),
                    "committed_end", "oldest_uncommitted"))


def offset_range(records: DataFrame, bounds: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Messages with start <= offset < end in their partition; unbounded partitions are read whole.

    The bounds become a filter on the scan, so Parquet statistics skip row
    groups outside the slice.
    """
    cond = F.lit(True)
    if bounds:
        inside = None
        for p, (start, end) in sorted(bounds.items()):
            c = (F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end)
            inside = c if inside is None else (inside | c)
        cond = inside | ~F.col("partition").isin(*bounds.keys())
    return distinct_messages(records.where(cond), ["timestamp", "value"]).select("partition", "offset", "timestamp", "value")


def redelivery_rate(records: DataFrame) -> DataFrame:
    """Per UTC day: messages, those repeating an earlier message's exact value, and their share.

    Values are compared by SHA-256, so only 64 characters per message cross
    the network.  One pass counts messages per (value, day) with the day's
    earliest copy; a value's first copy overall is the earliest of its days,
    found over that small table (a value repeated millions of times has one
    row per day there, not one per copy).  Every other copy is a redelivery.
    """
    from pyspark.sql import Window

    msgs = distinct_messages(records.where(F.col("value").isNotNull()),
                             ["timestamp", value_hash(F.col("value")).alias("_h")])
    per_value_day = msgs.groupBy("_h", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))
    overall = F.min("_first").over(Window.partitionBy("_h"))
    flagged = per_value_day.withColumn("_has_first", (F.col("_first") == overall).cast("int"))
    out = flagged.groupBy("day").agg(F.sum("_n").alias("n_messages"), F.sum("_has_first").alias("_n_first"))
    out = out.withColumn("n_redelivered", (F.col("n_messages") - F.col("_n_first")).cast("long"))
    return out.select("day", F.col("n_messages").cast("long").alias("n_messages"), "n_redelivered",
                      (F.col("n_redelivered") / F.col("n_messages")).cast("double").alias("rate"))


def payload_sizes(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: count, mean, largest and approximate 99th percentile of value sizes in bytes.

    ``percentile_approx`` with ``accuracy`` a guarantees a rank error of at
    most n / a, well inside 1 % for the default.
    """
    msgs = distinct_messages(records.where(F.col("value").isNotNull()),
                             ["timestamp", F.octet_length("value").alias("_size")])
    return msgs.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("_size").cast("double").alias("mean_bytes"),
        F.max("_size").cast("int").alias("max_bytes"),
        F.percentile_approx("_size", 0.99, accuracy).cast("int").alias("p99_bytes"),
    )


def _first_invalid_byte(values):
    import pandas as pd

    def pos(b):
        if b is None:
            return None
        try:
            bytes(b).decode("utf-8")
            return None
        except UnicodeDecodeError as err:
            return err.start

    return pd.Series([pos(b) for b in values], dtype="Int32")


first_invalid_byte = F.pandas_udf(_first_invalid_byte, T.IntegerType())
first_invalid_byte.__doc__ = "0-based position of the first byte that starts an invalid UTF-8 sequence."


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose value bytes are not valid UTF-8, with the position of the first bad byte.

    Validity is tested inside the JVM; only the rare invalid values are handed
    to the Python helper that locates the bad byte.
    """
    bad = records.where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    msgs = distinct_messages(bad, ["value"])
    return msgs.select("partition", "offset", F.octet_length("value").cast("int").alias("byte_length"),
                       first_invalid_byte(F.col("value")).alias("first_bad_byte"))


def archive(records: DataFrame, path: str) -> DataFrame:
    """Write the raw log as Parquet partitioned by UTC ``event_date``; rewriting a day replaces only that day.

    Returns the archive as read back.
    """
    msgs = distinct_messages(records, ["key", "value", "timestamp"])
    out = msgs.select("topic", "partition", "offset", "key", "value", "timestamp",
                      utc_date(F.col("timestamp")).alias("event_date"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date").parquet(path))
    return out.sparkSession.read.parquet(path).select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.col("event_date").cast("date"))
