"""Topic records: one row per message, decoding, NULL filtering and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamload.functions.text import is_valid_utf8, utf8_text
from streamload.sources.tables import MESSAGE_KEY


def distinct_messages(records: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per message: rows equal in (topic, partition, offset) are copies of one record.

    Pass ``columns`` to project before the de-duplicating shuffle, so that only
    the columns a job needs (not whole payloads) cross the network.  The
    aggregation is partial on the map side, so copies landing in the same input
    split never leave it.  Records that were dealt out by message key as they
    were read (see ``spread``) are not shuffled again.
    """
    if columns is None:
        df = records
    else:
        extra = [c for c in columns if not (isinstance(c, str) and c in MESSAGE_KEY)]
        df = records.select(*MESSAGE_KEY, *extra)
    return df.dropDuplicates(MESSAGE_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid sequences as U+FFFD) plus a validity flag."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        (F.col("value").isNull() | is_valid_utf8(F.col("value"))).alias("valid_utf8"),
    )


def drop_null_values(records: DataFrame) -> DataFrame:
    """Drop records whose value is NULL; empty, blank and unparseable values pass."""
    return records.where(F.col("value").isNotNull())


def encode_records(df: DataFrame, value_columns: Sequence[str], key_column: str | None = None) -> DataFrame:
    """Topic records from rows: UTF-8 JSON of the value columns and an optional UTF-8 key.

    NULL fields are written as ``null``, timestamps as ISO-8601 text with an
    offset; a NULL key stays NULL.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in value_columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    key = F.col(key_column).cast("binary") if key_column else F.lit(None).cast("binary")
    return df.withColumn("key", key).withColumn("value", value.cast("binary"))


def value_hash(value: Column) -> Column:
    """SHA-256 of the value bytes: a compact, fixed-size identity for equal payloads."""
    return F.sha2(value, 256)


def spread(records: DataFrame, tasks: int | None) -> DataFrame:
    """Deal records out over ``tasks`` tasks by message key; None leaves them as the source splits them.

    For sources of few splits (a topic with three partitions, a file with one
    row group), which would otherwise parse everything in a handful of tasks.
    """
    return records.repartition(tasks, *MESSAGE_KEY) if tasks else records
