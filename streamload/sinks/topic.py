"""Publishing records to the profile topic.

With ``format="kafka"`` the records go through Spark's Kafka sink with the
producer settings below.  Any other format writes to a folder that stands in
for the topic: records get a partition and the next free offsets of that
partition, and are appended in one job, so each appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.operators.ordered import global_rank
from streamload.workspace import exists

# Producer settings: acknowledgement by all replicas, 3 retries, gzip, 16 KiB batches,
# 5 ms linger and one request in flight per connection.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
}

HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

TOPIC_FOLDER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()), T.StructField("headers", HEADERS),
])


def publish(records: DataFrame, topic: str, path: str | None = None, fmt: str = "kafka",
            options: dict[str, str] | None = None, partitions: int = 3) -> None:
    """Publish ``key``, ``value`` (and optional ``headers``) columns as records of ``topic``."""
    cols = ["key", "value"] + (["headers"] if "headers" in records.columns else [])
    out = records.select(*cols)
    if fmt == "kafka":
        opts = {**PRODUCER_OPTIONS, **(options or {}), "topic": topic}
        out.write.format("kafka").options(**opts).save()
        return
    spark = records.sparkSession
    start = _next_offsets(spark, path, topic, fmt)
    part = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("value"), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    # Offsets are numbered in parallel: per partition, by hash bucket, then by value.
    placed = out.withColumn("partition", part).withColumn("_ob", F.pmod(F.xxhash64("value"), F.lit(1024)))
    ranked = global_rank(placed, ["partition"], "_ob", ["value"], out="_rank")
    ranked = ranked.join(start, "partition", "left")
    if "headers" not in ranked.columns:
        ranked = ranked.withColumn("headers", F.lit(None).cast(HEADERS))
    rows = ranked.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.coalesce(F.col("_next"), F.lit(0)) + F.col("_rank") - 1).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "headers")
    rows.write.mode("append").format(fmt).save(path)


def _next_offsets(spark: SparkSession, path: str, topic: str, fmt: str) -> DataFrame:
    """First free offset of each partition of a topic folder (one row per partition)."""
    if not exists(spark, path):
        return spark.createDataFrame([], "partition int, _next long")
    existing = spark.read.format(fmt).schema(TOPIC_FOLDER_SCHEMA).load(path).where(F.col("topic") == topic)
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))


def read_topic_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(TOPIC_FOLDER_SCHEMA).load(path)


def header(name: str):
    """The value of header ``name`` of a record as text."""
    return F.element_at(F.filter(F.col("headers"), lambda h: h["key"] == name), 1)["value"].cast("string")
