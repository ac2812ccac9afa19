"""Stored inputs: Parquet tables by name, payload schemas and the target column contract."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamload.functions.json import schema_from_document

# Kafka's source columns, as the stream source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_KEY = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ColumnSpec:
    """One column of the target table: where its value comes from and its limit."""

    position: int
    name: str
    source_path: str | None
    data_type: str
    max_length: int | None
    optional: bool


# Configuration tables already read, per Spark application and path.
_CONFIG: dict = {}


def _config_rows(spark: SparkSession, folder: str, name: str):
    """Rows of a small, fixed configuration table, read once per application."""
    key = (spark.sparkContext.applicationId, table_path(folder, name))
    if key not in _CONFIG:
        _CONFIG[key] = read_table(spark, folder, name).collect()
    return _CONFIG[key]


def load_contract(spark: SparkSession, folder: str, include_optional: bool = False) -> list[ColumnSpec]:
    """The target table's columns in position order.

    The contract is a small, fixed configuration table, so it is read once on
    the driver.  Optional derived columns are left out unless asked for.
    """
    rows = sorted(_config_rows(spark, folder, "column_contract"), key=lambda r: r["position"])
    specs = [
        ColumnSpec(r["position"], r["column_name"], r["source_path"], r["data_type"], r["max_length"], bool(r["optional"]))
        for r in rows
    ]
    return [s for s in specs if include_optional or not s.optional]


def load_schema_document(spark: SparkSession, folder: str, version: int) -> str:
    """The payload schema document of one stored version."""
    rows = [r for r in _config_rows(spark, folder, "payload_schemas") if r["version"] == version]
    if not rows:
        raise KeyError(f"no payload schema with version {version}")
    return rows[0]["schema_json"]


def load_schema(spark: SparkSession, folder: str, version: int = 2) -> T.StructType:
    return schema_from_document(load_schema_document(spark, folder, version))


def load_all_schemas(spark: SparkSession, folder: str) -> list[tuple[int, int, T.StructType]]:
    """(schema_id, version, schema) of every stored payload schema."""
    rows = _config_rows(spark, folder, "payload_schemas")
    return sorted(((r["schema_id"], r["version"], schema_from_document(r["schema_json"])) for r in rows),
                  key=lambda x: (x[0], x[1]))
