"""Shared access to the stored inputs of a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from streamload.operators import payloads
from streamload.operators.records import spread
from streamload.sources.tables import ColumnSpec, load_contract, load_schema, read_table


class Inputs:
    """The tables of one folder, with the payload schema and column contract loaded once."""

    def __init__(self, spark: SparkSession, folder: str, schema_version: int = 2, optional_columns: bool = False):
        self.spark = spark
        self.folder = folder
        self.schema_version = schema_version
        self.optional_columns = optional_columns

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def records(self) -> DataFrame:
        """The topic log, dealt over as many tasks as the session's ``spark.streamload.parseTasks`` says, if set."""
        tasks = self.spark.conf.get("spark.streamload.parseTasks", "0")
        return spread(self.table("profile_records"), int(tasks))

    @property
    def loaded_users(self) -> DataFrame:
        return self.table("loaded_users")

    @property
    def batches(self) -> DataFrame:
        """The micro-batch commit log, one row per (batch_id, partition)."""
        return self.table("stream_batches").dropDuplicates(["batch_id", "partition"])

    @property
    def fetches(self) -> DataFrame:
        """The producer's request log, one row per request."""
        return self.table("api_fetches").dropDuplicates(["request_id"])

    @cached_property
    def schema(self):
        return load_schema(self.spark, self.folder, self.schema_version)

    @cached_property
    def contract(self) -> list[ColumnSpec]:
        return load_contract(self.spark, self.folder, include_optional=self.optional_columns)

    @property
    def columns(self) -> list[str]:
        return payloads.column_names(self.contract)

    def classified(self, check_uuid: bool = False, **kw) -> DataFrame:
        return payloads.classify(self.records, self.schema, self.contract, check_uuid=check_uuid, **kw)

    def loadable(self) -> DataFrame:
        return payloads.loadable_rows(self.classified(raw_text=False))
