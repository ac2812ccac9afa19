"""Jobs that parse payloads: projection, typing, quarantine, contract checks and payload health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.functions.json import first_element
from streamload.functions.time import utc_date
from streamload.operators import discovery, inspect, payloads, recovery
from streamload.operators.records import distinct_messages
from streamload.operators.redact import redact_records
from streamload.plans.inputs import Inputs
from streamload.sources.tables import load_all_schemas
from streamload.workspace import materialize, run_folder


def project_nested_job(spark: SparkSession, folder: str, path: str = "location.city") -> DataFrame:
    """The leaf at ``path`` of every profile of each message that has a results array."""
    inp = Inputs(spark, folder)
    return payloads.project_nested(inp.records, inp.schema, path).select("partition", "offset", "leaves")


def first_element_job(spark: SparkSession, folder: str, path: str = "email") -> DataFrame:
    """Element 0 of each message's leaves at ``path``, with the number of profiles."""
    nested = project_nested_job(spark, folder, path)
    return nested.select("partition", "offset", first_element(F.col("leaves")).alias("first"),
                         F.size("leaves").cast("int").alias("n_profiles"))


def flatten_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL message as one row of the target columns from its first profile."""
    inp = Inputs(spark, folder)
    return payloads.flatten_first(inp.records, inp.schema, inp.contract).select("partition", "offset", *inp.columns)


def flatten_all_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null profile of every envelope as a users-shaped row."""
    inp = Inputs(spark, folder)
    return payloads.flatten_all(inp.records, inp.schema, inp.contract).select("partition", "offset", "idx", *inp.columns)


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Street number and age of the first profile as 32-bit integers, NULL where not one."""
    inp = Inputs(spark, folder)
    return inspect.typed_integers(inp.records, inp.schema, inp.contract).select("partition", "offset", "street_number", "age")


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Date-of-birth text and the UTC instant it denotes (NULL unless exactly ISO-8601 with ms and offset)."""
    inp = Inputs(spark, folder)
    return inspect.birth_dates(inp.records, inp.schema).select("partition", "offset", "dob_text", "dob_date")


def postcode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes as text whether they arrive as JSON numbers or strings."""
    inp = Inputs(spark, folder)
    return inspect.postcodes(inp.records, inp.schema).select("partition", "offset", "postcode", "was_number")


def geo_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and time-zone offset of each first profile as numbers."""
    inp = Inputs(spark, folder)
    return inspect.geo(inp.records, inp.schema).select("partition", "offset", "latitude", "longitude", "tz_minutes")


def quarantine_malformed(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Unusable payloads with raw text, position and reason, written to their own folder and read back."""
    inp = Inputs(spark, folder)
    out = path or run_folder(spark, "quarantine")
    payloads.quarantined(inp.classified()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "raw_value", "reason")


def enforce_table_contract(spark: SparkSession, folder: str, check_uuid: bool = False,
                           rejects_path: str | None = None) -> DataFrame:
    """Pass/fail of every flattened row against the target's length limits (and optional UUID form).

    Rejected rows are written aside with their violations; the result lists
    every row with its verdict.
    """
    inp = Inputs(spark, folder)
    rows = payloads.flatten_first(inp.records, inp.schema, inp.contract)
    checked = materialize(rows.withColumn("violations", payloads.violations(inp.contract, check_uuid)).withColumn(
        "passed", F.size("violations") == 0))
    checked.where(~F.col("passed")).write.mode("errorifexists").parquet(rejects_path or run_folder(spark, "rejects"))
    return checked.select("partition", "offset", "passed", "violations")


def contract_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the target with a length limit: rows over the limit and the longest value seen.

    The optional ``email_domain`` column is included, derived from each
    flattened row's email as the load would derive it.
    """
    inp = Inputs(spark, folder, optional_columns=True)
    rows = payloads.flatten_first(inp.records, inp.schema, inp.contract)
    return inspect.length_violations(rows, inp.contract)


def _outcomes(rows: DataFrame, *outcome: Column) -> DataFrame:
    """Messages per day and outcome, with the day's ``total``: a window over as many rows as a day has outcomes."""
    counts = rows.groupBy("day", *outcome).agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.withColumn("total", F.sum("n_messages").over(Window.partitionBy("day")))


def quarantine_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per UTC day and reason, with their share of the day's non-NULL messages."""
    inp = Inputs(spark, folder)
    cl = inp.classified(raw_text=False).where(F.col("status") != payloads.NULL_VALUE).withColumn(
        "day", utc_date(F.col("timestamp")))
    counts = _outcomes(cl, F.col("status").alias("reason")).where(F.col("reason").isin(*payloads.QUARANTINE_REASONS))
    return counts.select("day", "reason", "n_messages", (F.col("n_messages") / F.col("total")).cast("double").alias("share"))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths seen in payloads that the declared schema lacks."""
    inp = Inputs(spark, folder)
    return inspect.drift_paths(inp.records, inp.schema).select("path", "n_messages", "first_seen", "last_seen")


def schema_version_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages each stored schema version types cleanly."""
    inp = Inputs(spark, folder)
    return inspect.schema_fit(inp.records, load_all_schemas(spark, folder)).select(
        "schema_id", "version", "n_messages", "n_clean", "n_corrupt")


def redact_login_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payloads rewritten without login secrets."""
    return redact_records(Inputs(spark, folder).records)


def hot_uuid_detection(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The uuids that flood the topic, with their message counts."""
    inp = Inputs(spark, folder)
    return inspect.frequent_keys(inspect.uuid_keys(inp.records, inp.schema), "uuid_key", k)


def approx_distinct_profiles_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per UTC day (HyperLogLog++, relative standard deviation ``rsd``)."""
    inp = Inputs(spark, folder)
    keys = inspect.uuid_keys(inp.records, inp.schema)
    return keys.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("uuid_key", rsd).cast("long").alias("n_distinct_est"))


def parse_json_job(spark: SparkSession, folder: str, version: int = 2) -> DataFrame:
    """Every non-NULL message typed with a stored payload schema version.

    ``doc`` is the typed envelope (NULL fields where a leaf is missing or of
    the wrong type), ``is_object`` whether the text is one JSON object and
    ``clean`` whether every leaf fit its type.
    """
    from streamload.functions.json import CORRUPT, is_json_object, parse_json
    from streamload.functions.text import utf8_text
    from streamload.sources.tables import load_schema

    schema = load_schema(spark, folder, version)
    recs = Inputs(spark, folder).records.where(F.col("value").isNotNull())
    text = utf8_text(F.col("value"))
    parsed = recs.select("topic", "partition", "offset", text.alias("_text")).withColumn(
        "_doc", parse_json(F.col("_text"), schema))
    out = parsed.select(
        "topic", "partition", "offset",
        F.col("_doc").dropFields(CORRUPT).alias("doc"),
        is_json_object(F.col("_text"), F.col("_doc")).alias("is_object"),
        (F.col("_doc").isNotNull() & F.col("_doc")[CORRUPT].isNull()).alias("clean"))
    return distinct_messages(out).select("partition", "offset", "doc", "is_object", "clean")


def set_aside_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: messages set aside, by reason (malformed_json, no_results) or by the column a reject broke.

    ``kind`` is ``quarantine`` or ``reject``; ``detail`` the reason or the
    violated column (a reject over two limits counts once per column);
    ``share`` is the count over the day's non-NULL messages.
    """
    inp = Inputs(spark, folder)
    cl = inp.classified(raw_text=False).where(F.col("status") != payloads.NULL_VALUE).withColumn(
        "day", utc_date(F.col("timestamp")))
    rejected = F.col("status") == payloads.REJECTED
    details = F.when(rejected, F.col("violations")).when(F.col("status").isin(*payloads.QUARANTINE_REASONS), F.array("status"))
    outcomes = _outcomes(cl, F.when(rejected, "reject").otherwise("quarantine").alias("kind"), details.alias("_details"))
    counts = outcomes.select("day", "kind", F.explode("_details").alias("detail"), "n_messages", "total").groupBy(
        "day", "kind", "detail", "total").agg(F.sum("n_messages").alias("n_messages"))
    return counts.select("day", "kind", "detail", "n_messages", (F.col("n_messages") / F.col("total")).cast("double").alias("share"))


def registration_before_birth(spark: SparkSession, folder: str, as_of: str = "2026-03-16") -> DataFrame:
    """First profiles registered before their birth, or with a registration age that disagrees with the date."""
    inp = Inputs(spark, folder)
    return inspect.registration_issues(inp.records, inp.schema, as_of)


def infer_payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that payloads hold, with the narrowest type that fits all its values."""
    return discovery.payload_fields(Inputs(spark, folder).records)


def nationality_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """First profiles on both topics whose country is not the usual one of their nationality code."""
    inp = Inputs(spark, folder)
    columns = ["topic", "partition", "offset", "value"]
    both = inp.records.select(*columns).unionByName(inp.table("traced_records").select(*columns))
    return inspect.unusual_countries(both, inp.schema, inp.contract)


def quarantine_reprocess(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Quarantined messages that load after all, appended to a users folder once; the others stay in quarantine."""
    inp = Inputs(spark, folder)
    out = path or run_folder(spark, "reprocessed")
    aside = materialize(payloads.quarantined(inp.classified()))
    users = recovery.append_new(recovery.recovered(aside, inp.schema, inp.contract), f"{out}/users")
    aside.join(users, ["partition", "offset"], "left_anti").write.parquet(run_folder(spark, "quarantine-left"))
    return users
