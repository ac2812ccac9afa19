"""Physical plans: one parse per record, no Python in the parse path, pruned and filtered scans."""

import re
from streamload.operators import  payloads
from streamload.operators.redact import redact_records
from streamload.plans import topic
from streamload.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _parses(plan: str) -> int:
    """How often every record is parsed; branches for records that the first parse flagged do not count."""
    branch = re.compile(r"CASE WHEN (?:(?!CASE WHEN|\bEND\b).)*\bEND\b", re.S)
    while branch.search(plan):
        plan = branch.sub("", plan)
    return plan.count("from_json(")


def test_classification_parses_once_without_python(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = _plan(inp.classified())
    assert _parses(plan) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flattening_shuffles_only_to_drop_copies(spark, sf001):
    inp = Inputs(spark, sf001)
    raw = inp.table("profile_records")
    plan = _plan(payloads.flatten_first(raw, inp.schema, inp.contract))
    assert plan.count("Exchange hashpartitioning") == 1
    assert _parses(plan) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    text = _formatted(spark, topic.topic_partition_stats(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("key:" not in s for s in schemas)


def test_offset_bounds_reach_the_scan(spark, sf001):
    text = _formatted(spark, topic.offset_range_read(spark, sf001, {0: (10, 50)}))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("offset" in line for line in pushed)


def test_redaction_reads_each_payload_once(spark):
    records = spark.range(3).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "cast('{}' || id AS binary) AS value")
    assert redact_records(records)._jdf.queryExecution().analyzed().toString().count("parse_json(") == 1
