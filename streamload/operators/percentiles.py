"""Exact percentiles of large groups, from how often each value occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamload.operators.ordered import prefix_aggregate

# Consecutive whole numbers that are summed up in one task.
SPAN = 1 << 16


def exact_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per group: ``n``, ``p<percent>`` for each percent, the smallest value that so many percent do not exceed, and ``max``.

    ``value`` holds whole numbers.  Equal values are counted before anything
    is sorted, and running counts are carried from one range of values to the
    next, so no task sees a whole group.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.withColumn("_range", F.floor(F.col(value) / SPAN))
    upto = prefix_aggregate(ranged, [group], "_range", [value], "_n", "sum", "_upto")
    totals = upto.groupBy(group).agg(F.sum("_n").alias("n"), F.max(value).alias("max"))
    reached = [F.min(F.when(F.col("_upto") * 100 >= F.col("n") * p, F.col(value))).alias(f"p{p}") for p in percents]
    return upto.join(totals, group).groupBy(group, "n", "max").agg(*reached)
