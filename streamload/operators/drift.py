"""How far the mix of values in each column moves from day to day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.functions.time import utc_date
from streamload.workspace import materialize


def _as_text(rows: DataFrame, column: str) -> Column:
    moment = isinstance(rows.schema[column].dataType, T.TimestampType)
    return (F.unix_micros(column) if moment else F.col(column)).cast("string")


def value_drift(rows: DataFrame, columns: Sequence[str], days: int = 7) -> DataFrame:
    """Per UTC day and column: rows, share of NULLs, and distance of the day's values from those of the ``days`` before.

    The distance is half the sum of differences between the shares of each
    value, from 0 for the same mix to 1 for nothing in common.  That is one
    less the shares that both have, so only the values of the day itself are
    looked up in the days before.  NULL is a value like any other.  Days
    without rows in the days before are left out.

    Rows are reduced to one count per day and value before anything is
    shuffled, so a value that floods a column costs no more than a rare one.
    Shares are compared as whole numbers, which makes 0 and 1 exact.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(rows, c).alias("value")) for c in columns]))
    counts = materialize(rows.select(utc_date(F.col("timestamp")).alias("day"), values.alias("_v")).select("day", "_v.*")
                         .groupBy("day", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    totals = counts.groupBy("column_name", "day").agg(F.sum("n").alias("n_rows"))
    totals = totals.withColumn("n_base", F.sum("n_rows").over(before("column_name"))).where(F.col("n_base").isNotNull())
    seen = counts.withColumn("base", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))
    whole = "decimal(19,0)"
    shared = F.least(F.col("n").cast(whole) * F.col("n_base").cast(whole), F.col("base").cast(whole) * F.col("n_rows").cast(whole))
    per_day = seen.join(totals, ["column_name", "day"]).groupBy("day", "column_name", "n_rows", "n_base").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_nulls"), F.sum(shared).cast("double").alias("_shared"))
    return per_day.select("day", "column_name", "n_rows", (F.col("_nulls") / F.col("n_rows")).cast("double").alias("null_share"),
                          (1 - F.col("_shared") / (F.col("n_rows").cast("double") * F.col("n_base"))).alias("drift"))
