"""Ordered scans that stay parallel when a group is huge.

A window over a whole Kafka partition, or over the one uuid that floods the
topic, would put that group in a single task.  These helpers cut each group
into bounded buckets that follow the sort order (an offset range, an hour of
event time), compute within buckets in parallel, and carry across bucket
borders through a per-bucket summary that is small (one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket when a partition is scanned in offset order.
OFFSET_BUCKET = 1 << 20
# Seconds per bucket when a group is scanned in event-time order.
TIME_BUCKET_SECONDS = 3600


def offset_bucket(offset: Column, size: int = OFFSET_BUCKET) -> Column:
    return F.floor(offset / F.lit(size)).cast("long")


def time_bucket(ts: Column, seconds: int = TIME_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The input computed once (checkpointed) and clustered by the bucket keys.

    The in-bucket window and the per-bucket summary both read it; without the
    checkpoint each branch would recompute the upstream plan.
    """
    from streamload.workspace import materialize

    return materialize(df.repartition(*_cols(keys)))


def global_rank(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], out: str = "rank",
                materialize: bool = True) -> DataFrame:
    """1-based rank of each row in the order (group, bucket, order) over the whole frame.

    Counts per (group, bucket) are summed in order over the small count table;
    each row adds its row number inside its bucket.  Rows with equal sort keys
    get distinct ranks.  Pass ``materialize=False`` when ``df`` already reads
    from a cache, so it is not written out once more.
    """
    keys = [*group, bucket]
    part = _clustered(df, keys) if materialize else df.repartition(*_cols(keys))
    counts = part.groupBy(*keys).agg(F.count(F.lit(1)).alias("_o_n"))
    before = Window.orderBy(*_cols(keys)).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_o_n").over(before), F.lit(0)).alias("_o_base"))
    inside = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    ranked = part.withColumn("_o_rn", F.row_number().over(inside))
    return (ranked.join(bases, keys)
            .withColumn(out, (F.col("_o_base") + F.col("_o_rn")).cast("long"))
            .drop("_o_base", "_o_rn"))


def prefix_aggregate(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
                     value: str, how: str, out: str, include_current: bool = True) -> DataFrame:
    """Running ``sum``/``max``/``min`` of ``value`` over each group in order.

    With ``include_current=False`` the current row is left out, giving the
    aggregate of strictly earlier rows (NULL when there is none).
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    keys = [*group, bucket]
    df = _clustered(df, keys)
    per_bucket = df.groupBy(*keys).agg(agg(value).alias("_o_agg"))
    earlier = Window.partitionBy(*_cols(group)).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, agg("_o_agg").over(earlier).alias("_o_carry"))
    end = 0 if include_current else -1
    inside = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_o_local", agg(value).over(inside))
    joined = local.join(carried, keys)
    if how == "sum":
        combined = F.when(F.col("_o_carry").isNull() & F.col("_o_local").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_o_carry"), F.lit(0)) + F.coalesce(F.col("_o_local"), F.lit(0)))
    elif how == "max":
        combined = F.greatest(F.col("_o_carry"), F.col("_o_local"))
    else:
        combined = F.least(F.col("_o_carry"), F.col("_o_local"))
    return joined.withColumn(out, combined).drop("_o_carry", "_o_local")


def neighbour(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
              value: Column, out: str, direction: str = "previous") -> DataFrame:
    """The value of the previous (or next) row of the same group in order; NULL at the ends.

    ``value`` is any column expression (a struct for several fields).
    """
    keys = [*group, bucket]
    tmp = _clustered(df.withColumn("_o_v", value), keys)
    inside = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    order_struct = F.struct(*_cols(order))
    if direction == "previous":
        local = F.lag("_o_v").over(inside)
        edge = F.max_by("_o_v", order_struct)           # last row of each bucket
        across = F.lag("_o_edge")
    else:
        local = F.lead("_o_v").over(inside)
        edge = F.min_by("_o_v", order_struct)           # first row of each bucket
        across = F.lead("_o_edge")
    edges = tmp.groupBy(*keys).agg(edge.alias("_o_edge"))
    carried = edges.select(*keys, across.over(Window.partitionBy(*_cols(group)).orderBy(bucket)).alias("_o_carry"))
    pos = F.row_number().over(inside)
    last = F.count(F.lit(1)).over(Window.partitionBy(*_cols(keys)))
    at_edge = (pos == 1) if direction == "previous" else (pos == last)
    with_local = tmp.withColumn("_o_local", local).withColumn("_o_edge_row", at_edge)
    return (with_local.join(carried, keys)
            .withColumn(out, F.when(F.col("_o_edge_row"), F.col("_o_carry")).otherwise(F.col("_o_local")))
            .drop("_o_v", "_o_local", "_o_edge_row", "_o_carry"))


def trailing_mean(df: DataFrame, rank: str, value: str, n: int, out_mean: str, out_count: str,
                  block: int = 1 << 16) -> DataFrame:
    """Mean and count of ``value`` over the ``n`` rows before each row in the order of ``rank`` (1, 2, ...).

    Rows are cut into blocks of consecutive ranks; each row is also copied into
    the following blocks whose rows it precedes by at most ``n``, so every row
    finds its predecessors inside its own block and the window runs block by
    block in parallel.
    """
    idx = F.col(rank) - 1
    blk = F.floor(idx / F.lit(block)).cast("long")
    last = F.floor((idx + n) / F.lit(block)).cast("long")
    own = df.withColumn("_o_blk", blk).withColumn("_o_own", F.lit(True))
    later = F.when(last > blk, F.sequence(blk + 1, last)).otherwise(F.array().cast("array<long>"))
    copies = (df.withColumn("_o_blk", F.explode(later)).withColumn("_o_own", F.lit(False)))
    both = own.unionByName(copies)
    w = Window.partitionBy("_o_blk").orderBy(rank).rowsBetween(-n, -1)
    return (both.withColumn(out_mean, F.avg(value).over(w)).withColumn(out_count, F.count(value).over(w))
            .where("_o_own").drop("_o_blk", "_o_own"))
