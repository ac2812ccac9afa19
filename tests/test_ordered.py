"""The bucketed ordered scans against plain window functions, with buckets small enough to cross borders."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamload.operators.ordered import global_rank, neighbour, prefix_aggregate, trailing_mean


def _frame(spark, seed, n=300):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", "c"]), i * 3 + rnd.randint(0, 2), rnd.randint(0, 50)) for i in range(n)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    return df.withColumn("b", F.floor(F.col("o") / 7))


def test_global_rank_matches_row_number(spark):
    df = _frame(spark, 1)
    got = {(r.g, r.o): r.rank for r in global_rank(df, ["g"], "b", ["o"]).collect()}
    w = Window.orderBy("g", "o")
    exp = {(r.g, r.o): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == exp


def test_prefix_aggregates_match_windows(spark):
    df = _frame(spark, 2)
    w = Window.partitionBy("g").orderBy("o")
    for how, fn in [("sum", F.sum), ("max", F.max), ("min", F.min)]:
        for inclusive in (True, False):
            end = 0 if inclusive else -1
            exp = {(r.g, r.o): r.x for r in df.withColumn("x", fn("v").over(w.rowsBetween(Window.unboundedPreceding, end))).collect()}
            got = {(r.g, r.o): r.x for r in prefix_aggregate(df, ["g"], "b", ["o"], "v", how, "x", inclusive).collect()}
            assert got == exp, (how, inclusive)


def test_neighbours_match_lag_and_lead(spark):
    df = _frame(spark, 3)
    w = Window.partitionBy("g").orderBy("o")
    exp_prev = {(r.g, r.o): r.x for r in df.withColumn("x", F.lag("v").over(w)).collect()}
    exp_next = {(r.g, r.o): r.x for r in df.withColumn("x", F.lead("v").over(w)).collect()}
    got_prev = {(r.g, r.o): r.x for r in neighbour(df, ["g"], "b", ["o"], F.col("v"), "x", "previous").collect()}
    got_next = {(r.g, r.o): r.x for r in neighbour(df, ["g"], "b", ["o"], F.col("v"), "x", "next").collect()}
    assert got_prev == exp_prev and got_next == exp_next


def test_trailing_mean_across_blocks(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "r long, v double")
    got = {r.r: (r.m, r.n) for r in trailing_mean(df, "r", "v", 20, "m", "n", block=16).collect()}
    for i, _ in rows:
        prev = [v for j, v in rows if i - 20 <= j < i]
        exp_m = sum(prev) / len(prev) if prev else None
        assert got[i][1] == len(prev)
        assert (got[i][0] is None and exp_m is None) or abs(got[i][0] - exp_m) < 1e-9
