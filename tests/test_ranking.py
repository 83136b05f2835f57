"""Global positions and top-k helpers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from railpulse.operators.ranking import order_columns, top_k, with_position


def test_positions_are_consecutive_and_ordered(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, 0, 5, 120, 300, 301]), rnd.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "d int, s string").repartition(13)
    order = order_columns(["d"], ["s"])
    got = with_position(df, order).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, r[1] or ""))
    assert [(r.d, r.s) for r in got] == expected


def test_positions_split_a_heavily_repeated_row(spark):
    rows = [(7, "hot")] * 3000 + [(i % 50, f"s{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "d int, s string").repartition(8)
    order = order_columns(["d"], ["s"])
    placed = with_position(df, order).withColumn("_p", F.spark_partition_id())
    hot_parts = placed.filter(F.col("s") == "hot").select("_p").distinct().count()
    assert hot_parts > 1
    got = placed.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.d, r.s) for r in got] == expected


def test_top_k_keeps_ties_deterministic(spark):
    df = spark.createDataFrame([(5, "b"), (5, "a"), (3, "c"), (None, "d")], "d int, s string")
    got = top_k(df, order_columns(["d"], ["s"]), 3).orderBy("position").collect()
    assert [(r.position, r.s) for r in got] == [(1, "a"), (2, "b"), (3, "c")]
