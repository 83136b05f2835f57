"""Chunked sequence context equals an unchunked per-key window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.operators.sequences import day_chunk, sequence_context


def test_chunked_context_matches_plain_window(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    days = [0, 1, 2, 5, 6, 9]  # days 3, 4, 7 and 8 have no rows
    rows = {(rnd.choice(["A", "B", None]), base + dt.timedelta(days=rnd.choice(days), minutes=rnd.randrange(1440)))
            for _ in range(400)}
    df = spark.createDataFrame([(k, t, rnd.randrange(3)) for k, t in rows], "k string, t timestamp, v int")
    got = sequence_context(df, ["k"], ["t"], day_chunk(F.col("t")), previous=["t", "v"], running=["v"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_v"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
