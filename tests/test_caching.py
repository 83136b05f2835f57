"""Intermediate caches are released when their scope ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from railpulse.operators.caching import keep, released, releasing
from railpulse.operators.ranking import order_columns, with_position


def test_scope_unpersists_what_operators_kept(spark):
    df = spark.range(5000).withColumn("d", (F.col("id") % 7).cast("int"))
    with released():
        kept = keep(df.filter(F.col("d") > 2))
        positioned = with_position(df, order_columns(["d"], ["id"]))
        assert positioned.count() == 5000
        assert kept.count() > 0
        assert kept.storageLevel.useMemory or kept.storageLevel.useDisk
    assert not kept.storageLevel.useMemory and not kept.storageLevel.useDisk
    assert positioned.count() == 5000  # still usable, recomputed


def test_releasing_job_leaves_no_cache_behind(spark):
    seen = []

    @releasing
    def job():
        data = keep(spark.range(1000).withColumn("x", F.col("id") * 2))
        seen.append(data)
        assert data.storageLevel.useDisk
        return data.agg(F.sum("x")).first()[0]

    assert job() == 999_000
    assert not seen[0].storageLevel.useMemory and not seen[0].storageLevel.useDisk
