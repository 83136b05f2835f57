"""Ordering, global positions and top-k.

A position over a whole table must not funnel every row through one task
(which a window without ``partitionBy`` does).  ``with_position`` sorts with
range partitioning, counts the rows of each sorted partition, turns those
counts into offsets - one small row per partition - and adds each row's
offset within its partition.  Top-k queries use ``orderBy().limit()``, which
plans as a per-partition top-k merged on one task (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.caching import keep

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def order_columns(descending: Sequence[str] = (), ascending: Sequence[str] = ()) -> list[Column]:
    """Sort keys with NULLs last: ``descending`` columns first, then ``ascending``."""
    return ([F.col(c).desc_nulls_last() for c in descending]
            + [F.col(c).asc_nulls_last() for c in ascending])


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``bigint`` position in ``order`` without a single-task window.

    Rows equal in every sort key get consecutive positions in an arbitrary
    order among themselves.  A unique row id ends the sort key, so the range
    partitioner can split even a value shared by a large share of the rows
    (many copies of one row) over several sorted partitions.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = keep(tagged.orderBy(*order, F.col("_tie")).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_row"),
    ).drop("_tie"))
    offsets = (sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", (F.sum("_n").over(Window.orderBy("_part")
                                                   .rowsBetween(Window.unboundedPreceding, -1)))
                       .alias("_offset")))
    # One row per partition of the sort: bounded by the partition count.
    positioned = sorted_rows.join(F.broadcast(offsets), "_part").select(
        "*", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + F.lit(1)).alias(name))
    return positioned.drop("_part", "_row", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with an ``int`` position 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with an ``int`` rank 1..k.

    ``row_number() <= k`` plans a per-partition group limit before the
    shuffle, so a hot group is cut to k rows on the map side.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
