"""Shared steps of the vector searches: usable rows, bounded copies, blocks against shards.

A search compares a stated query set with all rows.  Rows are dealt by hash to
shards of bounded size and queries to blocks of bounded size; one task gets
one block and one shard and returns at most k rows per query, so neither a
shard, a block nor a result can outgrow a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Small tables have so many shards too, which are searched side by side.
LEAST_SHARDS = 8


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   allow_zero: bool = True) -> DataFrame:
    """``(vec_id, vector)`` of rows with an id and a vector of finite numbers.

    Vectors that are NULL, empty or hold NULL, NaN or infinite components are
    left out, and all-zero ones too unless ``allow_zero``.  Other columns are
    dropped; a row stored twice counts once.
    """
    vector = F.col(vector_col).cast("array<double>")
    infinite = F.lit(float("inf"))
    fine = (F.col(id_col).isNotNull() & (F.size(vector) > 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)))
    if not allow_zero:
        fine = fine & F.exists(vector, lambda x: x != 0)
    return (rows.where(F.coalesce(fine, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).distinct())


def first_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """Rows that can appear in a result when ties go to the smaller id.

    Equal vectors score equally for any query, so of each vector only the
    ``keep`` smallest ids can be among the best ``keep - 1`` besides the
    query's own row.  Spark applies this rank limit before the shuffle, so a
    vector that a third of all rows share never meets in one task.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return (vectors.withColumn("copy_no", F.row_number().over(by_id))
            .where(F.col("copy_no") <= keep).drop("copy_no"))


def stacked(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def search_in_blocks(vectors: DataFrame, queries: DataFrame,
                     search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     rows: int, query_rows: int, shard_rows: int, block_rows: int,
                     only_shard: int | None = None, score_type: str = "double") -> DataFrame:
    """Apply ``search(queries, rows)`` to each pair of query block and shard.

    ``rows`` and ``query_rows`` are upper bounds of the row counts; they set
    the number of shards and blocks.
    """
    shards = max(LEAST_SHARDS, math.ceil(rows / shard_rows))
    blocks = max(1, math.ceil(query_rows / block_rows))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = vectors.withColumn("shard", dealt)
    if only_shard is not None:
        held = held.where(F.col("shard") == only_shard)
        wanted = F.array(F.lit(only_shard))
    else:
        wanted = F.sequence(F.lit(0), F.lit(shards - 1))
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(wanted)))
    # both sides come from the same rows: new column identities keep them apart
    asked = asked.select(*[F.col(name).alias(name) for name in asked.columns])
    # few rows can mean much work here, so small partitions must not be joined to one
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, held = (side.repartition(tasks, "shard", "block") for side in (asked, held))

    def one(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(left, right)

    return (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
            .applyInPandas(one, f"query_id long, vec_id long, score {score_type}"))


def best(found: DataFrame, k: int, highest: bool) -> DataFrame:
    """The ``k`` best rows per query over all shards, ranked from 1, ties to the smaller id."""
    score = F.col("score").desc() if highest else F.col("score").asc()
    order = Window.partitionBy("query_id").orderBy(score, F.col("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, k - 1)[k - 1]
        near = np.flatnonzero(scores <= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))[:k]]
