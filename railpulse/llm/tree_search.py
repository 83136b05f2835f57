"""Exact highest inner products with one KD-tree per shard.

A tree halves its rows at the median of the widest dimension and keeps the
tight bounding box of every node.  The largest inner product a box allows
bounds all rows in it, so nodes are visited best first until no bound reaches
the kth score.  A first pass over one shard gives each query a kth score that
the search of all shards starts from.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.storage import stored
from railpulse.llm.vectors import (best, first_copies, search_in_blocks, stacked, top_rows,
                                   usable_vectors)

EXACT = float(1 << 53)
LONGEST = (1 << 63) - 1


class BoxTree:
    """Median splits over rows, with the bounding box of each node."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = 256) -> None:
        self.rows, self.children, self.members = rows, [], []
        low, high, waiting = [], [], [np.arange(len(rows))]
        while waiting:
            members = waiting.pop(0)
            part = rows[members]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            widest = int(np.argmax(high[-1] - low[-1]))
            if len(members) <= leaf_rows or high[-1][widest] == low[-1][widest]:
                self.children.append(None)
                self.members.append(members)
                continue
            half = len(members) // 2
            order = np.argpartition(part[:, widest], half)
            first = len(self.children) + len(waiting) + 1
            self.children.append((first, first + 1))
            self.members.append(None)
            waiting += [members[order[:half]], members[order[half:]]]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each node's box allows for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def highest(self, query: np.ndarray, bounds: np.ndarray, k: int, reach: float) -> np.ndarray:
        """Positions of a superset of the rows that score among the ``k`` best and at least ``reach``."""
        kept, kth, taken = [-np.inf] * k, reach, []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= kth:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= kth:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            members = self.members[node]
            scores = self.rows[members] @ query
            good = scores >= kth
            taken.append(members[good])
            for score in scores[good]:
                if score > kept[0]:
                    heapq.heapreplace(kept, score)
            kth = max(kth, kept[0])
        return np.concatenate(taken) if taken else np.zeros(0, dtype=np.int64)


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of each query, per vector length.

    Sums that doubles cannot hold exactly are computed with Python integers
    over the whole shard and held to the range of a long.
    """
    out = []
    lengths = rows["vector"].map(len)
    for length, asked in queries.groupby(queries["vector"].map(len)):
        held = rows[lengths == length]
        if held.empty:
            continue
        ids, vectors = held["vec_id"].to_numpy(np.int64), stacked(held["vector"])
        points = stacked(asked["vector"])
        exact = np.abs(vectors).max() * np.abs(points).max() * length < EXACT
        tree = BoxTree(vectors) if exact else None
        bounds = tree.bounds(points) if exact else None
        whole = None if exact else [[int(x) for x in row] for row in vectors]
        for i, (query_id, reach) in enumerate(zip(asked["query_id"], asked["reach"])):
            if exact:
                # one more than k, since the query's own row may be among them
                near = tree.highest(points[i], bounds[i], k + 1, reach)
                near = near[ids[near] != query_id]
                scores = (vectors[near] @ points[i]).astype(np.int64)
            else:
                near = np.flatnonzero(ids != query_id)
                point = [int(x) for x in points[i]]
                scores = np.array([max(-LONGEST, min(LONGEST, sum(a * b for a, b in zip(whole[j], point))))
                                   for j in near], dtype=np.int64)
            for j in top_rows(-scores, ids[near], k):
                out.append((query_id, ids[near[j]], scores[j]))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def highest_inner_products(rows: DataFrame, every: int, k: int = 5, scale: int = 256,
                           shard_rows: int = 1 << 16, block_rows: int = 1 << 14) -> DataFrame:
    """The ``k`` highest integer inner products for each row whose id ``every`` divides.

    Each component x counts as ``floor(scale * x)``.  Returns ``query_id, rank,
    vec_id, score``.  Vectors that are NULL, empty or not finite take no part;
    vectors of another length are no candidates; ties go to the smaller id; an
    empty table gives no rows.
    """
    vectors = usable_vectors(rows).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x).cast("double")))
    candidates = first_copies(vectors, k + 1)
    queries = (vectors.where(F.col("vec_id") % every == 0)
               .withColumnRenamed("vec_id", "query_id"))
    sizes = {"rows": rows.count(), "query_rows": rows.where(F.col("vec_id") % every == 0).count(),
             "shard_rows": shard_rows, "block_rows": block_rows, "score_type": "long"}

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return search_shard(asked, held, k)

    anywhere = F.lit(float("-inf"))
    first = best(search_in_blocks(candidates, queries.withColumn("reach", anywhere), search, only_shard=0, **sizes),
                 k, highest=True)
    kth = stored(first.where(F.col("rank") == k)
                 .select("query_id", F.col("score").cast("double").alias("reach")), "kth-scores")
    reaching = queries.join(kth, "query_id", "left").withColumn("reach", F.coalesce("reach", anywhere))
    found = search_in_blocks(candidates, reaching, search, **sizes)
    return best(found, k, highest=True)
