"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a bounded sample turns each vector into one sign bit
per dimension such that near vectors differ in few bits.  A code is cut into
16-bit substrings, each with an index of its own.  Two codes within radius r
over m substrings differ by at most r // m bits in some substring (pigeonhole),
so probing the near values of every substring finds every code in the radius.
The codes found are ranked by the exact distance of the original vectors.

The radius comes from the sample too: it covers ``coverage`` of its true
neighbours.  Neighbours in the whole table are nearer than in a sample, so
recall on the table is at least about that.  Where a radius holds fewer than k
codes of a shard it is widened until it holds k or all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.vectors import (best, first_copies, search_in_blocks, stacked, top_rows,
                                   usable_vectors)

SUBSTRING_BITS = 16
ONES = np.array([bin(value).count("1") for value in range(1 << 8)], dtype=np.uint8)
ONES16 = (ONES[np.arange(1 << 16) >> 8] + ONES[np.arange(1 << 16) & 255]).astype(np.uint8)


@dataclass
class Coder:
    """A learned projection to sign bits and the search radius that goes with it."""

    mean: np.ndarray
    projection: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings; missing bits of the last one are 0."""
        bits = (vectors - self.mean) @ self.projection > 0
        padded = np.zeros((len(bits), -(-bits.shape[1] // SUBSTRING_BITS) * SUBSTRING_BITS), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.uint16)


def learn_coder(sample: np.ndarray, k: int, coverage: float, rounds: int = 40,
                probes: int = 300, seed: int = 7) -> Coder:
    """Learn the rotation that brings principal components closest to their signs."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    parts = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(parts @ rotation).T @ parts)
        rotation = (left @ right).T
    coder = Coder(mean, axes @ rotation, 0)
    codes = coder.encode(sample)
    needed = []
    for i in range(min(probes, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        nearest = np.argsort(distance, kind="stable")[:min(k, len(sample) - 1)]
        needed.append(ONES16[codes[nearest] ^ codes[i]].sum(axis=1))
    spread = np.concatenate(needed) if needed else np.zeros(0)
    coder.radius = int(np.quantile(spread, coverage, method="higher")) if len(spread) else 0
    return coder


class SubstringIndex:
    """For each substring position, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for column in codes.T:
            values, counts = np.unique(column, return_counts=True)
            self.tables.append((values, counts, np.argsort(column, kind="stable")))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        share, extra = divmod(radius, len(self.tables))
        seen = np.zeros(len(self.codes), dtype=bool)
        for position, (values, counts, rows) in enumerate(self.tables):
            reach = share if position <= extra else share - 1
            near = ONES16[values ^ code[position]] <= reach if reach >= 0 else np.zeros(len(values), bool)
            seen[rows[np.repeat(near, counts)]] = True
        found = np.flatnonzero(seen)
        return found[ONES16[self.codes[found] ^ code].sum(axis=1) <= radius]


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, coders: dict[int, Coder], k: int) -> pd.DataFrame:
    """The ``k`` nearest rows found for each query, per vector length."""
    out = []
    lengths = rows["vector"].map(len)
    for length, asked in queries.groupby(queries["vector"].map(len)):
        held = rows[lengths == length]
        if held.empty:
            continue
        ids, vectors = held["vec_id"].to_numpy(np.int64), stacked(held["vector"])
        points, coder = stacked(asked["vector"]), coders.get(length)
        index = SubstringIndex(coder.encode(vectors)) if coder else None
        codes = coder.encode(points) if coder else None
        for i, query_id in enumerate(asked["query_id"]):
            near, radius = np.arange(len(ids)), coder.radius if coder else 0
            while index is not None:
                near = index.within(codes[i], radius)
                if len(near) > k or radius >= length:
                    break
                radius = min(length, 2 * radius + 1)
            near = near[ids[near] != query_id]
            distance = np.sqrt(((vectors[near] - points[i]) ** 2).sum(axis=1))
            for j in top_rows(distance, ids[near], k):
                out.append((query_id, ids[near[j]], distance[j]))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(rows: DataFrame, every: int, k: int = 10, sample_rows: int = 10_000,
                       coverage: float = 0.99, shard_rows: int = 1 << 16,
                       block_rows: int = 1 << 14) -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance for each row whose id ``every`` divides.

    Returns ``query_id, rank, vec_id, score``.  Vectors that are NULL, empty,
    zero or not finite take no part; vectors of another length are no
    candidates; an empty table gives no rows.  The codes are learned from at
    most ``sample_rows`` rows taken by the hash of their id; all rows are
    indexed.
    """
    vectors = usable_vectors(rows, allow_zero=False)
    queries = (vectors.where(F.col("vec_id") % every == 0)
               .withColumnRenamed("vec_id", "query_id"))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    coders = {length: learn_coder(stacked(part["vector"]), k, coverage)
              for length, part in drawn.groupby(drawn["vector"].map(len)) if len(part) > 2 * k}
    found = search_in_blocks(
        first_copies(vectors, k + 1), queries, lambda asked, held: search_shard(asked, held, coders, k),
        rows=rows.count(), query_rows=rows.where(F.col("vec_id") % every == 0).count(),
        shard_rows=shard_rows, block_rows=block_rows)
    return best(found, k, highest=False)
