"""Ranked search for the documents that share the most telling terms with an item.

Only the terms of the items matter for a score, so a document is reduced to its
bag: how often it holds each of them, and a length figure.  Documents with the
same bag score alike for every item.  They form a class, which is scored once;
its members are then listed by ascending id.

A term is a run of ASCII letters and digits and of any other characters beyond
ASCII; the letters A to Z count as small ones.  A term's weight is
``floor(1000 * ln((2N + 2) / (2df + 1)))``; a document with length figure ``m``
scores ``weight * (10^9 tf div (1000 tf + 8 m))`` for it, where
``m = 10 + 90 n N div L`` for its ``n`` terms (N documents with terms, L terms in all).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

#: Bytes that belong to terms stay, A to Z become small letters, all others become spaces.
TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
#: Items whose terms are looked for at once hold at most so many characters, which bounds what every task is sent.
BLOCK_CHARS = 8_000_000
#: Scores that a task holds at once.
SCORES = 2_000_000
BAG = np.dtype([("term", "<u4"), ("times", "<u4")])


def text_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class ItemTerms:
    """The items' ids, their different terms, and each item's terms as places among these."""

    ids: list
    terms: list[bytes]
    places: np.ndarray
    starts: np.ndarray


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[ItemTerms]:
    """The items with their terms, in blocks; rows with the same id are one item, rows without terms none."""
    block: dict = {}
    held = 0
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").orderBy("item_id")
    for row in rows.toLocalIterator():
        if held > block_chars and row["item_id"] not in block:
            yield as_terms(block)
            block, held = {}, 0
        terms = set(text_terms(bytes(row["text"])))
        if terms:
            block.setdefault(row["item_id"], set()).update(terms)
            held += len(row["text"])
    if block:
        yield as_terms(block)


def as_terms(block: dict) -> ItemTerms:
    terms = sorted(set().union(*block.values()))
    place = {term: i for i, term in enumerate(terms)}
    places = [sorted(place[term] for term in of_item) for of_item in block.values()]
    starts = np.cumsum([0] + [len(of_item) for of_item in places[:-1]])
    return ItemTerms(list(block), terms, np.concatenate(places), starts)


def document_bags(docs: DataFrame, items: ItemTerms) -> DataFrame:
    """``doc_id, n, bag``: the number of terms and, packed, how often each item term occurs; NULL texts have none."""
    terms = items.terms
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("bag", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(terms)}
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                found = text_terms(text.as_py() or b"")
                tally = Counter(found)
                bag = sorted((place[term], times) for term, times in tally.items() if term in place)
                sizes.append(len(found))
                bags.append(np.array(bag, BAG).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], schema=schema)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, bag binary")


def term_documents(bags: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term, added up in every task first."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(bag.as_py() for bag in batch.column(0)), BAG)
            total += np.bincount(held["term"], minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["term", "docs"])

    counts = np.zeros(terms, np.int64)
    for row in bags.select("bag").mapInArrow(tally, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).toLocalIterator():
        counts[row["term"]] = row["docs"]
    return counts


def bag_classes(bags: DataFrame, documents: int, all_terms: int, k: int) -> DataFrame:
    """``m, bag, members``: the documents with equal bags and ``m``, as their up to ``k`` smallest ids.

    No more of a class can be among an item's ``k`` best.  The limit is applied
    before rows are shuffled, so a text that a third of all rows share is no
    burden.  Classes are told apart by a hash first and by the bags themselves then.
    """
    m = F.expr(f"10 + (90 * n * {documents}L) div {all_terms}L")
    keys = ["hash", "m", "bag"]
    rows = bags.where("length(bag) > 0").select("doc_id", m.alias("m"), "bag", F.xxhash64("bag").alias("hash"))
    order = Window.partitionBy(*keys).orderBy("doc_id")
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def class_scores(classes: DataFrame, items: ItemTerms, weights: np.ndarray, k: int) -> DataFrame:
    """``item, score, members``: the ``k`` best classes of a task for every item, as its place among the items."""
    places, starts = items.places, items.starts
    schema = pa.schema([("item", pa.int64()), ("score", pa.int64()), ("members", pa.list_(pa.int64()))])
    rows_at_once = max(1, SCORES // len(items.ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.zeros(len(weights), np.int64)
        for whole in batches:
            for at in range(0, len(whole), rows_at_once):
                batch = whole.slice(at, rows_at_once)
                scores = np.zeros((len(batch), len(starts)), np.int64)
                for i, (m, packed) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                    bag = np.frombuffer(packed.as_py(), BAG)
                    term, times = bag["term"], bag["times"].astype(np.int64)
                    points[term] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m))
                    scores[i] = np.add.reduceat(points[places], starts)
                    points[term] = 0
                first = np.array([members[0].as_py() for members in batch.column(2)])
                found = [(item, row) for item in range(len(starts)) for row in best_rows(scores[:, item], first, k)]
                item, row = (np.array(part, np.int64) for part in (zip(*found) if found else ((), ())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), pa.array(scores[row, item]), batch.column(2).take(pa.array(row)).cast(schema.field(2).type)],
                    schema=schema)

    return classes.select("m", "bag", "members").mapInArrow(score, "item long, score long, members array<long>")


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores above 0, equal ones by ascending id."""
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


def search_block(docs: DataFrame, items: ItemTerms, k: int) -> DataFrame:
    bags = stored(document_bags(docs, items), "term-bags")
    totals = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = term_documents(bags, len(items.terms))
    weights = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * int(df) + 1))) for df in holding])
    classes = bag_classes(bags, totals["documents"], max(totals["terms"], 1), k)
    # k classes by score and smallest id hold an item's k best documents
    better = Window.partitionBy("item").orderBy(F.desc("score"), F.col("members")[0])
    leading = class_scores(classes, items, weights, k).withColumn("place", F.row_number().over(better)).where(F.col("place") <= k)
    members = leading.select("item", "score", F.explode("members").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``, equal scores by ascending id.

    ``docs`` holds ``doc_id, text`` and ``items`` ``item_id, text``; other columns
    are not read.  Only scores above 0 count, so an item without terms, or whose
    terms no document holds, has no rows.  Rows with the same item id are one
    item with the terms of all; a document stored twice is listed twice.
    ``N`` and ``L`` count all documents.  Items are searched in blocks of
    bounded size, each in one pass over the documents.
    """
    found = [search_block(docs, block, k) for block in item_blocks(items, BLOCK_CHARS)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
