"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

The documents of a source are dealt to shards of bounded size by a seeded hash
and laid end to end, and every shard is cut into blocks of equally many words.
Blocks are then apportioned to all shards by highest quotients: seat i of a
shard has the quotient x / (2i + 1), where x is the shard's part of its
source's target.  Taking seats by highest quotient down to some limit gives
each shard x / d blocks, rounded, for one common divisor d; d is searched with
sums over the shards.  A shard's quota is filled with whole passes over its
blocks and a seeded selection of blocks for the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_WORDS = 8, 4096
#: What a document weighs besides its words when shards are sized, so that empty documents spread too.
ROW_WORDS = 16


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds each source's ``target`` in words to ``source, source_size``.

    Sources in code point order, NULL last, weigh ``weights``, repeating.  They
    share ``share`` times all words by weight; a target stops at ``most`` times
    its source's size and the excess is shared by the others again, until none
    is above.  Each round is one sum over the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(weight)) for weight in weights])
    weighed = sources.withColumn("weight", F.get(table, (F.row_number().over(order) - 1) % len(weights)))
    limit = F.col("source_size") * F.lit(float(most))
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        row = weighed.agg(F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (total - row[1]) / row[2]
    target = F.when(F.lit(not row[2]), limit).otherwise(F.least(limit, F.col("weight") * F.lit(level)))
    return weighed.withColumn("target", target).drop("weight")


def common_divisor(shards: DataFrame, seats: int) -> float:
    """The divisor d for which the shards' ``wanted / d``, rounded, sum to ``seats``, or come nearest.

    Shards have ``blocks`` and take each at most twice, as for ``quota``.
    """
    low, high = 0.5, 2.0
    for _ in range(4):
        tries = [low + (high - low) * i / 32 for i in range(33)]
        sums = shards.agg(*[F.sum(quota(F.lit(d))).alias(f"s{i}") for i, d in enumerate(tries)]).first()
        if sums[0] is None:
            return 1.0
        above = max([i for i, taken in enumerate(sums) if taken >= seats], default=0)
        low, high = tries[above], tries[min(above + 1, 32)]
    return low


def quota(divisor: Column) -> Column:
    """Blocks for a shard: its wanted blocks over the divisor, rounded, and ``most`` passes at most."""
    return F.least(F.floor(F.col("wanted") / divisor + 0.5), F.floor(F.col("most") * F.col("blocks")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                  most: float = 2.0, seed: int = 11) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken``: the document's words,
    its source's words and target, and the words taken, repeats counted, at
    most ``most`` times ``size``.  NULL texts have no words; a NULL source is a
    source of its own; repeated rows are documents of their own.  The same rows
    and seed always give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
                     .coalesce(1), "mix-sources")
    targets = source_targets(sources, weights, share, most).withColumn(
        "shards", F.ceil((F.col("source_size") + ROW_WORDS * F.col("rows")) / SHARD_WORDS))
    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards")))

    shards = stored(placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("whole"), F.first("target").alias("aim"))
        .where(F.col("shard_size") > 0)
        .select("source", "shard", F.lit(float(most)).alias("most"),
                F.ceil(F.col("shard_size") / BLOCK_WORDS).alias("blocks"),
                (F.col("aim") / F.col("whole") * F.ceil(F.col("shard_size") / BLOCK_WORDS)).alias("wanted")),
        "mix-shards")
    seats = math.floor((shards.agg(F.sum("wanted")).first()[0] or 0) + 0.5)
    taken = quota(F.lit(common_divisor(shards, seats)))
    draw = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda block: F.struct(
        F.xxhash64(F.lit(seed), F.col("source"), F.col("shard"), block).alias("draw"), block.alias("block")))
    # The lists of blocks are far larger than the shards' file, by whose size Spark would send them all to every
    # executor through the driver; merging joins them shard by shard.
    chosen = shards.withColumn("quota", taken).select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"),
        F.floor(F.col("quota") / F.col("blocks")).alias("passes"),
        F.transform(F.slice(F.array_sort(draw), F.lit(1), (F.col("quota") % F.col("blocks")).cast("int")),
                    lambda x: x["block"]).alias("extra"))

    along = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    laid = placed.withColumn("end", F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    mixed = laid.join(chosen.hint("merge"), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")),
                      "left")
    first = F.col("end") - F.col("size")
    overlap = lambda block: F.greatest(F.lit(0).cast("long"), F.least(F.col("end"), (block + 1) * BLOCK_WORDS)
                                       - F.greatest(first, block * BLOCK_WORDS))
    extra = F.aggregate("extra", F.lit(0).cast("long"), lambda total, block: total + overlap(block))
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce(
        F.col("passes") * F.col("size") + extra, F.lit(0)).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, seed: int = 11, **options: object) -> DataFrame:
    """The documents of the mix: each as often as the mix takes it, rounded up or down by a seeded draw.

    Whole documents stay whole, and a document whose every word is taken once
    or more is never left out.  Documents without words weigh nothing in the mix
    and are taken once.
    """
    taken = mix_documents(docs, seed=seed, **options).select(
        F.col("doc_id").alias("of_doc"), F.when(F.col("size") == 0, 1.0).otherwise(
            F.col("taken") / F.greatest("size", F.lit(1))).alias("passes"))
    draw = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("passes") + draw).cast("int")
    per_doc = taken.groupBy("of_doc").agg(F.avg("passes").alias("passes"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (rows.join(per_doc, F.col("doc_id").eqNullSafe(F.col("of_doc")))
            .select("row", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select("row.*"))
