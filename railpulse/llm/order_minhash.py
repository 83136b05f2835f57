"""Near-duplicate classes by Order MinHash and banded alignment.

A document's k-mers are runs of five words, each labelled with how often it has
occurred before.  Every sketch takes the two k-mers with the smallest hashes
and keeps them in text order, so documents agree in a sketch if they share
k-mers in the same order, which tells small edits from reordered text.
Documents with equal sketches are candidates; a banded alignment of their words
then measures how many words must change to turn one into the other.

Documents with the same words form one class before anything is compared.  A
bucket of equal sketches gives pairs of its first document with each other one,
never all pairs.  Where the first document is unlike a member, as when many
documents share a passage, the bucket's members are sketched again by the
k-mers that its first document lacks, and meet in new buckets with first
documents of their own, until no first document is unlike a member.  Links are
closed to classes by passing on the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.storage import stored
from railpulse.llm.texts import map_texts

WORD = re.compile(r"\w+")
KMER_WORDS, SKETCHES = 5, 16
#: Sketches of the k-mers that first documents lack, by one k-mer each: near copies may have a third of these in common.
REST_SKETCHES = 32
#: Words whose places in the other text are looked up at a time while aligning.
BAND_WORDS = 4096
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F], dtype=np.uint64)
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    values = (values ^ (values >> np.uint64(32))) * ODD[0]
    values = (values ^ (values >> np.uint64(29))) * ODD[1]
    return values ^ (values >> np.uint64(32))


def labelled_kmers(codes: np.ndarray) -> np.ndarray:
    """Hashes of the k-mers of a text's word codes, each with its occurrence number."""
    if len(codes) < KMER_WORDS:
        codes = np.concatenate([codes, np.zeros(KMER_WORDS - len(codes), np.uint64)])
    count = len(codes) - KMER_WORDS + 1
    kmers = mixed(sum(codes[i:i + count] * ODD[i] for i in range(KMER_WORDS)))
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():
        places = np.arange(count)
        labels = np.zeros(count, np.uint64)
        labels[order] = places - np.maximum.accumulate(np.where(new, places, 0))
        kmers = mixed(kmers + labels * ODD[2])
    return kmers


def sketches(kmers: np.ndarray) -> np.ndarray:
    """One hash per sketch of its two smallest k-mers in text order."""
    out = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 20) // len(kmers))
    for at in range(0, SKETCHES, step):
        hashes = mixed(kmers[None, :] * SEEDS[at:at + step, None])
        rows = np.arange(len(hashes))
        first = hashes.argmin(axis=1)
        hashes[rows, first] = np.iinfo(np.uint64).max
        second = hashes.argmin(axis=1)
        early, late = kmers[np.minimum(first, second)], kmers[np.maximum(first, second)]
        out[at:at + step] = mixed(early * ODD[3] + late * ODD[4] + SEEDS[at:at + step])
    return out.view(np.int64)


def rest_sketches(kmers: np.ndarray, turn: int) -> list[int]:
    """One hash per sketch of its smallest k-mer; every turn has sketches of its own."""
    if not len(kmers):
        return []
    seeds = np.random.default_rng((5, turn)).integers(1, 1 << 63, REST_SKETCHES, dtype=np.uint64) | np.uint64(1)
    return [int(kmers[mixed(kmers * seed).argmin()].view(np.int64)) for seed in seeds]


def sketch_text(text: str) -> tuple:
    """``words, n_words, codes, bands``: a digest of the words, their number, 16-bit codes and sketches."""
    words = WORD.findall(text.lower())
    if not words:
        return hashlib.md5(text.encode(errors="replace")).digest(), 0, b"", []
    codes = np.fromiter((zlib.crc32(word.encode(errors="replace")) for word in words), np.uint64, len(words))
    return (hashlib.md5(" ".join(words).encode(errors="replace")).digest(), len(words),
            codes.astype("<u2").tobytes(), sketches(labelled_kmers(codes)).tolist())


def edits_within(left: list[int], right: list[int], most: int) -> int | None:
    """The words to insert, delete or change to turn ``left`` into ``right``, or None above ``most``.

    A band of the alignment table, ``most`` diagonals to either side of the
    first, moves along the shorter text.  The steps of all its rows are the bits
    of whole numbers, so one word of the text takes a few operations on them.
    """
    if len(left) < len(right):
        left, right = right, left
    edits = len(left) - len(right)
    if edits > most:
        return None
    band = (1 << 2 * most + 1) - 1
    last_diagonal = most + edits
    up, down = band >> most << most, 0
    for at in range(0, len(right), BAND_WORDS):
        part = right[at:at + BAND_WORDS]
        places, first = dict.fromkeys(part, 0), at - most
        for row in range(max(0, first), min(len(left), at + len(part) + most)):
            if left[row] in places:
                places[left[row]] |= 1 << row - first
        for column, word in enumerate(part):
            equal = places[word] >> column & band
            free = (((equal & up) + up ^ up) | equal | down) & band
            if not free >> last_diagonal & 1:
                edits += 1
                if edits > most:
                    return None
            more, less = down | band ^ (free | up), free & up
            up, down = less | band ^ (free >> 1 | more), free >> 1 & more
    return edits


def similarity(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """The share of the longer text's words that an alignment leaves unchanged, or 0 if below ``least``."""
    longest = max(len(left), len(right))
    most = int(longest * (1 - least) + 1e-9)
    if longest - min(len(left), len(right)) > most:
        return 0.0
    shared = np.minimum(np.bincount(left, minlength=1 << 16), np.bincount(right, minlength=1 << 16)).sum()
    if longest - shared > most:
        return 0.0
    edits = edits_within(left.tolist(), right.tolist(), most)
    return 0.0 if edits is None else 1 - edits / longest


def compared(pairs: DataFrame, least: float) -> DataFrame:
    """``left, right, near, common`` of the pairs.

    ``near`` tells whether their word codes align well enough, and the bits of
    ``common`` which k-mers of ``right`` are in ``left`` too.
    """
    schema = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("near", pa.bool_()), ("common", pa.binary())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, common = [], []
            for a, b in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(a.as_py(), "<u2"), np.frombuffer(b.as_py(), "<u2")
                near.append(similarity(left, right, least) >= least)
                common.append(np.packbits(np.isin(code_kmers(right), code_kmers(left))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_()),
                                              pa.array(common, pa.binary())], schema=schema)

    return pairs.select("left", "right", "left_codes", "right_codes").mapInArrow(
        check, "left long, right long, near boolean, common binary")


def code_kmers(codes: np.ndarray) -> np.ndarray:
    return labelled_kmers(codes.astype(np.uint64))


def sketched_rests(members: DataFrame, turn: int) -> DataFrame:
    """``id, common, bands``: the union of a member's ``commons`` and the sketches of its k-mers outside of it."""
    schema = pa.schema([("id", pa.int64()), ("common", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, bands = [], []
            for codes, found in zip(batch.column(1), batch.column(2)):
                kmers = code_kmers(np.frombuffer(codes.as_py(), "<u2"))
                bits = np.zeros((len(kmers) + 7) // 8, np.uint8)
                for some in found.as_py():
                    # rows that repeat an id with another text have bits of another length
                    if len(some) == len(bits):
                        bits |= np.frombuffer(some, np.uint8)
                common.append(bits.tobytes())
                bands.append(rest_sketches(kmers[np.unpackbits(bits, count=len(kmers)) == 0], turn))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(common, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return members.select("id", "codes", "commons").mapInArrow(sketch, "id long, common binary, bands array<long>")


def near_links(sketched: DataFrame, codes: DataFrame, least: float) -> DataFrame:
    """``left, right`` of near documents, from the ``id, bands`` of distinct ones and the ``id, codes`` of all.

    Members of a bucket whose first document is unlike one of them go on to the
    next turn without the k-mers of that first document.  They lose some each
    turn, so the turns come to an end, and no pair is compared twice.
    """
    links, before, turn = None, None, 0
    while True:
        banded = sketched.select("id", F.posexplode("bands").alias("sketch", "band"))
        firsts = (banded.groupBy("sketch", "band").agg(F.min("id").alias("left"), F.count("*").alias("n"))
                  .where(F.col("n") > 1).drop("n"))
        pairs = (banded.join(firsts, ["sketch", "band"]).where(F.col("id") != F.col("left"))
                 .select("left", F.col("id").alias("right")).distinct())
        with_codes = (pairs.join(codes.select(F.col("id").alias("right"), F.col("codes").alias("right_codes")), "right")
                      .join(codes.select(F.col("id").alias("left"), F.col("codes").alias("left_codes")), "left"))
        found = stored(compared(with_codes, least), "compared")
        near = found.where("near").select("left", "right")
        links = links.unionByName(near) if links else near
        unlike = found.where(~F.col("near"))
        if unlike.isEmpty():
            return links
        again = (found.join(unlike.select("left").distinct(), "left", "left_semi")
                 .select(F.col("right").alias("id"), "common", F.lit(True).alias("goes_on")))
        if before:
            again = again.unionByName(before.select("id", "common", F.lit(False).alias("goes_on")))
        turn += 1
        members = again.groupBy("id").agg(F.collect_list("common").alias("commons"), F.max("goes_on").alias("goes_on"))
        sketched = before = stored(sketched_rests(members.where("goes_on").join(codes, "id"), turn), "rests")


def connected(links: DataFrame) -> DataFrame:
    """``id, class_id`` of all linked ids: the smallest id that links lead to.

    Every round takes the smallest class among an id's neighbours and then that
    class's own class, so the distance covered doubles.
    """
    both = stored(links.select(F.col("left").alias("id"), F.col("right").alias("other"))
                  .unionByName(links.select(F.col("right").alias("id"), F.col("left").alias("other"))), "links")
    classes = stored(both.groupBy("id").agg(F.least(F.min("id"), F.min("other")).alias("class_id")), "classes")
    while True:
        near = (both.join(classes.select(F.col("id").alias("other"), F.col("class_id").alias("near")), "other")
                .groupBy("id").agg(F.min("near").alias("near")))
        lowered = classes.join(near, "id").select("id", F.col("class_id").alias("before"),
                                                  F.least("class_id", "near").alias("class_id"))
        jump = classes.select(F.col("id").alias("class_id"), F.col("class_id").alias("further"))
        after = stored(lowered.join(jump, "class_id", "left").select(
            "id", "before", F.least("class_id", "further").alias("class_id")), "classes")
        classes = after.select("id", "class_id")
        if after.where(F.col("before") != F.col("class_id")).isEmpty():
            return classes


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every document; ``class_id`` is the smallest id of its class.

    Documents are linked if an alignment leaves at least the share ``least`` of
    the longer one's words unchanged; letter case and punctuation do not count.
    Pairs are found almost surely if they share 80% of all their runs of five
    words.  Single changed words spread over a text break more runs: of pairs
    with 90% unchanged words about 5% are missed, with 85% about a quarter.
    Texts without words are one class only if they are equal, NULL counting as
    empty.  Rows with a NULL id stay out of all classes.
    """
    sketched = stored(map_texts(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id"],
        "words binary, n_words int, codes binary, bands array<long>", lambda: sketch_text), "sketches")
    # equal words give equal sketches, so any row's will do
    distinct = stored(sketched.groupBy("words").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")),
                      "distinct-texts")
    links = near_links(distinct, sketched.select(F.col("doc_id").alias("id"), "codes"), least)
    classes = connected(links).withColumnRenamed("class_id", "linked")
    texts = distinct.select("words", "id").join(classes, "id", "left").select(
        "words", F.coalesce("linked", "id").alias("class_id"))
    return sketched.select("doc_id", "words").join(texts, "words").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that are the first of their class, with all their columns; one row per id.

    Rows without an id have no class and stay.
    """
    first = near_duplicates(docs, least).where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)
