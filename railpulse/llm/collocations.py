"""Phrases whose words occur together more often than apart.

Phrases are counted in suffix trees, none of which is built whole.  Every word
of a text starts a suffix of up to four words.  Suffixes are divided by their
first word; where too many start with it, by the first two words, and so on
(vertical partitioning).  Prefixes that together stay within a memory budget form
a group.  The suffixes of a group meet in one task, which sorts them into a tree
cut off at four words and reads each phrase's count from the leaves below it.

Words are what spaces and tabs separate; punctuation and line ends also end a
phrase.  The letters A to Z count as small ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored
from railpulse.llm.word_bpe import WordCache

LONGEST = 4
#: Prefixes are counted by hash in a table of this size, so that its copies stay small.
SLOTS = 1 << 16
#: Suffixes in a group; words that a task holds before it passes their suffixes on; bytes of a text read at once.
GROUP_SUFFIXES, HELD_WORDS, PART = 1_000_000, 500_000, 1 << 22
#: Words of a language whose codes a task remembers.
KNOWN_CODES = 100_000
#: Stands where a phrase cannot go on; no UTF-8 text holds this byte.
BREAK = b"\xff"
PHRASE_BYTES = bytes(255 if chr(byte) in ".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else
                     ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_lists(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text, with breaks between phrases, in lists of bounded size.

    The number tells how many of a list's words are its own; the others start
    the next list and only complete phrases.
    """
    text = text.translate(PHRASE_BYTES).replace(BREAK, b" \xff ")
    at = 0
    while len(text) - at > PART:
        cut = text.find(b" ", at + PART)
        if cut < 0:
            break
        words = text[at:cut].split()
        yield words + text[cut:].split(None, LONGEST - 1)[:LONGEST - 1], len(words)
        at = cut
    words = text[at:].split()
    yield words, len(words)


def languages_and_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield lang, text.as_py()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, f`` of all words; each task adds up its own first."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("f", pa.int64())])

    def packed(tallies: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, tally in tallies.items():
            tally.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(tally), pa.string()), pa.array(tally, pa.binary()),
                                              pa.array(tally.values(), pa.int64())], schema=schema)
        tallies.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, Counter] = {}
        for lang, text in languages_and_texts(batches):
            for words, own in word_lists(text):
                tallies.setdefault(lang, Counter()).update(words[:own])
            if sum(map(len, tallies.values())) > HELD_WORDS:
                yield from packed(tallies)
        yield from packed(tallies)

    return texts.mapInArrow(count, "lang string, word binary, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def slot_of(codes: np.ndarray) -> np.ndarray:
    return (codes * ODD >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def prefix_slots(codes: np.ndarray, length: int) -> np.ndarray:
    """The place in the table of the prefix of ``length`` words that starts at each word."""
    prefix = codes
    for step in range(1, length):
        prefix = prefix * ODD + np.append(codes[step:], np.zeros(min(step, len(codes)), np.uint64))
    return slot_of(prefix)


def packed_groups(counts: np.ndarray, first: int, last: bool) -> np.ndarray:
    """A group for each place of the table, numbered from ``first``; -1 where its prefixes must grow by a word."""
    heavy = (counts > GROUP_SUFFIXES) & (not last)
    return np.where(heavy, -1, first + np.cumsum(np.where(heavy, 0, counts)) // GROUP_SUFFIXES)


def word_code(lang: str, word: bytes) -> int:
    return zlib.crc32(word, zlib.crc32(lang.encode()))


class Suffixes:
    """The suffixes that a task has read of one language: all words, and the places where suffixes start."""

    def __init__(self, lang: str) -> None:
        self.words: list[bytes] = []
        self.starts: list[np.ndarray] = []
        self.codes = WordCache(lambda word: word_code(lang, word), KNOWN_CODES)

    def add(self, words: list[bytes], own: int) -> None:
        self.starts.append(np.arange(len(self.words), len(self.words) + own))
        self.words += words
        self.words.append(BREAK)

    def take(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All words with their codes, the starts of suffixes of two words or more and their ends; then starts anew."""
        words, starts = self.words, np.concatenate(self.starts)
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        breaks = np.flatnonzero(codes == self.codes[BREAK])
        breaks = breaks[[words[i] == BREAK for i in breaks]]
        ends = np.minimum(starts + LONGEST, breaks[np.searchsorted(breaks, starts)])
        long = ends - starts > 1
        self.words, self.starts = [], []
        return words, codes, starts[long], ends[long]


def suffix_groups(codes: np.ndarray, starts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The group of each suffix, by the shortest prefix that has one; -1 if none has."""
    groups = np.full(len(starts), -1)
    for length, table in enumerate(tables, 1):
        open_ = groups < 0
        if not open_.any():
            break
        groups[open_] = table[prefix_slots(codes, length)[starts[open_]]]
    return groups


def read_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``lang`` and what ``Suffixes.take`` returns, each time enough words have been read."""
    held: dict[str, Suffixes] = {}
    for lang, text in languages_and_texts(batches):
        suffixes = held.setdefault(lang, Suffixes(lang))
        for words, own in word_lists(text):
            suffixes.add(words, own)
            if len(suffixes.words) > HELD_WORDS:
                yield lang, *suffixes.take()
    for lang, suffixes in held.items():
        if suffixes.words:
            yield lang, *suffixes.take()


def longer_prefix_counts(texts: DataFrame, tables: list[np.ndarray]) -> np.ndarray:
    """Suffixes without a group so far, counted by a prefix that is one word longer."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for _, _, codes, starts, _ in read_suffixes(batches):
            rest = starts[suffix_groups(codes, starts, tables) < 0]
            counts += np.bincount(prefix_slots(codes, len(tables) + 1)[rest], minlength=SLOTS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "f"])

    return slot_table(texts.mapInArrow(count, "slot long, f long"))


def first_word_counts(words: DataFrame) -> np.ndarray:
    """The words of ``word_counts`` counted by place of the table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            codes = [word_code(lang, word.as_py()) for lang, word in zip(batch.column(0).to_pylist(), batch.column(1))]
            np.add.at(counts, slot_of(np.array(codes, np.uint64)), batch.column(2).to_numpy())
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "f"])

    return slot_table(words.select("lang", "word", "f").mapInArrow(count, "slot long, f long"))


def slot_table(counts: DataFrame) -> np.ndarray:
    table = np.zeros(SLOTS, np.int64)
    for row in counts.groupBy("slot").agg(F.sum("f").alias("f")).toLocalIterator():
        table[row["slot"]] = row["f"]
    return table


def vertical_partitions(texts: DataFrame, words: DataFrame) -> list[np.ndarray]:
    """For prefixes of one word, two words and so on, the group of each place of the table."""
    tables = [packed_groups(first_word_counts(words), 0, False)]
    while (tables[-1] < 0).any():
        groups = max(int(table.max()) + 1 for table in tables)
        tables.append(packed_groups(longer_prefix_counts(texts, tables), groups, len(tables) + 1 == LONGEST))
    return tables


def grouped_suffixes(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """``part, lang, suffixes, counts``: a task's different suffixes of a group, sorted, one after another."""
    schema = pa.schema([("part", pa.int64()), ("lang", pa.string()), ("suffixes", pa.binary()), ("counts", pa.binary())])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, starts, ends in read_suffixes(batches):
            text = b" ".join(words) + b" "
            at = np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
            groups = suffix_groups(codes, starts, tables)
            order = np.argsort(groups, kind="stable")
            found = [text[start:end] for start, end in zip(at[starts[order]].tolist(), at[ends[order]].tolist())]
            numbers, first = np.unique(groups[order], return_index=True)
            rows = []
            for start, end in zip(first.tolist(), [*first[1:].tolist(), len(found)]):
                tally = Counter(found[start:end])
                suffixes = sorted(tally)
                rows.append((b"\n".join(suffixes), np.array([tally[suffix] for suffix in suffixes], "<u4").tobytes()))
            suffixes, counts = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([lang] * len(numbers), pa.string()),
                                              pa.array(suffixes, pa.binary()), pa.array(counts, pa.binary())], schema=schema)

    return texts.mapInArrow(divide, "part long, lang string, suffixes binary, counts binary")


def subtree_phrases(leaves: list[tuple[bytes, int]], least: int, divided: int) -> Iterator[tuple[bytes, int]]:
    """The phrases of two words or more in the tree of sorted suffixes, each with the sum of the leaves below it.

    Phrases seen less than ``least`` times are left out, unless they have fewer
    than ``divided`` words: other groups hold more of those.
    """
    path: list[bytes] = []
    sums = [0] * (LONGEST + 1)

    def close(depth: int) -> Iterator[tuple[bytes, int]]:
        for length in range(len(path), depth, -1):
            if length > 1 and (sums[length] >= least or length < divided):
                yield b" ".join(path[:length]), sums[length]
            sums[length] = 0

    for leaf, times in leaves:
        words = leaf.split()
        shared = 0
        for old, new in zip(path, words):
            if old != new:
                break
            shared += 1
        if shared < len(path):
            yield from close(shared)
        path = words
        for length in range(2, len(words) + 1):
            sums[length] += times
    yield from close(0)


def phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, f`` of the phrases of two to four words that occur ``least`` times or more."""
    tables = vertical_partitions(texts, words)
    # the number of words that tell the groups from ``firsts[i]`` on apart
    firsts = [int(table[table >= 0].min()) for table in tables if (table >= 0).any()]
    lengths = [length for length, table in enumerate(tables, 1) if (table >= 0).any()]
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("f", pa.int64())])

    def grow(group: pa.Table) -> pa.Table:
        total: Counter = Counter()
        for suffixes, counts in zip(group.column("suffixes"), group.column("counts")):
            for suffix, times in zip(suffixes.as_py().split(b"\n"), np.frombuffer(counts.as_py(), "<u4").tolist()):
                total[suffix] += times
        part = group.column("part")[0].as_py()
        divided = max(length for first, length in zip(firsts, lengths) if first <= part)
        found = list(subtree_phrases(sorted(total.items()), least, divided))
        phrases, sums = zip(*found) if found else ((), ())
        return pa.table([pa.array([group.column("lang")[0].as_py()] * len(found), pa.string()),
                         pa.array(phrases, pa.binary()), pa.array(sums, pa.int64())], schema=schema)

    grown = grouped_suffixes(texts, tables).groupBy("part", "lang").applyInArrow(grow, "lang string, phrase binary, f long")
    return grown.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def first_per_language(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each language with their ``rank``; the rows of a language are ranked in parts first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    leading = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return (leading.where(F.col("rank") <= most).drop("part")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most))


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, within_percent: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``text, lang``; other columns are not read, a NULL text counts
    as empty and a NULL language as ``und``.  Repeated rows count each time.  A
    phrase of two to four words that occurs ``a >= least`` times scores
    ``2,000,000 a div (l + r)``, where ``l`` and ``r`` count its two parts at the
    cut that gives the lowest score.  It is left out where a longer phrase
    contains it in ``within_percent`` of its occurrences or more.  ``n`` counts
    the words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    words = stored(word_counts(texts), "word-counts")
    phrases = stored(phrase_counts(texts, words, least).withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")
    counts = words.where(F.col("f") >= least).select("lang", F.col("word").cast("string").alias("part"), "f").unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), "f"))

    split = phrases.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = split.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    cuts = (cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div cast(l + r AS decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = split.where(F.size("words") > 2).select("lang", "a", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
                                           lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("a")))

    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    ranked = first_per_language(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
