"""Toxicity scores of texts whose words may be disguised.

Writers hide words by look-alike symbols, spacing and repeated letters.  Each
disguised token is a noisy channel's output: a lattice holds the letters that
every character may stand for, and a Viterbi search picks the path that a
character trigram model finds likeliest.  The model is counted over all
documents.  Ordinary words are their own only path and need no search.  Words
that run together are also read apart wherever the model allows for a break.

The restored words and their beginnings then decide: labelled texts show which
of them stand almost only in toxic texts, and more often than chance has it.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.order_minhash import sketch_text
from railpulse.llm.texts import filter_texts, map_texts
from railpulse.llm.word_bpe import WordCache

#: Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l"}
#: Log-probabilities of the channel: a symbol for a letter, a letter of a run of three or more that is left
#: out, one of two equal letters that is left out, a symbol that stands for nothing.
AS_LETTER, AS_REPEAT, AS_DOUBLE, AS_STRAY = -1.0, -1.0, -5.0, -12.0
#: The same for look-alike symbols that may also stand between words.
AS_BREAK = {"!": -1.0, "(": -1.0, "|": -6.0, "+": -6.0, "<": -6.0}
#: A break between two letters is possible if the text is at most so much less likely with it, as a log-probability.
POSSIBLE_BREAK = -3.0
LETTERS = re.compile(r"[^\W\d_]+")
LOOKALIKE, TRIPLE = re.compile(r"[0-9@$!|+(<€£]"), re.compile(r"([^\W\d_])\1\1")
RUN = re.compile(r"(.)\1\1")
#: Single characters, each apart from the next by the same separator.
SPACED = re.compile(r"(?<!\S)\S([ .\-_*])\S(?:\1\S)+(?!\S)")
#: Symbols that stand for no letter, and those at the edges of a token that belong to no word.
BETWEEN = re.compile(r"[^\w@$!|+(<€£]+|_+")
EDGES = ".,;:!?\"'()[]{}*&%#~`-_=/\\«»„“”…"
#: Letter classes of the trigram model: 0 between words, 1 to 26 for a to z, 27 for other letters.
CLASSES = 28
#: No word has more letters.
LONGEST_WORD = 64
#: Beginnings of words that count as features, in letters.
BEGINNINGS = (4, 5, 6)


def folded(word: str) -> str:
    """A word in small letters without accents."""
    word = word.lower()
    if word.isascii():
        return word
    return "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def letter_class(character: str) -> int:
    base = folded(character)[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 27 if base.isalpha() else 0


CLASS_OF = np.array([letter_class(chr(code)) for code in range(0x250)] + [27], dtype=np.int64)


def trigram_scores(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter class after two others, counted over all texts.

    A task returns at most one row per trigram of classes, of which there are
    21,952.
    """
    schema = pa.schema([("trigram", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                points = np.frombuffer(f" {text.as_py()} ".encode("utf-32-le", "replace"), "<u4")
                classes = CLASS_OF[np.minimum(points, 0x250)]
                total += np.bincount(classes[:-2] * CLASSES ** 2 + classes[1:-1] * CLASSES + classes[2:],
                                     minlength=CLASSES ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], schema=schema)

    rows = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "trigram int, n long")
            .groupBy("trigram").agg(F.sum("n").alias("n")).collect())
    counts = np.full(CLASSES ** 3, 0.1)
    for row in rows:
        counts[row["trigram"]] += row["n"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, scores: list, separator: str = "") -> str:
    """The likeliest reading of a disguised token, by Viterbi search over pairs of letters; may have several words."""
    # a path is its last letter and the path before it
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before, letters = "", folded(token).replace(separator, "") if separator else folded(token)
    in_runs = {run[1] for run in RUN.finditer(letters)}
    for character in letters:
        options = [(character, 0.0)] if character.isalpha() else [
            (letter, AS_LETTER) for letter in LOOKALIKES.get(character, "")]
        if character in AS_BREAK:
            options.append((" ", AS_BREAK[character]))
        if character == before:
            options.append(("", AS_REPEAT if character in in_runs else AS_DOUBLE if character.isalpha() else AS_STRAY))
        elif not character.isalpha():
            options.append(("", AS_STRAY))
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (first, second), (score, path) in best.items():
            for letter, cost in options:
                state, total = (first, second), score + cost
                if letter:
                    third = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                    state, total = (second, third), total + scores[first][second][third]
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, (letter, path) if letter else path)
        best = reached
        before = character
    path = max(((score + scores[first][second][0], path) for (first, second), (score, path) in best.items()),
               key=lambda end: end[0])[1]
    found = []
    while path:
        letter, path = path
        found.append(letter)
    return "".join(reversed(found)).strip()


def words_apart(letters: str, scores: list) -> set[str]:
    """The words that letters without breaks may hold, between any two places where a break is possible."""
    classes = [0, 0, *(ord(x) - 96 if "a" <= x <= "z" else 27 for x in letters), 0]
    breaks = [0]
    for at in range(1, len(letters)):
        a, b, c, d = classes[at:at + 4]
        if (scores[a][b][0] + scores[b][0][c] + scores[0][c][d]
                - scores[a][b][c] - scores[b][c][d]) >= POSSIBLE_BREAK:
            breaks.append(at)
    breaks.append(len(letters))
    words = {letters}
    for i, start in enumerate(breaks):
        for end in breaks[i + 1:i + 1 + LONGEST_WORD]:
            if end - start > LONGEST_WORD:
                break
            words.add(letters[start:end])
    return words


def disguised(token: str) -> bool:
    """Whether a token has a letter and a look-alike symbol, or a letter three times in a row."""
    return bool(LOOKALIKE.search(token) and LETTERS.search(token) or TRIPLE.search(token))


def readings(token: str, scores: list, separator: str = "") -> set[str]:
    """The words of a disguised token's likeliest reading, as they stand and apart."""
    plain = set(LETTERS.findall(token))
    return set().union(*[{word} if word in plain else words_apart(word, scores)
                         for word in restore(token, scores, separator).split()])


def token_words(token: str, scores: list) -> set[str]:
    """The words of text without white space in small letters, and those of its likeliest readings if it is disguised.

    Symbols that look like no letter may part words or stand within one, and
    those at the edges may be letters or not, so both are read.
    """
    low = token.lower()
    words = set(LETTERS.findall(low))
    if not low.isalpha():
        for part in {low.strip(EDGES), *BETWEEN.split(low)}:
            if disguised(part):
                words |= readings(part, scores)
    elif disguised(low):
        words |= readings(low, scores)
    return words


def spaced_words(text: str, scores: list) -> set[str]:
    """The words of the likeliest readings of runs whose letters stand apart."""
    return set().union(*[readings(run[0], scores, run[1]) for run in SPACED.finditer(text)])


def restored_words(text: str, scores: list) -> set[str]:
    return spaced_words(text, scores).union(*[token_words(token, scores) for token in set(text.split())])


def features(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones marked by a hyphen."""
    found = set(words)
    for length in BEGINNINGS:
        found.update([word[:length] + "-" for word in words if len(word) > length])
    return found


def feature_hashes(words: set[str]) -> set[int]:
    return {zlib.crc32(x.encode(errors="replace")) for x in features(words)}


@dataclass
class Scorer:
    """Scores by feature hash; a text has the score of its most telling feature, or ``base`` without one."""

    base: float
    telling: dict[int, float] = field(default_factory=dict)

    def telling_score(self, words: set[str]) -> float:
        """The score of the most telling of the words' features, or 0."""
        return max((self.telling[x] for x in feature_hashes(words) & self.telling.keys()), default=0.0)


def fit_scorer(toxic: np.ndarray, held: list[np.ndarray], least_share: float = 0.9) -> Scorer:
    """The features that tell toxic texts, from the distinct feature hashes of labelled texts.

    A feature tells if at least ``least_share`` of its texts are toxic and so
    many would not be by chance for any of all features.  Its score is that
    share, drawn towards the overall one where texts are few.
    """
    if not held:
        return Scorer(0.0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 10)
    everywhere = np.concatenate(held)
    everywhere.sort()
    # only features of toxic texts can tell
    in_toxic = [x for x, label in zip(held, toxic) if label] or [everywhere[:0]]
    names, hits = np.unique(np.concatenate(in_toxic), return_counts=True)
    counts = np.searchsorted(everywhere, names, "right") - np.searchsorted(everywhere, names, "left")
    different = 1 + np.count_nonzero(everywhere[1:] != everywhere[:-1])
    # Chernoff's bound on the chance of so many toxic texts, over all features
    rate = np.clip(hits / counts, 1e-9, 1 - 1e-9)
    surprise = counts * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    tells = (rate >= least_share) & (surprise >= math.log(different))
    scores = (hits + 2 * share) / (counts + 2)
    unexplained = [label for x, label in zip(held, toxic) if not np.isin(names[tells], x).any()]
    base = (sum(unexplained) + 0.5) / (len(unexplained) + 10)
    return Scorer(float(base), dict(zip(names[tells].tolist(), scores[tells].tolist())))


def learn_scorer(docs: DataFrame, labels: DataFrame, scores: np.ndarray, sample_rows: int = 15_000) -> Scorer:
    """Fit on at most ``sample_rows`` labelled texts, taken by the hash of their ids.

    Of near copies one counts, so that a text's other words do not seem to tell
    because it was copied often.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either do not count.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    table = scores.tolist()
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def start():
        def of_text(text: str) -> tuple:
            hashes = feature_hashes(restored_words(text, table))
            return np.fromiter(hashes, "<u4", len(hashes)).tobytes(), sketch_text(text)[3]
        return of_text

    sampled = map_texts(texts, ["toxic"], "hashes binary, bands array<long>", start).toArrow()
    seen, toxic, held = set(), [], []
    for label, hashes, bands in sorted(zip(*(column.to_pylist() for column in sampled.columns)),
                                       key=lambda row: (row[1], row[0])):
        keys = set(enumerate(bands))
        if seen.isdisjoint(keys):
            toxic.append(float(label > 0))
            held.append(np.frombuffer(hashes, "<u4"))
        seen |= keys
    return fit_scorer(np.array(toxic), held)


def text_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[], Callable[[str], float]]:
    """What starts the scoring function in a task, with models learned from ``docs`` and ``labels``."""
    scores = trigram_scores(docs)
    scorer, table = learn_scorer(docs, labels, scores), scores.tolist()

    def start():
        tokens = WordCache(lambda token: scorer.telling_score(token_words(token, table)))

        def score_of(text: str) -> float:
            return max(max(map(tokens.__getitem__, text.split()), default=0.0),
                       scorer.telling_score(spaced_words(text, table))) or scorer.base
        return score_of

    return start


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted``: a score from 0 to 1, and 1 if it is ``threshold`` or more.

    Only the text decides on a score.  NULL texts count as empty and get the
    score of a text without telling words; without labels all scores are 0.
    """
    start = text_scorer(docs, labels)

    def start_both():
        score_of = start()

        def of_text(text: str) -> tuple:
            score = score_of(text)
            return score, int(score >= threshold)
        return of_text

    return map_texts(docs, ["doc_id"], "score double, predicted int", start_both)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    start = text_scorer(docs, labels)

    def start_filter():
        score_of = start()
        return lambda text: score_of(text) < threshold

    return filter_texts(docs, start_filter)
