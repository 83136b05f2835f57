"""Predict the language of texts by a string kernel.

Two texts are alike by the number of different character runs of one to three
letters that they share (the blended spectrum, by presence), divided by the
root of the product of their own numbers.  A few landmark texts stand for all
of kernel space (the Nystroem method): a ridge regression for each language
against the rest is fitted on the similarities to them, and a batch of texts is
scored by two matrix products.

Runs are held as places in a table of ``SLOTS``, so a text of any length takes a
bounded amount of memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railpulse.llm.texts import map_texts

SLOTS, LONGEST = 1 << 16, 3
#: Texts to learn from, dealt evenly to the languages, and how many of them are landmarks.
TRAINING_TEXTS, LANDMARKS = 2_000, 200
RIDGE = 1e-3
UNKNOWN = "und"
#: Characters of a text, and texts, that are worked on at once.
PART, BATCH = 1 << 20, 256
ODD = np.uint32(0x9E3779B1)
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters count as spaces.
PLAIN = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def character_runs(text: str) -> np.ndarray:
    """Which places of the table the runs of one to three characters of a text fall into."""
    found = np.zeros(SLOTS, bool)
    text = f" {text} "
    for at in range(0, len(text), PART):
        part = text[at:at + PART + LONGEST - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 128, PLAIN[codes & 127], codes)
        run = np.zeros(len(codes), np.uint32)
        for length in range(LONGEST):
            run = (run[:len(codes) - length] + codes[length:] + np.uint32(1)) * ODD
            found[(run ^ run >> np.uint32(15)) * ODD >> np.uint32(16)] = True
            run = run[:-1]
    return found


@dataclass
class LanguageModel:
    """Landmarks as columns over the ``places`` they use, and the weight of each for each language."""

    languages: list[str]
    places: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, runs: np.ndarray) -> np.ndarray:
        """One row per text and one column per language: about 1 for its own, -1 for others."""
        return kernel(runs[:, self.places], runs.sum(axis=1), self.landmarks) @ self.weights


def kernel(runs: np.ndarray, sizes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Similarities of texts to landmarks; the latter's columns are divided by the root of their sizes."""
    return (runs.astype(np.float32) @ landmarks) / np.sqrt(np.maximum(sizes, 1))[:, None]


def training_texts(docs: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` documents with a language, as many of each language as there are, in an order by hash.

    Only ids and languages are ranked; texts are read for the chosen ids alone.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    dealt = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # a limit of up to 1,000 rows for each language is applied before rows are shuffled
    turns = known.withColumn("turn", F.row_number().over(dealt)).where(F.col("turn") <= min(most, 1000))
    chosen = turns.orderBy("turn", "lang").limit(most).select("doc_id").distinct()
    return docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL").join(
        F.broadcast(chosen), "doc_id", "left_semi")


def fit_languages(docs: DataFrame, most: int = TRAINING_TEXTS, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """A model of the languages in ``docs`` (``doc_id, text, lang``), or None where no text has one.

    ``most`` bounds the texts that are learned from.  Each reaches the driver
    as a table of bits (8 KB), whatever its length.
    """
    def start():
        return lambda text: (np.packbits(character_runs(text)).tobytes(),)

    rows = map_texts(training_texts(docs, most), ["doc_id", "lang"], "runs binary", start).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"], row["lang"], bytes(row["runs"])))
    languages = sorted({row["lang"] for row in rows})
    runs = np.unpackbits(np.array([np.frombuffer(row["runs"], np.uint8) for row in rows]), axis=1).astype(bool)
    spoken = np.array([languages.index(row["lang"]) for row in rows])
    # the same number of landmarks of each language, as far as there are texts
    turn = np.zeros(len(rows), int)
    for language in range(len(languages)):
        turn[spoken == language] = np.arange((spoken == language).sum())
    marks = runs[np.argsort(turn, kind="stable")[:landmarks]]
    places = np.flatnonzero(marks.any(axis=0))
    columns = (marks[:, places] / np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]).T.astype(np.float32)

    among = kernel(marks[:, places], marks.sum(axis=1), columns).astype(float)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    used = values > 1e-6 * values[-1]
    root = vectors[:, used] / np.sqrt(values[used])
    features = kernel(runs[:, places], runs.sum(axis=1), columns) @ root
    wanted = np.where(spoken[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # a text of a language with few texts counts for as much more, so that rare languages are learned too
    share = 1 / (len(languages) * np.bincount(spoken)[spoken])[:, None]
    normal = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(normal, features.T @ (wanted * share))
    return LanguageModel(languages, places, columns, weights.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` from 0 to 1 for every row of ``docs`` (``doc_id, text``).

    A text that is NULL or has no letter gets ``und`` and score 0, and so does
    every text without a model.  Equal texts get equal results; repeated rows
    stay; an empty table gives an empty one.  Other columns are not read.
    """
    result = StructType(docs.select("doc_id").schema.fields + StructType.fromDDL("lang_pred string, score double").fields)
    arrow = to_arrow_schema(result)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                texts = [text.as_py() for text in part.column(1)]
                lettered = [i for i, text in enumerate(texts) if text and LETTER.search(text)]
                if model and lettered:
                    found = model.scores(np.array([character_runs(texts[i]) for i in lettered]))
                    scores[lettered] = np.clip((1 + found.max(axis=1)) / 2, 0, 1)
                    for i, language in zip(lettered, found.argmax(axis=1)):
                        names[i] = model.languages[language]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(arrow.field(0).type), pa.array(names, pa.string()), pa.array(scores)],
                    schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(predict, result)
