"""Prepare a document collection for training, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written as Parquet and read again as the next stage's documents, so a stage
starts from files and no stage is ever computed twice.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railpulse.llm import jobs, mixing, order_minhash, secrets, toxicity, word_bpe
from railpulse.llm.storage import stored


#: Documents that pass to a Python worker at once.  The default of 10,000 holds tens of megabytes several times over.
BATCH_ROWS = 1_000


def in_small_batches(stage: Callable) -> Callable:
    """Run a stage with batches of ``BATCH_ROWS``, so that workers which handle whole documents stay small."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, tables_dir)
    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model, learned from the labels, does not reject."""
    labels = jobs.training_labels(jobs.table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, labels)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return order_minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return mixing.repeat_documents(docs)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document and the text they decode to."""
    return word_bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
