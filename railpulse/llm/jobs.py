"""One job per operator, as a function of ``(spark, tables_dir)``.

Tables are Parquet datasets in ``tables_dir``: ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``.  Where SQL can state a job's result,
``sql/<job>.sql`` does so in DuckDB's dialect, for the tests to compare.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (collocations, hashing_search, lexical_search, mixing, order_minhash, page_text,
                           secrets, string_kernel, token_planes, toxicity, tree_search, word_bpe)
from railpulse.sources.workspace import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def reference_sql(job: str) -> str:
    """The result of a job as DuckDB SQL over views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors found for every vector whose id 100 divides."""
    return hashing_search.nearest_neighbours(table(spark, tables_dir, "embeddings"), every=100, k=10)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and list each document's place, length and checksum."""
    path = new_run_dir(spark, "token-files")
    token_planes.write_token_files(table(spark, tables_dir, "documents"), path)
    return token_planes.read_token_files(spark, path)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return order_minhash.near_duplicates(table(spark, tables_dir, "documents"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: a quarter, by the checksum of the id, is held out for measuring accuracy."""
    return labels.where(~is_held_out())


def id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def is_held_out() -> Column:
    return id_checksum() % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label is held out."""
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"),
                                     training_labels(table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products for every vector whose id 50 divides."""
    return tree_search.highest_inner_products(table(spark, tables_dir, "embeddings"), every=50, k=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(table(spark, tables_dir, "pages"))


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return word_bpe.encoding_digests(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_documents(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third, by the checksum of the id, is held out of learning."""
    docs, held_out = table(spark, tables_dir, "documents"), id_checksum() % 3 == 1
    predicted = string_kernel.predict_languages(docs, string_kernel.fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that share the most telling terms with each benchmark item."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(table(spark, tables_dir, "documents"), least=30, most=2000)
