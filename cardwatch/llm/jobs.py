"""The operators of this package, each applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (chat_formatting, decontamination, fill_in_middle, language, near_duplicates, personal_data,
                           secrets, source_mixing, token_counts, toxicity, url_filter, vector_search)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def nearest_by_inner_product(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    vectors = _table(spark, tables, "embeddings").select(
        "vec_id", vector_search.whole_numbers(F.col("embedding")).alias("numbers"))
    return vector_search.top_inner_products(spark, vectors, F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(spark, _table(spark, tables, "documents"))


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from each participant's view."""
    return chat_formatting.render_perspectives(_table(spark, tables, "conversations"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class, links and copies of every document under five-word shingles and similarity 0.8."""
    return near_duplicates.similarity_join(spark, _table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of abuse in every document, by a model of the labelled ones."""
    docs = _table(spark, tables, "documents")
    return toxicity.grade(spark, docs, toxicity.learn(docs, _table(spark, tables, "labels")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify(spark, _table(spark, tables, "documents"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, tables, "documents"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a temperature mix of the sources uses, how often and in which order."""
    return source_mixing.mix(spark, _table(spark, tables, "documents")).select(
        "doc_id", "source", "mix_epoch", "mix_order", "mix_weight")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.benchmark_passages(
        spark, _table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    return url_filter.judge_urls(_table(spark, tables, "pages"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secrets_with_digests(_table(spark, tables, "documents"))


def document_gap_examples(spark: SparkSession, tables: str) -> DataFrame:
    """A fill-in-the-middle example of every document."""
    return fill_in_middle.examples_with_digests(_table(spark, tables, "documents"))
