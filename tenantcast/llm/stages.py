"""Stages of the corpus pipeline: ``(spark, docs, source_dir)`` in, the documents they keep out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.llm import decontamination, language_id, line_dedup, similarity_join
from tenantcast.llm.queries import encode_digests
from tenantcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language the model recognises; it learns from those that name theirs."""
    model = language_id.learn_languages(docs)
    found = language_id.identify_language(docs.select(F.struct("*").alias("document"), "text"), model, keep=["document"])
    return found.filter(~F.col("rejected")).select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share; their length follows."""
    cleaned = line_dedup.remove_spread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that of the smallest id, for each group of near copies.

    Near copies share 80 percent of their five-word runs. Repeated rows are one
    document; documents without words or without id stay.
    """
    classes = similarity_join.similar_documents(docs, length=5, percent=80)
    dropped = classes.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = kept.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = decontamination.find_test_items(rows, read_table(spark, source_dir, "benchmark"), keep=["document"])
    return found.filter(F.size("leaks") == 0).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece counts and digests of every remaining document."""
    return encode_digests(docs)
