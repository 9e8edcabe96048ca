"""Corpus jobs over the landed text tables: ``(spark, source_dir)`` in, a DataFrame out."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantcast.llm import (
    decontamination, language_id, line_dedup, page_text, piece_encoding, quality_rules, secret_scan,
    similarity_join, source_divergence, span_dedup, token_counts, toxicity,
)
from tenantcast.llm.text_blocks import map_texts
from tenantcast.sources.tables import read_table


def _fold_of(folds: int) -> Column:
    """Stable fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; the model learns from four folds of five."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold_of(5) == 0, F.lit(False))
    model = language_id.learn_languages(documents.filter(~held_out))
    found = language_id.identify_language(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from two folds of three.

    The labels to learn from are chosen before any text is read.
    """
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").dropna()
    held_out = F.coalesce(_fold_of(3) == 1, F.lit(False))
    chosen = labels.filter(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE_ROWS)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(read_table(spark, source_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rules."""
    return quality_rules.apply_quality_rules(read_table(spark, source_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without lines that ten or more sources share."""
    return line_dedup.remove_spread_lines(read_table(spark, source_dir, "documents"))


def encode_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def setup():
        coder = piece_encoding.piece_coder(path)

        def digest(texts: pa.Array):
            sizes, ids, decoded = [], [], []
            for text in texts.to_pylist():
                code = coder.encode_with_ends(text or "")
                sizes.append(len(code) // 4)
                ids.append(hashlib.sha256(code).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(np.frombuffer(code, "<u4")).encode()).hexdigest())
            return sizes, ids, decoded

        return digest

    return map_texts(documents, "text", ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", setup)


def piece_encoding_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece encoding, there and back."""
    return encode_digests(read_table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without passages that a document of smaller id holds."""
    documents = read_table(spark, source_dir, "documents")
    return span_dedup.remove_repeated_spans(documents).select("doc_id", "text", "n_removed")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    documents, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    leaks = decontamination.find_test_items(documents, benchmark).select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", F.col("leak.item").cast("long").alias("item_id"), F.col("leak.distance").alias("distance"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, source_dir, "pages"))


def similar_document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents whose four-word n-grams agree to 85 percent."""
    return similarity_join.similar_documents(read_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document; base ones are those that the fixed patterns find."""
    documents = read_table(spark, source_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.learn_formats(documents))
    spans = F.col("spans")
    base = F.filter(spans, lambda span: span["kind"] != secret_scan.FORMAT)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that tell a source apart."""
    return source_divergence.audit_sources(read_table(spark, source_dir, "documents"))
