"""Cleaning a document corpus, stage by stage, for language-model training.

Every stage reads what its predecessor wrote and takes and returns the columns
of ``documents``; the last returns digests of the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantcast.llm import stages
from tenantcast.session import new_work_dir
from tenantcast.sources.tables import read_table

STAGES = [
    ("language ID", stages.keep_known_languages),
    ("line dedup", stages.drop_boilerplate_lines),
    ("n-gram Jaccard join", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
