"""Model jobs: prospect conversion scoring and second-vendor person matching.

Fitted models and learned weights are stored under a work folder (by
default a fresh folder in the shared ``spark.checkpoint.dir``) so that new
loads can be scored without retraining.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.plans import models
from tenantcast.session import new_work_dir
from tenantcast.sources.tables import read_table


def prospect_conversion_model(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train on examples not held out, store the fitted pipeline, score every example."""
    work = work_dir or new_work_dir(spark, "prospect_conversion_model")
    examples = models.conversion_examples(read_table(spark, source_dir, "prospects"),
                                          read_table(spark, source_dir, "prospect_customer_map"))
    examples = examples.persist()
    model = models.fit_conversion_model(examples)
    model.write().overwrite().save(f"{work}/model")
    stored = PipelineModel.load(f"{work}/model")
    models.score_conversion(stored, examples).write.mode("overwrite").parquet(f"{work}/scores")
    examples.unpersist()
    return spark.read.parquet(f"{work}/scores")


def person_match_model(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Learn field weights from units with known ids, predict an id for every
    unit, and write the filled-in ids of units without one to ``<work>/filled``."""
    work = work_dir or new_work_dir(spark, "person_match_model")
    alt = read_table(spark, source_dir, "prospects_alt")
    candidates = [read_table(spark, source_dir, t) for t in ("prospects", "vendor_customers", "campaign_customers")]
    units = models.match_units(alt)
    pairs = models.candidate_pairs(alt, candidates).persist()
    weights = models.learn_match_weights(pairs, units)
    spark.createDataFrame([(json.dumps(weights),)], "weights string").write.mode("overwrite").json(f"{work}/weights")
    models.predict_matches(models.score_pairs(pairs, weights), units).write.mode("overwrite").parquet(
        f"{work}/predictions")
    pairs.unpersist()
    result = spark.read.parquet(f"{work}/predictions")
    (result.filter(F.col("known").isNull() & F.col("predicted").isNotNull())
     .select("tenant_id", "consumer_link", F.col("predicted").alias("master_person_id"))
     .write.mode("overwrite").parquet(f"{work}/filled"))
    return result
