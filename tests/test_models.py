"""Held-out quality of the learned jobs."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tenantcast.jobs import models
from tests.conftest import data_dir


def test_conversion_model_auc_on_held_out(spark, scratch):
    scored = models.prospect_conversion_model(spark, data_dir("sf0.01"), scratch)
    held = scored.filter("held_out").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc >= 0.70
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    examples = spark.read.parquet(f"{data_dir('sf0.01')}/prospects.parquet").select(
        "tenant_id", "prospect_key").distinct().count()
    assert scored.count() == examples


def test_person_match_quality(spark, scratch):
    result = models.person_match_model(spark, data_dir("sf0.01"), scratch).collect()
    source = data_dir("sf0.01")
    ids = set()
    for table in ("prospects", "vendor_customers", "campaign_customers"):
        ids |= {(r.tenant_id, r.master_person_id) for r in
                spark.read.parquet(f"{source}/{table}.parquet").select("tenant_id", "master_person_id").collect()}
    reachable = [r for r in result if r.known is not None and (r.tenant_id, r.known) in ids]
    assert sum(r.predicted == r.known for r in reachable) >= 0.9 * len(reachable)
    both = [r for r in result if r.known is not None and r.predicted is not None]
    assert sum(r.predicted == r.known for r in both) >= 0.95 * len(both)
    filled = spark.read.parquet(f"{scratch}/filled")
    assert filled.count() == sum(1 for r in result if r.known is None and r.predicted is not None)
