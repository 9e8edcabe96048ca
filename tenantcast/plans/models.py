"""Learned jobs: prospect conversion scoring and person-id matching.

Both train and score with distributed Spark operators (Spark ML for the
classifier; joins and aggregates for matching). Only model parameters, a
few numbers per feature, ever reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tenantcast.plans.identity import household_address

# --- prospect conversion ------------------------------------------------------

# Codes with few values that mean the same for every tenant. A branch id does not.
CATEGORICAL_FEATURES = [
    "email_append_flag", "state", "move_flag", "move_drop_flag", "income_band",
    "income_indicator", "household_type", "county_size", "market_area", "dwelling_type",
    "dwelling_indicator", "time_zone", "wireless_flag",
]
NUMERIC_FEATURES = ["score", "decile", "distance", "birth_year", "has_email", "has_phone", "has_move"]


def conversion_examples(prospects: DataFrame, mapping: DataFrame) -> DataFrame:
    """One example per (tenant, prospect key) with features from its latest load,
    the label (in the crosswalk or not) and the held-out flag (SHA-256 of the
    key starts with 0, 1 or 2)."""
    attrs = F.struct(*CATEGORICAL_FEATURES,
                     F.col("score").cast("double").alias("score"),
                     F.col("decile").cast("double").alias("decile"),
                     F.col("distance_to_branch").cast("double").alias("distance"),
                     F.substring("birth_month", 1, 4).try_cast("double").alias("birth_year"),
                     F.col("email").isNotNull().cast("double").alias("has_email"),
                     F.col("phone_number").isNotNull().cast("double").alias("has_phone"),
                     F.col("move_date").isNotNull().cast("double").alias("has_move"))
    latest = (prospects.groupBy("tenant_id", "prospect_key")
              .agg(F.max_by(attrs, "data_load_date").alias("f")))
    converted = mapping.select("tenant_id", "prospect_key").distinct().withColumn("label", F.lit(1))
    return (latest.join(converted, ["tenant_id", "prospect_key"], "left")
            .select("tenant_id", "prospect_key",
                    F.coalesce("label", F.lit(0)).cast("int").alias("label"),
                    F.substring(F.sha2("prospect_key", 256), 1, 1).isin("0", "1", "2").alias("held_out"),
                    "f.*"))


def conversion_pipeline(seed: int = 7) -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_oh" for c in CATEGORICAL_FEATURES]
    imputed = [f"{c}_im" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=onehot + imputed, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.1,
                      seed=seed),
    ])


def fit_conversion_model(examples: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit on the examples that are not held out."""
    return conversion_pipeline(seed).fit(examples.filter(~F.col("held_out")))


def score_conversion(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return scored.select("tenant_id", "prospect_key", "label", "held_out",
                         vector_to_array("probability")[1].alias("probability"))


# --- person matching -----------------------------------------------------------

MATCH_FIELDS = ["email", "first_name", "middle_name", "last_name", "zip5", "street", "city", "state"]


def _clean(c: Column) -> Column:
    v = F.lower(F.trim(c))
    return F.when(v != F.lit(""), v)


def _person_fields(df: DataFrame) -> list[Column]:
    return [
        _clean(F.col("email")).alias("email"),
        _clean(F.col("first_name")).alias("first_name"),
        _clean(F.col("middle_name")).alias("middle_name"),
        _clean(F.col("last_name")).alias("last_name"),
        F.substring(F.regexp_replace("zipcode", "[^0-9]", ""), 1, 5).alias("zip5"),
        F.nullif(household_address(F.col("address_1")), F.lit("")).alias("street"),
        _clean(F.col("city")).alias("city"),
        _clean(F.col("state")).alias("state"),
    ]


def _blocks(prefix: str) -> Column:
    """Blocking keys: zip code with surname, and e-mail address.

    Text that is no e-mail address, such as a placeholder, is no key: it is common
    to people who have nothing else in common.
    """
    zip_name = F.when(F.length(F.col(f"{prefix}zip5")) == 5,
                      F.concat(F.lit("Z|"), F.col(f"{prefix}zip5"), F.lit("|"), F.col(f"{prefix}last_name")))
    email = F.col(f"{prefix}email")
    mail = F.when(email.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"), F.concat(F.lit("E|"), email))
    return F.filter(F.array(zip_name, mail), lambda b: b.isNotNull())


def match_units(alt: DataFrame) -> DataFrame:
    """Distinct (tenant, consumer link) units with their smallest stored id."""
    return (alt.filter(F.col("consumer_link").isNotNull() & F.col("tenant_id").isNotNull())
            .groupBy("tenant_id", "consumer_link").agg(F.min("master_person_id").alias("known")))


def candidate_pairs(alt: DataFrame, candidates: list[DataFrame]) -> DataFrame:
    """(tenant, link, candidate id) pairs sharing a blocking key, with the best
    agreement of each field over the pair's attribute rows."""
    unit_rows = alt.filter(F.col("consumer_link").isNotNull() & F.col("tenant_id").isNotNull()).select(
        "tenant_id", "consumer_link", *_person_fields(alt)).distinct()
    unit_rows = unit_rows.select("tenant_id", "consumer_link", *[F.col(f).alias(f"u_{f}") for f in MATCH_FIELDS])
    cand_rows = reduce(lambda a, b: a.unionByName(b), [
        c.filter(F.col("master_person_id").isNotNull() & F.col("tenant_id").isNotNull())
         .select("tenant_id", "master_person_id", *_person_fields(c)) for c in candidates]).distinct()
    cand_rows = cand_rows.select("tenant_id", "master_person_id", *[F.col(f).alias(f"c_{f}") for f in MATCH_FIELDS])
    u = unit_rows.select("*", F.explode(_blocks("u_")).alias("block"))
    c = cand_rows.select("*", F.explode(_blocks("c_")).alias("block"))
    joined = u.join(c, ["tenant_id", "block"])
    agree = [F.coalesce(F.col(f"u_{f}") == F.col(f"c_{f}"), F.lit(False)).cast("int").alias(f) for f in MATCH_FIELDS]
    return (joined.select("tenant_id", "consumer_link", "master_person_id", *agree)
            .groupBy("tenant_id", "consumer_link", "master_person_id")
            .agg(*[F.max(f).alias(f) for f in MATCH_FIELDS]))


def learn_match_weights(pairs: DataFrame, units: DataFrame) -> dict[str, tuple[float, float]]:
    """Fellegi-Sunter agreement and disagreement log-weights per field, estimated
    from pairs of units with a known id (true pair = candidate equals the known id)."""
    labelled = (pairs.join(units.filter(F.col("known").isNotNull()), ["tenant_id", "consumer_link"])
                .withColumn("is_match", (F.col("master_person_id") == F.col("known")).cast("int")))
    stats = labelled.groupBy("is_match").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in MATCH_FIELDS]).collect()
    by = {r["is_match"]: r for r in stats}
    weights = {}
    for f in MATCH_FIELDS:
        m_hits, m_n = (by[1][f], by[1]["n"]) if 1 in by else (0, 0)
        u_hits, u_n = (by[0][f], by[0]["n"]) if 0 in by else (0, 0)
        m = (m_hits + 1.0) / (m_n + 2.0)
        u = (u_hits + 1.0) / (u_n + 2.0)
        weights[f] = (math.log(m / u), math.log((1.0 - m) / (1.0 - u)))
    return weights


def score_pairs(pairs: DataFrame, weights: dict[str, tuple[float, float]]) -> DataFrame:
    score = reduce(lambda a, b: a + b, [
        F.when(F.col(f) == 1, F.lit(agree)).otherwise(F.lit(disagree)) for f, (agree, disagree) in weights.items()])
    return pairs.withColumn("score", score)


def predict_matches(scored: DataFrame, units: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Best candidate per unit when its log-odds score clears ``threshold``;
    ties go to the smallest id."""
    best = (scored.filter(F.col("score") > threshold)
            .groupBy("tenant_id", "consumer_link")
            .agg(F.min(F.struct((-F.col("score")).alias("s"), "master_person_id")).alias("b"))
            .select("tenant_id", "consumer_link", F.col("b.master_person_id").alias("predicted")))
    return (units.join(best, ["tenant_id", "consumer_link"], "left")
            .select("tenant_id", "consumer_link", "known", "predicted"))
