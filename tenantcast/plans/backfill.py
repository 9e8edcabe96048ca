"""Backfilling the referral report with real counts over a range of months.

Rerunning the monthly report once per month would rescan every table per
month. Instead, each subscription's qualifying months are described as at
most one interval (active by term) plus isolated months (started or paid
that month), and each piece becomes a +1 at its first month and a -1 after
its last. Per (tenant, level spelling), a running sum over the change months
gives the count, and constant stretches are expanded only where the count is
positive. Work grows with subscriptions and payments, not with their product
with the number of months.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window, functions as F

from tenantcast.functions.expressions import (
    default_zero, fold_text, lenient_int, non_blank, subscription_level, term_end,
)
from tenantcast.operators.relational import checked_broadcast


def month_index_of(day: Column) -> Column:
    """Months since year 0: year * 12 + month - 1."""
    return F.year(day).cast("bigint") * 12 + F.month(day) - 1


def parse_month(text: str) -> int:
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def month_text(index: Column) -> Column:
    year = F.floor(index / 12).cast("int")
    month = (index % 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def monthly_subscriber_counts_history(subs: DataFrame, providers: DataFrame, payments: DataFrame,
                                      first_month: str, last_month: str) -> DataFrame:
    """Per month in ``[first_month, last_month]`` (inclusive, 'yyyy-MM'), tenant
    (null as 0) and subscription level (ignoring case and trailing spaces, the
    smallest spelling qualifying that month shown): the number of qualifying
    subscriptions, as the referral report with true counts would give when
    run at noon on the month's last day. Months without any are absent."""
    lo, hi = parse_month(first_month), parse_month(last_month)
    if hi < lo:
        raise ValueError("last_month is before first_month")
    prov = checked_broadcast(providers.select("provider_id", "provider_name"))
    ends = (subs.withColumn("term_months", lenient_int("term"))
            .withColumn("term_end", term_end("effective_date", "term_months")))
    keyed = (ends.join(prov, "provider_id")
             .select("subscription_id",
                     default_zero("tenant_id").alias("tenant_id"),
                     subscription_level("provider_name", "product_type").alias("level"),
                     non_blank("subscriber_id").alias("has_subscriber"),
                     month_index_of(F.col("effective_date")).alias("start_m"),
                     month_index_of(F.col("term_end")).alias("end_m"))
             .withColumn("level_key", fold_text("level")))
    # Active by term in month M means M < end month, with no lower bound.
    interval = keyed.select(
        "*",
        F.when(F.col("has_subscriber") & F.col("end_m").isNotNull(), F.lit(lo)).alias("from_m"),
        F.when(F.col("has_subscriber") & F.col("end_m").isNotNull(),
               F.least(F.lit(hi), F.col("end_m") - 1)).alias("to_m"))
    interval = interval.withColumn(
        "has_interval", F.coalesce(F.col("from_m") <= F.col("to_m"), F.lit(False)))

    paid = (payments.filter(non_blank("payment_id") & F.col("payment_date").isNotNull())
            .select("subscription_id", month_index_of(F.col("payment_date")).alias("m"))
            .filter(F.col("m").between(lo, hi)).distinct())
    started = (keyed.filter(F.col("has_subscriber") & F.col("start_m").between(lo, hi))
               .select("subscription_id", F.col("start_m").alias("m")))
    points = (paid.unionByName(started).distinct()
              .join(interval.select("subscription_id", "tenant_id", "level", "level_key", "from_m", "to_m",
                                    "has_interval"), "subscription_id")
              .filter(~(F.col("has_interval") & F.col("m").between(F.col("from_m"), F.col("to_m")))))

    group = ["tenant_id", "level_key", "level"]
    deltas = (interval.filter("has_interval").select(
                  *group, F.explode(F.array(F.struct(F.col("from_m").alias("m"), F.lit(1).alias("d")),
                                            F.struct((F.col("to_m") + 1).alias("m"), F.lit(-1).alias("d"))))
                  .alias("x"))
              .unionByName(points.select(
                  *group, F.explode(F.array(F.struct(F.col("m").alias("m"), F.lit(1).alias("d")),
                                            F.struct((F.col("m") + 1).alias("m"), F.lit(-1).alias("d"))))
                  .alias("x")))
              .select(*group, "x.m", "x.d")
              .groupBy(*group, "m").agg(F.sum("d").alias("d")))
    by_spelling = Window.partitionBy(*group).orderBy("m")
    segments = (deltas.withColumn("count", F.sum("d").over(by_spelling))
                .withColumn("until", F.coalesce(F.lead("m").over(by_spelling) - 1, F.lit(hi)))
                .filter((F.col("count") > 0) & (F.col("m") <= hi)))
    per_spelling = segments.select(*group, "count", F.explode(F.sequence("m", F.least("until", F.lit(hi))))
                                   .alias("month_index"))
    return (per_spelling.groupBy("month_index", "tenant_id", "level_key")
            .agg(F.min("level").alias("subscription_level"), F.sum("count").cast("bigint").alias("subscriptions"))
            .select(month_text(F.col("month_index")).alias("month"), "tenant_id", "subscription_level",
                    "subscriptions"))


