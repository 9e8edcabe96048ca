"""Jobs for the monthly subscription reports and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantcast.jobs import DEFAULT_AS_OF, DEFAULT_PROVIDER
from tenantcast.plans import subscriptions as plans
from tenantcast.plans.backfill import monthly_subscriber_counts_history as backfill
from tenantcast.sources.tables import read_table


def _inputs(spark, source_dir):
    return (read_table(spark, source_dir, "subscriptions"),
            read_table(spark, source_dir, "providers"),
            read_table(spark, source_dir, "payments"))


def subscriber_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly partner report: distinct (tenant, provider, level, rate) groups active or paid this month."""
    return plans.subscriber_summary(*_inputs(spark, source_dir), as_of)


def subscriber_summary_true_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The partner report with the number of qualifying subscriptions per group."""
    return plans.subscriber_summary(*_inputs(spark, source_dir), as_of, true_counts=True)


def referral_fee_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly referral report: distinct (tenant, subscription level) groups active or paid this month."""
    return plans.referral_fee_summary(*_inputs(spark, source_dir), as_of)


def referral_fee_true_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The referral report with the number of qualifying subscriptions per group."""
    return plans.referral_fee_summary(*_inputs(spark, source_dir), as_of, true_counts=True)


def subscriber_status(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """One provider's subscriptions with a subscriber, labelled ACTIVE or INACTIVE for the month."""
    subs, providers, _ = _inputs(spark, source_dir)
    return plans.subscriber_status(subs, providers, provider, as_of)


def subscription_status_all_providers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The monthly status list for every provider in one pass, keyed by subscription."""
    subs, providers, _ = _inputs(spark, source_dir)
    return plans.subscription_status_all_providers(subs, providers, as_of)


def subscription_terms(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parsed term, term end and active status of every subscription."""
    return plans.subscription_terms(read_table(spark, source_dir, "subscriptions"), as_of)


def paid_but_inactive_subscriptions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions paid this month that the status list calls inactive or leaves out."""
    return plans.paid_but_inactive_subscriptions(*_inputs(spark, source_dir), as_of)


def active_unpaid_subscriptions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active subscriptions with no qualifying payment this month, for collections."""
    return plans.active_unpaid_subscriptions(*_inputs(spark, source_dir), as_of)


def unknown_provider_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions dropped from the reports because their provider is missing, per provider id."""
    subs, providers, _ = _inputs(spark, source_dir)
    return plans.unknown_provider_subscriptions(subs, providers)


# Month range the backfill covers when a caller names none.
DEFAULT_FIRST_MONTH = "2019-01"
DEFAULT_LAST_MONTH = "2026-12"


def monthly_subscriber_counts_history(spark: SparkSession, source_dir: str,
                                      first_month: str = DEFAULT_FIRST_MONTH,
                                      last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """The referral report with real counts for every month of a range, as if run on each month's last day."""
    return backfill(*_inputs(spark, source_dir), first_month, last_month)
