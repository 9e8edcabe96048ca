"""Payment ledger analytics: monthly totals, orphans and double postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tenantcast.functions.expressions import default_zero, non_blank

PAYMENT_COLUMNS = ["payment_id", "subscription_id", "payment_date", "amount", "posted_at"]


def countable_payments(payments: DataFrame) -> DataFrame:
    """Payments that enter the monthly totals: non-blank id and a payment date,
    exact duplicate rows once."""
    return (payments.filter(non_blank("payment_id") & F.col("payment_date").isNotNull())
            .select(*PAYMENT_COLUMNS).distinct())


def month_totals(distinct_payments: DataFrame, subs: DataFrame) -> DataFrame:
    """Per tenant (null as 0) and 'yyyy-MM' month: payment count and amount sum."""
    return (distinct_payments.join(subs.select("subscription_id", "tenant_id"), "subscription_id")
            .groupBy(default_zero("tenant_id").alias("tenant_id"),
                     F.date_format("payment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(22,2)").alias("amount")))


def monthly_payment_totals(payments: DataFrame, subs: DataFrame) -> DataFrame:
    """Payments received per tenant and calendar month, double postings once."""
    return month_totals(countable_payments(payments), subs)


def orphan_payments(payments: DataFrame, subs: DataFrame) -> DataFrame:
    """Distinct payment rows that reference no subscription, with their copy count."""
    return (payments.join(subs.select("subscription_id"), "subscription_id", "left_anti")
            .groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Non-blank payment ids recorded in more than one row."""
    versions = (payments.filter(non_blank("payment_id"))
                .groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("payment_id")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("posted_at").alias("first_posted_at"), F.max("posted_at").alias("last_posted_at"))
            .filter(F.col("rows") > 1))


def referral_fee_statements(payments: DataFrame, subs: DataFrame, providers: DataFrame) -> DataFrame:
    """Referral fees per month of posting, tenant (null as 0) and provider.

    A payment is settled once, in the month it was posted; ``late_fees`` are those
    of payments made in an earlier month. Payments without amount or rate count
    as ``unpriced``.
    """
    month = F.date_format("posted_at", "yyyy-MM")
    late = F.coalesce(F.date_format("payment_date", "yyyy-MM") < month, F.lit(False))
    fees = (countable_payments(payments).join(subs.select("subscription_id", "tenant_id", "provider_id"), "subscription_id")
            .join(providers.select("provider_id", "referral_rate"), "provider_id")
            .select(month.alias("statement_month"), default_zero("tenant_id").alias("tenant_id"), "provider_id",
                    (F.col("amount") * F.col("referral_rate")).alias("fee"), late.alias("late")))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("fee"))), F.lit(0)).cast("decimal(28,6)")

    return (fees.groupBy("statement_month", "tenant_id", "provider_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(F.col("fee").isNull()).alias("unpriced"),
                 total(~F.col("late")).alias("current_fees"), total(F.col("late")).alias("late_fees")))
