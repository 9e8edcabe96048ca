"""Monthly subscription reports and the checks around them.

A subscription qualifies for a month when its subscriber reference is
non-blank and it is active, or when a payment with a non-blank id was made
in that month. Provider details come from a small, fixed provider table
that is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import (
    default_zero, fold_text, lenient_int, non_blank, status_label, subscription_level, term_end, with_term_columns,
)
from tenantcast.operators.relational import checked_broadcast, folded_groups

SUMMARY_TEXT_KEYS = ["provider_reference", "provider_name", "subscription_level"]


def paid_in_month(payments: DataFrame, clock: RunClock) -> DataFrame:
    """Payments that count for the month: non-blank id, dated in the month."""
    return payments.filter(non_blank("payment_id") & clock.in_month(F.col("payment_date")))


def qualifying_subscriptions(subs: DataFrame, payments: DataFrame, clock: RunClock) -> DataFrame:
    """Subscriptions that are active with a non-blank subscriber, or paid this month.

    Each subscription appears once however it qualifies: paid ids are made
    distinct before a left join on the unique subscription id.
    """
    paid = (paid_in_month(payments, clock).select("subscription_id")
            .dropna().distinct().withColumn("__paid", F.lit(True)))
    active = non_blank("subscriber_id") & F.col("is_active")
    return (with_term_columns(subs, clock).join(paid, "subscription_id", "left")
                .filter(active | F.col("__paid").isNotNull())
                .drop("__paid", "term_months", "term_end", "is_active"))


def join_providers(subs: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner equi-join to the provider table, broadcast after a size check;
    subscriptions of unknown providers drop out."""
    prov = checked_broadcast(providers.select(
        "provider_id", "provider_reference", "provider_name", "referral_rate"))
    return subs.join(prov, "provider_id")


def paid_subscriptions(payments: DataFrame, subs: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """Subscriptions with a qualifying payment this month, joined to their
    provider; subscriber id and term are not checked. One row per payment."""
    clock = RunClock.of(as_of)
    paid = paid_in_month(payments, clock).select("subscription_id")
    return join_providers(paid.join(subs, "subscription_id"), providers)


def join_one_provider(subs: DataFrame, providers: DataFrame, name: str) -> DataFrame:
    """Inner join to the providers whose name equals ``name`` ignoring case and
    trailing spaces (several may match)."""
    chosen = checked_broadcast(
        providers.filter(fold_text("provider_name") == fold_text(F.lit(name)))
                 .select("provider_id", "provider_name"))
    return subs.join(chosen, "provider_id")


def with_provider(subs: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider join plus the report columns: level text and tenant 0 for none."""
    return (join_providers(subs, providers)
            .withColumn("subscription_level", subscription_level("provider_name", "product_type"))
            .withColumn("tenant_id", default_zero("tenant_id")))


def _report(grouped: DataFrame, clock: RunClock, columns: list[str], true_counts: bool) -> DataFrame:
    quantity = F.col("__n") if true_counts else F.lit(1)
    return grouped.select(
        clock.period_text().alias("period_date"), *columns,
        quantity.cast("bigint").alias("quantity"),
        clock.stamp_text().alias("file_creation_date_time"))


def summary_groups(subs: DataFrame, providers: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Qualifying subscriptions grouped by (tenant, provider reference, provider
    name, level, rate), text keys folded and shown in their smallest spelling,
    with ``__n`` subscriptions per group. Both monthly reports derive from it."""
    clock = RunClock.of(as_of)
    rows = with_provider(qualifying_subscriptions(subs, payments, clock), providers)
    return folded_groups(rows, ["tenant_id", "referral_rate"], SUMMARY_TEXT_KEYS,
                         [F.count(F.lit(1)).alias("__n")])


def subscriber_summary_from_groups(groups: DataFrame, as_of, true_counts: bool = False) -> DataFrame:
    return _report(groups, RunClock.of(as_of), ["tenant_id", "provider_reference", "provider_name",
                                                "subscription_level", "referral_rate"], true_counts)


def referral_fee_summary_from_groups(groups: DataFrame, as_of, true_counts: bool = False) -> DataFrame:
    """Regroup the summary groups by (tenant, level): each level group is a union
    of summary groups, so its smallest spelling is the smallest of theirs and
    its count their sum."""
    regrouped = folded_groups(groups, ["tenant_id"], ["subscription_level"],
                              [F.sum("__n").alias("__n")])
    return _report(regrouped, RunClock.of(as_of), ["tenant_id", "subscription_level"], true_counts)


def subscriber_summary(subs: DataFrame, providers: DataFrame, payments: DataFrame, as_of,
                       true_counts: bool = False) -> DataFrame:
    """Monthly partner report: one row per distinct (tenant, provider reference,
    provider name, level, rate) of qualifying subscriptions.

    Text keys compare ignoring case and trailing spaces and show their
    smallest spelling. ``quantity`` is 1 per group, as the partner file has
    always carried; ``true_counts=True`` gives the number of subscriptions.
    """
    return subscriber_summary_from_groups(summary_groups(subs, providers, payments, as_of), as_of, true_counts)


def referral_fee_summary(subs: DataFrame, providers: DataFrame, payments: DataFrame, as_of,
                         true_counts: bool = False) -> DataFrame:
    """Monthly referral report: one row per distinct (tenant, subscription level).

    Computed with a single aggregation; a feed run that also produces the
    partner summary derives it from the shared summary groups instead.
    """
    clock = RunClock.of(as_of)
    rows = with_provider(qualifying_subscriptions(subs, payments, clock), providers)
    grouped = folded_groups(rows, ["tenant_id"], ["subscription_level"], [F.count(F.lit(1)).alias("__n")])
    return _report(grouped, clock, ["tenant_id", "subscription_level"], true_counts)


# Columns that set the rows of the monthly reports apart: those compared exactly, and text.
REPORT_KEYS = {"subscriber_summary": (["tenant_id", "referral_rate"], SUMMARY_TEXT_KEYS),
               "referral_fee_summary": (["tenant_id"], ["subscription_level"])}


def report_sizes(report: str, subs: DataFrame, providers: DataFrame, payments: DataFrame, days: DataFrame) -> DataFrame:
    """``(run_day, rows)`` of a monthly report for each ``run_day`` of ``days`` on which it has rows.

    A report has a group if one of its subscriptions runs beyond that day, or started or was paid in that month. One pass
    finds each group's latest term end and its months, however many days there are.
    """
    def month(day: str) -> Column:
        return F.trunc(day, "month")

    months = days.select(month("run_day").alias("month")).distinct()
    paid = (payments.filter(non_blank("payment_id")).select("subscription_id", month("payment_date").alias("month"))
            .join(F.broadcast(months), "month").groupBy("subscription_id").agg(F.collect_set("month").alias("paid")))
    held = non_blank("subscriber_id") & F.col("effective_date").isNotNull()
    exact, text = REPORT_KEYS[report]
    groups = folded_groups(with_provider(subs.join(paid, "subscription_id", "left"), providers), exact, text, [
        F.max(F.when(held, term_end("effective_date", lenient_int("term")))).alias("until"),
        F.collect_set(F.when(held, month("effective_date"))).alias("started"),
        F.flatten(F.collect_set("paid")).alias("paid")])
    has_group = (F.coalesce(F.col("run_day") < F.col("until"), F.lit(False))
                 | F.array_contains("started", month("run_day")) | F.array_contains("paid", month("run_day")))
    return (groups.crossJoin(F.broadcast(days.select("run_day").distinct())).filter(has_group)
            .groupBy("run_day").agg(F.count(F.lit(1)).alias("rows")))


def _status_columns(clock: RunClock) -> list[Column]:
    return [
        clock.period_text().alias("period_date"),
        default_zero("tenant_id").alias("tenant_id"),
        F.col("subscriber_id").alias("subscriber_reference"),
        F.col("effective_date").alias("first_acquired_date"),
        status_label(F.col("is_active")).alias("current_status"),
        subscription_level("provider_name", "product_type").alias("subscription_level"),
        clock.stamp_text().alias("file_creation_date_time"),
    ]


def subscriber_status(subs: DataFrame, providers: DataFrame, provider: str, as_of) -> DataFrame:
    """One provider's subscriptions with a non-blank subscriber, labelled ACTIVE
    or INACTIVE. The provider name matches ignoring case and trailing spaces,
    so several providers may match. Payments play no part."""
    clock = RunClock.of(as_of)
    subs = with_term_columns(subs.filter(non_blank("subscriber_id")), clock)
    return join_one_provider(subs, providers, provider).select(*_status_columns(clock))


def subscription_status_all_providers(subs: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """The status list for every provider in one pass, keyed by subscription."""
    clock = RunClock.of(as_of)
    prov = checked_broadcast(providers.select("provider_id", "provider_name"))
    return (with_term_columns(subs.filter(non_blank("subscriber_id")), clock)
                .join(prov, "provider_id")
                .select("subscription_id", "provider_id", "provider_name", *_status_columns(clock)))


def subscription_terms(subs: DataFrame, as_of) -> DataFrame:
    """Parsed term, term end and active status of every subscription."""
    clock = RunClock.of(as_of)
    return with_term_columns(subs, clock).select(
        "subscription_id", "term_months", "term_end", "is_active",
        status_label(F.col("is_active")).alias("current_status"))


def _known_provider(subs: DataFrame, providers: DataFrame) -> DataFrame:
    return subs.join(checked_broadcast(providers.select("provider_id")), "provider_id", "left_semi")


def paid_but_inactive_subscriptions(subs: DataFrame, providers: DataFrame, payments: DataFrame,
                                    as_of) -> DataFrame:
    """Subscriptions paid this month that the status report calls inactive or omits."""
    clock = RunClock.of(as_of)
    paid = (paid_in_month(payments, clock).groupBy("subscription_id")
            .agg(F.count(F.lit(1)).alias("payments")))
    blank = ~non_blank("subscriber_id")
    return (with_term_columns(_known_provider(subs, providers), clock).join(paid, "subscription_id")
            .withColumns({"subscriber_blank": blank})
            .filter(F.col("subscriber_blank") | ~F.col("is_active"))
            .select("subscription_id", "tenant_id", "provider_id", "subscriber_blank",
                    "is_active", "payments"))


def active_unpaid_subscriptions(subs: DataFrame, providers: DataFrame, payments: DataFrame,
                                as_of) -> DataFrame:
    """Active subscriptions with a subscriber and no qualifying payment this month."""
    clock = RunClock.of(as_of)
    paid = paid_in_month(payments, clock).select("subscription_id")
    return (with_term_columns(_known_provider(subs, providers), clock)
            .filter(non_blank("subscriber_id") & F.col("is_active"))
            .join(paid, "subscription_id", "left_anti")
            .select("subscription_id", "tenant_id", "provider_id", "effective_date", "term_end"))


def unknown_provider_subscriptions(subs: DataFrame, providers: DataFrame) -> DataFrame:
    """Subscriptions whose provider id has no provider row, counted per provider id."""
    return (subs.join(checked_broadcast(providers.select("provider_id")), "provider_id", "left_anti")
                .groupBy("provider_id")
                .agg(F.count(F.lit(1)).alias("subscriptions"),
                     F.countDistinct("tenant_id").alias("tenants"),
                     F.min("effective_date").alias("first_effective_date"),
                     F.max("effective_date").alias("last_effective_date")))


_TERM_SHAPE = r"^[+-]?[0-9]+\z"


def subscription_checks(subs: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per subscription and failed check, with the offending value as text.

    Checks: BLANK_SUBSCRIBER, UNKNOWN_PROVIDER, NO_TENANT, NO_START and
    BAD_TERM (a term that is not an optional sign and digits once spaces at
    both ends are removed).
    """
    prov = checked_broadcast(providers.select("provider_id").withColumn("__known", F.lit(True)))
    joined = subs.join(prov, "provider_id", "left")
    null_text = F.lit(None).cast("string")
    checks = F.array(
        F.when(~non_blank("subscriber_id"), F.struct(F.lit("BLANK_SUBSCRIBER").alias("check"),
                                                    F.col("subscriber_id").alias("value"))),
        F.when(F.col("__known").isNull(), F.struct(F.lit("UNKNOWN_PROVIDER").alias("check"),
                                                   F.col("provider_id").cast("string").alias("value"))),
        F.when(F.col("tenant_id").isNull(), F.struct(F.lit("NO_TENANT").alias("check"),
                                                     null_text.alias("value"))),
        F.when(F.col("effective_date").isNull(), F.struct(F.lit("NO_START").alias("check"),
                                                          null_text.alias("value"))),
        F.when(F.col("term").isNull() | ~F.trim(F.col("term")).rlike(_TERM_SHAPE),
               F.struct(F.lit("BAD_TERM").alias("check"), F.col("term").alias("value"))),
    )
    return (joined.select("subscription_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
                  .select("subscription_id", "c.check", "c.value"))
