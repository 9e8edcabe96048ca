"""Hand-written cases for the rules the reports and feeds depend on.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import (
    hashed_person_id, is_active, lenient_int, strip_tag, term_end, year_month,
)
from tenantcast.plans import feeds, subscriptions

AS_OF = "2024-02-29 12:00:00"

SUBS = ("subscription_id bigint, subscriber_id string, provider_id bigint, tenant_id bigint, "
        "product_type string, effective_date date, term string")
PROVIDERS = "provider_id bigint, provider_reference string, provider_name string, referral_rate decimal(6,4)"
PAYMENTS = "payment_id string, subscription_id bigint, payment_date date, amount decimal(12,2), posted_at timestamp_ntz"


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("text,months", [("12 months", 12), (" 6", 6), ("12.7", 12), ("-3", -3), ("+12", 12),
                                         ("monthly", 0), ("", 0), (None, 0), ("24months", 24)])
def test_lenient_term(spark, text, months):
    assert _one(spark, lenient_int("t"), "t string", text) == months


def test_term_end_clamps_and_overflows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 28), 1), (dt.date(2024, 1, 1), 999999),
                                (None, 3)], "s date, m bigint")
    got = [r.e for r in df.select(term_end("s", "m").alias("e")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 28), None, None]


@pytest.mark.parametrize("start,term,active", [
    (dt.date(2024, 1, 31), "1", False),    # ends today, end is exclusive
    (dt.date(2024, 2, 1), "-3", True),     # started this month
    (dt.date(2024, 5, 1), None, True),     # future start, no lower bound
    (None, "12", False),                   # no start
    (dt.date(2023, 3, 1), "12", True),     # ends 2024-03-01
    (dt.date(2023, 2, 1), "12 months", False),
])
def test_active_rule(spark, start, term, active):
    df = spark.createDataFrame([(start, term)], "s date, t string")
    assert df.select(is_active("s", "t", RunClock.of(AS_OF)).alias("a")).first().a is active


@pytest.mark.parametrize("text,expected", [("0000-00-00", None), ("2019-05-00", "201905"), ("2024-12-30", "202412"),
                                           (None, None)])
def test_move_month(spark, text, expected):
    assert _one(spark, year_month("t"), "t string", text) == expected


def test_strip_tag_is_exact(spark):
    assert _one(spark, strip_tag("t"), "t string", "a[Entity]b[entity]") == "ab[entity]"
    assert _one(spark, strip_tag("t"), "t string", "[Entity] X") == " X"


def test_hashed_person_id(spark):
    got = _one(spark, hashed_person_id(F.lit(None).cast("string"), "t"), "t string", "abc")
    assert got == "YmE3ODE2YmY4ZjAxY2ZlYTQxNDE0MGRlNWRhZTIyMjNiMDAzNjFhMzk2MTc3YTljYjQxMGZmNjFm_MjAwMTVhZA=="
    assert len(got) == 89
    assert _one(spark, hashed_person_id(F.lit(None).cast("string"), "t"), "t string", None) is None


def test_month_end():
    assert RunClock.of("2024-02-10 00:00:00").month_end == dt.date(2024, 2, 29)
    assert RunClock.of("2100-02-03 08:00:00").month_end == dt.date(2100, 2, 28)


def _report_inputs(spark):
    subs = spark.createDataFrame([
        (1, "S1", 1, 7, "Gold", dt.date(2024, 2, 5), "12"),
        (2, "S2", 1, 7, "gold ", dt.date(2024, 1, 1), "12"),
        (3, "S3", 1, 7, "Gold", dt.date(2023, 6, 1), "24"),
        (4, "  ", 1, 7, "Silver", dt.date(2020, 1, 1), "1"),      # expired, blank, paid this month
        (5, None, 1, None, "Gold", dt.date(2024, 2, 1), "1"),      # no subscriber, not paid
        (6, "S6", 9, 7, "Gold", dt.date(2024, 2, 1), "1"),         # unknown provider
    ], SUBS)
    providers = spark.createDataFrame([(1, "P1", "Acme", Decimal("0.1000"))], PROVIDERS)
    payments = spark.createDataFrame([
        ("pay-1", 4, dt.date(2024, 2, 1), Decimal("5.00"), dt.datetime(2024, 2, 3)),
        ("  ", 5, dt.date(2024, 2, 1), Decimal("5.00"), dt.datetime(2024, 2, 3)),  # blank id does not count
    ], PAYMENTS)
    return subs, providers, payments


def test_summary_quantity_is_one_and_true_counts(spark):
    subs, providers, payments = _report_inputs(spark)
    rows = {(r.tenant_id, r.subscription_level): r.quantity
            for r in subscriptions.referral_fee_summary(subs, providers, payments, AS_OF).collect()}
    assert rows == {(7, "Acme Gold"): 1, (7, "Acme Silver"): 1}
    true = {(r.tenant_id, r.subscription_level): r.quantity for r in
            subscriptions.referral_fee_summary(subs, providers, payments, AS_OF, true_counts=True).collect()}
    assert true == {(7, "Acme Gold"): 3, (7, "Acme Silver"): 1}


def test_status_excludes_blank_and_ignores_payments(spark):
    subs, providers, _ = _report_inputs(spark)
    rows = subscriptions.subscriber_status(subs, providers, "ACME ", AS_OF).collect()
    assert sorted(r.subscriber_reference for r in rows) == ["S1", "S2", "S3"]
    assert {r.current_status for r in rows} == {"ACTIVE"}
    assert {r.period_date for r in rows} == {"2024-02-29"}
    assert {r.file_creation_date_time for r in rows} == {"2024-02-29 12:00:00"}


def test_latest_batch_keeps_ties_and_has_no_fallback(spark):
    rows = spark.createDataFrame([
        ("c1", "[Entity]A", 1, dt.datetime(2024, 2, 29, 8, 0)),
        ("c2", "B", 1, dt.datetime(2024, 2, 29, 9, 0)),
        ("c2", "B", 1, dt.datetime(2024, 2, 29, 9, 0)),
        ("c3", "C", 2, dt.datetime(2024, 2, 28, 23, 59, 59)),   # tenant 2 has only yesterday
        ("c4", "D", 1, dt.datetime(2024, 2, 29, 23, 59, 59)),   # later than the run instant, same day
    ], "customer_key string, list_name string, tenant_id bigint, load_date_time timestamp_ntz")
    mailing = rows.withColumn("list_id", F.lit(1).cast("bigint"))
    got = feeds.mailing_list_snapshot(mailing, AS_OF).collect()
    assert [(r.customer_key, r.tenant_id) for r in got] == [("c4", 1)]
    earlier = feeds.mailing_list_snapshot(mailing.filter("customer_key != 'c4'"), AS_OF).collect()
    assert sorted(r.customer_key for r in earlier) == ["c2", "c2"]
    assert feeds.mailing_list_snapshot(mailing, AS_OF, tenant=2).count() == 0


def test_validation_splits_rows_into_clean_and_quarantine(spark, scratch):
    from tenantcast.jobs.quality import validate_vendor_prospects
    from tests.conftest import data_dir

    source = data_dir("odd")
    quarantine = validate_vendor_prospects(spark, source, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    prospects = spark.read.parquet(f"{source}/prospects.parquet")
    failing = prospects.count() - clean.count()
    flagged = quarantine.count()
    assert clean.exceptAll(prospects).count() == 0
    assert failing <= flagged
    assert set(r.check for r in quarantine.select("check").distinct().collect()) <= {
        "BLANK_KEY", "BAD_MOVE_DATE", "BAD_ZIP", "BAD_EMAIL"}


def test_referral_report_from_summary_groups_equals_direct(spark):
    from tests.conftest import data_dir

    source = data_dir("odd")
    subs, providers, payments = (spark.read.parquet(f"{source}/{t}.parquet")
                                 for t in ("subscriptions", "providers", "payments"))
    as_of = "2026-12-15 12:00:00"
    groups = subscriptions.summary_groups(subs, providers, payments, as_of)
    for true_counts in (False, True):
        derived = subscriptions.referral_fee_summary_from_groups(groups, as_of, true_counts)
        direct = subscriptions.referral_fee_summary(subs, providers, payments, as_of, true_counts)
        assert derived.exceptAll(direct).count() == 0 and direct.exceptAll(derived).count() == 0


def test_members_of_a_first_load_are_added(spark):
    from tenantcast.plans.loads import mailing_list_changes
    rows = [(1, "c1", "L", "5", dt.datetime(2026, 12, 15, 8)), (1, "c2", "L", "5", dt.datetime(2026, 12, 15, 8))]
    mailing = spark.createDataFrame(rows, "list_id bigint, customer_key string, list_name string, tenant_id string, load_date_time timestamp_ntz")
    got = mailing_list_changes(mailing.withColumn("tenant_id", mailing["tenant_id"].cast("bigint")), "2026-12-15 12:00:00").collect()
    assert {(r.customer_key, r.change) for r in got} == {("c1", "ADDED"), ("c2", "ADDED")}
