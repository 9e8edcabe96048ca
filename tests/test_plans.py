"""Physical plan properties: no Python evaluation or cartesian products in the
batch jobs, date predicates pushed to the scan, narrow read schemas."""

import re

import pytest

from tenantcast.jobs import feeds, loads, subscriptions, vendor
from tests.conftest import data_dir

BATCH_JOBS = [
    feeds.prospects_layout, feeds.alt_prospects_layout, feeds.vendor_customers_layout,
    feeds.campaign_customer_snapshot, feeds.mailing_list_snapshot, subscriptions.subscriber_summary,
    subscriptions.referral_fee_summary, subscriptions.subscriber_status, subscriptions.monthly_subscriber_counts_history,
    loads.mailing_list_changes, loads.campaign_flag_changes, loads.campaign_customer_history,
    vendor.branch_prospect_summary, vendor.tenant_activity_summary, vendor.monthly_payment_totals,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_run_day_reaches_the_scan(spark):
    text = _formatted(feeds.campaign_customer_snapshot(spark, data_dir("sf0.001")))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and all("GreaterThanOrEqual(load_date_time" in p and "LessThan(load_date_time" in p
                          for p in pushed)


def test_month_reaches_the_payment_scan(spark):
    text = _formatted(subscriptions.referral_fee_summary(spark, data_dir("sf0.001")))
    assert re.search(r"GreaterThanOrEqual\(payment_date,2026-12-01\), LessThan\(payment_date,2027-01-01\)", text)


def test_counts_read_only_tenant_ids(spark):
    text = _formatted(vendor.tenant_activity_summary(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert len(schemas) == 6 and set(schemas) == {"struct<tenant_id:bigint>"}
