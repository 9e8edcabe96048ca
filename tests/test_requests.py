"""Requests served in a batch and as a stream, and the published files behind them.

All tables and events here are made up for the tests.
"""

import datetime as dt
import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tenantcast.plans import subscriptions
from tests.conftest import data_dir
from tests.test_runs import _write_tables

CUSTOMERS = "archive/vendor_sourced_customer_data/{}/vendor_primevend/{}/vendor_sourced_customer_data.txt"


def at(day, hour, minute=0):
    return dt.datetime(2026, 12, day, hour, minute)


EVENTS = [(1, at(15, 23, 50), 1, "vendor_customers"), (2, at(16, 0, 10), 1, "vendor_customers"), (3, at(15, 9), 1, "vendor_customers"),
          (4, at(16, 8), 2, "mailing_list"), (5, at(15, 8), 2, "mailing_list"), (6, at(15, 23, 50), 3, "vendor_customers"),
          (7, at(16, 9), None, "vendor_customers"), (8, at(16, 9), 1, "Vendor_Customers"), (9, at(15, 10), 2, "vendor_customers"),
          (10, at(15, 12), 1, "odd_reports")]


@pytest.fixture()
def tables(spark, scratch):
    """Tenant 1 has customers and a crosswalk, tenant 2 only customers and a mailing list on the 16th."""
    source = os.path.join(scratch, "tables")
    _write_tables(spark, source, customers_for=[1, 1, 2], map_for=[1, 3])
    spark.createDataFrame([("c1", "[Entity] News", 2, at(16, 6)), ("c2", "News", 2, at(16, 20)), ("c3", None, 2, at(16, 20))],
                          "customer_key string, list_name string, tenant_id bigint, load_date_time timestamp_ntz"
                          ).write.parquet(f"{source}/mailing_list.parquet")
    return source


def _events(spark, rows):
    body = F.to_json(F.struct(F.lit("aws.events").alias("source"), F.col("t").alias("FIID"), F.col("k").alias("Table")))
    df = spark.createDataFrame(rows, "event_id bigint, received_at timestamp_ntz, t bigint, k string")
    return df.select("event_id", "received_at", body.alias("body"))


def _outcomes(df):
    return sorted(tuple(r) for r in df.drop("run_at").select("event_id", "record", F.coalesce("step", F.lit(0)), "tenant_id", "request_key",
                                                             "status", "rows", "destination").collect())


def test_reports_of_many_days_are_sized_in_one_pass(spark, scratch):
    source, days = data_dir("odd"), [dt.date(2026, 11, 30), dt.date(2026, 12, 1), dt.date(2026, 12, 31), dt.date(2031, 5, 5)]
    subs, providers, payments = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("subscriptions", "providers", "payments"))
    targets = spark.createDataFrame([(d,) for d in days], "run_day date")
    for name in subscriptions.REPORT_KEYS:
        found = {r.run_day: r.rows for r in subscriptions.report_sizes(name, subs, providers, payments, targets).collect()}
        assert found == {d: n for d in days if (n := getattr(subscriptions, name)(subs, providers, payments, d).count())}
