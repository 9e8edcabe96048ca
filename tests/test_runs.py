"""Feed runs: per-tenant failures, skipped steps and untouched earlier files.

All tables here are made up for the tests.
"""

import datetime as dt
import os

import pyarrow.parquet as pq


from tenantcast.jobs import runs
from tenantcast.plans.loads import undelivered_loads
from tenantcast.runs.feeds import dataset_builders
from tenantcast.schemas import CUSTOMER_BODY

CATALOG = ("export_key string, step int, cluster string, database_name string, export_name string, "
           "vendor string, dataset string, bucket string, prefix string")
PREFIX = "archive/{export_name}/{tenant_id}/vendor_{vendor}/{date}"


def _write_tables(spark, folder, customers_for, map_for):
    customer_schema = ", ".join(f"{c} {'bigint' if c == 'tenant_id' else 'string'}" for c in CUSTOMER_BODY)
    customer_schema += ", vendor_person_id string, data_load_date timestamp_ntz"
    customers = [tuple(t if c == "tenant_id" else f"{c}-{t}" for c in CUSTOMER_BODY)
                 + (f"v{t}", dt.datetime(2026, 12, 1)) for t in customers_for]
    spark.createDataFrame(customers, customer_schema).write.mode("overwrite").parquet(
        f"{folder}/vendor_customers.parquet")
    spark.createDataFrame([(f"P{t}", f"C{t}", t, dt.datetime(2026, 12, 1)) for t in map_for],
                          "prospect_key string, customer_key string, tenant_id bigint, data_load_date timestamp_ntz"
                          ).write.mode("overwrite").parquet(f"{folder}/prospect_customer_map.parquet")
    spark.createDataFrame([
        ("vendor_customers", 1, "c", "tenant_{tenant_id}", "vendor_sourced_customer_data", "pv",
         "vendor_customers_layout", "b", PREFIX),
        ("vendor_customers", 2, "c", "tenant_{tenant_id}", "prospects_customer_mapping", "pv",
         "prospect_customer_crosswalk", "b", PREFIX),
    ], CATALOG).write.mode("overwrite").parquet(f"{folder}/export_catalog.parquet")
    body = '{"source": "aws.events", "FIID": %d, "Table": "vendor_customers"}'
    spark.createDataFrame([(i, dt.datetime(2026, 12, 15, 9), body % t) for i, t in enumerate((1, 2, 3))],
                          "event_id bigint, received_at timestamp_ntz, body string").write.mode(
        "overwrite").parquet(f"{folder}/trigger_events.parquet")


def _statuses(outcomes):
    return {(r.tenant_id, r.step): r.status for r in outcomes.collect()}


def test_failures_are_per_tenant_and_skip_later_steps(spark, scratch):
    source, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    # tenant 1: both datasets; tenant 2: customers only; tenant 3: crosswalk only
    _write_tables(spark, source, customers_for=[1, 2], map_for=[1, 3])
    got = _statuses(runs.feed_outcomes(spark, source, output_root=out))
    assert got == {(1, 1): "SUCCESS", (1, 2): "SUCCESS", (2, 1): "SUCCESS", (2, 2): "EMPTY",
                   (3, 1): "EMPTY", (3, 2): "SKIPPED"}
    crosswalk = f"{out}/b/archive/prospects_customer_mapping/1/vendor_pv/2026-12-15/prospects_customer_mapping.txt"
    first = open(crosswalk, newline="").read()
    assert first.startswith("P1\x1fC1\x1f1\x1fPV\x1f2026-12-01\x1f")
    # a rerun where tenant 1 lost its customers keeps its earlier crosswalk file
    _write_tables(spark, source, customers_for=[2], map_for=[1, 3])
    again = _statuses(runs.feed_outcomes(spark, source, output_root=out))
    assert again[(1, 1)] == "EMPTY" and again[(1, 2)] == "SKIPPED"
    assert open(crosswalk, newline="").read() == first


def test_unknown_keys_and_events_get_outcomes(spark, scratch):
    source = os.path.join(scratch, "tables")
    _write_tables(spark, source, customers_for=[1], map_for=[1])
    events = spark.createDataFrame([
        (10, dt.datetime(2026, 12, 15, 9), '{"source": "aws.events", "FIID": 1, "Table": "Vendor_Customers"}'),
        (11, dt.datetime(2026, 12, 15, 9), "not json"),
        (12, dt.datetime(2026, 12, 15, 9), '{"source": "aws.events", "Table": "vendor_customers"}'),
    ], "event_id bigint, received_at timestamp_ntz, body string")
    events.write.mode("overwrite").parquet(f"{source}/trigger_events.parquet")
    got = {(r.event_id, r.step): (r.status, r.error) for r in
           runs.feed_outcomes(spark, source, output_root=os.path.join(scratch, "out")).collect()}
    assert got[(10, None)] == ("UNKNOWN_KEY", "the catalog has no key Vendor_Customers")
    assert got[(11, None)][0] == "UNKNOWN_EVENT"
    assert got[(12, 1)][0] == "ERROR" and got[(12, 2)][0] == "SKIPPED"


def test_feeds_read_only_the_requested_tenants(spark, scratch):
    _write_tables(spark, scratch, [1, 2, 3], [1])
    data = dataset_builders(spark, scratch, "2026-12-15 12:00:00", "any")["vendor_customers_layout"]("PV", [2, 3])
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(data._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [In(tenant_id, [2,3])]" in plan
    assert sorted(r.tenant_id for r in data.collect()) == [2, 3]


def test_loads_are_delivered_by_a_request_before_the_next_load(spark):
    def at(hour, day=15):
        return dt.datetime(2026, 12, day, hour)

    feeds = {"mailing_list": spark.createDataFrame(
        [(1, at(8)), (1, at(8)), (1, at(12)), (1, at(20)), (2, at(8)), (3, at(23))], "tenant_id bigint, load_date_time timestamp_ntz")}
    requests = spark.createDataFrame(
        [("mailing_list", 1, at(12)), ("mailing_list", 1, at(12)), ("campaign_customers", 2, at(9)), ("mailing_list", 3, at(1, 16)),
         ("mailing_list", None, at(9))], "export_key string, tenant_id bigint, received_at timestamp_ntz")
    got = undelivered_loads(feeds, requests).select("tenant_id", "load_date_time", "rows", "superseded").collect()
    assert sorted(map(tuple, got)) == [(1, at(8), 2, True), (1, at(20), 1, False), (2, at(8), 1, False), (3, at(23), 1, False)]
