"""Relational building blocks on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.operators.relational import (
    checked_broadcast, count_by, filter_tenant, folded_groups, latest_load_time, pad_layout,
    project_layout, tag_constants, union_distinct,
)


def test_layout_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "tenant_id bigint, k string, x double")
    out = project_layout(df, [("key", "k"), ("tenant", F.col("tenant_id") + 1)])
    assert out.columns == ["key", "tenant"] and out.first() == ("a", 2)
    tagged = tag_constants(df, {"vendor_name": "V", "n": F.lit(3)})
    assert tagged.select("vendor_name", "n").first() == ("V", 3)
    padded = pad_layout(df, [("k", "string"), ("missing", "date"), ("x", "decimal(9,2)")], {"k": "k", "x": "x"})
    assert [f.dataType.simpleString() for f in padded.schema.fields] == ["string", "date", "decimal(9,2)"]
    assert padded.first() == ("a", None, Decimal("2.50"))


def test_counts_and_unions_keep_null_groups(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "b")], "tenant_id bigint, k string")
    assert {(r.tenant_id, r.k, r.quantity) for r in count_by(df, ["tenant_id", "k"]).collect()} == {
        (1, None, 2), (2, "b", 1)}
    assert union_distinct(df, df).count() == 2
    assert filter_tenant(df, 2).count() == 1 and filter_tenant(df, None).count() == 3


def test_folded_groups_show_smallest_spelling(spark):
    df = spark.createDataFrame([(1, "Gold "), (1, "gold"), (1, "GOLD"), (1, None), (2, "gold")],
                               "tenant_id bigint, level string")
    got = {(r.tenant_id, r.level) for r in folded_groups(df, ["tenant_id"], ["level"]).collect()}
    assert got == {(1, "GOLD"), (1, None), (2, "gold")}


def test_latest_load_time_counts_later_rows_of_today(spark):
    rows = spark.createDataFrame([
        (1, dt.datetime(2024, 2, 29, 23, 59, 59)), (1, dt.datetime(2024, 3, 1, 0, 0)),
        (2, dt.datetime(2024, 2, 28, 12, 0)),
    ], "tenant_id bigint, load_date_time timestamp_ntz")
    got = latest_load_time(rows, "load_date_time", RunClock.of("2024-02-29 12:00:00")).collect()
    assert [(r.tenant_id, r.latest_load_date_time) for r in got] == [(1, dt.datetime(2024, 2, 29, 23, 59, 59))]


def test_checked_broadcast_only_below_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in small.join(checked_broadcast(small, 10), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    assert "broadcast" not in big.join(checked_broadcast(big, 10), "id")._jdf.queryExecution() \
        .logical().toString().lower()
