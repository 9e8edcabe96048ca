"""JDBC scans over embedded Derby, SQL extracts and empty-result checks.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import re


import pytest
from tenantcast.sources.sql import sql_extract
from tenantcast.sources.tables import read_table

SCHEMA = "tenant_id bigint, customer_key string, data_load_date timestamp_ntz"


def _rows(tenant, n):
    return [(tenant, f"C{tenant}-{i}", dt.datetime(2026, 12, 1) + dt.timedelta(minutes=i)) for i in range(n)]


def test_sql_extract_binds_values_and_table_names(spark):
    spark.createDataFrame(_rows(1, 3) + _rows(2, 2), SCHEMA).createOrReplaceTempView("landed_customers")
    df = sql_extract(spark, "SELECT customer_key FROM IDENTIFIER(:t) WHERE tenant_id = :tenant",
                     {"t": "landed_customers", "tenant": 2})
    assert sorted(r.customer_key for r in df.collect()) == ["C2-0", "C2-1"]


def test_read_tenants_prunes_tenant_folders(spark, scratch):
    from tenantcast.sources.tables import read_tenants

    rows = spark.createDataFrame(_rows(1, 5) + _rows(2, 4) + _rows(3, 3), SCHEMA)
    rows.write.partitionBy("tenant_id").parquet(os.path.join(scratch, "vendor_customers.parquet"))
    df = read_tenants(spark, scratch, "vendor_customers", [1, 3])
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[tenant_id#\d+ IN \(1,3\)\]", plan)
    assert sorted(r.tenant_id for r in df.select("tenant_id").distinct().collect()) == [1, 3]


def test_wide_layouts_leave_no_method_too_large_to_compile(spark, tmp_path):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    assert read_table(spark, str(tmp_path), "numbers").count() == 3
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
