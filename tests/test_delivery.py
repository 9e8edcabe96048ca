"""Delimited bytes, publishing, sampling and trigger decoding."""

import csv
import datetime as dt
import glob
import io
import os
import zlib

import pytest
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from tenantcast.operators.sampling import sample_per_group
from tenantcast.plans.feeds import vendor_customers_layout
from tenantcast.sources.publish import publish_partitioned


def _python_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\x1f").writerow(["" if v is None else str(v) for v in values])
    return buffer.getvalue()


def test_empty_rerun_keeps_previous_file(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "tenant_id bigint, v string")

    def target(tenant):
        return f"{scratch}/out/{tenant}/file.txt"

    publish_partitioned(spark, df, f"{scratch}/stage1", target)
    publish_partitioned(spark, df.filter("tenant_id = 1").withColumn("v", F.lit("z")), f"{scratch}/stage2", target)
    assert open(f"{scratch}/out/1/file.txt", newline="").read() == "1\x1fz\r\n"
    assert open(f"{scratch}/out/2/file.txt", newline="").read() == "2\x1fy\r\n"
    assert not os.path.exists(f"{scratch}/stage1") and not os.path.exists(f"{scratch}/stage2")


def test_sample_sizes_subset_and_seed(spark):
    rows = [(t, i) for t in range(4) for i in range({0: 3, 1: 50, 2: 500, 3: 5000}[t])]
    rows += [(2, 7), (2, 7)]  # repeated rows count separately
    df = spark.createDataFrame(rows, "tenant_id bigint, i bigint").repartition(5)
    first = sample_per_group(df, ["tenant_id"], 40, seed=3).collect()
    sizes = Counter(r.tenant_id for r in first)
    assert sizes == {0: 3, 1: 40, 2: 40, 3: 40}
    available = Counter((r.tenant_id, r.i) for r in df.collect())
    used = Counter((r.tenant_id, r.i) for r in first)
    assert all(used[k] <= available[k] for k in used)
    again = sample_per_group(df, ["tenant_id"], 40, seed=3).collect()
    assert Counter((r.tenant_id, r.i) for r in again) == used


@pytest.mark.parametrize("files", [1, 3])
def test_rerun_replaces_all_published_files(spark, scratch, files):
    def publish(rows, run):
        df = spark.range(rows).select(F.lit(1).cast("bigint").alias("tenant_id"), F.col("id").cast("string").alias("v"))
        done = publish_partitioned(spark, df, f"{scratch}/stage{run}", lambda t: f"{scratch}/out/{t}/file.txt", files=files)
        found = sorted(glob.glob(f"{scratch}/out/1/file.txt*"))
        assert sorted(p.path for p in done) == found or not rows
        assert len(found) == files
        return sum(open(f, newline="").read().count("\r\n") for f in found)

    assert [publish(rows, run) for run, rows in enumerate([5000, 1, 300])] == [5000, 1, 300]
    assert publish(0, "last") == 300  # an empty run leaves the earlier files


def test_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("tenant_id"), "id")
    one, many = (sorted(map(tuple, sample_per_group(df.repartition(n), ["tenant_id"], 20, seed=5).collect())) for n in (1, 7))
    assert one == many and len(one) == 60


def test_sample_falls_back_for_short_groups(spark):
    rows = [(t, i) for t in range(3) for i in range({0: 5, 1: 300, 2: 2000}[t])]
    df = spark.createDataFrame(rows, "tenant_id bigint, i bigint").repartition(4)
    # a margin this small leaves most groups short of k candidates
    sample = sample_per_group(df, ["tenant_id"], 50, seed=11, margin=-45).collect()
    assert Counter(r.tenant_id for r in sample) == {0: 5, 1: 50, 2: 50}
    assert len({(r.tenant_id, r.i) for r in sample}) == len(sample)


def test_copies_of_a_row_are_drawn_apart(spark, scratch):
    # made-up rows: 50 copies of one among 100
    spark.createDataFrame([(1, "same" if i % 2 else f"row{i}") for i in range(100)], "tenant_id bigint, v string").coalesce(1).write.parquet(scratch + "/t")
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    chosen = [sample_per_group(spark.read.parquet(scratch + "/t"), ["tenant_id"], 20, seed, row_id=place).filter("v = 'same'").count()
              for seed in range(8)]
    assert all(2 <= n <= 18 for n in chosen) and 60 <= sum(chosen) <= 100
