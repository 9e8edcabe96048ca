"""Jobs around the delimited customer files: rendering, publishing and reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.jobs import DEFAULT_AS_OF
from tenantcast.operators.sampling import sample_per_group
from tenantcast.plans import feeds as plans
from tenantcast.session import new_work_dir
from tenantcast.sources.deliveries import current_parts, publish_files
from tenantcast.sources.delimited import delimited_lines as render_lines, line_body, read_lines
from tenantcast.sources.publish import publish_partitioned, template_path
from tenantcast.sources.tables import read_table

# Where a tenant's customer feed lives below an output root, and its file name.
CUSTOMER_FEED_DIR = "archive/vendor_sourced_customer_data/{tenant_id}/vendor_{vendor}/{date}"
CUSTOMER_FEED_FILE = "vendor_sourced_customer_data.txt"
CUSTOMER_PREVIEW_FILE = "vendor_sourced_customer_data_preview.txt"
PROSPECT_FILE = "archive/prospects_data/{tenant_id}/vendor_{vendor}/{date}/prospects_data.txt"


def _layout(spark, source_dir, as_of, vendor_label):
    return plans.vendor_customers_layout(read_table(spark, source_dir, "vendor_customers"), as_of,
                                         vendor_label)


def _destination(root: str, as_of, vendor: str, file_name: str):
    day = RunClock.of(as_of).today.isoformat()
    return lambda tenant: template_path(f"{root}/{CUSTOMER_FEED_DIR}/{file_name}",
                                        tenant_id=tenant, vendor=vendor, date=day)


def delimited_lines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    vendor_label: str = plans.PRIMARY_VENDOR_LABEL) -> DataFrame:
    """The customer layout rows as exact delimited file lines, CR LF included."""
    return render_lines(_layout(spark, source_dir, as_of, vendor_label))


def delimited_round_trip(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         vendor_label: str = plans.PRIMARY_VENDOR_LABEL,
                         output_root: str | None = None) -> DataFrame:
    """Publish the customer layout as one delimited file per tenant, then read
    the published files back with the layout's all-text schema."""
    root = output_root or new_work_dir(spark, "customer_feeds")
    layout = _layout(spark, source_dir, as_of, vendor_label)
    publish_partitioned(spark, layout, f"{root}/_staging",
                        _destination(root, as_of, vendor_label.lower(), CUSTOMER_FEED_FILE))
    return read_lines(spark, f"{root}/archive", layout.columns, CUSTOMER_FEED_FILE)


def sampled_tenant_preview(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           vendor_label: str = plans.PRIMARY_VENDOR_LABEL, k: int = 100, seed: int = 17,
                           output_root: str | None = None) -> DataFrame:
    """A uniform random sample of ``min(k, n)`` customer layout rows per tenant,
    published as a preview file next to each tenant's customer feed.

    Without ``output_root`` the feed itself is published too, in a new folder."""
    layout = _layout(spark, source_dir, as_of, vendor_label)
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    sample = plans.vendor_customers_layout(
        sample_per_group(read_table(spark, source_dir, "vendor_customers"), ["tenant_id"], k, seed, row_id=place), as_of, vendor_label)
    root = output_root or new_work_dir(spark, "customer_feeds")
    if output_root is None:
        publish_partitioned(spark, layout, f"{root}/_staging",
                            _destination(root, as_of, vendor_label.lower(), CUSTOMER_FEED_FILE))
    publish_partitioned(spark, sample, f"{root}/_staging_preview",
                        _destination(root, as_of, vendor_label.lower(), CUSTOMER_PREVIEW_FILE))
    return sample


def prospect_file_delivery(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           vendor_label: str = plans.PRIMARY_VENDOR_LABEL, output_root: str | None = None) -> DataFrame:
    """Publish each tenant's prospects as one file of several parts that switch together, and
    return the lines, bytes and sum of CRC-32 checksums of each published file.

    The totals come from the published parts, read back field by field, so a
    receiver who computes the same values has received what was sent.
    """
    root = output_root or new_work_dir(spark, "prospect_files")
    layout = plans.prospects_layout(read_table(spark, source_dir, "prospects"), as_of, vendor_label)
    path = template_path(PROSPECT_FILE, vendor=vendor_label.lower(), date=RunClock.of(as_of).today.isoformat())
    start, end = path.split("{tenant_id}")
    destinations = publish_files(layout.select(F.concat(F.lit(start), "tenant_id", F.lit(end)).alias("destination"),
                                               line_body(layout).alias("line")), root)
    parts = list(current_parts(spark, root, destinations).values())
    if not parts:
        return spark.createDataFrame([], "tenant_id bigint, rows bigint, bytes bigint, checksum bigint")
    lines = render_lines(read_lines(spark, parts, layout.columns))
    return lines.groupBy(F.col("tenant_id").cast("bigint").alias("tenant_id")).agg(
        F.count("line").alias("rows"), F.sum(F.octet_length("line")).alias("bytes"), F.sum(F.crc32("line")).alias("checksum"))
