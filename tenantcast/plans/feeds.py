"""The feed datasets: vendor records conformed to fixed positional layouts
and the daily latest-load snapshots.

Every function is a lazy transform over all tenants; the tenant is a column,
the run instant an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import (
    fallback_key, hashed_person_id, iso_date, strip_tag, year_month,
)
from tenantcast.operators.relational import filter_tenant, latest_batch, pad_layout
from tenantcast.schemas import (
    ADDRESS, CAMPAIGN_BODY, CAMPAIGN_FLAGS, CUSTOMER_BODY, NAME, PROSPECT_BODY,
    PROSPECT_LAYOUT,
)

# Default vendor labels written into the rows of each feed.
PRIMARY_VENDOR_LABEL = "PRIMEVEND"
ALT_VENDOR_LABEL = "ALTVEND"
CAMPAIGN_VENDOR_LABEL = "CAMPVEND"


def _tail(clock: RunClock, vendor_label: str, person_col, load_col: str) -> list:
    return [
        F.lit(vendor_label).alias("vendor_name"),
        (F.col(person_col) if isinstance(person_col, str) else person_col).alias("vendor_person_id"),
        iso_date(load_col).alias("source_system_data_load_date"),
        clock.as_of_lit().alias("file_creation_date_time"),
    ]


def prospects_layout(prospects: DataFrame, as_of, vendor_label: str = PRIMARY_VENDOR_LABEL) -> DataFrame:
    """The primary vendor's prospects in the 46-column prospect layout.

    One row per input row, duplicates kept. Positions 1 to 42 copy the
    stored columns, with the move date rendered as 'yyyyMM'; then the vendor
    label, the vendor's person id, the load date and the run time.
    """
    clock = RunClock.of(as_of)
    body = [year_month("move_date").alias("move_date") if c == "move_date" else F.col(c)
            for c in PROSPECT_BODY]
    return prospects.select(*body, *_tail(clock, vendor_label, "vendor_person_id", "data_load_date"))


def alt_prospects_layout(prospects_alt: DataFrame, as_of, vendor_label: str = ALT_VENDOR_LABEL) -> DataFrame:
    """The second vendor's prospects in the same 46 positions.

    Columns the vendor lacks are typed nulls. A null prospect key becomes
    the tenant id followed by the consumer link; a null master person id is
    derived from a hash of the link; the link fills the vendor person id.
    """
    clock = RunClock.of(as_of)
    present = {c: c for c in ["tenant_id", "branch_id", "email"] + NAME[:4] + ADDRESS
               + ["distance_to_branch", "expiration_date"]}
    present.update({
        "prospect_key": fallback_key("prospect_key", "tenant_id", "consumer_link"),
        "master_person_id": hashed_person_id("master_person_id", "consumer_link"),
        "birth_month": F.col("age"),
        "vendor_name": F.lit(vendor_label),
        "vendor_person_id": F.col("consumer_link"),
        "source_system_data_load_date": iso_date("data_load_date"),
        "file_creation_date_time": clock.as_of_lit(),
    })
    layout = [("age", "int") if n == "birth_month" else (n, t) for n, t in PROSPECT_LAYOUT]
    present["age"] = present.pop("birth_month")
    return pad_layout(prospects_alt, layout, present)


def vendor_customers_layout(customers: DataFrame, as_of, vendor_label: str = PRIMARY_VENDOR_LABEL) -> DataFrame:
    """Vendor-enriched customers in the 26-column customer layout."""
    clock = RunClock.of(as_of)
    body = [year_month("move_date").alias("move_date") if c == "move_date" else F.col(c)
            for c in CUSTOMER_BODY]
    return customers.select(*body, *_tail(clock, vendor_label, "vendor_person_id", "data_load_date"))


def prospect_customer_crosswalk(mapping: DataFrame, as_of, vendor_label: str = PRIMARY_VENDOR_LABEL) -> DataFrame:
    """The stored prospect-to-customer crosswalk in its six-column layout (no join)."""
    clock = RunClock.of(as_of)
    return mapping.select(
        "prospect_key", "customer_key", "tenant_id",
        F.lit(vendor_label).alias("vendor_name"),
        iso_date("data_load_date").alias("source_system_data_load_date"),
        clock.as_of_lit().alias("file_creation_date_time"),
    )


def campaign_customer_snapshot(campaign: DataFrame, as_of, vendor_label: str = CAMPAIGN_VENDOR_LABEL,
                               tenant=None) -> DataFrame:
    """Each tenant's latest campaign-customer load of the run day, 32 columns.

    Ties and duplicates at the latest time are kept; a tenant without a load
    today yields nothing.
    """
    rows = latest_batch(filter_tenant(campaign, tenant), "load_date_time", RunClock.of(as_of))
    return campaign_customer_layout(rows, as_of, vendor_label)


def campaign_customer_layout(loads: DataFrame, as_of, vendor_label: str = CAMPAIGN_VENDOR_LABEL) -> DataFrame:
    """Campaign load rows in the 32-column customer layout."""
    return loads.select(
        *CAMPAIGN_BODY, F.lit(vendor_label).alias("vendor_name"), *CAMPAIGN_FLAGS,
        "vendor_person_id", "load_date_time", RunClock.of(as_of).as_of_lit().alias("file_creation_date_time"),
    )


def mailing_list_snapshot(mailing: DataFrame, as_of, tenant=None) -> DataFrame:
    """Each tenant's latest mailing-list load of the run day, entity tag stripped."""
    return mailing_list_layout(latest_batch(filter_tenant(mailing, tenant), "load_date_time", RunClock.of(as_of)))


def mailing_list_layout(loads: DataFrame) -> DataFrame:
    """Mailing-list load rows as published, entity tag stripped."""
    return loads.select("customer_key", strip_tag("list_name").alias("list_name"),
                        "tenant_id", "load_date_time")


FEATURE_SIGNUP_COLUMNS = [
    "tenant_id", "feature_name", "active_start_date", "active_end_date", "created_date",
    "modified_by", "modified_date", "feature_signupcol", "deleted_by", "deleted_date",
]


def feature_signups_dump(signups: DataFrame) -> DataFrame:
    """Every tenant's feature signups, soft-deleted rows included."""
    return signups.select(*FEATURE_SIGNUP_COLUMNS)
