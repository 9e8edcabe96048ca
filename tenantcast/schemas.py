"""Column groups and fixed output layouts.

Output files are positional and carry no header, so the order of every
layout below is part of the result.
"""

from __future__ import annotations

# Name, postal address, change-of-address and profile column groups, in
# their stored order.
NAME = ["full_name", "first_name", "middle_name", "last_name", "suffix"]
ADDRESS = [
    "address_1", "address_2", "city", "state", "zipcode", "zipcode_extended",
    "delivery_point_bar_code", "carrier_route_code", "line_of_travel",
]
MOVE = ["move_flag", "move_date", "move_drop_flag"]
PROFILE = [
    "income_band", "income_indicator", "household_type", "census_tract",
    "block_group", "census_state", "census_county", "county_size",
    "market_area", "dwelling_type", "dwelling_indicator",
]
# The nine campaign flags of the campaign vendor, in stored order.
CAMPAIGN_FLAGS = [
    "cm_birthday", "cm_anniversary", "cm_welcome", "cm_adoption",
    "cm_retention", "cm_cross_sell_email", "cm_cross_sell_direct",
    "cm_cross_sell_win_back", "cm_cross_sell_protect",
]

# The primary vendor's prospect columns copied into positions 1 to 42.
PROSPECT_BODY = (
    ["prospect_key", "tenant_id", "branch_id", "master_person_id", "email",
     "email_append_flag"]
    + NAME + ADDRESS + MOVE + PROFILE
    + ["birth_month", "distance_to_branch", "time_zone", "score",
       "wireless_flag", "decile", "phone_number", "expiration_date"]
)

# The 46-column prospect feed layout with Spark SQL types.
PROSPECT_LAYOUT = (
    [(c, "string") for c in PROSPECT_BODY[:1]]
    + [("tenant_id", "bigint")]
    + [(c, "string") for c in PROSPECT_BODY[2:34]]
    + [("birth_month", "string"), ("distance_to_branch", "decimal(9,2)"),
       ("time_zone", "string"), ("score", "int"), ("wireless_flag", "string"),
       ("decile", "int"), ("phone_number", "string"),
       ("expiration_date", "date"), ("vendor_name", "string"),
       ("vendor_person_id", "string"),
       ("source_system_data_load_date", "string"),
       ("file_creation_date_time", "timestamp_ntz")]
)

# Vendor-enriched customer columns copied into positions 1 to 22.
CUSTOMER_BODY = (
    ["tenant_id", "customer_key", "master_person_id"] + NAME + ADDRESS + MOVE
    + ["email", "email_append_flag"]
)

# Campaign customer columns copied into positions 1 to 19.
CAMPAIGN_BODY = (
    ["customer_key", "tenant_id", "master_person_id"] + NAME + ADDRESS
    + ["email", "phone_number"]
)


def layout_names(layout):
    return [name for name, _ in layout]
