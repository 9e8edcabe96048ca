"""Load-by-load merges equal the bulk results, whatever the arrival order.

All rows here are made up for the tests.
"""

import datetime as dt

from tenantcast.jobs import loads as jobs
from tenantcast.jobs.loads import merge_campaign_history
from tenantcast.plans.campaign import CURRENT_ATTRIBUTES, campaign_customer_history, current_campaign_customers
from tenantcast.schemas import ADDRESS, CAMPAIGN_FLAGS, NAME

COLUMNS = (["customer_key", "tenant_id", "master_person_id"] + NAME + ADDRESS + ["email", "phone_number"]
           + CAMPAIGN_FLAGS + ["vendor_person_id", "load_date_time"])
SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'tenant_id' else 'int' if c in CAMPAIGN_FLAGS else 'timestamp_ntz' if c == 'load_date_time' else 'string'}"
    for c in COLUMNS)


def _row(customer, tenant, load, birthday, welcome, email):
    values = {c: None for c in COLUMNS}
    values.update(customer_key=customer, tenant_id=tenant, load_date_time=load, cm_birthday=birthday,
                  cm_welcome=welcome, email=email, master_person_id=f"M-{customer}")
    return tuple(values[c] for c in COLUMNS)


T = [dt.datetime(2026, 12, d, 9) for d in (1, 2, 3, 4)]
LOADS = {
    T[0]: [_row("a", 1, T[0], 1, 0, "a1"), _row("b", 1, T[0], 0, None, "b1")],
    T[1]: [_row("a", 1, T[1], 1, 0, "a2"), _row("a", 1, T[1], None, 1, "a2"), _row("b", 1, T[1], 0, None, "b2")],
    T[2]: [_row("a", 1, T[2], 0, 1, "a3"), _row("c", 2, T[2], None, None, "c3")],
    T[3]: [_row("b", 1, T[3], 1, None, "b4"), _row("b", 1, T[3], 1, None, "b4")],
}
# late arrival: the load of day 2 comes last, day 4 is applied twice
ARRIVAL = [T[0], T[2], T[3], T[3], T[1]]


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_history_merge_equals_bulk(spark, scratch):
    everything = _frame(spark, [r for rows in LOADS.values() for r in rows])
    for load in ARRIVAL:
        merged = merge_campaign_history(spark, _frame(spark, LOADS[load]), scratch)
    cols = ["tenant_id", "customer_key", "valid_from", "valid_to", "is_current"] + CAMPAIGN_FLAGS
    assert _rows(merged, cols) == _rows(campaign_customer_history(everything), cols)
    versions = {(r.customer_key, r.valid_from) for r in merged.collect()}
    assert versions == {("a", T[0]), ("a", T[1]), ("a", T[2]), ("b", T[0]), ("b", T[3]), ("c", T[2])}


def test_current_state_upsert_equals_bulk(spark, scratch):
    everything = _frame(spark, [r for rows in LOADS.values() for r in rows])
    for n, load in enumerate(ARRIVAL):
        _frame(spark, LOADS[load]).write.parquet(f"{scratch}/{n}/campaign_customers.parquet")
        current = jobs.current_campaign_customers(spark, f"{scratch}/{n}", f"{scratch}/table")
    cols = ["tenant_id", "customer_key", "last_load_date_time", "loads", "email"] + CURRENT_ATTRIBUTES[-10:]
    assert _rows(current, cols) == _rows(current_campaign_customers(everything), cols)
    assert {r.customer_key: r.email for r in current.collect()} == {"a": "a3", "b": "b4", "c": "c3"}
