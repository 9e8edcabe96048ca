"""Sketch-based queries stay within their stated error of the exact answers,
and the current-state table agrees with its definition."""

import math

import pytest

from tenantcast.jobs import loads, vendor
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_persons_within_five_percent(spark, sf):
    source = data_dir(sf)
    _, exact = duck(source, """
        SELECT tenant_id, count(DISTINCT master_person_id) FROM (
          SELECT tenant_id, master_person_id FROM prospects UNION ALL
          SELECT tenant_id, master_person_id FROM prospects_alt UNION ALL
          SELECT tenant_id, master_person_id FROM vendor_customers UNION ALL
          SELECT tenant_id, master_person_id FROM campaign_customers)
        WHERE master_person_id IS NOT NULL GROUP BY tenant_id""")
    got = {r.tenant_id: r.persons for r in vendor.approx_distinct_persons_per_tenant(spark, source).collect()}
    assert set(got) == {t for t, _ in exact}
    for tenant, n in exact:
        assert got[tenant] >= 1 and abs(got[tenant] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_subscribers_within_two_percent(spark, sf):
    source = data_dir(sf)
    _, exact = duck(source, """
        SELECT provider_id, count(DISTINCT lower(rtrim(subscriber_id))) FROM subscriptions
        WHERE subscriber_id IS NOT NULL AND rtrim(subscriber_id) <> '' GROUP BY provider_id""")
    got = {r.provider_id: r.subscribers
           for r in vendor.approx_distinct_subscribers_by_provider(spark, source).collect()}
    assert set(got) == {p for p, _ in exact}
    for provider, n in exact:
        assert abs(got[provider] - n) <= 0.02 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distance_quantiles_rank_error(spark, sf):
    source = data_dir(sf)
    _, rows = duck(source, "SELECT tenant_id, CAST(distance_to_branch AS DOUBLE) FROM prospects "
                           "WHERE distance_to_branch IS NOT NULL")
    values = {}
    for tenant, v in rows:
        values.setdefault(tenant, []).append(v)
    got = {r.tenant_id: r for r in vendor.approx_distance_quantiles(spark, source).collect()}
    assert set(got) == set(values)
    for tenant, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.5, got[tenant].p50), (0.9, got[tenant].p90), (0.99, got[tenant].p99)):
            assert v in vs
            at_or_below = sum(1 for x in vs if x <= v)
            exact = vs[max(0, math.ceil(q * n) - 1)]
            assert abs(at_or_below - q * n) <= 0.01 * n + 1 or abs(v - exact) <= 0.05 * abs(exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_list_names(spark, sf):
    source = data_dir(sf)
    _, exact = duck(source, "SELECT replace(list_name, '[Entity]', ''), count(*) FROM mailing_list "
                            "WHERE list_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC")
    got = {r.list_name: r.rows for r in vendor.approx_top_list_names(spark, source).collect()}
    counts = dict(exact)
    assert len(got) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    for name, n in got.items():
        assert abs(n - counts[name]) <= 0.01 * counts[name]
    for name, n in counts.items():
        if name not in got:
            assert n <= tenth * 1.01


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_current_campaign_customers(spark, sf):
    source = data_dir(sf)
    _, exact = duck(source, """
        SELECT tenant_id, customer_key, max(load_date_time), count(DISTINCT load_date_time)
        FROM campaign_customers GROUP BY ALL""")
    got = loads.current_campaign_customers(spark, source)
    rows = {(r.tenant_id, r.customer_key): r for r in got.collect()}
    assert {k: (r.last_load_date_time, r.loads) for k, r in rows.items()} == \
        {(t, c): (m, n) for t, c, m, n in exact}
    # the copied attributes come from one of the customer's rows at its last load
    _, latest = duck(source, """
        SELECT c.tenant_id, c.customer_key, c.email, c.cm_birthday, c.vendor_person_id FROM campaign_customers c
        JOIN (SELECT tenant_id, customer_key, max(load_date_time) AS m FROM campaign_customers GROUP BY ALL) l
          ON c.tenant_id = l.tenant_id AND c.customer_key = l.customer_key AND c.load_date_time = l.m""")
    allowed = {}
    for t, c, email, flag, vp in latest:
        allowed.setdefault((t, c), set()).add((email, flag, vp))
    for key, r in rows.items():
        assert (r.email, r.cm_birthday, r.vendor_person_id) in allowed[key]
