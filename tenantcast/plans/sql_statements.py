"""Independent SQL statements of what some queries return, for testing.

Each ``sql/<query>.sql`` file states a query's result in plain SQL over the
landed tables, registered as views under their table names. Placeholders
such as ``${today}`` are filled from the run parameters.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from tenantcast.functions.clock import RunClock
from tenantcast.jobs import DEFAULT_AS_OF, DEFAULT_PROVIDER
from tenantcast.jobs.subscriptions import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
from tenantcast.plans.feeds import ALT_VENDOR_LABEL, CAMPAIGN_VENDOR_LABEL, PRIMARY_VENDOR_LABEL

# Vendor label each layout query writes by default.
VENDOR_LABELS = {
    "alt_prospects_layout": ALT_VENDOR_LABEL,
    "campaign_customer_snapshot": CAMPAIGN_VENDOR_LABEL,
}


def _months_between(first: str, last: str) -> int:
    (y0, m0), (y1, m1) = (map(int, first.split("-")), map(int, last.split("-")))
    return (y1 * 12 + m1) - (y0 * 12 + m0) + 1


def available() -> list[str]:
    folder = resources.files("tenantcast.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement_sql(name: str, as_of=DEFAULT_AS_OF, vendor_label: str | None = None,
                  provider: str = DEFAULT_PROVIDER, first_month: str = DEFAULT_FIRST_MONTH,
                  last_month: str = DEFAULT_LAST_MONTH) -> str:
    clock = RunClock.of(as_of)
    text = (resources.files("tenantcast.plans") / "sql" / f"{name}.sql").read_text()
    values = {
        "as_of": clock.as_of.strftime("%Y-%m-%d %H:%M:%S"),
        "today": clock.today.isoformat(),
        "month_start": clock.month_start.isoformat(),
        "next_month_start": clock.next_month_start.isoformat(),
        "month_end": clock.month_end.isoformat(),
        "vendor_label": vendor_label or VENDOR_LABELS.get(name, PRIMARY_VENDOR_LABEL),
        "provider": provider.replace("'", "''"),
        "first_month": first_month,
        "month_count": str(_months_between(first_month, last_month)),
    }
    return Template(text).substitute(values)
