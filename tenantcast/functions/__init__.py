"""Column expressions: every function returns a native Spark ``Column``."""

from tenantcast.functions.clock import RunClock, parse_as_of, run_stamp
from tenantcast.functions.expressions import (
    date_parts,
    default_zero,
    fallback_key,
    fold_text,
    hashed_person_id,
    in_month,
    is_active,
    iso_date,
    lenient_int,
    month_end,
    non_blank,
    status_label,
    strip_tag,
    subscription_level,
    term_end,
    year_month,
)

__all__ = [
    "RunClock", "parse_as_of", "run_stamp", "date_parts", "month_end", "default_zero", "fallback_key", "fold_text",
    "hashed_person_id", "in_month", "is_active", "iso_date", "lenient_int",
    "non_blank", "status_label", "strip_tag", "subscription_level",
    "term_end", "year_month",
]
