"""Scalar expressions shared by the feed and report jobs.

All are built from Spark's own functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tenantcast.functions.clock import RunClock

# Text removed from mailing-list names before feed, matched exactly.
ENTITY_TAG = "[Entity]"
# The zero date some vendor feeds store for an unknown move date.
ZERO_DATE = "0000-00-00"
# Latest month index (year * 12 + month - 1) a term end may fall in.
_LAST_MONTH_INDEX = 9999 * 12 + 11


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_blank(c) -> Column:
    """Not null and not empty or only spaces (trailing spaces are ignored)."""
    c = _col(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def fold_text(c) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def default_zero(c) -> Column:
    """A missing tenant id becomes tenant 0."""
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


def lenient_int(c) -> Column:
    """The signed integer at the start of the text after optional spaces, else 0.

    '12 months' gives 12, ' 6' 6, '6.9' 6, '+12' 12, '-3' -3, and 'monthly',
    empty text or null give 0. Digits too long for a bigint give null, which
    callers treat as an end that never holds.
    """
    digits = F.regexp_extract(_col(c), r"^\s*([+-]?\d+)", 1)
    return (F.when(_col(c).isNull() | (digits == F.lit("")), F.lit(0).cast("bigint"))
            .otherwise(digits.try_cast("bigint")))


def term_end(start, months) -> Column:
    """``start`` plus ``months`` months, the day clamped to the month's end.

    Null when the start is null or the end leaves years 1 to 9999.
    """
    start, months = _col(start), _col(months)
    index = (F.year(start).cast("bigint") * 12 + F.month(start) - 1) + months
    fits = months.isNotNull() & (index >= F.lit(12)) & (index <= F.lit(_LAST_MONTH_INDEX))
    return F.when(start.isNotNull() & fits, F.add_months(start, months.cast("int")))


def in_month(day, clock: RunClock) -> Column:
    return clock.in_month(_col(day))


def is_active_until(start, end, clock: RunClock) -> Column:
    """Started in the current month, or today is before the (exclusive) end.

    There is no lower bound: a future start is active even with term 0. A
    null start is never active. Never null.
    """
    start, end = _col(start), _col(end)
    active = clock.in_month(start) | (end.isNotNull() & (clock.today_lit() < end))
    return F.coalesce(start.isNotNull() & active, F.lit(False))


def is_active(start, term_text, clock: RunClock) -> Column:
    """The active rule from a start date and a stored term text."""
    return is_active_until(start, term_end(start, lenient_int(term_text)), clock)


def with_term_columns(df, clock: RunClock, start: str = "effective_date", term: str = "term"):
    """Add ``term_months``, ``term_end`` and ``is_active`` once, as columns.

    Later expressions refer to these columns instead of repeating the term
    parsing, which keeps plans and generated code small.
    """
    return (df.withColumn("term_months", lenient_int(term))
              .withColumn("term_end", term_end(start, "term_months"))
              .withColumn("is_active", is_active_until(start, "term_end", clock)))


def status_label(active: Column) -> Column:
    return F.when(active, F.lit("ACTIVE")).otherwise(F.lit("INACTIVE"))


def subscription_level(provider_name, product_type) -> Column:
    """Provider name and product type joined by a space; null if either is null."""
    return F.concat(_col(provider_name), F.lit(" "), _col(product_type))


def strip_tag(c, tag: str = ENTITY_TAG) -> Column:
    """Remove every exact, case-sensitive occurrence of ``tag``; no trimming."""
    return F.replace(_col(c), F.lit(tag), F.lit(""))


def year_month(text) -> Column:
    """A stored 'yyyy-MM-dd' move date as 'yyyyMM'.

    The zero date and null give null; a zero day such as '2019-05-00' still
    gives '201905', so the digits are taken from the text rather than from a
    parsed date.
    """
    text = _col(text)
    ym = F.regexp_extract(text, r"^(\d{4})-(\d{2})", 0)
    return (F.when(text.isNull() | (text == F.lit(ZERO_DATE)) | (ym == F.lit("")), F.lit(None))
            .otherwise(F.concat(F.substring(ym, 1, 4), F.substring(ym, 6, 2)))
            .cast("string"))


def date_parts(c) -> Column:
    """The date, year and month of a date or timestamp, as a struct."""
    c = _col(c)
    return F.struct(F.to_date(c).alias("date"), F.year(c).alias("year"), F.month(c).alias("month"))


def month_end(c) -> Column:
    """Last day of the month of a date: the report period and path segment."""
    return F.last_day(_col(c))


def iso_date(c) -> Column:
    """A date or timestamp as 'yyyy-MM-dd' text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def fallback_key(key, tenant, link) -> Column:
    """A null key becomes the tenant id's digits followed by the link.

    An empty key is kept as it is; a null link gives null.
    """
    return F.coalesce(_col(key), F.concat(_col(tenant).cast("string"), _col(link)))


def hashed_person_id(person_id, link) -> Column:
    """A null person id is derived from the link.

    The derived id is base64 (with padding) of the 64 lowercase hex
    characters of SHA-256 over the link's UTF-8 bytes, with '_' after the
    76th character, 89 characters in all. Spark's encoder breaks the line
    itself, so line breaks are stripped before the '_' is placed.
    """
    hex_text = F.sha2(_col(link), 256)
    b64 = F.regexp_replace(F.base64(F.encode(hex_text, "UTF-8")), r"[\r\n]", "")
    derived = F.concat(F.substring(b64, 1, 76), F.lit("_"), F.substring(b64, 77, 100))
    return F.coalesce(_col(person_id), derived)
