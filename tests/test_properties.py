"""Property tests: column expressions against plain-Python statements of the
same rules, over generated batches (one Spark job per batch)."""

import base64
import calendar
import csv
import datetime as dt
import hashlib
import io
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tenantcast.functions.clock import RunClock
from tenantcast.functions.expressions import (
    hashed_person_id, is_active, lenient_int, strip_tag, term_end, year_month,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab "#\\\x1f\r\n,é€[]Entity')), max_size=12))


def _python_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\x1f").writerow(["" if v is None else str(v) for v in values])
    return buffer.getvalue()


def _lenient(text):
    if text is None:
        return 0
    m = re.match(r"\s*([+-]?\d+)", text, re.ASCII)
    return int(m.group(1)) if m else 0


TERMS = st.one_of(st.none(), st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,4}(\.[0-9])?( ?months| monthly)?\Z"),
                  st.text(max_size=6))


@SETTINGS
@given(st.lists(TERMS, min_size=1, max_size=40))
def test_lenient_term_matches_python(spark, terms):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_int("t").alias("v")).collect()}
    assert got == {i: _lenient(t) for i, t in enumerate(terms)}


def _add_months(day, months):
    index = day.year * 12 + day.month - 1 + months
    if not 12 <= index <= 9999 * 12 + 11:
        return None
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)),
                          st.integers(-2000, 2000)), min_size=1, max_size=40))
def test_term_end_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, d, m) for i, (d, m) in enumerate(pairs)], "i int, d date, m bigint")
    got = {r.i: r.e for r in df.select("i", term_end("d", "m").alias("e")).collect()}
    assert got == {i: _add_months(d, m) for i, (d, m) in enumerate(pairs)}


MOVE = st.one_of(st.none(), st.just("0000-00-00"), st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"))


@SETTINGS
@given(st.lists(st.tuples(MOVE, TEXT), min_size=1, max_size=40))
def test_move_month_and_tag(spark, rows):
    df = spark.createDataFrame([(i, m, t) for i, (m, t) in enumerate(rows)], "i int, m string, t string")
    got = {r.i: (r.ym, r.s) for r in df.select("i", year_month("m").alias("ym"), strip_tag("t").alias("s")).collect()}
    want = {i: (None if m is None or m == "0000-00-00" else m[:4] + m[5:7],
                None if t is None else t.replace("[Entity]", "")) for i, (m, t) in enumerate(rows)}
    assert got == want


def _python_person_id(link):
    if link is None:
        return None
    encoded = base64.b64encode(hashlib.sha256(link.encode("utf-8")).hexdigest().encode("ascii")).decode("ascii")
    return encoded[:76] + "_" + encoded[76:]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=40))
def test_hashed_person_id_matches_python(spark, links):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(links)], "i int, l string")
    got = {r.i: r.v for r in df.select("i", hashed_person_id(F.lit(None).cast("string"), "l").alias("v")).collect()}
    assert got == {i: _python_person_id(l) for i, l in enumerate(links)}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2028, 12, 31))), TERMS),
                min_size=1, max_size=40),
       st.dates(dt.date(2023, 1, 1), dt.date(2026, 12, 31)))
def test_active_rule_matches_python(spark, rows, today):
    clock = RunClock.of(dt.datetime.combine(today, dt.time(12)))
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "i int, s date, t string")
    got = {r.i: r.a for r in df.select("i", is_active("s", "t", clock).alias("a")).collect()}

    def python_active(start, term):
        if start is None:
            return False
        if (start.year, start.month) == (today.year, today.month):
            return True
        end = _add_months(start, _lenient(term))
        return end is not None and today < end

    assert got == {i: python_active(s, t) for i, (s, t) in enumerate(rows)}
