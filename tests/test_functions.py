"""Test column expressions against plain Python on arbitrary inputs. All phone numbers are synthetic."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.building import at, make_df
from tilltrace.functions.days import utc_day, utc_hour
from tilltrace.functions.numbers import percent, round_to_bigint
from tilltrace.functions.text import (
    canonical_host,
    clean_phone,
    clean_site,
    parse_compact_date,
)

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=40, max_size=80)


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


@few_large_examples
@given(phones=batches(st.text("0123456789+() -x\n٣５😀", max_size=30)))
@example(
    phones=["", "n/a", "007", "+7 (900) 000-00-01", "1" + "x" * 5000 + "234567890"]
)
def test_clean_phone_keeps_last_ten_ascii_digits(spark, phones):
    expected = [
        "".join(c for c in phone if c in "0123456789")[-10:] for phone in phones
    ]
    assert evaluate_expression(spark, "string", phones, clean_phone("x")) == expected
    assert evaluate_expression(spark, "string", expected, clean_phone("x")) == expected


@few_large_examples
@given(sites=batches(st.text("aB._ \t\xa0\n", max_size=12)))
def test_clean_site_truncates_at_first_space_or_underscore(spark, sites):
    expected = [re.split("[ _]", site)[0] for site in sites]
    assert evaluate_expression(spark, "string", sites, clean_site("x")) == expected
    assert evaluate_expression(spark, "string", expected, clean_site("x")) == expected


@few_large_examples
@given(amounts=batches(st.floats()))
@example(
    amounts=[
        0.5,
        1.5,
        2.5,
        -2.5,
        0.49999999999999994,
        2.0**63,
        -(2.0**63),
        2.0**63 - 1024,
    ]
)
def test_round_to_bigint_rounds_half_to_even_and_defaults_to_zero(spark, amounts):
    expected = [
        round(a) if math.isfinite(a) and -(2**63) <= a < 2**63 else 0 for a in amounts
    ]
    assert evaluate_expression(
        spark, "double", [*amounts, None], round_to_bigint(col("x"))
    ) == [*expected, 0]


@few_large_examples
@given(instants=batches(st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC))))
@example(instants=[at("1969-12-31 23:59:59.999999"), at("9999-12-30 23:59:59.999999")])
def test_utc_day_and_hour_ignore_session_time_zone(cluster_like, instants):
    hours = [instant.replace(minute=0, second=0, microsecond=0) for instant in instants]
    assert (
        evaluate_expression(cluster_like, "timestamp", instants, utc_hour("x")) == hours
    )
    assert evaluate_expression(cluster_like, "timestamp", instants, utc_day("x")) == [
        h.date() for h in hours
    ]


def test_percent_rounds_half_to_even(spark):
    cases = [(part, whole) for whole in (3, 32, 160, 4000) for part in range(whole + 1)]
    df = make_df(spark, "part bigint, whole bigint", [*cases, (0, 0)])
    actual = (
        df.select(percent(col("part"), col("whole"))).toArrow().column(0).to_pylist()
    )
    assert actual == [
        float(round(Fraction(100 * part, whole), 2)) for part, whole in cases
    ] + [None]


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    date_strings = [
        "20240229",
        "20240230",
        "2024-01-15",
        "2024011",
        "20240115\n",
        "00000101",
        "",
        None,
    ]
    parsed_dates = evaluate_expression(
        spark, "string", date_strings, parse_compact_date(col("x"))
    )
    assert parsed_dates == [date(2024, 2, 29)] + [None] * 7


def test_canonical_host_lowercases_ascii_only_and_strips_one_www_prefix(spark):
    sites = ["WWW.A.example", "www.www.a", "İK", None]
    hosts = evaluate_expression(spark, "string", sites, canonical_host("x"))
    assert hosts == ["a.example", "www.a", "İk", None]
