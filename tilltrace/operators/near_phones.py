"""Fuzzy matching of phones that differ by one typo, using an equi-join instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    right,
    when,
)

from tilltrace.functions.nulls import mark_non_nullable
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.identity import touch_rank
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY
from tilltrace.sinks.folders import materialize

RELATIONS = ("equal", "digit", "swap", "suffix")

_WILDCARD = "?"


def _wildcard_exprs(phone_col: str, length: int) -> list[str]:
    """Return SQL expressions that each replace one three-digit segment (a gap) with a wildcard.

    Consecutive gaps overlap by one digit, so any two adjacent digits share a gap.
    """
    return [
        f"overlay({phone_col}, '{_WILDCARD}', {pos}, 3)"
        for pos in range(1, length + 1, 2)
    ]


def _digit_exprs(gap_col: str) -> tuple[str, str, str]:
    """Return SQL expressions for the three digits of a gap."""
    return f"({gap_col} div 100)", f"({gap_col} div 10 % 10)", f"({gap_col} % 10)"


def _transposition_exprs(gap_col: str) -> list[str]:
    """Return SQL expressions for each transposition of adjacent digits in a gap."""
    a, b, c = _digit_exprs(gap_col)
    return [f"100 * {b} + 10 * {a} + {c}", f"100 * {a} + 10 * {c} + {b}"]


def _explode_patterns(patterns: list[str]) -> Column:
    return explode(expr(f"array({', '.join(patterns)})"))


def _split_phones(
    phones: DataFrame, phone_col: str, gap_col: str, length: int
) -> DataFrame:
    """Explode each phone into one row per wildcard `pattern`, with the masked digits in `gap_col`.

    Gaps are stored as integers for cheap comparison. The last gap extends past the end of the
    phone and is right-padded with zeros.
    """
    masked_digits = expr(
        f"int(rpad(substr({phone_col}, instr(pattern, '{_WILDCARD}'), 3), 3, '0'))"
    )
    patterns = phones.withColumn(
        "pattern", _explode_patterns(_wildcard_exprs(phone_col, length))
    )
    return patterns.withColumn(gap_col, mark_non_nullable(masked_digits, 0)).drop(
        phone_col
    )


def _reconstruct_phone(gap_col: str, length: int) -> Column:
    """Rebuild the original phone from `pattern` and `gap_col`."""
    return expr(
        f"left(replace(pattern, '{_WILDCARD}', lpad({gap_col}, 3, '0')), {length})"
    )


def _classify_typo(gap_col: str, near_gap_col: str) -> Column:
    """Classify the typo between two unequal gaps as 'digit' or 'swap', or null if it is neither.

    A substitution in the last digit is reported by the next gap instead.
    """
    (a, b, c), (x, y, z) = _digit_exprs(gap_col), _digit_exprs(near_gap_col)
    is_substitution = expr(f"{c} = {z} AND ({a} = {x} OR {b} = {y})")
    is_transposition = expr(
        f"{near_gap_col} IN ({', '.join(_transposition_exprs(gap_col))})"
    )
    return when(is_substitution, "digit").when(is_transposition, "swap")


def join_near_phones(
    input_phones: DataFrame,
    known_phones: DataFrame,
    on: Sequence[str] = ("site",),
    length: int = DEFAULT_RULES.phone_digits,
) -> DataFrame:
    """Join each `phone` in `input_phones` to every `near_phone` in `known_phones` one typo away.

    `slip` is 'digit' for a single-digit substitution and 'swap' for an adjacent transposition.
    Both sides must have one row per cleaned, full-length phone and value of `on`. A matching pair
    is identical outside some three-digit gap, so phones are joined on the remaining digits and
    their gaps are compared. A pattern matches at most 1,000 phones per side, so the join has no
    hot keys.
    """
    phone_exprs = {
        "phone": _reconstruct_phone("gap", length),
        "near_phone": _reconstruct_phone("near_gap", length),
    }
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    return (
        _split_phones(input_phones, "phone", "gap", length)
        .hint("merge")
        .join(
            _split_phones(known_phones, "near_phone", "near_gap", length),
            ["pattern", *on],
        )
        .withColumn("slip", _classify_typo("gap", "near_gap"))
        .filter("gap != near_gap AND slip IS NOT NULL")
        .withColumns(phone_exprs)
        .drop("pattern", "gap", "near_gap")
    )


def find_related_phones(
    input_phones: DataFrame, known_phones: DataFrame, length: int, min_digits: int
) -> DataFrame:
    """Join each `phone` in `input_phones` to every related `near_phone` in `known_phones`.

    `relation` is 'equal', a single typo ('digit', 'swap'), or 'suffix' if one ends with the other.
    Both sides must have one row per phone, each with `min_digits` to `length` digits.
    """

    def explode_suffixes(phones: DataFrame, phone_col: str) -> DataFrame:
        suffixes = (
            right(phone_col, lit(digits)) for digits in range(min_digits, length + 1)
        )
        return phones.withColumn("ending", explode(array_distinct(array(*suffixes))))

    typo_matches = join_near_phones(
        input_phones.filter(F.length("phone") == length),
        known_phones.filter(F.length("near_phone") == length),
        [],
        length,
    )
    short_phones = input_phones.filter(F.length("phone") < length)
    return union_by_name(
        typo_matches.withColumnRenamed("slip", "relation"),
        explode_suffixes(input_phones, "phone")
        .join(known_phones, expr("ending = near_phone"))
        .withColumn("relation", expr("if(phone = near_phone, 'equal', 'suffix')")),
        explode_suffixes(known_phones, "near_phone")
        .join(short_phones, expr("ending = phone AND phone != near_phone"))
        .withColumn("relation", lit("suffix")),
    ).drop("ending")


def full_length_keys(
    orders: DataFrame, touches: DataFrame, length: int = DEFAULT_RULES.phone_digits
) -> DataFrame:
    """Return the order count and top-ranked id, if any, of each key with a full-length phone.

    The aggregate is materialized for reuse.
    """
    combined = union_by_name(
        orders.select(*CUSTOMER_KEY),
        touches.select(*CUSTOMER_KEY, touch_rank().alias("touch")),
    )
    keys = combined.groupBy(*CUSTOMER_KEY).agg(
        count_if(isnull("touch")).alias("orders"), F.max("touch")["cid"].alias("cid")
    )
    return materialize(keys).filter(F.length("phone") == length)


def near_phone_matches(
    orders: DataFrame, touches: DataFrame, length: int = DEFAULT_RULES.phone_digits
) -> DataFrame:
    """For each key with orders but no touch, find all known phones on its site one typo away."""
    keys = full_length_keys(orders, touches, length)
    unmatched_keys = keys.filter("cid IS NULL").drop("cid")
    known_keys = keys.filter("cid IS NOT NULL").select(
        "site", col("phone").alias("near_phone"), "cid"
    )
    # A phone has fewer than ten neighbours per digit, which bounds the window partition size.
    suggestion_count = (
        count("*").over(Window.partitionBy(*CUSTOMER_KEY)).alias("suggestions")
    )
    return join_near_phones(unmatched_keys, known_keys, length=length).select(
        "site", "phone", "near_phone", "slip", "cid", "orders", suggestion_count
    )
