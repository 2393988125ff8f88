"""Column expressions for normalising phone numbers and site names and parsing report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    length,
    lit,
    pmod,
    regexp_like,
    regexp_replace,
    sequence,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_to_date,
    when,
)

from tilltrace.rules import DEFAULT_RULES


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def has_digit(text: Column | str) -> Column:
    """Return whether a string has an ASCII digit. Much cheaper in a filter than cleaning first."""
    return regexp_like(text, lit("[0-9]"))


def clean_phone(
    phone: Column | str, num_digits: int = DEFAULT_RULES.phone_digits
) -> Column:
    """Return up to the last `num_digits` digits of a phone number, or '' if it has none."""
    return substring(extract_digits(phone), -num_digits, num_digits)


def count_distinct_digit_deltas(phone: Column) -> Column:
    """Count the distinct differences (mod 10) between adjacent digits of a cleaned phone number.

    Placeholders such as 0000000000 and 1234567890 have one; real numbers have about six.
    Returns null for null input.
    """

    def compute_delta(pos: Column) -> Column:
        return pmod(F.ascii(substr(phone, pos + 1)) - F.ascii(substr(phone, pos)), 10)

    deltas = transform(sequence(lit(1), length(phone) - 1), compute_delta)
    return array_size(array_distinct(deltas))


def clean_site(site: Column | str) -> Column:
    """Truncate a site name at the first space or underscore, without trimming or case folding."""
    return substring_index(substring_index(site, " ", 1), "_", 1)


def canonical_host(site: Column | str) -> Column:
    """Lowercase the ASCII letters of a site name and strip one leading 'www.'."""
    lowercased = translate(
        site, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return remove_prefix(lowercased, "www.")


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading `prefix` from a string, if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def parse_compact_date(text: Column) -> Column:
    """Strictly parse a yyyyMMdd string; return null unless it is a valid date in years 1-9999."""
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), try_to_date(text, "yyyyMMdd"))
