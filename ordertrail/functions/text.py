"""Cleaning of ids, phone numbers and names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cut_at_comma(text: Column | str) -> Column:
    """Return the substring before the first comma, or the whole string if there is no comma."""
    return substring_index(text, ",", 1)


def clean_phone(number: Column | str) -> Column:
    """Remove every `.0`, an artifact of tools reading phone numbers as floats."""
    return replace(number, lit(".0"), lit(""))


def drop_float_suffix(code: Column | str) -> Column:
    """Remove a single trailing `.0` from a code."""
    return regexp_replace(code, r"\.0\z", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this is locale-independent and preserves length."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def float_as_text(number: Column | str) -> Column:
    """Format an id stored as a float without scientific notation: `5550000001` instead of `5.550000001E9`."""
    number = as_column(number)
    integer_value = number.try_cast("bigint")
    return when(integer_value == number, integer_value.cast("string")).when(
        ~isnan(number), number.cast("string")
    )
