"""Parsing of CSV lines whose field count and order are not known in advance.

`from_csv` requires one schema for all rows and cannot distinguish an extra empty field from a missing one, so
it can neither handle header drift between files nor detect every record with too many fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"


def split_fields(line: Column) -> Column:
    """Split a line into fields using RFC 4180 quoting. Most lines have no quotes and use a plain split."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.like('_%"'), unquoted).otherwise(field)


def parse_field(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the untrimmed field value, or null if it is one of `null_tokens`."""
    return when(~field.isin(*null_tokens), field)


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping any byte-order mark and surrounding spaces."""

    def strip_bom(text: Column) -> Column:
        return regexp_replace(text, _LEADING_BYTE_ORDER_MARK, "")

    return transform(
        split_fields(strip_bom(line)), lambda field: trim(strip_bom(field))
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line leaves a quoted field open, meaning that the record continues on the next line."""
    return line.contains('"') & line.rlike(
        r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
    )


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped (not doubled) quote and so cannot be entirely inside a quoted field."""
    return replace(line, lit('""')).contains('"')


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line would validly close a quoted field opened on an earlier line."""
    return line.rlike(r'\A(?:[^"]++|"")*+"(?:,|\z)')
