"""Strict parsing and arithmetic for timestamps without a time zone.

The exports contain wall-clock times. Nothing here depends on the session time zone, so results are the
same on every cluster and daylight saving transitions never skip or repeat an hour.
"""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring,
    when,
)

from ordertrail.functions.text import as_column, cut_at_comma, matches
from ordertrail.schemas import TIMESTAMP

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats found in the exports.
PLAIN_FORMAT = "yyyy-MM-dd HH:mm:ss"
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MONTH_FIRST_FORMAT = "MM/dd/yyyy HH:mm:ss"
KNOWN_FORMATS = {
    "plain": PLAIN_FORMAT,
    "millis": MILLIS_FORMAT,
    "iso": ISO_FORMAT,
    "month_first": MONTH_FIRST_FORMAT,
}

_FORMAT_TOKENS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_SECONDS_BEFORE_1970 = (date(1970, 1, 1) - date.min).days * DAY


def _compile_format(pattern: str) -> tuple[str, dict[str, int]]:
    """Return the regex for a fixed-width pattern and the offset of each token in a matching string."""
    regex, offsets, width = "", {}, 0
    for token in re.findall("|".join([*_FORMAT_TOKENS, "S", "'[^']*'", "."]), pattern):
        if token in _FORMAT_TOKENS or token == "S":
            offsets[token] = width
            regex += ("(?!0000)" if token == "yyyy" else "") + r"\d" * len(token)
        elif token.isalpha():
            raise ValueError(
                f"time patterns are made of {', '.join(_FORMAT_TOKENS)}, S and literals: {pattern}"
            )
        else:
            token = token.strip("'")
            regex += re.escape(token)
        width += len(token)
    if not {"yyyy", "MM", "dd"} <= offsets.keys():
        raise ValueError(f"a time pattern needs yyyy, MM and dd: {pattern}")
    return regex, offsets


def matches_format(text: Column | str, pattern: str) -> Column:
    """Check whether the string exactly matches the pattern's layout of digits and separators."""
    return matches(text, _compile_format(pattern)[0])


def _to_plain_format(text: Column, pattern: str) -> Column:
    if pattern in (PLAIN_FORMAT, ISO_FORMAT):
        return text
    if pattern.startswith((PLAIN_FORMAT, ISO_FORMAT)):
        return substring(text, 1, len(PLAIN_FORMAT))
    offsets = _compile_format(pattern)[1]
    parts = [
        (
            substring(text, offsets[token] + 1, len(token))
            if token in offsets
            else lit("00")
        )
        for token in _FORMAT_TOKENS
    ]
    return concat_ws(" ", concat_ws("-", *parts[:3]), concat_ws(":", *parts[3:]))


def parse_time(text: Column | str, *patterns: str) -> Column:
    """Parse a string using the first pattern that fully matches and yields a valid timestamp.

    Fractional seconds are truncated. Returns null if no pattern matches.
    """
    text = as_column(text)
    candidates = [
        when(matches_format(text, pattern), _to_plain_format(text, pattern))
        for pattern in patterns
    ]
    return coalesce(*[candidate.try_cast(TIMESTAMP) for candidate in candidates])


def event_time(text: Column | str = "event_ts") -> Column:
    """Parse an event timestamp in `PLAIN_FORMAT`, ignoring everything from the first comma on."""
    return parse_time(cut_at_comma(text), PLAIN_FORMAT)


def time_literal(value: datetime | date | str | None) -> Column:
    """Create a timestamp literal. Passing a `datetime` to `lit` would shift it by the local time zone offset."""
    return lit(None if value is None else str(value)).cast(TIMESTAMP)


def date_literal(day: date) -> Column:
    """Create a date literal. `lit` fails on years before 1000, which faulty clocks sometimes reset to."""
    return expr(f"DATE '{day.isoformat()}'")


def date_and_time(timestamp: Column | str) -> dict[str, Column]:
    """Split a timestamp into the `date` and `time` (`HH:mm:ss`) columns used in published tables."""
    timestamp = as_column(timestamp)
    return {
        "date": timestamp.cast("date"),
        "time": substring(timestamp.cast("string"), 12, 8),
    }


def combine_date_time(
    day: Column | str = "date", time_of_day: Column | str = "time"
) -> Column:
    """Rebuild a timestamp split by `date_and_time`. Returns null if either part is null or the time is invalid."""
    return parse_time(
        concat(as_column(day).cast("string"), lit(" "), time_of_day), PLAIN_FORMAT
    )


def is_clock_time(time_of_day: Column | str) -> Column:
    """Check whether the string is a valid `HH:mm:ss` time."""
    return matches(time_of_day, "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def clock_hour(time_of_day: Column | str) -> Column:
    """Extract the hour from an `HH:mm:ss` string, returning null if the string is invalid."""
    return when(is_clock_time(time_of_day), substring(time_of_day, 1, 2)).try_cast(
        "int"
    )


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds. Measuring from year 1 first floors fractions even before 1970."""
    return (as_column(timestamp) - time_literal(datetime.min)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_1970


def from_epoch_seconds(second: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of `to_epoch_seconds`."""
    return time_literal(date(1970, 1, 1)) + interval_seconds(1) * as_column(second)


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal of the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def slot(second: Column | str, width: int) -> Column:
    """Return the index of the time slot (a tumbling window of `width` seconds) that contains `second`."""
    return floor(as_column(second) / width)


def date_of(second: Column | str) -> Column:
    """Convert epoch seconds to a calendar date."""
    return date_from_unix_date(slot(second, DAY).cast("int"))
