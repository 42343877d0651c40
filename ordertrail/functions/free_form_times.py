"""Parsing of free-form timestamp strings without a predefined list of formats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    trim,
    try_make_timestamp_ntz,
    when,
)

from ordertrail.functions.text import as_column, matches
from ordertrail.functions.times import (
    DAY,
    ISO_FORMAT,
    MILLIS_FORMAT,
    PLAIN_FORMAT,
    from_epoch_seconds,
    parse_time,
    to_epoch_seconds,
)

_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_word_pattern(names: list[str], *extra_words: str) -> str:
    return (
        "(?<![a-z])(?:"
        + "|".join([*names, *(name[:3] for name in names), *extra_words])
        + ")(?![a-z])"
    )


_MONTH_NAME = _build_word_pattern(_MONTHS, "sept")
_FILLER = _build_word_pattern(
    _WEEKDAYS, "tues", "thurs", "at", "on", "of", "t", "st", "nd", "rd", "th"
)
# Nearly all time zone abbreviations end in T. Exclude the months "oct" and "sept", which do too.
_ZONE_NAME = r"(?!(?:oct|sept)(?![a-z]))(?:z|utc|msk|wib|[a-z]{1,4}t)(?![a-z])"
_ZONE = rf"(?: ?{_ZONE_NAME})?(?: ?[+-]\d\d(?::?\d\d)?(?!\d))?(?: ?\([a-z ]+\))?"
_CLOCK = (
    r"(?<!\d)(\d\d?)(?::(\d\d?)(?::(\d\d?)(?:[.,]\d+)?)?(?![\d:])|(?= ?[ap]\.?m(?![a-z])))"
    r"(?:,? ?([ap])\.?m(?![a-z])\.?)?" + _ZONE
)
_FIRST_TWO_DIGIT_YEAR_OF_1900S = 69
_PLAUSIBLE_SECONDS = 60 * DAY


def parse_free_form(
    text: Column | str, day_first: bool = False, near: Column | str | None = None
) -> Column:
    """Parse a free-form timestamp to second precision, returning null if it is unrecognized or invalid.

    The time of day is extracted first; a trailing time zone is ignored because the exports use wall-clock times.
    The remainder must be three numbers, or an English month name and two numbers. Field order is inferred
    from the values; ambiguous dates are parsed month-first unless `day_first` is set.
    A 10- or 13-digit value could also be a phone number, so it is treated as epoch seconds or milliseconds
    only if the result is within 60 days of the reference timestamp `near`.

    Most rows are in a standard format and take a cast-based fast path that skips the free-form regexes.
    """
    text = as_column(text)
    epoch_seconds = when(
        matches(text, r"\d{10}(\d{3})?"), substring(text, 1, 10).try_cast("bigint")
    )
    is_plausible = (
        lit(False)
        if near is None
        else F.abs(epoch_seconds - to_epoch_seconds(near)) <= _PLAUSIBLE_SECONDS
    )
    epoch_ts = when(is_plausible, from_epoch_seconds(epoch_seconds))
    free_form_ts = _evaluate_once(
        _normalize_time_text(text),
        lambda normalized: _parse_time_text(normalized, day_first),
    )
    return coalesce(
        parse_time(text, PLAIN_FORMAT, MILLIS_FORMAT, ISO_FORMAT),
        epoch_ts,
        free_form_ts,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _parse_time_text(text: Column, day_first: bool) -> Column:
    def tokenize_date(date_text: Column) -> Column:
        all_words_known = matches(
            regexp_replace(date_text, f"{_MONTH_NAME}|{_FILLER}", " "), r"[\d ,./:'-]*"
        )
        numbers = when(all_words_known, regexp_extract_all(date_text, lit(r"\d+"), 0))
        return array(regexp_extract_all(date_text, lit(_MONTH_NAME), 0), numbers)

    def build_timestamp(parts: Column) -> Column:
        year, *middle_parts, second = [parts[index] for index in range(6)]
        return when(
            (year > 0) & (second < 60),
            try_make_timestamp_ntz(year, *middle_parts, second),
        )

    date_tokens = _evaluate_once(regexp_replace(text, _CLOCK, " "), tokenize_date)
    date_parts = _evaluate_once(
        date_tokens, lambda tokens: _parse_date_parts(tokens[0], tokens[1], day_first)
    )
    return _evaluate_once(concat(date_parts, _parse_clock_parts(text)), build_timestamp)


def _normalize_time_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and add separators to compact dates such as `20260105T133700`."""
    text = trim(regexp_replace(lower(text), r"[\s  ]+", " "))
    text = regexp_replace(
        text, r"\A(\d{8})[t _]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"
    )
    text = regexp_replace(text, r"\A(\d{8})[t _]?(\d\d)(\d\d)(?!\d)", "$1 $2:$3")
    text = regexp_replace(
        text, r"\A(\d{8}|\d{4}-\d\d-\d\d)[t ](\d\d)(?![\d:]| ?[ap]\.?m)", "$1 $2:00"
    )
    return regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3")


def _parse_clock_parts(text: Column) -> Column:
    """Return [hour, minute, second]: midnight if the text has no time of day, null if it has more than one."""
    *digits, am_pm = [regexp_extract(text, _CLOCK, group) for group in (1, 2, 3, 4)]
    hour, minute, second = [lpad(number, 2, "0").cast("int") for number in digits]
    pm_offset = (am_pm == "p").cast("int") * 12
    hour_24 = when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    return when(regexp_count(text, lit(_CLOCK)) <= 1, array(hour_24, minute, second))


def _parse_date_parts(month_names: Column, numbers: Column, day_first: bool) -> Column:
    """Infer [year, month, day] from the month names and numbers left after removing the time of day."""
    tokens = [get(numbers, index) for index in range(3)]
    first, second, third = values = [token.try_cast("int") for token in tokens]
    abbreviations = split(lit(" ".join(name[:3] for name in _MONTHS)), " ")
    month_number = array_position(
        abbreviations, substring(get(month_names, 0), 1, 3)
    ).cast("int")

    def parse_year(index: int) -> Column:
        century = when(values[index] < _FIRST_TWO_DIGIT_YEAR_OF_1900S, 2000).otherwise(
            1900
        )
        num_digits = length(tokens[index])
        return when(num_digits == 4, values[index]).when(
            num_digits == 2, century + values[index]
        )

    has_month_name = (size(month_names) == 1) & (size(numbers) == 2)
    is_numeric = (size(month_names) == 0) & (size(numbers) == 3)
    starts_with_year = (length(tokens[0]) > 2) | (first > 31)
    starts_with_day = (first > 12) | (lit(day_first) & (second <= 12))
    return (
        when(
            has_month_name & starts_with_year,
            array(parse_year(0), month_number, second),
        )
        .when(has_month_name, array(parse_year(1), month_number, first))
        .when(is_numeric & starts_with_year, array(parse_year(0), second, third))
        .when(is_numeric & starts_with_day, array(parse_year(2), second, first))
        .when(is_numeric, array(parse_year(2), first, second))
    )
