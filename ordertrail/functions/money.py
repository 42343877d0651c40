"""Parsing and aggregation of monetary amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from ordertrail.functions.text import as_column, matches
from ordertrail.schemas import MONEY, MONEY_TOTAL


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal amount, returning null if it is malformed or would require rounding."""
    return when(
        matches(text, r"-?[0-9]{1,10}(\.[0-9]{1,2})?"), as_column(text)
    ).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)
