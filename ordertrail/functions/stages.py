"""The stages of the ordering funnel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, get, lit

from ordertrail.functions.text import as_column

# App actions for stages 1 to 5: listing page, detail page, cart, checkout and order.
STAGES = ("PLP", "PDP", "VIEW_CART", "CHECKOUT", "ORDER")
PLP, PDP, VIEW_CART, CHECKOUT, ORDER = STAGES

# Stage labels used in column names.
STAGE_LABELS = dict(zip(STAGES, ("plp", "pdp", "cart", "checkout", "order")))


def is_stage(action: Column | str = "action") -> Column:
    return as_column(action).isin(*STAGES)


def is_action(name: str) -> Column:
    """Check whether the `action` column equals `name`. Null-safe: a null action returns false."""
    return col("action").eqNullSafe(name)


def stage_number(action: Column | str = "action") -> Column:
    """Return the funnel stage number (1 to 5) of an action, or 0 if it is not a funnel stage."""
    return coalesce(array_position(lit(list(STAGES)), as_column(action)), lit(0)).cast(
        "int"
    )


def stage_name(number: Column | str) -> Column:
    """Return the action name for a stage number (1 to 5)."""
    return get(lit(list(STAGES)), as_column(number) - 1)
