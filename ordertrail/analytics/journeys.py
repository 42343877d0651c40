"""Funnel conversion analytics. A journey is one customer's events at one shop on one date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    lit,
    max_by,
    percentile,
    pmod,
    posexplode,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from ordertrail.functions.stages import (
    CHECKOUT,
    ORDER,
    STAGE_LABELS,
    STAGES,
    VIEW_CART,
    is_action,
    is_stage,
    stage_name,
    stage_number,
)
from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import DAY, HOUR, date_of, slot
from ordertrail.operators.cleaning import get_customer_shop_events
from ordertrail.operators.dedup import keep_first
from ordertrail.operators.sequences import assign_overlapping_blocks
from ordertrail.operators.shops import listed_shops

CART_OUTCOMES = ("ordered", "recovered", "elsewhere", "abandoned")


def _group_by_journey(events: DataFrame) -> GroupedData:
    return get_customer_shop_events(events).groupBy(
        "customer", "shop_id", date_of("second").alias("date")
    )


def _action_epoch_seconds(action: str) -> Column:
    return when(is_action(action), col("second"))


def compute_stage_conversion(events: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute distinct customers and step and overall conversion rates for all five stages of each valid shop."""
    stage_events = events.filter(is_stage()).select(
        "shop_id", "action", clean_phone("customer_number").alias("customer")
    )
    per_stage = array(*[count_if(is_action(stage)) for stage in STAGES])
    counts = (
        stage_events.dropna()
        .distinct()
        .groupBy("shop_id")
        .agg(per_stage.alias("per_stage"))
    )
    enriched = counts.join(
        keep_first(listed_shops(shops), ["shop_id"], ["shop_seq"]), "shop_id"
    )
    position = col("position")
    return enriched.select(
        "*", posexplode("per_stage").alias("position", "customers")
    ).select(
        "shop_id",
        (position + 1).alias("stage"),
        stage_name(position + 1).alias("action"),
        "store_name",
        "customers",
        try_divide("customers", get("per_stage", position - 1)).alias("step_rate"),
        try_divide("customers", get("per_stage", 0)).alias("overall_rate"),
    )


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the journeys per date that reach each funnel stage in order, allowing other events in between."""
    # Encode second of day and stage as one integer. Its range bounds each journey's set size regardless of row count.
    base = len(STAGES) + 1
    encoded_event = when(is_stage(), pmod("second", DAY) * base + stage_number()).cast(
        "int"
    )

    def advance_stage(current_stage: Column, event: Column) -> Column:
        return current_stage + (event % base == current_stage + 1).cast("int")

    journeys = _group_by_journey(events).agg(
        sort_array(collect_set(encoded_event)).alias("moments")
    )
    progress = journeys.select(
        "date", aggregate("moments", lit(0), advance_stage).alias("reached")
    )
    steps = enumerate(STAGE_LABELS.values(), 1)
    return progress.groupBy("date").agg(
        count("*").alias("journeys"),
        *[
            count_if(col("reached") >= step).alias(f"reached_{label}")
            for step, label in steps
        ],
    )


def compute_time_to_order(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the time from journey start to first order, per shop.

    Memory is bounded: `percentile` keeps one counter per distinct value, and there are only 86,400 possible durations.
    """
    durations = (
        _group_by_journey(events)
        .agg((F.min(_action_epoch_seconds(ORDER)) - F.min("second")).alias("wait"))
        .dropna()
    )
    quantiles = percentile("wait", [0.5, 0.9])
    return durations.groupBy("shop_id").agg(
        count("*").alias("journeys"),
        quantiles[0].alias("median_seconds"),
        quantiles[1].alias("p90_seconds"),
    )


def count_cart_outcomes(events: DataFrame) -> DataFrame:
    """Count cart outcomes per shop, based on the last cart view of each journey.

    A cart is `ordered` within an hour, `recovered` within a day, lost `elsewhere` to an order at another
    shop within a day, or `abandoned`. No cart-to-order join is needed: the first and last order of each
    hour and day determine whether any order falls within these time limits.
    """
    cart_time = col("cart")
    is_today = col("in_own_block")
    cross_shop_window = Window.partitionBy("customer", "block")
    last_order_today = F.max(when(is_today, col("last_order"))).over(cross_shop_window)
    first_order_tomorrow = F.min(when(~is_today, col("first_order"))).over(
        cross_shop_window
    )
    outcome = (
        when(col("wait") <= HOUR, "ordered")
        .when(col("wait") <= DAY, "recovered")
        .when(
            (last_order_today >= cart_time) | (first_order_tomorrow <= cart_time + DAY),
            "elsewhere",
        )
        .otherwise("abandoned")
    )
    return (
        assign_overlapping_blocks(
            _get_cart_and_order_times(events), col("day"), DAY, look_ahead=DAY
        )
        .filter(is_today | col("first_order").isNotNull())
        .withColumn("outcome", outcome)
        .filter(is_today & cart_time.isNotNull())
        .groupBy("shop_id")
        .agg(
            count("*").alias("carts"),
            *[count_if(col("outcome") == name).alias(name) for name in CART_OUTCOMES],
        )
    )


def _get_cart_and_order_times(events: DataFrame) -> DataFrame:
    """Return each journey's last cart view (`cart`) and its first and last order, in epoch seconds.

    `wait` is the number of seconds from that cart view to the next order at the same shop. It may be
    overestimated when both fall in the same clock hour, but is still under an hour.
    """
    hourly = (
        get_customer_shop_events(events.filter(col("action").isin(VIEW_CART, ORDER)))
        .groupBy("customer", "shop_id", (slot("second", HOUR) * HOUR).alias("hour"))
        .agg(
            F.max(_action_epoch_seconds(VIEW_CART)).alias("cart"),
            F.min(_action_epoch_seconds(ORDER)).alias("first_order"),
            F.max(_action_epoch_seconds(ORDER)).alias("last_order"),
        )
    )
    cart_time = col("cart")
    last_order = col("last_order")
    descending_window = Window.partitionBy("customer", "shop_id").orderBy(desc("hour"))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    order_time = when(last_order >= cart_time, last_order).otherwise(
        F.min("first_order").over(lookahead_window)
    )
    return (
        hourly.withColumn("wait", order_time - cart_time)
        .groupBy("customer", "shop_id", (slot("hour", DAY) * DAY).alias("day"))
        .agg(
            F.max(cart_time).alias("cart"),
            max_by("wait", cart_time).alias("wait"),
            F.min("first_order").alias("first_order"),
            F.max(last_order).alias("last_order"),
        )
    )


def detect_conversion_drops(
    events: DataFrame,
    baseline_days: int = 14,
    min_checkouts: int = 5,
    min_baseline_checkouts: int = 20,
) -> DataFrame:
    """Count checkout conversions per shop and date, flagging rates below half the trailing baseline as `dropped`."""
    journeys = _group_by_journey(
        events.filter(col("action").isin(CHECKOUT, ORDER))
    ).agg(
        bool_or(is_action(CHECKOUT)).alias("checked_out"),
        bool_or(is_action(ORDER)).alias("ordered"),
    )
    daily = (
        journeys.filter("checked_out")
        .groupBy("shop_id", "date")
        .agg(count("*").alias("checkouts"), count_if("ordered").alias("converted"))
    )
    baseline_window = (
        Window.partitionBy("shop_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily.withColumns(
        {
            f"base_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
            for name in ("checkouts", "converted")
        }
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18,0)")

    has_min_volume = (col("checkouts") >= min_checkouts) & (
        col("base_checkouts") >= min_baseline_checkouts
    )
    rate_halved = to_decimal("converted") * to_decimal(
        "base_checkouts"
    ) * 2 < to_decimal("base_converted") * to_decimal("checkouts")
    return with_baseline.withColumn("dropped", has_min_volume & rate_halved)
