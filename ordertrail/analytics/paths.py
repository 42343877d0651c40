"""Clickstream path analysis: action transitions, conversion paths and order probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from ordertrail.analytics.sessions import SESSION_GAP
from ordertrail.functions.stages import (
    ORDER,
    STAGES,
    is_stage,
    stage_name,
    stage_number,
)
from ordertrail.functions.times import DAY, slot
from ordertrail.operators.cleaning import (
    customer_events,
    deduplicate_events,
    get_customer_shop_events,
)
from ordertrail.operators.sequences import assign_balanced_blocks, with_next_within

_LEAVE = "LEAVE"
_BROWSING_STAGES = STAGES[:-1]


def action_transitions(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, share and mean duration of each action transition. A null `to_action` marks a drop-off."""
    steps = deduplicate_events(
        customer_events(events.filter(col("action").isNotNull()))
    ).drop("shop_id")
    transitions = (
        with_next_within(steps, ["customer"], "action", max_gap)
        .groupBy(
            col("action").alias("from_action"), col("next_action").alias("to_action")
        )
        .agg(count("*").alias("moves"), avg("gap").alias("mean_seconds"))
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_action"))
    return transitions.select(
        "from_action", "to_action", "moves", share.alias("share"), "mean_seconds"
    )


def paths_to_order(events: DataFrame, max_steps: int = 5) -> DataFrame:
    """Count the paths of up to `max_steps` same-day steps before each order, collapsing consecutive repeats.

    Steps are sorted within blocks, and only the first and last few of each block enter the per-day window.
    This avoids sorting a full day of events for the guest phone number, a hot key, in a single partition.
    """
    stage, position = col("stage"), col("place")
    block_window = Window.partitionBy("customer", "day", "block").orderBy(
        "second", "seq"
    )
    day_window = Window.partitionBy("customer", "day").orderBy("second", "seq")

    def is_repeat(window: WindowSpec) -> Column:
        return stage.eqNullSafe(lag(stage).over(window))

    def build_path(window: WindowSpec) -> Column:
        previous_stages = [
            stage_name(lag(stage, offset).over(window))
            for offset in range(max_steps, 0, -1)
        ]
        return when(
            stage_name(stage) == ORDER, concat_ws(">", *previous_stages, lit(ORDER))
        )

    deduped = deduplicate_events(customer_events(events.filter(is_stage()))).drop(
        "shop_id"
    )
    steps = (
        assign_balanced_blocks(deduped, ["customer", "second", "seq"])
        .withColumns({"stage": stage_number(), "day": slot("second", DAY)})
        .withColumn("repeats", is_repeat(block_window))
        .filter(~col("repeats"))
        .withColumns(
            {"place": row_number().over(block_window), "path": build_path(block_window)}
        )
        .withColumn("ends_block", lead(stage, max_steps).over(block_window).isNull())
    )
    is_block_head = position <= max_steps
    boundary_steps = (
        steps.filter(is_block_head | col("ends_block"))
        .withColumn("repeats", (position == 1) & is_repeat(day_window))
        .filter(~col("repeats"))
        .withColumn("path", build_path(day_window))
    )
    return (
        boundary_steps.filter(is_block_head)
        .unionByName(steps.filter(~is_block_head))
        .filter(stage_name(stage) == ORDER)
        .groupBy("path")
        .agg(
            count("*").alias("order_steps"),
            count_distinct("customer").alias("customers"),
        )
    )


def compute_order_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of eventually ordering per shop and stage, from a Markov chain of observed transitions.

    Window partitions are bounded: after deduplication, a journey has at most five events per second of its day.
    """
    journey_window = Window.partitionBy(
        "customer", "shop_id", slot("second", DAY)
    ).orderBy("second", "seq")
    steps = deduplicate_events(get_customer_shop_events(events.filter(is_stage())))
    transition = concat_ws(
        "_to_", "action", lead("action", 1, _LEAVE).over(journey_window)
    )
    dst_states = (*STAGES, _LEAVE)
    transitions = (
        steps.select("shop_id", transition.alias("move"), lit(1.0).alias("weight"))
        .groupBy("shop_id")
        .pivot(
            "move",
            [f"{src}_to_{dst}" for src in _BROWSING_STAGES for dst in dst_states],
        )
        .sum("weight")
        .fillna(0.0)
        .withColumns(
            {
                f"{src}_moves": F.expr(_total_weight_sql(src, dst_states))
                for src in _BROWSING_STAGES
            }
        )
    )
    for position, stage in enumerate(_BROWSING_STAGES):
        transitions = _eliminate_state(transitions, stage, dst_states[position + 1 :])
    row_exprs = [
        f"'{src}', bigint({src}_moves), try_divide({src}_to_{ORDER}, {_total_weight_sql(src, (ORDER, _LEAVE))})"
        for src in _BROWSING_STAGES
    ]
    unpivot_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (action, moves, order_probability)"
    return transitions.selectExpr("shop_id", unpivot_expr).filter("moves > 0")


def _total_weight_sql(src: str, dst_states: tuple[str, ...]) -> str:
    return " + ".join(f"{src}_to_{dst}" for dst in dst_states)


def _eliminate_state(
    transitions: DataFrame, stage: str, dst_states: tuple[str, ...]
) -> DataFrame:
    """Eliminate `stage` from the Markov chain by redistributing its incoming weight over its outgoing transitions.

    Eliminating every browsing stage leaves only the absorbing states, ORDER and LEAVE, which solves the chain exactly.
    There is no iteration, and no subtraction whose rounding error could make a zero probability nonzero.
    """
    probs = {
        f"on_to_{dst}": f"nvl(try_divide({stage}_to_{dst}, {_total_weight_sql(stage, dst_states)}), 0)"
        for dst in dst_states
    }
    weights = {
        f"{src}_to_{dst}": f"{src}_to_{dst} + {src}_to_{stage} * on_to_{dst}"
        for src in _BROWSING_STAGES
        for dst in dst_states
    }
    for exprs in (probs, weights):
        transitions = transitions.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        )
    return transitions
