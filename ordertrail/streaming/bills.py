"""Streaming jobs over the bill stream."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertrail.analytics.orders import BILLING_TOLERANCE, AMOUNT_PAID_COLUMN
from ordertrail.functions.money import total
from ordertrail.functions.stages import ORDER, is_action
from ordertrail.functions.text import clean_phone
from ordertrail.functions.times import HOUR, interval_seconds, slot
from ordertrail.maintenance.bills import VERSION_COLUMNS, CurrentOrders
from ordertrail.operators.cleaning import CANCELLED
from ordertrail.schemas import BILLS, EVENTS
from ordertrail.sinks.restated import RestatedTable
from ordertrail.storage import Storage
from ordertrail.streaming.feeds import landed_so_far
from ordertrail.streaming.job import AppendStreamJob, StreamJob

# Comma-separated phone numbers to salt even if they are not detected as hot keys in the initial events.
HOT_CUSTOMERS_SETTING = "spark.ordertrail.stream.hotCustomers"


class OrderBillMatches(AppendStreamJob):
    """Stream-stream left join of ORDER events to bills for the same customer and shop, within a time tolerance.

    Rows are buffered in state until the watermark rules out a match. The join key includes a time bucket, so a
    high-volume customer's rows are spread across tasks and compared only with rows that are close in time.
    Duplicate events share a bucket, so hot customers' events are also salted, and only their bills are replicated
    per salt. A customer is hot if they have at least `hot_share` of the ORDER events present at the first start.
    """

    name = "order_bill_matches"
    kinds = (EVENTS, BILLS)
    hot_share = 0.01

    @cached_property
    def _hot_customers(self) -> dict[str, int]:
        """Salt counts for the detected hot customers (at most `1 / hot_share`) and any configured ones.

        The join state is keyed by salt, so the counts are persisted and never recomputed.
        """
        storage = Storage(self.spark)
        salts_path = self.path("hot_customers.json")
        if not storage.exists(salts_path):
            orders_df = landed_so_far(self.spark, self.landing, EVENTS).filter(
                is_action(ORDER)
            )
            customers_df = orders_df.select(
                clean_phone("customer_number").alias("customer")
            ).dropna()
            event_count = customers_df.count()
            hot_counts = (
                customers_df.groupBy("customer")
                .count()
                .filter(col("count") >= self.hot_share * event_count)
                .collect()
            )
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            configured_customers = filter(
                None, self.spark.conf.get(HOT_CUSTOMERS_SETTING, "").split(",")
            )
            salt_counts = {
                customer: math.ceil(2 * num_partitions * count / event_count)
                for customer, count in hot_counts
            }
            storage.write_json(
                salts_path,
                {**salt_counts, **dict.fromkeys(configured_customers, num_partitions)},
            )
        return storage.read_json(salts_path)

    def _salts(self, customer: Column) -> Column:
        salt_count_exprs = [
            when(customer == hot_key, num_salts)
            for hot_key, num_salts in self._hot_customers.items()
            if num_salts > 1
        ]
        return coalesce(*salt_count_exprs, lit(1))

    def rows(self) -> DataFrame:
        # The range condition on the watermark columns lets Spark evict state. The last one adds sub-second precision.
        event_clock = col("clock")
        tolerance = interval_seconds(BILLING_TOLERANCE)
        join_conditions = [
            *[
                col(key) == col(f"bill_{key}")
                for key in ("customer", "shop_id", "slot", "salt")
            ],
            col("bill_clock").between(event_clock - tolerance, event_clock + tolerance),
            F.abs(col("created") - col("event_time")) <= tolerance,
        ]
        joined_df = self._order_events().join(self._bills(), join_conditions, "left")
        return joined_df.select(
            "event_seq", "bill_seq", "event_time", "order_id", AMOUNT_PAID_COLUMN
        )

    def _order_events(self) -> DataFrame:
        predicate = is_action(ORDER) & col("customer").isNotNull()
        return self.lateness.on_time_events(self.feed(EVENTS), predicate).select(
            col("seq").alias("event_seq"),
            "event_time",
            "clock",
            "customer",
            "shop_id",
            slot(unix_seconds("clock"), HOUR).alias("slot"),
            pmod(F.hash("seq"), self._salts(col("customer"))).alias("salt"),
        )

    def _bills(self) -> DataFrame:
        """Replicate each bill for every time bucket and salt that a matching event could have."""
        predicate = col("order_id").isNotNull()
        epoch_seconds = unix_seconds("bill_clock")
        time_buckets = sequence(
            slot(epoch_seconds - BILLING_TOLERANCE, HOUR),
            slot(epoch_seconds + BILLING_TOLERANCE, HOUR),
        )
        return self.lateness.on_time(
            self.feed(BILLS), "created", predicate, clock="bill_clock"
        ).select(
            col("seq").alias("bill_seq"),
            "order_id",
            AMOUNT_PAID_COLUMN,
            "created",
            "bill_clock",
            clean_phone("customer_contact").alias("bill_customer"),
            col("shop_id").alias("bill_shop_id"),
            explode(time_buckets).alias("bill_slot"),
            explode(
                sequence(lit(0), self._salts(clean_phone("customer_contact")) - 1)
            ).alias("bill_salt"),
        )


class DailyRevenue(StreamJob):
    """Maintains revenue per shop and date as bills are cancelled, updated or moved to another shop or date.

    Each micro-batch is upserted into the current orders table. Revenue is then recomputed for the old and new
    dates of each changed order, so superseded versions drop out without needing retractions.
    """

    name = "daily_revenue"
    kinds = (BILLS,)

    @cached_property
    def _table(self) -> RestatedTable:
        return RestatedTable(self.spark, self.path(), col("date"))

    @cached_property
    def _orders(self) -> CurrentOrders:
        return CurrentOrders(self.spark, self.path("current_orders"))

    def writers(self) -> dict[str, DataStreamWriter]:
        bills_df = self.feed(BILLS).select("order_id", "landed_at", *VERSION_COLUMNS)
        return {self.name: self.per_batch(bills_df, self._apply)}

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, bills_df: DataFrame, load_id: str) -> None:
        affected_dates = self._orders.upsert(bills_df, load_id)
        revenue_df = (
            self._orders.table.read(affected_dates)
            .filter(
                col("created").isNotNull() & ~col("order_status").eqNullSafe(CANCELLED)
            )
            .groupBy("shop_id", col("created").cast("date").alias("date"))
            .agg(
                F.count("*").alias("order_count"),
                total(AMOUNT_PAID_COLUMN).alias("paid"),
            )
        )
        self._table.replace(revenue_df, affected_dates, load_id)
