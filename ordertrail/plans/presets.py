"""Load configuration and presets. Customize a preset with `dataclasses.replace`."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from ordertrail.functions.stages import STAGES
from ordertrail.functions.times import ISO_FORMAT, KNOWN_FORMATS, PLAIN_FORMAT
from ordertrail.operators.cleaning import APP_ORDER_PREFIX
from ordertrail.schemas import BILLS, EVENTS, POS, ExportKind

FUNNEL = "funnel_data"
ORDER_ITEMS = "order_items"
BILL_AMOUNT = "bill_amount"

ORDER_KEYS = {
    FUNNEL: "pos_order_id",
    ORDER_ITEMS: "pos_order_id",
    BILL_AMOUNT: "order_id",
}

ORDER_ITEM_COLUMNS = ["pos_order_id", "item_name", "date", "time", "delivery_address"]

# The billing table excludes an order's location, creation time and status.
_NON_BILLING_COLUMNS = {
    "restaurant_name",
    "shop_id",
    "created",
    "order_status",
    "user_selected_delivery_type",
    "delivery_pincode",
}
BILLING_COLUMNS = [name for name in BILLS.types if name not in _NON_BILLING_COLUMNS]


class Grain(Enum):
    """The grain of the funnel table. Events and orders are always joined on phone number."""

    BILL = "Each billed order once; every other event once per bill of its customer."
    ORDER = "Each till order once; every other distinct event once per name that its customer has used."
    ITEM = "Each distinct order event once per item that its customer has ordered; other events as for ORDER."


@dataclass(frozen=True)
class FunnelRules:
    """Rules for transforming events into funnel rows.

    Attributes:
        actions: The actions to keep; None keeps all.
        time_patterns: Accepted event timestamp formats; None enables free-form parsing.
        cut_time_at_comma: Ignore everything after a comma in the timestamp.
        drop_untimed: Drop events with an unparseable timestamp instead of storing a null date and time.
        shop_key: The join key for the shop lookup, either `shop_id` or `store_name`.
        correct_store_names: Apply the store alias table, if the landing folder has one.
        keep_shop_id: Publish the shop id alongside the store name.
        missing_number: Placeholder for null phone numbers. If set, events and orders without a number are
            treated as one customer; by default they match nothing.
    """

    grain: Grain
    actions: tuple[str, ...] | None = STAGES
    time_patterns: tuple[str, ...] | None = tuple(KNOWN_FORMATS.values())
    cut_time_at_comma: bool = False
    drop_untimed: bool = False
    shop_key: str = "shop_id"
    correct_store_names: bool = False
    keep_shop_id: bool = True
    missing_number: str | None = None

    @property
    def order_source(self) -> ExportKind:
        return BILLS if self.grain is Grain.BILL else POS

    @property
    def event_columns(self) -> list[str]:
        shop_id_columns = ["shop_id"] if self.keep_shop_id else []
        return [
            "action",
            "date",
            "time",
            "customer_number",
            "store_name",
            *shop_id_columns,
        ]

    @property
    def order_columns(self) -> list[str]:
        item_columns = ["item_name"] if self.grain is Grain.ITEM else []
        return [
            "pos_order_id",
            "delivery_address",
            "total_order_value",
            *item_columns,
            "customer_name",
        ]


@dataclass(frozen=True)
class LoadPlan:
    """Configuration for what a load reads, builds and writes.

    Attributes:
        order_prefix: Load only POS orders whose id starts with this prefix.
        created_patterns: Accepted formats for a POS order's creation timestamp.
        incremental: Append only funnel rows after the target's high-water mark.
        newest_events_only: Read only the latest event export.
        fail_without_input: Treat an empty landing folder as an error.
        wait_for_records: Leave all files pending until the exports of the first source contain a record.
        store_by_order: Bucket the tables by order id for lookups instead of partitioning them by date.
        archive: Move the processed exports out of the landing folder.
        report_reach: Also count the distinct customers and stores in the new funnel rows.
        report_unlisted: Also count the events dropped because they have no matching shop.
        most_plain_rows: Row count above which a CSV export is written as `.csv.gz`; None disables compression.
    """

    name: str
    funnel: FunnelRules | None
    side_tables: tuple[str, ...] = ()
    order_prefix: str = APP_ORDER_PREFIX
    created_patterns: tuple[str, ...] = (ISO_FORMAT,)
    incremental: bool = False
    newest_events_only: bool = False
    fail_without_input: bool = False
    wait_for_records: bool = False
    store_by_order: bool = False
    archive: bool = True
    report_reach: bool = False
    report_unlisted: bool = False
    most_plain_rows: int | None = 1_000_000

    @property
    def tables(self) -> tuple[str, ...]:
        return (FUNNEL, *self.side_tables) if self.funnel else self.side_tables

    @property
    def sources(self) -> tuple[ExportKind, ...]:
        """The export kinds that the plan reads. The first is required: without it there is nothing to load."""
        funnel_sources = [EVENTS, self.funnel.order_source] if self.funnel else []
        side_table_sources = [
            {ORDER_ITEMS: POS, BILL_AMOUNT: BILLS}[table] for table in self.side_tables
        ]
        return tuple(dict.fromkeys([*funnel_sources, *side_table_sources]))

    def columns(self, table: str) -> list[str]:
        if table == FUNNEL:
            return [*self.funnel.event_columns, *self.funnel.order_columns]
        return {ORDER_ITEMS: ORDER_ITEM_COLUMNS, BILL_AMOUNT: BILLING_COLUMNS}[table]

    def order_key(self, table: str) -> str | None:
        """Return the order id column that a table is bucketed by, or None if it is partitioned by date."""
        return (
            ORDER_KEYS[table]
            if self.store_by_order or "date" not in self.columns(table)
            else None
        )

    def compresses_export(self, row_count: int) -> bool:
        return self.most_plain_rows is not None and row_count > self.most_plain_rows

    def patterns(self, kind: ExportKind, extension: str) -> list[str]:
        """Return the file name patterns for `kind`. In funnel plans without a POS source, bills may use POS file names."""
        include_pos_pattern = kind is BILLS and self.funnel and POS not in self.sources
        return [
            kind.pattern(extension),
            *([POS.pattern(extension)] if include_pos_pattern else []),
        ]


BILL_FUNNEL = FunnelRules(
    Grain.BILL,
    actions=None,
    time_patterns=(PLAIN_FORMAT,),
    cut_time_at_comma=True,
    drop_untimed=True,
)
ITEM_FUNNEL = FunnelRules(Grain.ITEM, keep_shop_id=False)
ORDER_FUNNEL = FunnelRules(Grain.ORDER, keep_shop_id=False)
ORDER_FUNNEL_BY_ID = FunnelRules(
    Grain.ORDER, time_patterns=(PLAIN_FORMAT,), correct_store_names=True
)
ORDER_FUNNEL_BY_NAME = FunnelRules(
    Grain.ORDER, shop_key="store_name", correct_store_names=True
)

FULL = LoadPlan("full", BILL_FUNNEL)
INCREMENTAL = replace(FULL, name="incremental", incremental=True)
NEWEST_EXPORT = LoadPlan(
    "newest_export",
    ITEM_FUNNEL,
    newest_events_only=True,
    fail_without_input=True,
    archive=False,
    report_reach=True,
)
ITEM_INCREMENTAL = LoadPlan("item_incremental", ITEM_FUNNEL, incremental=True)
FUNNEL_AND_ITEMS = LoadPlan(
    "funnel_and_items", ORDER_FUNNEL, (ORDER_ITEMS,), incremental=True
)
THREE_TABLES_BY_ID = LoadPlan(
    "three_tables_by_id",
    ORDER_FUNNEL_BY_ID,
    (ORDER_ITEMS, BILL_AMOUNT),
    store_by_order=True,
    report_unlisted=True,
)
THREE_TABLES_BY_NAME = replace(
    THREE_TABLES_BY_ID, name="three_tables_by_name", funnel=ORDER_FUNNEL_BY_NAME
)
ORDER_ITEMS_ONLY = LoadPlan("order_items", None, (ORDER_ITEMS,), store_by_order=True)
BILL_AMOUNT_ONLY = LoadPlan("bill_amount", None, (BILL_AMOUNT,), store_by_order=True)

PRESETS = {
    plan.name: plan
    for plan in (
        FULL,
        INCREMENTAL,
        NEWEST_EXPORT,
        ITEM_INCREMENTAL,
        FUNNEL_AND_ITEMS,
        THREE_TABLES_BY_ID,
        THREE_TABLES_BY_NAME,
        ORDER_ITEMS_ONLY,
        BILL_AMOUNT_ONLY,
    )
}
