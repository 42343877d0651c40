"""Schema definitions for the exports and raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

TEXT = "string"
MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
TIMESTAMP = "timestamp_ntz"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(
            f"required columns missing from {source}: {', '.join(self.missing)}"
        )


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` unless every required column is present."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(source, missing)


def as_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


@dataclass(frozen=True)
class Field:
    """An export column's name, CSV header and data type."""

    name: str
    header: str
    type: str = TEXT
    required: bool = False


@dataclass(frozen=True)
class ExportKind:
    """A platform export's file name pattern (without the extension), raw table and fields."""

    name: str
    stem: str
    table: str
    fields: tuple[Field, ...]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def required(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.required)

    def pattern(self, file_format: str = "csv") -> str:
        return f"{self.stem}.{file_format}"


# File names and headers as the ordering platform writes them, misspellings included.
EVENTS = ExportKind(
    name="events",
    stem="funnelanalysis*",
    table="funnel_events",
    fields=(
        Field("action", "Action", required=True),
        Field("event_ts", "Timestamp", required=True),
        Field("customer_number", "Customer Number", required=True),
        Field("shop_id", "Shop ID", required=True),
        Field("store_name", "Store name"),
    ),
)

BILLS = ExportKind(
    name="bills",
    stem="response_*",
    table="bills",
    fields=(
        Field("order_id", "Order ID", required=True),
        Field("restaurant_name", "Restaurant Name"),
        Field("shop_id", "Shop ID"),
        Field("created", "Created", TIMESTAMP, required=True),
        Field("order_status", "Order Status"),
        Field(
            "amount_paid_by_customer", "Amount Paid by Customer", MONEY, required=True
        ),
        Field("coupons_applied", "Coupons Applied"),
        Field("coupon_value", "Coupon Value", MONEY),
        Field("total_item_cost_price", "Total Item Cost Price", MONEY),
        Field(
            "total_item_price_after_discount", "Total Item Price After Discount", MONEY
        ),
        Field("total_menu_discount", "Total Menu Discount", MONEY),
        Field("total_cart_discount", "Total Cart Discount", MONEY),
        Field("total_packing_charge", "Total Packing Charge", MONEY),
        Field("total_delivery_charge", "Total Delivery Charge", MONEY),
        Field("total_convinience_charge", "Total Convinience Charge", MONEY),
        Field("total_tax", "Total Tax", MONEY),
        Field("customer_name", "Customer Name", required=True),
        Field("customer_contact", "Customer Contact", required=True),
        Field("delivery_type", "Delivery Type"),
        Field("user_selected_delivery_type", "User Selected Delivery Type"),
        Field("delivery_pincode", "Delivery Pincode", required=True),
        Field("item_names", "Item Names"),
        Field("delivery_distance", "Delivery Distance", "double"),
    ),
)

POS = ExportKind(
    name="pos",
    stem="data*",
    table="pos_lines",
    fields=(
        Field("pos_order_id", "Pos_Order_ID", required=True),
        Field("created", "Created", required=True),
        Field("item_name", "Item_Name", required=True),
        Field("delivery_pincode", "Delivery_Pincode", required=True),
        Field("customer_contact", "customer_contact", required=True),
        Field("total_order_value", "Total_Order_Value", MONEY, required=True),
        Field("customer_name", "customer_name", required=True),
    ),
)

SHOPS = ExportKind(
    name="shops",
    stem="shops",
    table="shops",
    fields=(
        Field("gfid", "GFID", required=True),
        Field("store_name", "Store name", required=True),
    ),
)

STORE_ALIASES = ExportKind(
    name="store_aliases",
    stem="store_aliases",
    table="store_aliases",
    fields=(
        Field("spelling", "Spelling", required=True),
        Field("store_name", "Store name", required=True),
    ),
)

# The exports delivered daily, as opposed to the two manually maintained lookup tables.
DELIVERED_KINDS = (EVENTS, BILLS, POS)

# Metadata that the file reader adds to every record: read order, source file and file arrival time.
PROVENANCE_TYPES = {"seq": "bigint", "file_name": TEXT, "landed_at": TIMESTAMP}

# The type of every column that a load can publish.
PUBLISHED_TYPES = {
    **BILLS.types,
    "action": TEXT,
    "date": "date",
    "time": TEXT,
    "customer_number": TEXT,
    "store_name": TEXT,
    "pos_order_id": TEXT,
    "delivery_address": TEXT,
    "total_order_value": MONEY,
    "item_name": TEXT,
}

RAW_TABLES = {
    "funnel_events": {**PROVENANCE_TYPES, **EVENTS.types},
    "bills": {**PROVENANCE_TYPES, **BILLS.types},
    "pos_lines": {**PROVENANCE_TYPES, **POS.types},
    "partner_events": {**PROVENANCE_TYPES, **EVENTS.types},
    "campaign_bills": {**PROVENANCE_TYPES, **BILLS.types},
    "coupon_offers": {
        "offer_id": "bigint",
        "customer_number": TEXT,
        "offered_on": "date",
        "coupon": TEXT,
    },
    "landing_lines": {**PROVENANCE_TYPES, "line_text": TEXT},
    "shops": {"seq": "bigint", **SHOPS.types},
    "store_aliases": STORE_ALIASES.types,
    "funnel_history": {
        "id": "bigint",
        "action": TEXT,
        "date": "date",
        "time": TEXT,
        "customer_number": TEXT,
        "store_name": TEXT,
        "pos_order_id": TEXT,
        "delivery_address": TEXT,
        "total_order_value": MONEY,
        "item_name": TEXT,
        "customer_name": TEXT,
    },
}

# Maximum lengths of published text columns in a relational database, in code points. Other columns are unbounded.
TEXT_WIDTHS = {
    "action": 50,
    "time": 20,
    "customer_number": 20,
    "store_name": 255,
    "shop_id": 50,
    "pos_order_id": 50,
    "order_id": 50,
    "delivery_address": 20,
    "customer_name": 255,
}
