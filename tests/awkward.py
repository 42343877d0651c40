"""Generate small, synthetic raw tables with a high rate of edge cases.

Low key cardinality makes ties and duplicates likely, and one customer and one shop account for a third of the rows.
Event gaps fall on and around every threshold the jobs use, and neither arrival order nor `seq` follows event time.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from ordertrail.schemas import BILLS, DELIVERED_KINDS, MONEY, ExportKind
from tests.rows import at, make_shop

_EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    5,
    30,
    59,
    60,
    119,
    120,
    121,
    599,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
    3601,
]
_LONG_EVENT_GAPS_SECONDS = [86_399, 86_400, 86_401, 720 * 3600, 720 * 3600 + 1]
_ARRIVAL_DELAYS_SECONDS = [
    -1,
    0,
    60,
    3600,
    7200,
    40_000,
    86_400,
    72 * 3600,
    72 * 3600,
    72 * 3600 + 1,
    30 * 86_400,
]
_START_TIMES = [
    "2026-01-05 00:00",
    "2026-01-19 12:00",
    "2026-02-01 22:00",
    "2026-02-14 23:00",
    "2026-03-01 21:00",
]
_START_TIMES += ["2026-02-27 00:00", "2026-03-08 01:00", "2026-03-20 09:30"]

_CUSTOMERS = ["5550000"] * 7 + [
    "5550001",
    "5550001.0",
    "555.00002",
    "5550003",
    "5550004",
    "5550005",
    "",
    "é",
    None,
]
_SHOP_IDS = ["S1"] * 5 + ["S2", "S2", "S3", "S4", "S5", "s1", "S1 ", "S9", "", None]
_STORE_NAMES = [
    "Alpha Deli",
    "Alpha Deli.",
    "alpha deli",
    "Alpha Dely",
    "Beta Wok",
    "Béta Wok",
    "Béta Wok",
]
_STORE_NAMES += [
    "BETA WOK",
    "Beta Wok ",
    "Gamma",
    "Gama",
    "Ab",
    "X",
    " . ",
    "",
    "食堂",
    None,
]
_ACTIONS = ["PLP", "PDP", "VIEW_CART", "CHECKOUT", "ORDER"] * 4 + [
    "HOME",
    "order",
    "ORDER ",
    "",
    None,
]
_CUSTOMER_NAMES = [
    "Ann",
    "ann",
    'Bo, "Flat 4"',
    "Cy\nback \\ door",
    " Di ",
    "nan",
    "😀" * 255,
    "x" * 256,
    "",
    None,
]
_ITEMS = [
    "Bun",
    "bun",
    "Tea",
    "Soup,hot",
    'Pie 9"',
    "Éclair",
    "Rice",
    "😀",
    "￮",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    ",417",
    "2026-02-30 10:00:00",
    "2026-02-01 24:00:00",
    "2026-02-01 10:00:60",
]
_INVALID_TIMESTAMPS += [
    "2026-2-1 10:00:00",
    " 2026-02-01 10:00:00",
    "2026-02-01 10:00:00\n",
    "0000-01-01 00:00:00",
]
_INVALID_TIMESTAMPS += [
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2026-02-01 10:00:00.5",
    "2026-02-01",
]
_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 12 + [
    "%Y-%m-%d %H:%M:%S,999",
    "%Y-%m-%d %H:%M:%S,x,y",
]
_TIME_FORMATS += ["%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M:%S"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events, bills, pos_lines, history = [], [], [], []
    for start in _START_TIMES * 5:
        event_time = at(start)
        customer = rng.choice(_CUSTOMERS)
        shop_id = rng.choice(_SHOP_IDS)
        gaps = rng.choice(
            [
                _EVENT_GAPS_SECONDS[:10],
                _EVENT_GAPS_SECONDS,
                _EVENT_GAPS_SECONDS * 3 + _LONG_EVENT_GAPS_SECONDS,
            ]
        )
        for _ in range(40):
            event_time += timedelta(seconds=rng.choice(gaps))
            shop_id = rng.choice([shop_id] * 5 + [rng.choice(_SHOP_IDS)])
            _append_exported_copies(
                rng,
                events,
                "funnelanalysis",
                event_time,
                _random_event(rng, event_time, customer, shop_id),
            )
            order_id = rng.choice(["SWYO"] * 8 + ["swyo", " SWYO"]) + str(
                rng.randrange(400)
            )
            order_id = rng.choice([order_id] * 12 + ["SWYO0", None])
            if rng.random() < 0.3:
                _append_exported_copies(
                    rng,
                    bills,
                    "response_",
                    event_time,
                    _random_bill(rng, event_time, customer, shop_id, order_id),
                )
            for _ in range(rng.choice([0] * 12 + [1, 4, 7])):
                _append_exported_copies(
                    rng,
                    pos_lines,
                    "data",
                    event_time,
                    _random_pos_line(rng, event_time, customer, order_id),
                )
            history += [
                _random_history_row(rng, event_time, customer, order_id)
            ] * rng.choice([0, 0, 1, 2])

    shops = [
        make_shop("S1", "Alpha Deli"),
        make_shop("S2", "Beta Wok"),
        make_shop("S2", "Beta Wok"),
        make_shop("S3", "Beta Wok"),
    ]
    shops += [
        make_shop("S1", "Gama"),
        make_shop("S4", None),
        make_shop(None, "Gamma"),
        make_shop("S5", "Ab"),
        make_shop("", "食堂"),
    ]
    aliases = {
        "Alpha Deli.": "Alpha Deli",
        "Gama": "Gamma",
        "Gamma": "Beta Wok",
        "X": "Unlisted",
    }
    tables = {"funnel_events": events, "bills": bills, "pos_lines": pos_lines}
    for rows in (*tables.values(), history):
        rng.shuffle(rows)
    return {
        **tables,
        "funnel_history": history,
        "shops": shops,
        "store_aliases": [
            {"spelling": alias, "store_name": store_name}
            for alias, store_name in aliases.items()
        ],
        "landing_lines": _generate_landing_lines(rng, tables),
    }


def _append_exported_copies(
    rng: random.Random,
    table: list[dict],
    file_prefix: str,
    event_time: datetime,
    record: dict,
) -> None:
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        landed_at = event_time + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS_SECONDS))
        table.append(
            {
                **record,
                "landed_at": landed_at,
                "file_name": f"{file_prefix}{landed_at:%W}.csv",
            }
        )


def _random_amount(rng: random.Random) -> Decimal | None:
    return rng.choice(
        [
            None,
            *map(
                Decimal,
                [
                    "0",
                    "0",
                    "0",
                    "10",
                    "10",
                    "10",
                    "20",
                    "-5.25",
                    "0.01",
                    "9999999999.99",
                ],
            ),
        ]
    )


def _random_event(
    rng: random.Random, event_time: datetime, customer: str | None, shop_id: str | None
) -> dict:
    event_ts = (
        rng.choice(_INVALID_TIMESTAMPS)
        if rng.random() < 0.06
        else event_time.strftime(rng.choice(_TIME_FORMATS))
    )
    attributes = {
        "action": rng.choice(_ACTIONS),
        "store_name": rng.choice(_STORE_NAMES),
    }
    return {
        **attributes,
        "event_ts": event_ts,
        "customer_number": customer,
        "shop_id": shop_id,
    }


def _random_bill(
    rng: random.Random,
    event_time: datetime,
    customer: str | None,
    shop_id: str | None,
    order_id: str | None,
) -> dict:
    created = event_time + timedelta(
        seconds=rng.choice([0, 0, 0, 0, 0.5, -0.5, 600, -600, 600.5, -600.5, 601])
    )
    return {
        **{
            name: _random_amount(rng)
            for name, column_type in BILLS.types.items()
            if column_type == MONEY
        },
        "order_id": order_id,
        "restaurant_name": rng.choice(["Old"] * 6 + ["New", "old", None]),
        "shop_id": shop_id,
        "created": rng.choice([created] * 15 + [None]),
        "order_status": rng.choice(
            ["Completed", "Completed", "Cancelled", "CANCELLED", None]
        ),
        "coupons_applied": rng.choice([None, None, "HELLO", "hello", ""]),
        "customer_name": rng.choice(_CUSTOMER_NAMES),
        "customer_contact": rng.choice([customer] * 3 + [f"556{rng.randrange(60)}"]),
        "delivery_type": rng.choice(["pickup", "online", "shop", None]),
        "user_selected_delivery_type": rng.choice(["pickup", "online", None]),
        "delivery_pincode": rng.choice(["00123", "990001", None]),
        "item_names": rng.choice(
            ["Tea"] * 6 + ["Tea, Soup,hot,  Tea , , \tBun, ", ", ", "", None]
        ),
        "delivery_distance": rng.choice(
            [None, float("nan"), -1.0, 0.0, 0.5, 1.0, 3.0, 5.0, 10.0, 50.0, 50.5]
        ),
    }


def _random_pos_line(
    rng: random.Random, event_time: datetime, customer: str | None, order_id: str | None
) -> dict:
    return {
        "pos_order_id": order_id,
        "created": rng.choice([event_time.isoformat()] * 8 + [str(event_time), None]),
        "item_name": rng.choice(_ITEMS),
        "delivery_pincode": rng.choice(["00123", "990001", None]),
        "customer_contact": rng.choice([customer] + [f"557{rng.randrange(3000)}"] * 3),
        "total_order_value": rng.choice([Decimal(10)] * 8 + [_random_amount(rng)]),
        "customer_name": rng.choice(_CUSTOMER_NAMES[:4] + [None]),
    }


def _random_history_row(
    rng: random.Random, event_time: datetime, customer: str | None, order_id: str | None
) -> dict:
    return {
        "action": rng.choice(_ACTIONS),
        "date": rng.choice([event_time.date()] * 9 + [None]),
        "time": rng.choice(
            [f"{event_time:%H:%M:%S}"] * 9
            + [None, "24:00:00", "9:00:00", "23:59:60", "2x:00:00", "z"]
        ),
        "customer_number": rng.choice([customer] * 9 + ["nan", "5" * 21]),
        "store_name": rng.choice(_STORE_NAMES),
        "pos_order_id": rng.choice([order_id, None]),
        "delivery_address": rng.choice([None, "00123", "00123.0", "1.0.0", "1.0\n"]),
        "total_order_value": _random_amount(rng),
        "item_name": rng.choice(_ITEMS),
        "customer_name": rng.choice(_CUSTOMER_NAMES),
    }


def _generate_landing_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    files = {}
    for kind in DELIVERED_KINDS:
        for file_index in range(3):
            name = kind.pattern().replace("*", ["_b", "_a [1]+%", ""][file_index])
            files[name] = _generate_csv_lines(
                rng, kind, rng.sample(tables[kind.table], 60), drifting=file_index > 0
            )
    header, *records = original_lines = files["funnelanalysis_b.csv"]
    files["funnelanalysis_copy.csv"] = ["", header, *records, None]
    files["funnelanalysis_reversed.csv"] = [header, *reversed(records)]
    files["funnelanalysis_header.csv"] = files["header again.txt"] = [header]
    files["Funnelanalysis.csv"] = files["funnelanalysis.csv.tmp"] = files[
        "responseX.csv"
    ] = original_lines[:9]
    files["blank.csv"] = ["", None]
    return [
        {"file_name": name, "line_text": line}
        for name, lines in files.items()
        for line in lines
    ]


def _generate_csv_lines(
    rng: random.Random, kind: ExportKind, records: list[dict], drifting: bool
) -> list[str | None]:
    columns = [(field.header, field.name) for field in kind.fields]
    if drifting:
        rng.shuffle(columns)
        columns = [(f" {header}  ", name) for header, name in columns[1:]] + [
            ("Extra", ""),
            (columns[1][0], ""),
        ]

    def format_csv_line(values: list) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    lines = [
        ("﻿" if drifting else "") + format_csv_line([header for header, _ in columns])
    ]
    for record in records:
        values = [record.get(name) for _, name in columns]
        values = [
            value.isoformat() if isinstance(value, datetime) else value
            for value in values
        ]
        edge_case_value = rng.choice(
            [values[0], "NA", "N/A", "NaN", "null", "NULL", " NA", "1.234"]
        )
        values[rng.randrange(len(values))] = edge_case_value
        lines += [
            format_csv_line(
                rng.choice([values] * 8 + [values[:-2], [*values, ""], [*values, "x"]])
            )
        ]
        lines += rng.choice([[]] * 12 + [[""], [None]])
    return lines
