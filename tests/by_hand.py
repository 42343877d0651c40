"""Plain Python implementations of the shared cleaning steps, used to compute expected results by brute force."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime
from types import SimpleNamespace


def add_sequence_numbers(rows: Iterable[dict]) -> list[dict]:
    return [{**row, "seq": seq} for seq, row in enumerate(rows, 1)]


def timed_events(rows: Iterable[dict]) -> list[SimpleNamespace]:
    """Drop invalid timestamps, add `time`, `date` and a normalized `customer`, and sort by `time` and `seq`."""
    events = []
    for row in rows:
        timestamp_text = (row["event_ts"] or "").split(",")[0]
        with suppress(ValueError):
            event_time = datetime.strptime(timestamp_text, "%Y-%m-%d %H:%M:%S")
            if str(event_time) == timestamp_text:
                customer = row["customer_number"] and row["customer_number"].replace(
                    ".0", ""
                )
                events.append(
                    SimpleNamespace(
                        **row,
                        time=event_time,
                        date=event_time.date(),
                        customer=customer,
                    )
                )
    return sorted(events, key=lambda event: (event.time, event.seq))


def group_events(
    events: Iterable[SimpleNamespace], *keys: str
) -> dict[tuple, list[SimpleNamespace]]:
    groups = defaultdict(list)
    for event in events:
        groups[tuple(getattr(event, key) for key in keys)].append(event)
    return groups


def deduplicate_events(
    events: Iterable[SimpleNamespace], *keys: str
) -> list[SimpleNamespace]:
    return [group[0] for group in group_events(events, *keys).values()]
