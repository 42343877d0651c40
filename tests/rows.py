"""Test helpers for building small raw tables and export files. All names and phone numbers are synthetic."""

from __future__ import annotations

import csv
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertrail.schemas import MONEY, RAW_TABLES, TIMESTAMP, ExportKind, as_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    MONEY: pa.decimal128(12, 2),
    TIMESTAMP: pa.timestamp("us"),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_event(
    action: str | None,
    time: object,
    customer: str | None = "5550001",
    shop: str | None = "S1",
    **overrides,
) -> dict:
    return {
        "action": action,
        "event_ts": time and str(time),
        "customer_number": customer,
        "shop_id": shop,
        **overrides,
    }


def make_bill(
    order_id: str | None,
    customer: str | None = "5550001",
    paid: str = "10.00",
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "customer_contact": customer,
        "amount_paid_by_customer": Decimal(paid),
        **overrides,
    }


def make_pos_line(
    order_id: str,
    item: str,
    customer: str | None = "5550001",
    value: str = "10.00",
    **overrides,
) -> dict:
    line = {"pos_order_id": order_id, "item_name": item, "customer_contact": customer}
    return {**line, "total_order_value": Decimal(value), **overrides}


def make_shop(gfid: str | None, name: str | None) -> dict:
    return {"gfid": gfid, "store_name": name}


def to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Rows are numbered in input order; omitted data columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in RAW_TABLES[table].items()}
    )
    file_metadata = {"file_name": "export.csv", "landed_at": at("2026-02-10 02:00")}
    return pa.Table.from_pylist(
        [{"seq": n, "id": n, **file_metadata, **row} for n, row in enumerate(rows, 1)],
        schema,
    )


def create_raw_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), as_ddl(RAW_TABLES[table]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_parquet(
    landing_dir: Path, kind: ExportKind, label: object, rows: Iterable[dict]
) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(kind.table, rows),
        landing_dir / kind.pattern("parquet").replace("*", str(label)),
    )


def write_landing_csv(
    landing_dir: Path,
    kind: ExportKind,
    label: object,
    rows: Iterable[dict],
    landed: str = "2026-02-10 02:00",
) -> Path:
    """Write raw table rows in the source platform's CSV export format."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    path = landing_dir / kind.pattern().replace("*", str(label))
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(field.header for field in kind.fields)
        for row in rows:
            values = (row.get(field.name) for field in kind.fields)
            writer.writerow(
                value.isoformat() if isinstance(value, datetime) else value
                for value in values
            )
    mtime = at(landed).replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    return path
