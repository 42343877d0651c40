"""Atomic, exactly-once appends to a relational table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, length, lit

from ordertrail.sources.database import Database, validate_identifier

BATCH_ROWS = 5000
LEDGER_TABLE = "ordertrail_loads"

_MAX_STAGING_ATTEMPTS = 3


def split_by_width(
    rows: DataFrame, widths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit the declared column widths (in code points) and those that exceed them."""
    checks = [
        length(name) > width for name, width in widths.items() if name in rows.columns
    ]
    too_long = coalesce(reduce(or_, checks, lit(False)), lit(False))
    return rows.filter(~too_long), rows.filter(too_long)


def append_to_database(
    rows: DataFrame,
    database: Database,
    table: str,
    load_id: str,
    widths: Mapping[str, int] | None = None,
    index_on: str | None = None,
) -> None:
    """Append `rows`, creating the table with the declared column widths and index if it does not exist.

    Spark commits each task's inserts separately, so a failed job would leave a partial load and a retried
    task could insert duplicates. Tasks therefore write to a staging table. A single transaction then copies the
    staged rows, validates the row count and records `load_id` in the ledger table, making the load idempotent.
    If `rows` is empty, the table is neither modified nor created.
    """
    entry = f"{validate_identifier(table)}/{load_id}".replace("'", "''")
    if database.has_table(LEDGER_TABLE) and database.scalar(
        f"SELECT 1 FROM {LEDGER_TABLE} WHERE entry = '{entry}'"
    ):
        return
    expected_count = rows.count()
    if not expected_count:
        return
    create_table_if_not_exists(rows, database, table, widths or {}, index_on)
    # An externally created table may store dates as strings, and databases do not cast them implicitly.
    target_types = dict(database.read(table).dtypes)
    cast_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "date" and target_types.get(name, dtype) != dtype
    ]
    rows = rows.withColumns({name: col(name).cast("string") for name in cast_columns})
    for _ in range(_MAX_STAGING_ATTEMPTS):
        staging_table = f"ordertrail_stage_{uuid.uuid4().hex[:12]}"
        try:
            _writer(rows, database, staging_table).save()
            if _commit_staged_rows(
                database, staging_table, table, rows.columns, expected_count, entry
            ):
                return
        finally:
            if database.has_table(staging_table):
                database.execute(f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"could not stage exactly {expected_count} rows for {table} in {_MAX_STAGING_ATTEMPTS} attempts"
    )


def get_committed_load_ids(database: Database, table: str, prefix: str) -> set[str]:
    """Return the load IDs committed to `table` that start with `prefix`, which must be a valid identifier."""
    if not database.has_table(LEDGER_TABLE):
        return set()
    entry_prefix = f"{validate_identifier(table)}/{validate_identifier(prefix)}"
    entries = database.query(
        f"SELECT entry FROM {LEDGER_TABLE} WHERE entry LIKE '{entry_prefix}%'"
    ).collect()
    return {
        entry.partition("/")[2]
        for (entry,) in entries
        if entry.startswith(entry_prefix)
    }


def _writer(rows: DataFrame, database: Database, table: str) -> DataFrameWriter:
    options = {
        "batchsize": BATCH_ROWS,
        "numPartitions": database.max_connections,
        **database.options,
    }
    return rows.write.format("jdbc").options(url=database.url, dbtable=table, **options)


def create_table_if_not_exists(
    rows: DataFrame,
    database: Database,
    table: str,
    widths: Mapping[str, int],
    index_on: str | None = None,
) -> None:
    if not database.has_table(LEDGER_TABLE):
        database.execute(
            f"CREATE TABLE {LEDGER_TABLE} (entry VARCHAR(190) NOT NULL PRIMARY KEY)"
        )
    if database.has_table(table):
        return
    # Derby measures VARCHAR length in UTF-16 code units, and one code point can take two.
    width_factor = 2 if database.url.startswith("jdbc:derby") else 1
    types = ", ".join(
        f"`{name}` VARCHAR({widths[name] * width_factor})"
        for name in rows.columns
        if name in widths
    )
    writer = _writer(rows.limit(0), database, table)
    (writer.option("createTableColumnTypes", types) if types else writer).save()
    if index_on:
        database.execute(
            f"CREATE INDEX {table}_by_{validate_identifier(index_on)} ON {table} ({database.quoted(index_on)})"
        )


def _commit_staged_rows(
    database: Database,
    staging_table: str,
    table: str,
    columns: list[str],
    expected_count: int,
    entry: str,
) -> bool:
    column_list = ", ".join(database.quoted(name) for name in columns)
    with database.connect() as connection, closing(
        connection.createStatement()
    ) as statement:
        connection.setAutoCommit(False)
        try:
            inserted_count = statement.executeLargeUpdate(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            )
            if inserted_count == expected_count:
                statement.executeUpdate(
                    f"INSERT INTO {LEDGER_TABLE} (entry) VALUES ('{entry}')"
                )
                connection.commit()
            return inserted_count == expected_count
        finally:
            connection.rollback()
