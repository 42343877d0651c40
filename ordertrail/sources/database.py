"""JDBC access to a relational database. Connection settings are always supplied by the caller."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from datetime import date, datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def validate_identifier(identifier: str) -> str:
    """Return `identifier` if it is safe to interpolate into SQL; otherwise raise ValueError."""
    if not _IDENTIFIER.fullmatch(identifier):
        raise ValueError(f"not a plain table name: {identifier!r}")
    return identifier


class Database:
    """A JDBC database client. `options` are Spark JDBC options, such as `user` and `password`.

    Reads and writes use up to `max_connections` concurrent tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.max_connections = max_connections
        if url.startswith("jdbc:mysql"):
            self.options.setdefault("rewriteBatchedStatements", "true")

    @contextmanager
    def connect(self) -> Iterator[JavaObject]:
        """Yield a `java.sql.Connection` for statements that transfer no rows between Spark and the database.

        Uses Spark's connection factory, because `DriverManager` cannot see drivers added with `--jars`.
        """
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "query": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def execute(self, sql: str) -> None:
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def scalar(self, sql: str) -> str | None:
        """Run a scalar query in the database and return its value as a string, or None if there is none."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(sql)
            return result.getString(1) if result.next() else None

    def has_table(self, table: str) -> bool:
        """Check the catalog for `table`, so connection or login failures are not mistaken for a missing table."""
        name = validate_identifier(table)
        with self.connect() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), name, None
                )
            ) as tables:
                return any(
                    tables.getString("TABLE_NAME") == name
                    for _ in iter(tables.next, False)
                )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. A single task fetches the result, so filter or aggregate in the query."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._read_options())
            .load()
        )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, in parallel if `split_on` names a numeric, date or date-string column to partition by."""
        table_df = self.spark.read.jdbc(
            self.url, validate_identifier(table), properties=self._read_options()
        )
        if not split_on:
            return table_df
        column = self.quoted(split_on)
        if dict(table_df.dtypes)[split_on].startswith(("string", "varchar", "char")):
            predicates = self._text_ranges(table, column)
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self._read_options()
            )
        lower_bound, upper_bound = (
            self.scalar(f"SELECT {agg}({column}) FROM {table}")
            for agg in ("MIN", "MAX")
        )
        if lower_bound is None:
            return table_df
        partition_options = {
            "partitionColumn": split_on,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        options = {
            **partition_options,
            "numPartitions": str(self.max_connections),
            **self._read_options(),
        }
        return self.spark.read.jdbc(self.url, table, properties=options)

    def _read_options(self) -> dict[str, str]:
        return {
            "fetchsize": "5000",
            **{name: str(value) for name, value in self.options.items()},
        }

    def _text_ranges(self, table: str, column: str) -> list[str]:
        """Build predicates that range-partition a table on a date-string column. Every row matches exactly one."""
        date_rows = self.query(
            f"SELECT DISTINCT {column} FROM {table} WHERE {column} LIKE '____-__-__'"
        ).collect()
        dates = sorted(
            value for (value,) in date_rows if re.fullmatch(r"[0-9-]{10}", value)
        )
        bounds = dates[:: len(dates) // self.max_connections + 1][1:]
        if not bounds:
            return ["1 = 1"]
        range_predicates = [
            f"{column} >= '{lower}' AND {column} < '{upper}'"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"{column} < '{bounds[0]}' OR {column} IS NULL",
            *range_predicates,
            f"{column} >= '{bounds[-1]}'",
        ]

    def high_water_mark(self, table: str) -> datetime | None:
        """Query the database for a table's latest `date` and `time`. Return None if it is missing or empty."""
        if not self.has_table(table):
            return None
        date_col = self.quoted("date")
        time_col = self.quoted("time")
        from_clause = f"FROM {table} WHERE {_time_format_predicate(time_col)}"
        max_date = self.scalar(f"SELECT MAX({date_col}) {from_clause}")
        if max_date is None:
            return None
        max_time = self.scalar(
            f"SELECT MAX({time_col}) {from_clause} AND {date_col} = '{date.fromisoformat(max_date)}'"
        )
        return datetime.fromisoformat(f"{max_date} {max_time}")


@contextmanager
def throwaway_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty, temporary in-memory Derby database for running database jobs on a local session."""
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            "executors cannot reach a database inside this process; name one that they can"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:ordertrail{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true", max_connections=4)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _time_format_predicate(column: str) -> str:
    """Build a SQL predicate that matches `HH:mm:ss`, avoiding regex because its syntax varies by database."""
    max_digits = {1: 2, 2: 9, 4: 5, 5: 9, 7: 5, 8: 9}
    checks = [
        f"SUBSTR({column}, {pos}, 1) BETWEEN '0' AND '{max_digit}'"
        for pos, max_digit in max_digits.items()
    ]
    condition = " AND ".join([*checks, f"SUBSTR({column}, 1, 2) <= '23'"])
    return f"CASE WHEN {column} LIKE '__:__:__' THEN CASE WHEN {condition} THEN 1 ELSE 0 END ELSE 0 END = 1"
