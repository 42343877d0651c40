"""An append-only Parquet table that commits each load atomically."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession

from ordertrail.operators.columns import repeat_rows
from ordertrail.schemas import as_ddl
from ordertrail.sinks.layouts import (
    DatePartitionLayout,
    Layout,
    layout_from_dict,
    write_partitioned,
)
from ordertrail.storage import Storage, join, literal_path, parent

# The value Spark uses in the directory name when the partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendOnlyTable:
    """A plain partitioned Parquet table, readable by any engine, with one `load_id=` directory per load.

    Each load is staged next to the table and committed by a rename. Readers never see a partial load, and
    appending the same load ID again is a no-op. The first load determines the schema and layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = DatePartitionLayout()
    ):
        self.spark = spark
        self.path = join(path)
        self.layout = layout
        self._storage = Storage(spark)
        self._description = join(path, "_table.json")

    def exists(self) -> bool:
        return self._storage.exists(self._description)

    def stored_layout(self) -> Layout:
        """Return the layout recorded at table creation, so readers do not need to know it in advance."""
        return layout_from_dict(self._storage.read_json(self._description)["layout"])

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. The `where` filter may reference the layout's partition column."""
        return self._read([self.path], where)

    def read_load(self, load_id: str) -> DataFrame | None:
        """Return the rows appended by a load, or None if there are none."""
        return (
            self._read([self._folder_of(load_id)]) if self.has_load(load_id) else None
        )

    def read_last_date(self) -> DataFrame:
        """Read the latest partition of a date-partitioned table without listing the files of other partitions."""
        paths_by_partition: dict[str, list[str]] = {}
        for load_dir in self._storage.names(self.path):
            for partition in self._storage.names(join(self.path, load_dir)):
                if not partition.endswith(_NULL_PARTITION):
                    paths_by_partition.setdefault(partition, []).append(
                        join(self.path, load_dir, partition)
                    )
        return self._read(
            paths_by_partition[max(paths_by_partition)] if paths_by_partition else []
        )

    def has_load(self, load_id: str) -> bool:
        return self._storage.exists(self._folder_of(load_id))

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Write `df` with `store` and return the stored rows."""
        self.store(df, load_id)
        stored_df = self.read_load(load_id)
        return repeat_rows(df).limit(0) if stored_df is None else stored_df

    def store(self, df: DataFrame, load_id: str) -> None:
        """Write `df` unless `load_id` is already committed. An empty DataFrame does not create or modify the table."""
        if self.has_load(load_id):
            return
        output_df = self.layout.arrange(df)
        columns = [name for name in df.columns if name in output_df.columns]
        metadata = {
            "columns": columns,
            "types": dict(output_df.dtypes),
            "layout": asdict(self.layout),
        }
        if self.exists() and self._storage.read_json(self._description) != metadata:
            raise ValueError(
                f"{self.path} holds a table with other columns or another layout"
            )
        with self._storage.temporary_folder(parent(self.path)) as staging_dir:
            staging_path = join(staging_dir.path, "rows")
            write_partitioned(output_df, self.layout.partition_column, staging_path)
            if self._storage.names(staging_path):
                if not self.exists():
                    self._storage.write_json(self._description, metadata)
                self._storage.move(staging_path, self._folder_of(load_id))

    def _read(self, paths: list[str], where: Column | None = None) -> DataFrame:
        metadata = self._storage.read_json(self._description)
        reader = self.spark.read.schema(as_ddl(metadata["types"])).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(literal_path, paths))
        return (df if where is None else df.filter(where)).select(*metadata["columns"])

    def _folder_of(self, load_id: str) -> str:
        return join(self.path, f"load_id={load_id}")
