"""A versioned Parquet table whose partitions are rewritten as corrections arrive."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ordertrail.operators.columns import repeat_rows
from ordertrail.sinks.layouts import write_partitioned
from ordertrail.storage import ManagedFolder, Storage, join, literal_path

_PARTITION_COLUMN = "partition"


class RestatedTable:
    """A Parquet table with atomic, idempotent partition overwrites.

    A standard overwrite deletes partitions first, so a failure mid-write loses data. Instead, each commit writes
    only the affected partitions to a new folder, then adds a small JSON manifest mapping partitions to folders.
    Readers see the previous version until the manifest exists. Each commit ID is applied only once.
    Concurrent writers are not supported.

    Folders written by this instance expire once none of the last `kept_versions` versions references them, so they
    do not accumulate in a long-running job. Folders from previous runs are kept and listed by `obsolete_folders`.

    `partition_expr` computes a row's partition value: a date or a small number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        kept_versions: int = 3,
    ):
        self.spark = spark
        self.path = path
        self._partition = coalesce(partition_expr.cast("string"), lit("none")).alias(
            _PARTITION_COLUMN
        )
        self._storage = Storage(spark)
        self._kept_versions = kept_versions
        self._own_folders: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self._changes())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to `partitions`."""
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"no table at {self.path}")
        folders = [
            literal_path(join(self.path, "data", folder))
            for key, folder in manifest["folders"].items()
            if partitions is None or _parse_partition_name(key) in partitions
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def partitions(self) -> set[str]:
        return set(
            map(_parse_partition_name, (self._current() or {}).get("folders", {}))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def touched_by(self, commit_id: str) -> set[str] | None:
        """Return the partitions affected by a commit, or None if it has not been applied."""
        manifest_path = self._changes().get(commit_id)
        return (
            set(self._storage.read_json(manifest_path)["touched"])
            if manifest_path
            else None
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str],
        commit_id: str,
        counted: bool = False,
        extend: bool = False,
    ) -> set[str]:
        """Overwrite `partitions` with `df`, creating any new partitions that it contains.

        With `extend`, rows that belong to other existing partitions are appended without rewriting those partitions.
        With `counted`, each row has a `copies` count and is expanded only after the shuffle.
        """
        affected_partitions = self.touched_by(commit_id)
        if affected_partitions is not None:
            return affected_partitions
        version_dir = self._storage.new_folder(join(self.path, "data"))
        rebalanced_df = df.select("*", self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if counted:
            rebalanced_df = repeat_rows(rebalanced_df)
        write_partitioned(
            rebalanced_df, _PARTITION_COLUMN, join(version_dir.path, "rows")
        )
        written = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): join(
                version_dir.name, "rows", name
            )
            for name in self._storage.names(join(version_dir.path, "rows"))
        }
        existing = (self._current() or {}).get("folders", {})
        retained = {
            key: folder
            for key, folder in existing.items()
            if _parse_partition_name(key) not in partitions
        }
        if retained.keys() & written.keys() and not extend:
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {retained.keys() & written.keys()}"
            )
        affected_partitions = {*partitions, *written}
        written = {
            join(key, version_dir.name) if key in retained else key: folder
            for key, folder in written.items()
        }
        schema = rebalanced_df.drop(_PARTITION_COLUMN).schema
        manifest = {
            "schema": schema.jsonValue(),
            "folders": {**retained, **written},
            "touched": sorted(affected_partitions),
        }
        self._storage.write_json(
            join(self.path, "changes", f"{len(self._changes()):08d}-{commit_id}.json"),
            manifest,
        )
        self._own_folders.update(dict.fromkeys(written.values(), version_dir))
        self._expire_own_folders()
        return affected_partitions

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        commit_id: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        keys_can_move: bool = False,
    ) -> set[str]:
        """Upsert rows by key and return the rewritten partitions.

        `updates_df` must have one row per key and is evaluated several times. Its rows replace the existing ones,
        unless `combine` is given to merge each key's existing and new row. If the key does not determine the
        partition, set `keys_can_move` to find existing rows by scanning the key columns of the whole table.
        """
        if not self.exists() or commit_id in self._changes():
            return self.replace(updates_df, (), commit_id)
        join_condition = reduce(
            and_, [col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
        )

        def join_updates(existing_df: DataFrame, how: str) -> DataFrame:
            return existing_df.alias("stored").join(
                updates_df.select(*keys).alias("new"), join_condition, how
            )

        affected_df = (
            updates_df.unionByName(join_updates(self.read(), "left_semi"))
            if keys_can_move
            else updates_df
        )
        partitions = self.partitions_of(affected_df)
        existing_df = self.read(partitions)
        merged_df = (
            combine(existing_df.unionByName(updates_df))
            if combine
            else join_updates(existing_df, "left_anti").unionByName(updates_df)
        )
        return self.replace(merged_df, partitions, commit_id)

    def obsolete_folders(self) -> list[str]:
        """List folders the current version does not reference. They can be deleted once no job is using the table."""
        referenced = set((self._current() or {}).get("folders", {}).values())
        data_dir = join(self.path, "data")
        versions = [join(version, "rows") for version in self._storage.names(data_dir)]
        folders = [
            join(version, name)
            for version in versions
            for name in self._storage.names(join(data_dir, version))
        ]
        return [
            join(data_dir, folder) for folder in folders if folder not in referenced
        ]

    def _expire_own_folders(self) -> None:
        recent_manifests = [
            self._storage.read_json(path)
            for path in list(self._changes().values())[-self._kept_versions :]
        ]
        for folder in self._own_folders.keys() - {
            path
            for manifest in recent_manifests
            for path in manifest["folders"].values()
        }:
            self._own_folders.pop(folder).discard_part(folder.partition("/")[2])

    def _changes(self) -> dict[str, str]:
        """Map each applied commit ID to its manifest path, oldest first."""
        folder = join(self.path, "changes")
        return {
            name.split("-", 1)[1].removesuffix(".json"): join(folder, name)
            for name in self._storage.names(folder)
        }

    def _current(self) -> dict | None:
        manifest_paths = list(self._changes().values())
        return self._storage.read_json(manifest_paths[-1]) if manifest_paths else None


def _parse_partition_name(key: str) -> str:
    """Extract the partition name from a manifest key: `name` for its first folder, `name/version` for appends."""
    return key.partition("/")[0]
