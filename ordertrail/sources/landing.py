"""List, filter and archive exports in the landing folder, where they stay until they are ingested."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from ordertrail.storage import Storage, join, parent


@dataclass(frozen=True, order=True)
class Export:
    """A landed file or a folder of part files. Exports sort by arrival time, then by name.

    Names can be reused, so an export is identified by its name, size and arrival time together.
    """

    landed_ms: int
    name: str
    path: str
    size: int


def list_exports(spark: SparkSession, folder: str) -> list[Export]:
    """List all exports in the landing folder, oldest first."""
    return sorted(
        Export(e.modified_ms, e.name, e.path, e.size)
        for e in Storage(spark).entries(folder)
    )


def filter_exports_by_pattern(
    exports: Iterable[Export], *patterns: str
) -> list[Export]:
    """Return exports whose full name matches a glob pattern, in read order: by pattern, then oldest first."""
    exports = sorted(exports)
    return list(
        dict.fromkeys(
            e for pattern in patterns for e in exports if fnmatchcase(e.name, pattern)
        )
    )


def archive_exports(
    spark: SparkSession, exports: Collection[Export], archive_dir: str
) -> None:
    """Move exports to `archive_dir`, skipping any that are missing, already archived or replaced by a newer file."""
    storage = Storage(spark)
    archived_names = set(storage.names(archive_dir))
    for landing_dir in {parent(export.path) for export in exports}:
        for export in sorted(
            set(list_exports(spark, landing_dir)).intersection(exports)
        ):
            if export.name not in archived_names:
                storage.move(export.path, join(archive_dir, export.name))
