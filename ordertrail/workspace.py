"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there instead of being cached on executors, so that losing an executor
causes a task retry rather than a job failure.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordertrail.storage import Storage, TemporaryFolder, join

_active_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "open_scope", default=None
)


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertrail-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else join(resolve_shared_folder(spark), f"ordertrail-{uuid.uuid4().hex}")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, avoiding recomputation and truncating its lineage."""
    spark = df.sparkSession
    folder = Storage(spark).temporary_folder(resolve_shared_folder(spark))
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    path = join(folder.path, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files `materialize` wrote inside the block, so long-running jobs do not accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.discard()
