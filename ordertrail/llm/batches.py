"""Apply vectorized functions to a DataFrame's Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from ordertrail.llm.arrays import find_run_bounds

# Intermediate arrays are tens of times larger than the input text, so this determines Python worker memory usage.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit on the session, unless one is already configured.

    By default a batch of text takes tens of megabytes, with several copies held off-heap. The setting is read at
    execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, row_bytes: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Yield row slices of about `SLICE_BYTES`, measured as text or list column length plus `row_bytes` per row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + row_bytes
        for start, end in pairwise(
            find_run_bounds(np.cumsum(row_sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to slices of `column` and return the `keep` columns plus the result columns defined by `schema`.

    A result column replaces a `keep` column of the same name. Invalid UTF-8 in the input text becomes U+FFFD.
    """
    limit_batch_bytes(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    # Alias input columns by position to avoid name collisions inside the task.
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(dict.fromkeys([column, *passthrough_cols]))
    }
    input_df = df.select(*(named(name).alias(alias) for name, alias in aliases.items()))
    if isinstance(input_df.schema["_0"].dataType, StringType):
        input_df = input_df.withColumn("_0", make_valid_utf8("_0"))
    passthrough_aliases = [aliases[name] for name in passthrough_cols]
    output_names = [*passthrough_aliases, *result_schema.names]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and their allocators would otherwise retain the memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in slice_batches(batches, "_0"):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(batch["_0"]), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_aliases), *results], output_names
            )

    output_schema = StructType(
        [*(input_df.schema[name] for name in passthrough_aliases), *result_schema]
    )
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and value offsets."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_sizes(values: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(values).fill_null(0).to_numpy()
