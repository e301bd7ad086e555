"""Utilities for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

MAX_SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def sanitize_text(column_name: str = "text") -> Column:
    """Normalize a text column for all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in its ``text`` column, or a single oversized row."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of at most ``MAX_SLICE_BYTES``, or one oversized text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES
            ):
                yield func(texts[chunk])
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))


def make_record_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Like :func:`make_text_udf`, but ``func`` takes a text column followed by other columns from the same rows."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in batches:
            for chunk in chunk_by_size(
                pc.binary_length(records.field(0)).to_numpy(), MAX_SLICE_BYTES
            ):
                yield func(*records[chunk].flatten())
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    struct_udf = arrow_udf(apply, from_arrow_type(return_type))
    return lambda *columns: struct_udf(
        struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))
    )


def cache_per_worker(
    spark: SparkSession, definition: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast a small ``definition`` and return a getter that tasks call for the cached ``factory(definition)``.

    A Python worker reuses its copy of a broadcast across tasks, so the result and its state are cached on that copy.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a dictionary of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, from_arrow_schema(schema))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at one slice unless the session sets a limit, since each has several copies held off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES * 7 // 8)


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
