"""Helpers for running Python functions on Arrow batches, sliced to bound worker memory.

The functions are pickled by value, so the executors don't need this package installed.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tollwake
from tollwake.llm.columns import sanitize_text, with_struct_fields

cloudpickle.register_pickle_by_value(tollwake)

T = TypeVar("T")

# Intermediate arrays are tens of times larger than the slice they are computed from.
SLICE_BYTES = 4 << 20

_MAX_MODEL_BYTES = 256 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed ``limit``, but by less than the size of its last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES``. The ``text`` column must be non-null."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def pack_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack each row's numbers into one binary value, which Spark transfers far more cheaply than an array."""
    byte_offsets = (row_offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column into a flat numeric array and its row offsets."""
    binary_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def with_text_fields(
    docs_df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each slice. Only the text column is sent to Python."""
    set_default_arrow_batch_size(docs_df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def compute_fields(texts: pa.Array) -> pa.Array:
        batches = split_text_batches(iter([pa.record_batch({"text": texts})]))
        results = [
            pa.record_batch(
                list(batch_fn(batch["text"])), schema=arrow_schema
            ).to_struct_array()
            for batch in batches
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return with_struct_fields(docs_df, compute_fields(sanitize_text(text_col)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *paths: str
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory`` on the files' contents, once per Python worker.

    The files are read on the driver and broadcast, so the executors don't need access to them.
    """
    contents = []
    for path in paths:
        if os.path.getsize(path) > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        with open(path, "rb") as file:
            contents.append(file.read())
    broadcast = spark.sparkContext.broadcast({"contents": contents})

    def get_or_create() -> T:
        # A worker reuses its copy of a broadcast variable across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["contents"])
        return cache["built"]

    return get_or_create
