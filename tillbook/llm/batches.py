"""Helpers for running NumPy code over a text column in size-bounded slices."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times larger than the text; at this size they fit in CPU cache.
SLICE_BYTES = 1 << 17

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# Make workers release large freed blocks to the OS instead of staying at peak memory usage.
_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(2 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(16 << 20),
}


def configure_python_workers() -> None:
    """Limit the memory usage of Python workers and add this package to their ``PYTHONPATH``.

    Reduces the Arrow batch size, since each batch is copied several times off-heap, and tunes the
    allocator to release memory. Settings already defined on the session take precedence.
    """
    spark = SparkSession.active()
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    worker_env.update(_ALLOCATOR_ENV | worker_env)
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a batch, each covering at most ``max_bytes`` bytes plus one text."""
    if len(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
        split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(texts)])
        )


def map_texts(
    func: Callable[[pa.Array], Sequence], text: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value per text. Nulls are passed as empty."""
    configure_python_workers()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice].fill_null("")), arrow_type)
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)(text)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
