"""Shared utilities for operators that run on Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from almoner.sources.files import Location
from almoner.sources.scratch import scratch_location

Built = TypeVar("Built")

# Bytes of a batch to process at a time. Intermediate arrays use a small multiple of this.
CHUNK_BYTES = 1 << 20

# Several copies of each text batch are held off-heap and in the Python worker. Spark's default is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("almoner"), "almoner"):
            archive.writestr(name, source)
    location = Location(spark, f"{scratch_location(spark)}.zip")
    location.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(location))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls ``factory`` once per worker and caches the result until the worker runs other work."""
    prepare_workers(spark)
    broadcast = spark.sparkContext.broadcast(_LazyValue(factory))
    return lambda: broadcast.value.built


@dataclass
class _LazyValue:
    build: Callable

    @cached_property
    def built(self):
        return self.build()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[bytes], object],
    return_type: str,
    text_col: Column,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(text_col.cast("binary"))


def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray] = text_sizes,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES``."""
    for batch in batches:
        for row_slice in find_equal_runs(
            np.cumsum(get_row_sizes(batch), dtype=np.int64) // CHUNK_BYTES
        ):
            yield batch[row_slice]


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's ``(offsets, data)``, with a start offset per value plus a final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array, inverting ``offsets_and_bytes``. Offsets count elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{path}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{path}/{child.name}", child.read_bytes()
