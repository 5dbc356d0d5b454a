"""Helpers for task functions that work on Arrow batches of texts in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import split_by_cost, run_start_mask

# Spark cuts batches by rows. Work on one needs many times its size, so they are cut again.
SLICE_SIZE = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_SIZE

Built = TypeVar("Built")


def configure_small_batches(spark: SparkSession) -> None:
    """Have executors buffer less text for Python than by default, unless the session has a size."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal keys."""
    heads = np.flatnonzero(run_start_mask(*keys))
    return heads, np.diff(heads, append=len(keys[0]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one to one over 64 bits, by the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, ...]:
    """The bytes of a column end to end as ``dtype``, and each row's bounds. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_values`: a row of raw bytes for each two adjacent bounds."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def decoded(texts: pa.Array) -> Iterator[str]:
    """Each text as a string. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    )


def row_sizes(column: pa.Array) -> np.ndarray:
    """The bytes of each text, or the items of each list."""
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy()


def split_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut items into runs whose total size is ``limit`` at most, their last item apart."""
    return split_by_cost(sizes, limit) if len(sizes) else iter(())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[rows] for rows in split_by_size(row_sizes(batch[column])))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that no key is shared by two."""
    held, last = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and last != keys[-1]):
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
        last = keys[-1]
    if held:
        yield pa.concat_batches(held)


def sliced_udf(
    work: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """An Arrow UDF that hands ``work`` a column of texts or lists in slices of bounded size."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (work(batch[rows]) for rows in split_by_size(row_sizes(batch)))

    in_slices.__name__ = work.__name__
    return F.arrow_udf(in_slices, returns)


def cache_per_worker(build: Callable[..., Built], *args) -> Callable[[], Built]:
    """Lets tasks get ``build(*args)``, which each Python worker makes once and keeps."""
    shipped = SparkSession.active().sparkContext.broadcast({"args": args})

    def built() -> Built:
        slot = shipped.value
        if "built" not in slot:
            slot["built"] = build(*slot["args"])
        return slot["built"]

    return built
