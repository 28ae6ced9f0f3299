"""Arrow batch utilities for Spark tasks: batch size limits and conversion to and from NumPy."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice, pairwise
from threading import Event

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20
STALL_SECONDS, READ_AHEAD = 0.1, 12


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Processing a text takes many times its size in memory. A single row is never split, even if it
    exceeds the limit.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory from the Arrow and glibc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(compute: Callable, batches: Iterator) -> Iterator:
    """Apply ``compute`` to each batch, prefetching input whenever sending a result stalls.

    Spark keeps a worker's socket full of input. Some kernels then drop the ACKs for its output, so
    a result larger than the send buffer would deadlock unless input is consumed.
    """
    batches, buffer = iter(batches), deque()

    def prefetch(sent: Event) -> None:
        while (
            not sent.wait(STALL_SECONDS * 2 ** len(buffer)) and len(buffer) < READ_AHEAD
        ):
            buffer.extend(islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        while (
            batch := buffer.popleft() if buffer else next(batches, None)
        ) is not None:
            result, sent = compute(batch), Event()
            prefetch_future = pool.submit(prefetch, sent)
            try:
                yield result
            finally:
                sent.set()
                prefetch_future.result()
    # Workers are reused across tasks and would otherwise retain each task's memory.
    release_memory()


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``size`` rows, regardless of byte size. The last may have fewer rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def batch_udf(init_task: Callable[[], Callable], kind: str) -> Callable[..., Column]:
    """Create an Arrow UDF with return type ``kind``.

    Each task calls ``init_task`` once and applies the function it returns to every batch.
    """
    limit_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_task()
        return map_batches(
            lambda b: compute(*b) if isinstance(b, tuple) else compute(b), batches
        )

    # The UDF is deterministic; the flag only stops Catalyst from evaluating it once per reference.
    return arrow_udf(process_batches, kind).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and row offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def select(values: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> tuple:
    """Filter values by a boolean mask and return them with the updated segment offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment. The segments of ``values`` are sorted in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return select(values, offsets, is_first[:-1])
