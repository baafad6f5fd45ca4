"""Shared utilities for processing Arrow batches in Spark tasks: size-bounded slicing and flat NumPy views."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take roughly 30 times as much memory as the input text.
SLICE_BYTES = 2**21
STRETCH_BYTES = 2 * SLICE_BYTES

# Matches a byte that precedes a space or line feed and cannot be the last byte of a UTF-8 whitespace character.
_WORD_END = re.compile(rb"[!-~\xb0-\xbf](?=[ \n])")

# Token IDs are serialized in binary values as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each holding at most ``SLICE_BYTES`` of ``column`` plus one value.

    Unused memory is released after each slice is processed, because Python workers are reused across tasks.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given element offsets into an Arrow binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.multiply(offsets, data.itemsize, dtype=np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_segments(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the texts in segments of about ``STRETCH_BYTES``, as (source row slice, binary values) pairs.

    A long text can span segments. Splits occur only at the end of a word, so words and pre-tokens stay intact.
    """
    data, offsets = flatten_bytes(texts)
    start = start_row = 0
    while word_end := _WORD_END.search(data, start + STRETCH_BYTES):
        end_row = np.searchsorted(offsets, end := word_end.end())
        yield slice(start_row, end_row), to_binary_array(
            data[start:end], offsets[start_row : end_row + 1].clip(start, end) - start
        )
        start, start_row = end, end_row - 1
    yield slice(start_row, None), to_binary_array(
        data[start:], offsets[start_row:].clip(start) - start
    )


def map_text_segments(
    texts: pa.Array, convert: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words in ``texts`` as numbers, one segment at a time to limit memory use on very long texts.

    Like ``convert``, this returns a flat array of the encoded values and the number of values per text.
    """
    encoded_segments = []
    counts = np.zeros(len(texts), np.int64)
    for row_slice, segment in iter_text_segments(texts):
        encoded, segment_counts = convert(segment)
        encoded_segments.append(encoded)
        counts[row_slice] += segment_counts
    return np.concatenate(encoded_segments), counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a function that tasks call to get ``build(*arguments)``, computed once per Python worker.

    The arguments are broadcast, so their size must be bounded. The result is cached inside the broadcast value,
    which each worker retains across tasks.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = build(*broadcast_cache.value["arguments"])
        return broadcast_cache.value["built"]

    return get_or_build
