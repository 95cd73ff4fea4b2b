"""Vectorized tokenization of text batches in Python workers, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WHITESPACE = b" \t\n\v\f\r"

# Process texts in slices of about this many bytes to bound the size of a task's temporary arrays.
SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `SLICE_BYTES`, unless a limit is already configured.

    Spark's default batches are much larger, and several copies of each are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists to offsets and values, treating null lists as empty. Inverse of `to_list_array`."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(column).to_numpy()


def byte_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `target_bytes` each. Oversized values are never split."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    start_rows = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(values)])


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of `text`."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in byte_slices(batch["text"], target_bytes)
    )
    # The Arrow and system allocators would otherwise retain a finished task's memory, even in an idle worker.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build a binary array from offsets and bytes. Inverse of `to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in `values`, or -1. Neither may have duplicates; the hash table is built on `keys`."""
    key_indices = pc.index_in(values, keys)
    positions = np.full(len(keys), -1)
    positions[key_indices.drop_null().to_numpy()] = np.flatnonzero(
        key_indices.is_valid()
    )
    return positions


def byte_isin(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text i are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    `starts` and `ends` are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize texts on ASCII `separators`, lowercasing only A to Z."""
    offsets, data = to_bytes(texts)
    lowered = data.tobytes().lower()
    is_separator = np.pad(byte_isin(lowered, separators), 1, constant_values=True)
    is_text_boundary = np.zeros(len(lowered) + 1, bool)
    is_text_boundary[offsets] = True
    starts = np.flatnonzero(~is_separator[1:] & (is_separator[:-1] | is_text_boundary))
    ends = np.flatnonzero(~is_separator[:-1] & (is_separator[1:] | is_text_boundary))
    words = from_bytes(
        lengths_to_offsets(ends - starts), lowered.translate(None, separators)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
