"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose sizes sum to less than `limit`, excluding each slice's last item."""
    slice_starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(sizes)]))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about `limit` bytes of `text`."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between consecutive offsets into raw binary values. Inverse of `flatten_bytes`."""
    buffers = [
        offsets.astype(np.int64) * items.itemsize,
        np.ascontiguousarray(items).view(np.uint8),
    ]
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return values.cast(pa.binary())


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal consecutive rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans into sorted (start, end) rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.column_stack(
        [np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])]
    )


def spans_to_arrow(spans: list[np.ndarray]) -> pa.Array:
    """Build an Arrow array with one `SPANS_TYPE` value per `merge_spans` result."""
    flat = np.concatenate(spans).astype(np.int64)
    values = pa.StructArray.from_arrays([flat[:, 0], flat[:, 1]], ["start", "end"])
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(rows) for rows in spans]).astype(np.int32), values
    )


def spans_from_arrow(lists: pa.Array) -> list[np.ndarray]:
    """Convert the output of `spans_to_arrow` back to NumPy arrays. Nulls become empty arrays."""
    boundaries = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())[1:-1]
    return np.split(
        np.column_stack([field.to_numpy() for field in lists.flatten().flatten()]),
        boundaries,
    )


def outside_spans(data: bytes, spans: np.ndarray) -> bytes:
    """Return `data` with the given spans removed. `spans` must be a `merge_spans` result."""
    boundaries = [0, *spans.ravel().tolist(), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


class RollingHash:
    """Rabin-Karp hashes modulo 2**64 for all sliding windows of a sequence, computed from prefix sums."""

    def __init__(self, odd_base: int):
        self._base = odd_base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash each window of unsigned values as the sum of window[i] * base**(width - i)."""
        size = len(values)
        if size < width:
            return np.empty(0, np.uint64)
        if size >= len(self._powers):
            self._powers = np.full(size + 1, self._base, np.uint64).cumprod()
            self._inverse_powers = np.full(
                size + 1, pow(self._base, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self._inverse_powers[:size], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._powers[
            width : size + 1
        ]
