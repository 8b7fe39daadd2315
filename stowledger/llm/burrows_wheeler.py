"""Find repeated substrings in a size-limited byte shard by interval expansion on its Burrows-Wheeler transform.

Implements the longest common prefix (LCP) algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), stopping
at a length threshold. Suffixes that start with a given string form an interval of the suffix array. Prepending a
byte maps it to the interval of the extended string. When an interval is the first to end at a boundary, the LCP of
the two suffixes at that boundary is the string's length minus one. Breadth-first search yields ascending lengths.
"""

import numpy as np

from stowledger.llm.arrays import concat_ranges, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 2


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, including the empty one, sorted by at least the first `depth` bytes.

    Uses prefix doubling, skipping suffixes whose rank is already unique.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    size = len(data) + 1
    keys, length = _pack_prefixes(data)
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    slots = tied = np.arange(size)
    while True:
        packed = np.sort(keys << _POSITION_BITS | tied)
        suffixes[slots] = tied = packed & (2**_POSITION_BITS - 1)
        if length >= depth:
            return suffixes
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        rank[tied] = group_rank = np.maximum.accumulate(slots * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, tied = slots[still_tied], tied[still_tied]
        keys = group_rank[still_tied] << _POSITION_BITS | rank[tied + length]
        length *= 2


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP array: the prefix length each suffix shares with its predecessor, capped at `limit`.

    Backward search for strings shorter than `limit` does not depend on the order of suffixes that are tied
    at that depth, so the suffix array only needs to be sorted to `limit` bytes.
    """
    size = len(suffixes)
    bwt = np.append(data.astype(np.int16), np.int16(-1))[suffixes - 1]
    bwt_order = np.argsort(bwt, kind="stable")
    byte_starts = np.flatnonzero(run_start_mask(bwt[bwt_order]))
    byte_ends = np.append(byte_starts[1:], size)
    # Per row: the LF mapping (its suffix extended left by one byte) and the nearest rows with the same BWT byte.
    lf_mapping, prev_row, next_row = (np.empty(size, np.int32) for _ in range(3))
    lf_mapping[bwt_order] = np.arange(size)
    prev_row[bwt_order[1:]], next_row[bwt_order[:-1]] = bwt_order[:-1], bwt_order[1:]
    prev_row[bwt_order[byte_starts]], next_row[bwt_order[byte_ends - 1]] = -1, size

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[0] = lcp[byte_ends] = 0
    starts, ends = byte_starts, byte_ends
    for length in range(1, limit):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # Intervals at the same level are disjoint, so their sorted starts and ends pair up.
        first_rows = rows[prev_row[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_row[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[ends] == limit)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


def repeated_windows(data: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start a `length`-byte window occurring at least twice.

    `copies` is the number of occurrences each position represents; 0 excludes the position.
    """
    suffixes = suffix_array(data, length)
    group_starts = np.flatnonzero(
        common_prefix_lengths(data, suffixes, length) < length
    )
    weights = np.append(copies, copies.dtype.type(0))[suffixes]
    is_duplicate = np.add.reduceat(weights, group_starts, dtype=np.int64) > 1
    repeated = np.zeros(len(data), bool)
    repeated[
        suffixes[
            np.repeat(is_duplicate, np.diff(group_starts, append=len(suffixes)))
            & (weights > 0)
        ]
    ] = True
    return repeated


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a key as wide as two ranks. Return the keys and the prefix length."""
    byte_to_code = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits = max(int(byte_to_code[-1]).bit_length(), 1)
    length = 2 * _POSITION_BITS // bits
    codes = np.append(byte_to_code[data], np.zeros(length, np.int64))
    keys = np.zeros(len(data) + 1, np.int64)
    for offset in range(length):
        keys <<= bits
        keys |= codes[offset : offset + len(keys)]
    return keys, length
