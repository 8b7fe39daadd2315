"""The few steps that run as Python inside tasks, each on a share of the rows whose size is bounded.

The module travels with the task, so executors need NumPy and Arrow but not this package.
"""

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task labels its edges in portions of about this many, each in about a second and well under 200 MB.
EDGES_PER_CHUNK = 1_000_000


def label_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From edges (node, lower, rank of lower), yield (node, label) for the connected pieces of each portion."""
    portion, size = [], 0
    for batch in batches:
        portion.append(batch)
        size += batch.num_rows
        if size >= EDGES_PER_CHUNK:
            yield _label_components(*pa.concat_batches(portion).columns)
            portion, size = [], 0
    if size:
        yield _label_components(*pa.concat_batches(portion).columns)


def _label_components(
    upper: pa.Array, lower: pa.Array, rank: pa.Array
) -> pa.RecordBatch:
    nodes = pa.concat_arrays([upper, lower]).dictionary_encode()
    a, b = ends = np.split(nodes.indices.to_numpy(), 2)
    root = np.arange(len(nodes.dictionary))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        apart = root[a] != root[b]
        a, b = root[a[apart]], root[b[apart]]
    by_rank = np.argsort(rank.to_numpy())
    roots, lowest = np.unique(root[ends[0][by_rank]], return_index=True)
    labels = lower.take(by_rank[lowest][np.searchsorted(roots, root)])
    return pa.record_batch({"node": nodes.dictionary, "label": labels})


def pack_best_fit(items: pa.Table, capacity: int) -> pa.Table:
    """Pack (item, size) largest first, each into the fullest bin that takes it.

    Adds `bin`, numbered from 0, the emptiest, upwards.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    open_bins: list[tuple[int, int]] = []
    chosen = []
    for size in items["size"].to_pylist():
        tightest = bisect_left(open_bins, (size, 0))
        room, number = (
            open_bins.pop(tightest)
            if tightest < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (room - size, number))
        chosen.append(number)
    by_emptiness = np.argsort([number for _, number in reversed(open_bins)])
    return items.append_column("bin", pa.array(by_emptiness[chosen], pa.int64()))


def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse the equal rows of each batch into one, followed by the number of `repeats`."""
    for batch in batches:
        counted = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counted.rename_columns({"count_all": "repeats"}).to_batches()
