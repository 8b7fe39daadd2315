"""Find all pairs of 64-bit fingerprints within a Hamming radius using sharded BK-trees.

In a BK-tree (Burkhard and Keller, 1973), each edge is labeled with the distance between parent and child. By the
triangle inequality, a probe at distance d from a node can only have matches in subtrees with edge labels from
d - radius to d + radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    xxhash64,
)

from stowledger.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges
from stowledger.llm.hot_keys import salted_lookup
from stowledger.llm.staging import Store, broadcast_if_small, get_shuffle_partitions

SHARD_SIZE = 4096
NODES_AT_ONCE = 2**18

_NUM_DISTANCES = 65
_TREE_SCHEMA = "bucket bigint, shard bigint, nodes array<bigint>, parents array<int>, distances array<tinyint>"


def find_pairs_within_radius(
    fingerprints: DataFrame, radius: int, store: Store, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs (a, b) of the distinct `fingerprint` values within Hamming `radius`. Pairs may repeat.

    Probing every tree with every fingerprint would be quadratic. Instead, the bits are split into radius + 2
    blocks. Matching fingerprints agree on at least two, so each pair of blocks serves as a bucket key. Each
    bucket is split into shards of about `shard_size`, with one tree per shard. Trees are joined only to shards
    in the same bucket, by broadcast if a count shows that they all fit and by shuffle otherwise.
    A skewed bucket adds tasks without increasing task size or dropping pairs.
    """
    if not 0 <= radius <= 62:
        raise ValueError("radius must be between 0 and 62")
    keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in _build_blocking_masks(radius)
    )
    bucketed = fingerprints.select("fingerprint", explode(array(*keys)).alias("bucket"))
    shards = (
        salted_lookup(
            bucketed, bucketed.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        .groupBy(
            "bucket",
            expr(f"pmod(xxhash64(fingerprint), ceil(count / {shard_size}))").alias(
                "shard"
            ),
        )
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    )
    trees = store(shards.mapInArrow(_build_trees, _TREE_SCHEMA))
    n_nodes = trees.agg(F.sum(size("nodes"))).first()[0] or 0
    return (
        trees.selectExpr("bucket", "shard AS probe_shard", "nodes AS probes")
        .join(broadcast_if_small(trees, values=3 * n_nodes), "bucket")
        .filter("shard <= probe_shard")
        .repartition(
            get_shuffle_partitions(trees.sparkSession), "bucket", "shard", "probe_shard"
        )
        .mapInArrow(partial(_probe_trees, radius=radius), "a bigint, b bigint")
    )


def _build_blocking_masks(radius: int) -> list[int]:
    boundaries = [64 * block // (radius + 2) for block in range(radius + 3)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return [
        int.from_bytes((left | right).to_bytes(8), signed=True)
        for left, right in combinations(block_masks, 2)
    ]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _iter_tree_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, flattened nodes, tree offsets) for each chunk of trees. A tree's first node is its root."""
    for batch in batches:
        sizes = batch["nodes"].value_lengths().to_numpy()
        for rows in slice_by_size(sizes, NODES_AT_ONCE):
            yield batch[rows], batch["nodes"][
                rows
            ].flatten().to_numpy(), sizes_to_offsets(sizes[rows])


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build trees level by level, adding each node's tree-local parent index (-1 for roots) and edge distance."""
    for trees, nodes, offsets in _iter_tree_batches(batches):
        root = np.repeat(offsets[:-1], np.diff(offsets))
        parents = np.full(len(nodes), -1, np.int32)
        distances = np.zeros(len(nodes), np.int8)
        pending = np.flatnonzero(root != np.arange(len(nodes)))
        ancestors = root[pending]
        while len(pending):
            distance = _hamming_distance(nodes[pending], nodes[ancestors])
            _, first, edge = np.unique(
                ancestors * _NUM_DISTANCES + distance,
                return_index=True,
                return_inverse=True,
            )
            children = pending[first]
            parents[children], distances[children] = (
                ancestors[first] - root[children],
                distance[first],
            )
            still_pending = pending != children[edge]
            pending = pending[still_pending]
            ancestors = children[edge[still_pending]]
        for name, values in (("parents", parents), ("distances", distances)):
            trees = trees.append_column(
                name, pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            )
        yield trees


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for all of its probes, pruning edges outside the radius."""
    for trees, nodes, offsets in _iter_tree_batches(batches):
        parents, distances, probes = (
            trees[name].flatten().to_numpy()
            for name in ("parents", "distances", "probes")
        )
        edges = (
            np.repeat(offsets[:-1], np.diff(offsets)) + parents
        ) * _NUM_DISTANCES + distances
        edges[parents < 0] = -1
        children = np.argsort(edges)
        edges = edges[children]
        probe_to_tree = np.repeat(
            np.arange(len(trees)), trees["probes"].value_lengths()
        )
        # Pairs within a shard are found in both directions, so emit only one of them.
        is_cross_shard = (trees["shard"].to_numpy() != trees["probe_shard"].to_numpy())[
            probe_to_tree
        ]
        stack = [(np.arange(len(probes)), offsets[probe_to_tree])]
        while stack:
            probe, node = stack.pop()
            distance = _hamming_distance(probes[probe], nodes[node])
            is_match = (distance <= radius) & (
                is_cross_shard[probe] | (probes[probe] < nodes[node])
            )
            if is_match.any():
                yield pa.record_batch(
                    {"a": probes[probe[is_match]], "b": nodes[node[is_match]]}
                )
            first = np.searchsorted(
                edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            counts = (
                np.searchsorted(
                    edges,
                    node * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                    "right",
                )
                - first
            )
            for chunk in slice_by_size(counts, NODES_AT_ONCE) if counts.any() else ():
                stack.append(
                    (
                        np.repeat(probe[chunk], counts[chunk]),
                        children[concat_ranges(first[chunk], counts[chunk])],
                    )
                )
