"""Exact deduplication using a tree merge of sorted runs of digests."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lpad, octet_length, sha2, unhex, xxhash64
from xxhash import xxh64_intdigest

from stowledger.llm.arrays import to_binary_array, flatten_bytes, run_start_mask
from stowledger.llm.corpus import Corpus
from stowledger.llm.hot_keys import salted_lookup
from stowledger.llm.staging import (
    Store,
    broadcast_if_small,
    get_shuffle_partitions,
    stored,
    workspace,
)

KeepPolicy = Literal["smallest", "largest"]
# Callback that converts a merged run and its node ID into output rows.
_Sink = Callable[[np.ndarray, int], pa.Table]

# Approximate limit on entries merged per node. Each exchange involves groups of 2**BITS_PER_EXCHANGE nodes.
ENTRIES_PER_NODE = 500_000
BITS_PER_EXCHANGE = 3

# A key is the text's SHA-256 digest followed by a checksum (`_witness`): an independent 64-bit hash and the length.
_ENTRY_DTYPE = np.dtype([("key", "S44"), ("serial", "<i8"), ("copies", "<i8")])
_RUN_SCHEMA = "node bigint, run binary"
_KEEP_REDUCERS = {"smallest": np.minimum, "largest": np.maximum}


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same digest and checksum."""


def exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group documents with identical text and `keep` the one with the smallest or largest ID.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every document. Texts are compared verbatim;
    to ignore case or whitespace, normalize `text` first. Null and empty texts form one group. Exactly one row
    per group is kept, even among duplicate rows, and a null ID counts as the largest. See `Corpus` for edge cases.

    Each batch of digests is sorted into a run and assigned to one of 2**n nodes. In each exchange, nodes whose IDs
    differ only in the next few bits repartition their runs, so that each receives and merges the digests whose
    prefix matches its ID. Each digest range is thus reduced through its own binomial tree, which bounds the load
    per node. A merge collapses entries with the same digest and checksum into one entry holding the ID
    to keep, so heavily duplicated texts do not cause skew.
    Finally, every dropped text is compared byte for byte with the retained one.
    """
    corpus = Corpus.of(docs)
    return corpus.with_ids(
        corpus.with_ids(_assign_duplicate_groups(corpus, keep)), "keeper", "keep_id"
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Deduplicate `docs` by text, returning the rows that `exact_duplicates` keeps."""
    corpus = Corpus.of(docs)
    return corpus.without(_assign_duplicate_groups(corpus, keep).filter("NOT kept"))


def _assign_duplicate_groups(corpus: Corpus, keep: KeepPolicy) -> DataFrame:
    if keep not in _KEEP_REDUCERS:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_REDUCERS)}")
    with workspace(corpus.rows.sparkSession, "exact-dedup") as store:
        keys = store(
            corpus.texts.select(
                "serial", unhex(concat(_digest("text"), _witness("text"))).alias("key")
            )
        )
        memberships = salted_lookup(
            keys, store(_find_duplicate_keys(keys, keep, store)), "key", "left"
        ).selectExpr(
            "serial",
            "coalesce(keeper, serial) AS keeper",
            "coalesce(copies, 1) AS group_size",
            "coalesce(keeper, serial) = serial AS kept",
            "lower(hex(substring(key, 1, 32))) AS text_sha256",
        )
        memberships = stored(memberships, "exact-duplicates")
    _check_digest_collisions(corpus, memberships)
    return memberships


def _digest(text: str) -> Column:
    return sha2(text, 256)


def _witness(text: str) -> Column:
    return concat(
        lpad(F.hex(xxhash64(text)), 16, "0"), lpad(F.hex(octet_length(text)), 8, "0")
    )


def _find_duplicate_keys(keys: DataFrame, keep: KeepPolicy, store: Store) -> DataFrame:
    """Return (key, keeper, copies) for each text that occurs more than once."""
    n_nodes = max(
        get_shuffle_partitions(keys.sparkSession),
        keys.count() // ENTRIES_PER_NODE + 1,
        2,
    )
    node_bits = (n_nodes - 1).bit_length()
    leaf_partitioner, *merge_partitioners = (
        partial(
            _partition_run,
            node_bits=node_bits,
            open_bits=max(open_bits - BITS_PER_EXCHANGE, 0),
        )
        for open_bits in range(node_bits, 0, -BITS_PER_EXCHANGE)
    )
    runs = keys.mapInArrow(
        partial(_build_leaf_runs, keep=keep, deal=leaf_partitioner), _RUN_SCHEMA
    )
    for partitioner in merge_partitioners:
        runs = store(_merge_level(runs, keep, partitioner, _RUN_SCHEMA))
    return _merge_level(
        runs,
        keep,
        _extract_duplicate_entries,
        "key binary, keeper bigint, copies bigint",
    )


def _build_leaf_runs(
    batches: Iterator[pa.RecordBatch], keep: KeepPolicy, deal: _Sink
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
        entries["key"] = flatten_bytes(batch["key"])[0].view(_ENTRY_DTYPE["key"])
        entries["serial"] = batch["serial"]
        yield from deal(
            _merged(entries, keep), xxh64_intdigest(entries[0].tobytes())
        ).to_batches()


def _merge_level(
    runs: DataFrame, keep: KeepPolicy, sink: _Sink, schema: str
) -> DataFrame:
    def merge(node_runs: pa.Table) -> pa.Table:
        entries = flatten_bytes(node_runs["run"].combine_chunks())[0].view(_ENTRY_DTYPE)
        return sink(_merged(entries, keep), node_runs["node"][0].as_py())

    return runs.groupBy("node").applyInArrow(merge, schema)


def _merged(entries: np.ndarray, keep: KeepPolicy) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per key."""
    # The stable sort is a natural merge sort, so it detects and merges the presorted runs.
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = np.flatnonzero(run_start_mask(entries["key"]))
    run = entries[group_starts]
    run["serial"] = _KEEP_REDUCERS[keep].reduceat(entries["serial"], group_starts)
    run["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return run


def _partition_run(
    run: np.ndarray, node: int, node_bits: int, open_bits: int
) -> pa.Table:
    """Partition a run by digest prefix. Each target node ID is the prefix followed by the low `open_bits` of `node`."""
    leading_bits = (
        run["key"].astype("S8").view(">u8") >> (64 - node_bits + open_bits)
    ).astype(np.int64)
    partition_starts = np.flatnonzero(run_start_mask(leading_bits))
    target_nodes = leading_bits[partition_starts] << open_bits | node % 2**open_bits
    return pa.table(
        {
            "node": target_nodes,
            "run": to_binary_array(run, np.append(partition_starts, len(run))),
        }
    )


def _extract_duplicate_entries(run: np.ndarray, _node: int) -> pa.Table:
    run = run[run["copies"] > 1]
    keys = to_binary_array(run["key"], np.arange(len(run) + 1))
    return pa.table(
        {"key": keys, "keeper": run["serial"].copy(), "copies": run["copies"].copy()}
    )


def _check_digest_collisions(corpus: Corpus, memberships: DataFrame) -> None:
    """Raise `DigestCollision` if any duplicate group contains different texts.

    Texts are deduplicated map-side before the shuffle, so no task has to collect an entire group.
    """
    members = broadcast_if_small(
        memberships.filter("group_size > 1").select("serial", "keeper")
    )
    distinct_texts = (
        corpus.texts.join(members, "serial")
        .selectExpr("keeper", "CAST(text AS BINARY)")
        .distinct()
    )
    if (
        n_collisions := distinct_texts.groupBy("keeper")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise DigestCollision(f"{n_collisions} digests are shared by texts that differ")
