"""Removal of long byte strings that occur more than once in a corpus, using suffix arrays over bounded shards.

A suffix array of the whole corpus would not fit on one machine, so equal strings are co-located first. A window's
*anchor* (minimizer) is the minimum hash of its shorter substrings. Consecutive windows with the same anchor form
a *chunk*, identified by the `piece` column. Equal windows have equal anchors, so a shard with all of an anchor's
chunks contains every occurrence of their windows. Hashes only partition the chunks; matching compares bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from stowledger.llm import arrays
from stowledger.llm.burrows_wheeler import MAX_SHARD_BYTES, repeated_windows
from stowledger.llm.corpus import Corpus, column_type
from stowledger.llm.staging import (
    Store,
    broadcast_if_small,
    get_shuffle_partitions,
    stored,
    workspace,
)
from stowledger.operators.joins import lookup

MIN_LENGTH = 200
SHARD_BYTES = 2**19

_ANCHOR_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_AT_ONCE = 2**15
_MAX_WINDOWS_PER_CHUNK = 256
_MIN_ANCHORS_PER_SHARD = 8
_BLOCK_BYTES = 4 * 2**20


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including the first. They may overlap or share a document, but never cross a
    document boundary. Duplicates are detected on the original input, before any removal. `shard_bytes` controls
    memory use per task and does not affect the result.

    Returns one row per document with doc_id, n_bytes, `removed` (maximal byte spans, end exclusive), `kept` (the
    remaining bytes) and `kept_text`, in which partially removed characters are replaced with U+FFFD.
    Null text is treated as empty, and texts shorter than `min_length` are unchanged. A duplicate row counts as
    another occurrence of its text. See `Corpus` for input edge cases.
    """
    if min_length < 1 or not 0 < shard_bytes <= MAX_SHARD_BYTES // 2:
        raise ValueError(
            f"min_length must be positive, and shard_bytes from 1 to {MAX_SHARD_BYTES // 2}"
        )
    corpus = Corpus.of(docs)
    texts = corpus.texts.selectExpr(
        "serial AS owner", "CAST(text AS BINARY) AS text", "1L AS copies"
    )
    with workspace(docs.sparkSession, "suffix-dedup") as materialize:
        spans_df = _find_repeated_spans(
            texts, min_length, max(min_length // 4, 1), shard_bytes, materialize
        )
        spans_df = (
            spans_df.groupBy("owner")
            .agg(collect_list(struct("start", "end")))
            .toDF("serial", "spans")
        )
        spans_df = stored(spans_df, "repeated-bytes")
    deduplicated_df = corpus.texts.join(spans_df, "serial", "left").mapInArrow(
        _remove_spans,
        f"serial bigint, n_bytes bigint, removed {arrays.SPANS_TYPE}, kept binary",
    )
    return corpus.with_ids(deduplicated_df).withColumn(
        "kept_text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    shard_bytes: int,
    materialize: Store,
) -> DataFrame:
    """Return (owner, start, end) spans covering exactly the repeated windows in (owner, text, copies) rows.

    Identical chunks are sent to a shard once, with their count. Anchors that are still skewed, such as
    boilerplate in many different contexts, are split by recursing on their chunks with a longer anchor length.
    Recursion ends at the latest when an anchor covers a whole window, since its chunks then repeat that window.
    """
    occurrences_df = materialize(
        _find_chunks_with_shared_anchor(texts, length, anchor_length, materialize)
    )
    chunks_df = occurrences_df.groupBy("anchor", "piece", "text").agg(
        F.sum("copies").alias("copies")
    )
    chunks_df = materialize(chunks_df.withColumn("size", F.length("text")))
    is_skewed = (col("size") > shard_bytes // _MIN_ANCHORS_PER_SHARD) & lit(
        anchor_length < length
    )
    skewed_anchors_df = materialize(
        chunks_df.groupBy("anchor")
        .agg(F.sum("size").alias("size"))
        .filter(is_skewed)
        .select("anchor")
    )
    n_skewed = skewed_anchors_df.count()
    skewed_anchors_df = broadcast_if_small(skewed_anchors_df, n_skewed)

    spans_df = (
        chunks_df.join(skewed_anchors_df, "anchor", "left_anti")
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            "piece binary, start int, end int",
        )
    )
    spans_df = materialize(spans_df)
    if n_skewed:
        skewed_chunks_df = chunks_df.join(
            skewed_anchors_df, "anchor", "left_semi"
        ).selectExpr("piece AS owner", "text", "copies")
        next_anchor_length = length - (length - anchor_length) // 4
        spans_df = spans_df.union(
            _merge_spans_by_owner(
                _find_repeated_spans(
                    materialize(skewed_chunks_df),
                    length,
                    next_anchor_length,
                    shard_bytes,
                    materialize,
                )
            )
        )
    return occurrences_df.join(spans_df, "piece").selectExpr(
        "owner", "offset + start AS start", "offset + end AS end"
    )


def _merge_spans_by_owner(spans_df: DataFrame) -> DataFrame:
    """Merge each owner's overlapping or adjacent spans.

    A recursively split chunk can produce up to one span per window. Merging them into disjoint spans limits the
    fan-out when they are joined back to every occurrence of the chunk.
    """
    owner_window = Window.partitionBy("owner").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(owner_window))
        .groupBy("owner", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_chunks_with_shared_anchor(
    texts: DataFrame, length: int, anchor_length: int, materialize: Store
) -> DataFrame:
    """Return (owner, offset, anchor, text, copies, piece) for chunks whose anchor occurs more than once.

    `piece` is the digest of the chunk's text.
    """
    owner_field = f"owner {column_type(texts, 'owner')}"
    boundaries_fn = partial(
        _find_chunk_boundaries, length=length, anchor_length=anchor_length
    )
    boundaries_df = materialize(
        texts.mapInArrow(
            boundaries_fn,
            f"{owner_field}, offset int, size int, anchor bigint, is_shared boolean",
        )
    )
    shared_anchors_df = (
        boundaries_df.groupBy("anchor")
        .agg(expr("count(*) > 1 OR any(is_shared)").alias("twice"))
        .filter("twice")
    )
    candidates_df = (
        lookup(boundaries_df, shared_anchors_df, "anchor", "left_semi")
        .groupBy("owner")
        .agg(
            sort_array(collect_list(struct("offset", "size", "anchor"))).alias(
                "outlines"
            )
        )
    )
    return (
        texts.join(materialize(candidates_df), "owner")
        .mapInArrow(
            _extract_chunks,
            f"{owner_field}, offset int, anchor bigint, text binary, copies bigint",
        )
        .withColumn("piece", expr("unhex(left(sha2(text, 256), 32))"))
    )


def _find_chunk_boundaries(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's location and anchor, and whether the anchor is already known locally to repeat."""
    hasher = arrays.RollingHash(_ANCHOR_HASH_BASE)
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        if len(data) < length:
            continue
        starts, anchors, anchor_repeats = _find_anchor_runs(
            data, length, anchor_length, hasher
        )
        # Runs can cross text boundaries. Split them there, and drop windows that span two texts.
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        split_points = np.unique(np.concatenate([starts, offsets, start_limits]))
        row_idx = np.searchsorted(offsets, split_points[:-1], "right") - 1
        valid_idx = np.flatnonzero(split_points[:-1] < start_limits[row_idx])
        chunk_counts = -(
            (split_points[valid_idx] - split_points[valid_idx + 1])
            // _MAX_WINDOWS_PER_CHUNK
        )
        split_idx = np.repeat(valid_idx, chunk_counts)
        chunk_starts = split_points[
            split_idx
        ] + _MAX_WINDOWS_PER_CHUNK * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        window_counts = np.minimum(
            split_points[split_idx + 1] - chunk_starts, _MAX_WINDOWS_PER_CHUNK
        )
        run_idx = np.searchsorted(starts, chunk_starts, "right") - 1
        row_idx = row_idx[split_idx]
        yield pa.record_batch(
            {
                "owner": block["owner"].take(row_idx),
                "offset": (chunk_starts - offsets[row_idx]).astype(np.int32),
                "size": (window_counts + length - 1).astype(np.int32),
                "anchor": anchors[run_idx].view(np.int64),
                "is_shared": anchor_repeats[run_idx]
                | (block["copies"].to_numpy()[row_idx] > 1),
            }
        )


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_length: int, hasher: arrays.RollingHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows sharing an anchor, return its start, its anchor, and whether the anchor repeats in it."""
    starts, anchors, repeat_positions = [], [], []
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        # Include the next batch's first window so it can be compared with this batch's last one.
        hashes = hasher.windows(
            data[batch_start : batch_start + _WINDOWS_AT_ONCE + length], anchor_length
        )
        min_hashes = _sliding_minimum(hashes, length - anchor_length + 1)
        is_run_start = arrays.run_start_mask(min_hashes)
        is_run_start[0] = batch_start == 0
        run_offsets = np.flatnonzero(is_run_start)
        starts.append(batch_start + run_offsets)
        anchors.append(min_hashes[run_offsets])
        # If the anchor slides out of the window and the minimum is unchanged, it must occur a second time.
        repeat_positions.append(
            batch_start
            + np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[1:])
        )
    starts = np.concatenate(starts)
    anchor_repeats = np.zeros(len(starts), bool)
    anchor_repeats[
        np.searchsorted(starts, np.concatenate(repeat_positions), "right") - 1
    ] = True
    return starts, np.concatenate(anchors), anchor_repeats


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        row_idx = block["outlines"].value_parent_indices().to_numpy()
        offset, size, anchor = (
            field.to_numpy() for field in block["outlines"].flatten().flatten()
        )
        for batch_slice in arrays.slice_by_size(size, _BLOCK_BYTES // 4):
            content = data[
                arrays.concat_ranges(
                    offsets[row_idx[batch_slice]] + offset[batch_slice],
                    size[batch_slice],
                )
            ]
            yield pa.record_batch(
                {
                    "owner": block["owner"].take(row_idx[batch_slice]),
                    "offset": offset[batch_slice],
                    "anchor": anchor[batch_slice],
                    "text": arrays.to_binary_array(
                        content, arrays.sizes_to_offsets(size[batch_slice])
                    ),
                    "copies": block["copies"].take(row_idx[batch_slice]),
                }
            )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by anchor into shards, without splitting an anchor across shards."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        chunks = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(
            arrays.run_start_mask(chunks["anchor"].to_numpy())
        )
        sizes = np.add.reduceat(
            chunks["size"].to_numpy(), anchor_starts, dtype=np.int64
        )
        boundaries = np.append(anchor_starts, len(chunks))
        shards = [
            chunks[boundaries[anchor_slice.start] : boundaries[anchor_slice.stop]]
            for anchor_slice in arrays.slice_by_size(sizes, shard_bytes)
        ]
        pending = [shards.pop()]
        yield from shards
    yield from pending


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        data, offsets = arrays.flatten_bytes(shard["text"])
        sizes = np.diff(offsets)
        # No full window starts in a chunk's last `length - 1` bytes, so their occurrence count is zero.
        copies = np.column_stack(
            [np.minimum(shard["copies"].to_numpy(), 2), np.zeros_like(sizes)]
        ).astype(np.uint8)
        run_lengths = np.column_stack(
            [sizes - length + 1, np.full_like(sizes, length - 1)]
        )
        is_repeated = repeated_windows(
            data, np.repeat(copies.ravel(), run_lengths.ravel()), length
        )
        is_run_start = arrays.run_start_mask(is_repeated)
        is_run_start[offsets[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_run_start), len(data))
        repeated_runs = np.flatnonzero(is_repeated[boundaries[:-1]])
        chunk_idx = np.searchsorted(offsets, boundaries[repeated_runs], "right") - 1
        yield pa.record_batch(
            {
                "piece": shard["piece"].take(chunk_idx),
                "start": (boundaries[repeated_runs] - offsets[chunk_idx]).astype(
                    np.int32
                ),
                "end": (
                    boundaries[repeated_runs + 1] - offsets[chunk_idx] + length - 1
                ).astype(np.int32),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        removed_spans = [
            arrays.merge_spans(*spans.T)
            for spans in arrays.spans_from_arrow(block["spans"])
        ]
        yield pa.record_batch(
            {
                "serial": block["serial"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "removed": arrays.spans_to_arrow(removed_spans),
                "kept": pa.array(
                    map(
                        arrays.outside_spans,
                        arrays.to_byte_strings(block["text"]),
                        removed_spans,
                    ),
                    pa.binary(),
                ),
            }
        )
