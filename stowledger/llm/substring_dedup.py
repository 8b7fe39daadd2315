"""Substring deduplication using Rabin-Karp hashes of sliding word windows, keeping the first occurrence.

Nearly every word in the corpus starts a window, and a Spark row per window would be several times its payload.
Windows are therefore packed for the shuffle, with one row per document block and hash bucket.
The duplicates found are packed the same way and shuffled again, partitioned by document.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from stowledger.llm import arrays
from stowledger.llm.corpus import Corpus
from stowledger.llm.staging import get_shuffle_partitions, stored, workspace

WINDOW_WORDS = 20
PASSES = 2
# Each bucket is sized for the windows in this much text: about a million, and at most half the byte count.
TEXT_BYTES_PER_BUCKET = 6 * 2**20
BLOCK_BYTES = 6 * 2**20
WINDOWS_AT_ONCE = 2**21

_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)
_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("check", "<u4"), ("start", "<i4"), ("serial", "<i8")]
)
_PACKED_SCHEMA = "bucket int, packed binary"
_POSITION_DTYPE = np.dtype([("start", "<i4"), ("serial", "<i8")])
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, passes: int = PASSES
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. The earlier occurrence may be in a
    preceding document or in the same one. Duplicates are detected on the original input, before any removal.
    Windows are treated as equal if their bucket and 96 additional hash bits match; among 10**13 windows, the
    probability of a collision is about 1 in 10**10.

    The hash space is processed in `passes` sequential passes. Each pass rereads the texts and needs only its
    share of the shuffle disk space. The number of passes does not affect the result.

    Returns one row per document with doc_id, n_words, `removed` (maximal word spans, end exclusive) and
    `kept_text` (the text without those words and their trailing whitespace). Null text is treated as empty, and
    texts with fewer than `window` words are unchanged. Among duplicate rows, one counts as the first occurrence.
    See `Corpus` for input edge cases.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be positive")
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    text_bytes = corpus.texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // (TEXT_BYTES_PER_BUCKET * passes) + 1,
        get_shuffle_partitions(spark),
    )
    pack_fn = partial(_pack_windows, window=window, buckets=buckets, passes=passes)

    def find_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        windows = (
            arrays.flatten_bytes(batch["packed"])[0].view(_WINDOW_DTYPE)
            for batch in batches
        )
        for duplicates in (
            windows if key[0].as_py() >= buckets else _iter_duplicate_windows(windows)
        ):
            yield _pack_by_bucket(
                duplicates[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE),
                _assign_partitions(duplicates["serial"], buckets),
            )

    def build_spans(partition: pa.Table) -> pa.Table:
        return _build_removal_spans(
            arrays.flatten_bytes(partition["packed"].combine_chunks())[0].view(
                _POSITION_DTYPE
            ),
            window,
        )

    with workspace(spark, "substring-dedup") as materialize:
        # Sort so that a retried task builds the same blocks and routes each window to the same bucket.
        pass_dfs = (
            corpus.texts.sortWithinPartitions("serial")
            .mapInArrow(partial(pack_fn, this_pass=this_pass), _PACKED_SCHEMA)
            .repartitionById(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(find_duplicates, _PACKED_SCHEMA)
            for this_pass in range(passes)
        )
        grouped_duplicates = reduce(
            DataFrame.union, map(materialize, pass_dfs)
        ).groupBy("bucket")
        spans_df = stored(
            grouped_duplicates.applyInArrow(
                build_spans, f"serial bigint, removed {arrays.SPANS_TYPE}"
            ),
            "repeated-windows",
        )
    schema = (
        f"serial bigint, n_words bigint, removed {arrays.SPANS_TYPE}, kept_text binary"
    )
    deduplicated_df = corpus.texts.join(spans_df, "serial", "left").mapInArrow(
        _remove_spans, schema
    )
    return corpus.with_ids(deduplicated_df).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def _pack_windows(
    batches: Iterator[pa.RecordBatch],
    window: int,
    buckets: int,
    passes: int,
    this_pass: int,
) -> Iterator[pa.RecordBatch]:
    """Hash every window and pack those in the current pass by bucket.

    To limit skew, only a window's first occurrence in a block goes to its hash bucket, so a very common passage
    is sent there once per block. Later occurrences are known duplicates and go to a separate range of buckets.
    """
    hashers = [arrays.RollingHash(base) for base in _HASH_BASES]
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        windows, routing_hashes = _hash_windows(
            block, window, hashers, passes, this_pass
        )
        is_duplicate = _mark_duplicate_windows(windows)
        bucket = (routing_hashes % buckets).astype(np.int32)
        bucket[is_duplicate] = buckets + _assign_partitions(
            windows["serial"][is_duplicate], buckets
        )
        yield _pack_by_bucket(windows, bucket)


def _assign_partitions(serials: np.ndarray, lanes: int) -> np.ndarray:
    """Hash documents evenly into `lanes` partitions, regardless of any pattern in their serials."""
    return ((serials.astype(np.uint64) * _HASH_BASES[0] >> 32) % lanes).astype(np.int32)


def _pack_by_bucket(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with its records concatenated into a binary value."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket[order]))
    packed = arrays.to_binary_array(
        records.take(order), np.append(bucket_starts, len(order))
    )
    return pa.record_batch({"bucket": bucket[order[bucket_starts]], "packed": packed})


def _hash_windows(
    block: pa.RecordBatch,
    window: int,
    hashers: list[arrays.RollingHash],
    passes: int,
    this_pass: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's windows for the current pass, and extra hash bits for assigning each to a bucket."""
    texts = arrays.to_byte_strings(block["text"])
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    offsets = arrays.sizes_to_offsets([len(hashes) for hashes in word_hashes])
    primary_hashes, secondary_hashes = (
        hasher.windows(np.concatenate(word_hashes), window) for hasher in hashers
    )
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    positions = arrays.concat_ranges(offsets[:-1], counts)
    row_idx = np.repeat(np.arange(len(texts)), counts)
    # Discard the lowest bits of the polynomial hash, since they barely depend on its base.
    routing_hashes = secondary_hashes[positions].astype(np.uint32) >> 4
    selected_idx = np.flatnonzero(routing_hashes % passes == this_pass)
    positions = positions[selected_idx]
    row_idx = row_idx[selected_idx]
    windows = np.empty(len(selected_idx), _WINDOW_DTYPE)
    windows["hash"], windows["check"] = (
        primary_hashes[positions],
        secondary_hashes[positions] >> 32,
    )
    windows["serial"], windows["start"] = (
        block["serial"].to_numpy()[row_idx],
        positions - offsets[row_idx],
    )
    return windows, routing_hashes[selected_idx] // passes


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return a mask marking all but the earliest occurrence of each window, compared by hash."""
    hash_order = np.argsort(windows["hash"])
    counts = np.diff(
        np.flatnonzero(arrays.run_start_mask(windows["hash"][hash_order])),
        append=len(windows),
    )
    candidates = hash_order[np.repeat(counts > 1, counts)]
    candidates = candidates[
        np.lexsort(
            [
                windows[field][candidates]
                for field in ("start", "serial", "check", "hash")
            ]
        )
    ]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidates] = ~arrays.run_start_mask(
        windows["hash"][candidates], windows["check"][candidates]
    )
    return is_duplicate


def _iter_duplicate_windows(
    window_batches: Iterator[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate windows, periodically compacting the buffer to the earliest window per hash."""
    buffer, n_pending = [], 0
    for windows in window_batches:
        if n_pending >= WINDOWS_AT_ONCE:
            combined = np.concatenate(buffer)
            is_duplicate = _mark_duplicate_windows(combined)
            yield combined[is_duplicate]
            buffer, n_pending = [combined[~is_duplicate]], 0
        buffer.append(windows)
        n_pending += len(windows)
    combined = np.concatenate(buffer)
    yield combined[_mark_duplicate_windows(combined)]


def _build_removal_spans(positions: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    order = np.lexsort([positions["start"], positions["serial"]])
    serial = positions["serial"][order]
    start = positions["start"][order].astype(np.int64)
    span_offsets = np.flatnonzero(
        arrays.run_start_mask(serial) | (np.diff(start, prepend=0) > window)
    )
    spans = np.column_stack(
        [start[span_offsets], np.maximum.reduceat(start, span_offsets) + window]
    )
    doc_offsets = np.flatnonzero(arrays.run_start_mask(serial[span_offsets]))
    return pa.table(
        {
            "serial": serial[span_offsets[doc_offsets]],
            "removed": arrays.spans_to_arrow(np.split(spans, doc_offsets[1:])),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        removed_spans = arrays.spans_from_arrow(block["removed"])
        n_words, kept_texts = [], []
        for text, spans in zip(arrays.to_byte_strings(block["text"]), removed_spans):
            is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
            word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
            n_words.append(len(word_starts))
            kept_texts.append(
                arrays.outside_spans(text, np.append(word_starts, len(text))[spans])
            )
        yield pa.record_batch(
            {
                "serial": block["serial"],
                "n_words": pa.array(n_words, pa.int64()),
                "removed": arrays.spans_to_arrow(removed_spans),
                "kept_text": pa.array(kept_texts, pa.binary()),
            }
        )
