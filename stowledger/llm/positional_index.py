"""A positional inverted index, stored as a table, with exact phrase and proximity search.

The index is partitioned by document, as in search engines. Each row is a *segment*: the term dictionary and
postings for a few megabytes of text. Postings for even the most frequent terms are therefore spread across
segments, and neither indexing nor searching needs a shuffle. Phrases are broadcast in size-bounded blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from stowledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    iter_text_blocks,
)
from stowledger.llm.corpus import column_type
from stowledger.operators.ordered import with_running_totals
from stowledger.sources.scratch import checkpoint, new_scratch_path

SEGMENT_BYTES = 2 * 2**20
PHRASE_BLOCK_BYTES = 4 * 2**20
CANDIDATES_AT_ONCE = 2**20

# `postings` concatenates the posting lists of all terms, as 32-bit word positions relative to the segment.
_SEGMENT_SCHEMA = "serials array<bigint>, lengths array<bigint>, terms binary, frequencies array<int>, postings binary"
# Segment rows are large, so the Parquet writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Byte normalization table: a-z, digits and non-ASCII are unchanged, A-Z are lowercased, and delimiters map to 0.
_TOKEN_BYTE_TABLE = np.array(
    [ord(bytes([b]).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index over (serial, text) rows.

    Words are runs of ASCII letters, digits and non-ASCII bytes. Matching ignores ASCII case.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls, texts: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Build an index of all words in `Corpus.texts` and write it to a new directory."""
        segments_df = texts.mapInArrow(
            partial(_build_segments, segment_bytes=segment_bytes), _SEGMENT_SCHEMA
        )
        segments_df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls.load(texts.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return (serial, n_words) for every document."""
        return self.segments.select(inline(arrays_zip("serials", "lengths"))).toDF(
            "serial", "n_words"
        )

    def search(
        self,
        phrases: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = PHRASE_BLOCK_BYTES,
    ) -> DataFrame:
        """Search for (item_id, text) phrases and return (serial, item_id, start, end) matches.

        Spans are word positions, end exclusive. With `window`, each n-gram of that length is searched
        separately, and shorter phrases are searched whole. With `slop`, the words must appear in order with
        up to that many other words among them, and only minimal spans are returned. Phrases that are null
        or contain no words match nothing.
        """
        if slop < 0 or window is not None and window < 1:
            raise ValueError("window must be positive, and slop not negative")
        spark = self.segments.sparkSession
        schema = f"serial bigint, item_id {column_type(phrases, 'item_id')}, start bigint, end bigint"
        distinct_phrases_df = (
            phrases.select("item_id", "text").filter("text <> ''").distinct()
        )
        blocks_df = checkpoint(
            with_running_totals(
                distinct_phrases_df, [], ["item_id", "text"], bytes="octet_length(text)"
            ).selectExpr("item_id", "text", f"running_bytes DIV {block_bytes} AS block")
        )
        output_path = new_scratch_path(spark, "phrase-matches")
        for block_id in range(1 + (blocks_df.agg(F.max("block")).first()[0] or 0)):
            broadcast_phrases = spark.sparkContext.broadcast(
                blocks_df.filter(col("block") == block_id).toArrow()
            )
            search_fn = partial(
                _search_segments, phrases=broadcast_phrases, window=window, slop=slop
            )
            self.segments.mapInArrow(search_fn, schema).write.mode("append").parquet(
                output_path
            )
            broadcast_phrases.destroy()
        return spark.read.schema(schema).parquet(output_path)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts as one dictionary-encoded array, and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(_TOKEN_BYTE_TABLE[data], offsets, 0)
    in_word = data != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = to_binary_array(data[in_word], sizes_to_offsets(ends - starts))
    return words.dictionary_encode(), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, segment_bytes):
        words, lengths = _tokenize(block["text"])
        term_ids = words.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        yield pa.record_batch(
            {
                "serials": [block["serial"].to_numpy()],
                "lengths": [lengths],
                "terms": pc.binary_join(
                    pa.ListArray.from_arrays(
                        [0, len(words.dictionary)], words.dictionary
                    ),
                    b" ",
                ),
                "frequencies": [np.bincount(term_ids).astype(np.int32)],
                "postings": [postings.tobytes()],
            }
        )


def _search_segments(
    batches: Iterator[pa.RecordBatch], phrases: Broadcast, window: int | None, slop: int
) -> Iterator[pa.RecordBatch]:
    if not phrases.value.num_rows:
        return
    item_ids = phrases.value["item_id"].combine_chunks()
    words, lengths = _tokenize(phrases.value["text"].combine_chunks())
    queries = list(_windows_by_width(words.indices.to_numpy(), lengths, window))
    for batch in batches:
        for row_idx in range(batch.num_rows):
            segment = _Segment(batch.slice(row_idx, 1))
            segment_term_ids = segment.look_up(words.dictionary)
            for phrase_idx, terms in queries:
                query_idx, serial, start, end = segment.matches(
                    segment_term_ids[terms], slop
                )
                if len(query_idx):
                    yield pa.record_batch(
                        {
                            "serial": serial,
                            "item_id": item_ids.take(phrase_idx[query_idx]),
                            "start": start,
                            "end": end,
                        }
                    )


def _windows_by_width(
    terms: np.ndarray, lengths: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (phrase indices, term IDs) for each width, with one row per distinct window of a phrase."""
    widths = lengths if window is None else np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        phrase_idx = np.flatnonzero(widths == width).astype(np.int32)
        counts = lengths[phrase_idx] - width + 1
        windows = np.lib.stride_tricks.sliding_window_view(terms, width)[
            concat_ranges(sizes_to_offsets(lengths)[phrase_idx], counts)
        ]
        distinct_windows = np.unique(
            np.column_stack([np.repeat(phrase_idx, counts), windows]), axis=0
        )
        yield distinct_windows[:, 0], distinct_windows[:, 1:]


class _Segment:
    """A searchable in-memory segment. Postings are encoded as `term << 32 | position` to form one sorted array."""

    def __init__(self, row: pa.RecordBatch):
        self._serials = row["serials"].flatten().to_numpy()
        self._document_starts = sizes_to_offsets(row["lengths"].flatten().to_numpy())
        self._terms = pc.split_pattern(row["terms"], " ").flatten().cast(pa.binary())
        self._frequencies = row["frequencies"].flatten().to_numpy()
        self._list_starts = sizes_to_offsets(self._frequencies)
        term_prefixes = np.repeat(
            np.arange(len(self._frequencies)) << 32, self._frequencies
        )
        self._postings = np.append(
            term_prefixes | flatten_bytes(row["postings"])[0].view("<u4"), 2**62
        )

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's term ID in this segment, or -1 if it is absent."""
        return pc.index_in(words, self._terms).fill_null(-1).to_numpy()

    def matches(self, queries: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return (query index, serial, start, end) for all matches. Each query is a row of term IDs."""
        eligible_idx = np.flatnonzero((queries >= 0).all(axis=1))
        terms = queries[eligible_idx].astype(np.int64)
        results = [np.empty((0, 3), np.int64)]
        for query_slice in slice_by_size(
            self._frequencies[terms].min(axis=1), CANDIDATES_AT_ONCE // (slop + 1) + 1
        ):
            query_idx, candidate_starts = self._intersect(terms[query_slice], slop)
            query_idx, start, end = self._shortest_spans(
                terms[query_slice], query_idx, candidate_starts, slop
            )
            results.append(
                np.column_stack([eligible_idx[query_slice][query_idx], start, end])
            )
        query_idx, start, end = np.unique(np.concatenate(results), axis=0).T
        doc_idx = np.searchsorted(self._document_starts, start, "right") - 1
        in_doc = end <= self._document_starts[doc_idx + 1]
        doc_start = self._document_starts[doc_idx[in_doc]]
        return (
            query_idx[in_doc],
            self._serials[doc_idx[in_doc]],
            start[in_doc] - doc_start,
            end[in_doc] - doc_start,
        )

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each query's posting lists, rarest term first, adjusting positions by each term's offset.

        Returns (query index, candidate start), with each start derived from a posting of the rarest term.
        """
        frequency_order = np.argsort(self._frequencies[terms], axis=1)
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        query_idx = np.repeat(np.arange(len(terms)), self._frequencies[rarest])
        positions = (
            self._postings[
                concat_ranges(self._list_starts[rarest], self._frequencies[rarest])
            ]
            & 0xFFFFFFFF
        )
        starts = positions - frequency_order[query_idx, 0]
        for offsets in frequency_order.T[1:]:
            if not len(query_idx):
                break
            offset = offsets[query_idx]
            within_slop = (
                self._first_from(terms[query_idx, offset], starts + offset - slop)
                <= starts + offset + slop
            )
            query_idx = query_idx[within_slop]
            starts = starts[within_slop]
        return query_idx, starts

    def _shortest_spans(
        self,
        terms: np.ndarray,
        query_idx: np.ndarray,
        candidate_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Find minimal spans: scan forward from each candidate to the earliest end, then back to the latest start."""
        query_idx = np.repeat(query_idx, slop + 1)
        end = (candidate_starts[:, None] - np.arange(slop + 1)).ravel()
        max_end = end + terms.shape[1] + slop
        for term in terms.T:
            end = self._first_from(term[query_idx], end) + 1
            within_slop = end <= max_end
            query_idx = query_idx[within_slop]
            end = end[within_slop]
            max_end = max_end[within_slop]
        start = end
        for term in terms.T[::-1]:
            start = (
                self._postings[
                    np.searchsorted(self._postings, (term[query_idx] << 32) + start) - 1
                ]
                & 0xFFFFFFFF
            )
        return query_idx, start, end

    def _first_from(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or a value >= 2**32 if there is none."""
        return self._postings[
            np.searchsorted(self._postings, (term << 32) + position)
        ] - (term << 32)
