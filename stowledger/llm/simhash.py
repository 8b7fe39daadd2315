"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stowledger.llm.arrays import to_byte_strings, iter_text_blocks
from stowledger.llm.bk_trees import find_pairs_within_radius
from stowledger.llm.corpus import Corpus
from stowledger.llm.hot_keys import salted_lookup
from stowledger.llm.staging import stored, workspace
from stowledger.operators.components import connected_components, with_component

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42

_BLOCK_BYTES = 4 * 2**20
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Text is split on ASCII whitespace, ignoring ASCII case. A fingerprint bit is set if it is set in more than
    half of the XXH64 shingle hashes, counting duplicates; ties give 0. A text shorter than `shingle_words` is
    a single shingle. Null, empty and blank texts have fingerprint 0, which is matched like any other.

    Returns one row per document with doc_id, `fingerprint` (a signed 64-bit integer), `component_id` (the
    smallest ID in the group) and `kept` (true for exactly one row per group). See `Corpus` for input edge cases.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    corpus = Corpus.of(docs)
    return corpus.with_ids(
        corpus.with_ids(
            _assign_near_duplicate_groups(corpus, shingle_words, max_distance)
        ),
        "leader",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group found by `near_duplicates`."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _assign_near_duplicate_groups(corpus, shingle_words, max_distance).filter(
            "NOT kept"
        )
    )


def _assign_near_duplicate_groups(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    with workspace(corpus.rows.sparkSession, "simhash") as materialize:
        fingerprints_df = materialize(
            corpus.texts.mapInArrow(fingerprint_fn, "serial bigint, fingerprint bigint")
        )
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("serial").alias("first_serial")
            )
        )
        components_df = connected_components(
            find_pairs_within_radius(distinct_df, max_distance, materialize).distinct()
        )
        members_df = materialize(
            with_component(distinct_df, "fingerprint", components_df)
        )
        leaders_df = members_df.groupBy("component").agg(
            F.min("first_serial").alias("leader")
        )
        groups_df = salted_lookup(
            fingerprints_df,
            salted_lookup(members_df, leaders_df, "component"),
            "fingerprint",
        )
        groups_df = groups_df.selectExpr(
            "serial", "fingerprint", "leader", "serial = leader AS kept"
        )
        return stored(groups_df, "near-duplicates")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in to_byte_strings(block["text"])
        ]
        yield pa.record_batch(
            {"serial": block["serial"], "fingerprint": np.packbits(bits).view(np.int64)}
        )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
