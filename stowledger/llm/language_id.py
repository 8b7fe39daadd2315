"""Document language identification with a byte-level convolutional network."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    row_number,
    when,
    xxhash64,
)

from stowledger.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
)
from stowledger.llm.byte_network import (
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    build_padded_windows,
    train,
)
from stowledger.llm.corpus import column_type

UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 8_000
WINDOWS_PER_TRAINING_TEXT = 8
TRAINING_STEPS = 600

_BLOCK_BYTES = 4 * 2**20
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOWS_AT_ONCE = 32


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained network and the language label of each class. `network` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_classifier(
    docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, steps: int = TRAINING_STEPS
) -> LanguageClassifier:
    """Train a classifier on the `text` and `lang` columns of `docs`.

    Uses a hash-based sample of at most `max_texts` distinct texts, with an equal quota per language. A few
    windows are collected from pseudorandom offsets in each text. Rows with a null language or no letters
    are ignored. Raises `ValueError` if there are more than `max_texts` languages.
    """
    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.filter(_has_letter()).withColumn("lot", xxhash64("text"))
    lang_counts = (
        labelled.groupBy("lang")
        .agg(count_distinct("lot").alias("texts"))
        .limit(max_texts + 1)
        .toArrow()
    )
    if len(lang_counts) > max_texts:
        raise ValueError(f"there are more than max_texts = {max_texts} languages")
    if not len(lang_counts):
        return LanguageClassifier((), None)
    quota = max_texts // len(lang_counts)
    n_offsets = f"greatest(octet_length(text) - {WINDOW_BYTES - 1}, 1)"
    window_expr = f"substring(CAST(text AS BINARY), 1 + pmod(hash(lot, draw), {n_offsets}), {WINDOW_BYTES})"
    windows_expr = (
        f"transform(sequence(1, {WINDOWS_PER_TRAINING_TEXT}), draw -> {window_expr})"
    )
    # Downsample each language by hash to slightly above its quota, to bound the partition size when ranking.
    sample = (
        labelled.join(broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang")
        .filter(f"pmod(lot, texts) < {quota + quota // 10 + 20}")
        .selectExpr("lang", "lot", f"{windows_expr} AS some")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("place") <= quota)
        .select("lang", explode("some").alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    classes = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = flatten_bytes(sample["window"].combine_chunks())
    network = train(
        build_padded_windows(data, offsets[:-1], np.diff(offsets)),
        classes.indices.to_numpy(),
        steps,
    )
    return LanguageClassifier(tuple(classes.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return doc_id, the most likely language `lang_pred` and its probability `score` for each row.

    The full text is split into windows, whose probabilities are averaged, weighted by byte count. Ties go to
    the alphabetically first language. The prediction is `und` with score 0 if the text is null or has no
    letters, or if the classifier has no languages. Predictions depend only on the text, so ids may be null or
    duplicated and other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(
        "doc_id", when(_has_letter(), col("text")).otherwise("").alias("text")
    )
    schema = f"doc_id {column_type(docs, 'doc_id')}, lang_pred string, score double"
    return texts.mapInArrow(partial(_classify_batches, classifier=classifier), schema)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _classify_batches(
    batches: Iterator[pa.RecordBatch], classifier: LanguageClassifier
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *classifier.languages])
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        probabilities = np.zeros((len(block), len(labels)))
        if classifier.network:
            probabilities[:, 1:] = _mean_probabilities(
                block["text"], classifier.network
            )
        best_class = probabilities.argmax(axis=1)
        score = probabilities.max(axis=1).clip(0, 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "lang_pred": labels.take(best_class),
                "score": score,
            }
        )


def _mean_probabilities(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // STRIDE)
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[text_idx] + STRIDE * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    remaining = offsets[text_idx + 1] - starts
    weights = np.minimum(remaining, STRIDE) / lengths[text_idx]
    probabilities = np.empty((len(text_idx), len(network.output_bias)))
    for batch_start in range(0, len(text_idx), _WINDOWS_AT_ONCE):
        batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
        probabilities[batch] = network.probabilities(
            build_padded_windows(data, starts[batch], remaining[batch])
        )
    means = np.zeros((len(texts), probabilities.shape[1]))
    means[n_windows > 0] = np.add.reduceat(
        probabilities * weights[:, None], np.flatnonzero(run_start_mask(text_idx))
    )
    return means
