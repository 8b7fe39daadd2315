"""Detect training documents that contain benchmark text, which would inflate a model's evaluation score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, expr, sort_array, struct

from stowledger.llm.corpus import Corpus
from stowledger.llm.positional_index import PositionalIndex
from stowledger.llm.staging import stored
from stowledger.sources.scratch import temporary_folder

WINDOW_WORDS = 13
MIN_PERCENT_HIT = 5

_MATCHED_WORD_COUNT_SQL = """
    aggregate(
        matches,
        named_struct('words', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
            'reach', greatest(span.end, seen.reach)),
        seen -> seen.words)
"""


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_percent: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items (item_id, text).

    Builds a `PositionalIndex` of the documents and searches it for every n-gram of `window` words in each item.
    Shorter items are matched in full. A positive `slop` also matches n-grams with inserted words.

    Returns doc_id, n_words, `matches` (sorted word spans), `item_ids` (sorted), `n_hit` (words covered by any
    match) and `contaminated` (true if `n_hit` is nonzero and at least `min_percent` percent of the words).

    Null or empty text has no words and is never contaminated. Items without words match nothing. Duplicate item IDs
    are listed once; items with a null ID count toward `n_hit` but are not listed. See `Corpus` for edge cases.
    """
    corpus = Corpus.of(docs)
    return corpus.with_ids(
        _compute_contamination(corpus, benchmark, window, slop, min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_percent: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Return the rows of `docs` that `contamination` does not flag."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _compute_contamination(corpus, benchmark, window, slop, min_percent).filter(
            "contaminated"
        )
    )


def contamination_from_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_percent: int = MIN_PERCENT_HIT,
) -> DataFrame:
    """Compute `contamination` keyed by serial, using a prebuilt index that can be reused across benchmarks."""
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("serial")
        .agg(
            collect_set(struct("start", "end")).alias("matches"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        index.word_counts()
        .join(hits, "serial", "left")
        .withColumns(
            {
                name: coalesce(sort_array(name), array())
                for name in ("matches", "item_ids")
            }
        )
        .withColumn("n_hit", expr(_MATCHED_WORD_COUNT_SQL))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _compute_contamination(
    corpus: Corpus, benchmark: DataFrame, window: int, slop: int, min_percent: int
) -> DataFrame:
    with temporary_folder(benchmark.sparkSession, "positional-index") as temp_dir:
        index = PositionalIndex.build(corpus.texts, f"{temp_dir}/segments")
        return stored(
            contamination_from_index(index, benchmark, window, slop, min_percent),
            "contamination",
        )
