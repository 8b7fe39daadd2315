"""Score document toxicity with a weighted lexicon, and train that lexicon from labelled data."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from stowledger.functions.columns import aliased_exprs
from stowledger.llm.arrays import iter_text_blocks
from stowledger.llm.lexicon import (
    STARTER_LEXICON,
    WILDCARD,
    Lexicon,
    normalize_and_tokenize,
    length_scale,
    logistic,
)
from stowledger.llm.staging import broadcast_if_small, workspace

THRESHOLD = 0.5
MAX_LEARNED_TERMS = 5_000
MAX_EXAMPLES = 100_000
STEM_LETTERS = 5
# A learned term must follow this many distinct words in toxic texts, so duplicate texts cannot inflate its support.
MIN_CONTEXTS = 3

_BLOCK_BYTES = 8 * 2**20
_ASSESSMENT_TYPE = (
    "struct<score: double, n_words: bigint, n_hits: bigint, terms: array<string>>"
)
_FIT_STEPS = 400
_STEP_SIZE = 1.0
_PULL_TO_PRIOR = 0.01
_MAX_BIAS = -1.0


def toxicity_scores(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return doc_id, a `score` from 0 to 1, n_words, n_hits and the sorted matching `terms` for each row.

    The score depends only on the full text, so ids may be null or duplicated and other columns are ignored.
    A null or empty text has no hits and gets the lowest score. Empty input produces empty output.
    """
    return docs.select("doc_id", _score_text(lexicon).alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose score from `toxicity_scores` is below the threshold."""
    return docs.filter(_score_text(lexicon)["score"] < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = STARTER_LEXICON,
    max_terms: int = MAX_LEARNED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend and reweight a lexicon from labels (doc_id, toxic: 0 or 1). The texts may be in any language.

    Spark counts the words and stems of all labelled texts, and up to `max_terms` terms that indicate toxicity
    are added to the lexicon. The weights are then fitted by logistic regression on a hash sample of at most
    `max_examples` labelled texts; their hits are collected to the driver, but not the texts themselves.
    Weights are non-negative, and a text without hits always scores below 0.5.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic. The prior is
    returned if either class has no examples.
    """
    deduplicated_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    with workspace(docs.sparkSession, "toxicity") as materialize:
        labelled = docs.select("doc_id", _valid_text().alias("text")).join(
            broadcast_if_small(materialize(deduplicated_labels)), "doc_id"
        )
        labelled = materialize(
            labelled.select("text", "toxic", xxhash64("doc_id", "text").alias("lot"))
        )
        n_texts, n_toxic = labelled.agg(count("*"), count_if("toxic")).first()
        if n_toxic in (0, n_texts):
            return prior
        prior_matcher = prior.matcher()
        candidate_terms = _select_discriminative_terms(
            labelled, n_toxic / n_texts, max_terms
        )
        new_terms = {
            term: 0.0
            for term in candidate_terms
            if not prior_matcher.hits(normalize_and_tokenize(term))
        }
        untrained = Lexicon(
            {**prior.weights, **new_terms}, prior.exceptions, prior.bias
        )
        sample = labelled.filter(pmod("lot", lit(n_texts)) < max_examples).mapInArrow(
            partial(_build_training_examples, lexicon=untrained),
            "lot bigint, toxic boolean, n_words bigint, terms array<int>, counts array<int>",
        )
        return _fit_weights(
            untrained, sample.orderBy("lot").limit(max_examples).toArrow()
        )


def _valid_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit(""))


def _score_text(lexicon: Lexicon) -> Column:
    @arrow_udf(_ASSESSMENT_TYPE)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = lexicon.matcher()
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        for texts in batches:
            n_words, hits = [], []
            for words in (normalize_and_tokenize(text.as_py()) for text in texts):
                n_words.append(len(words))
                hits.append(matcher.hits(words))
            weight_sums = np.array(
                [sum(weights[term_id] for term_id in doc_hits) for doc_hits in hits],
                float,
            )
            fields = {
                "score": pa.array(
                    logistic(
                        lexicon.bias + weight_sums / length_scale(np.array(n_words))
                    )
                ),
                "n_words": pa.array(n_words, pa.int64()),
                "n_hits": pa.array(map(len, hits), pa.int64()),
                "terms": pa.array(
                    [
                        sorted({terms[term_id] for term_id in doc_hits})
                        for doc_hits in hits
                    ],
                    pa.list_(pa.string()),
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return score_batches(_valid_text())


def _select_discriminative_terms(
    labelled: DataFrame, toxic_fraction: float, max_terms: int
) -> list[str]:
    """Return terms whose toxicity rate is well above the base rate, favouring those seen in the most contexts."""
    counts = labelled.mapInArrow(
        _count_terms, "term string, texts bigint, toxic bigint, contexts bigint"
    )
    top_terms = (
        counts.groupBy("term")
        .agg(
            *aliased_exprs(
                toxic="sum(toxic)",
                purity="sum(toxic) / sum(texts)",
                contexts="bit_count(bit_or(contexts))",
            )
        )
        .filter(
            f"least(toxic, contexts) >= {MIN_CONTEXTS} AND purity >= {(1 + toxic_fraction) / 2}"
        )
        .orderBy(expr("least(toxic, contexts) * purity").desc(), desc("toxic"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the text count, toxic text count and context bitmask for each term in each block.

    The bitmask has one hashed bit for each word that directly precedes the term in a toxic text.
    """
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        text_counts, toxic_counts, context_masks = (
            Counter(),
            Counter(),
            defaultdict(int),
        )
        for text, is_toxic in zip(
            block["text"].to_pylist(), block["toxic"].to_pylist()
        ):
            words = normalize_and_tokenize(text)
            stems = {
                word: word[:STEM_LETTERS] + WILDCARD
                for word in set(words)
                if len(word) >= STEM_LETTERS
            }
            terms = {*words, *stems.values()}
            text_counts.update(terms)
            if is_toxic:
                toxic_counts.update(terms)
                for previous_word, word in pairwise(["", *words]):
                    bit = 1 << crc32(previous_word.encode()) % 63
                    context_masks[word] |= bit
                    context_masks[stems.get(word, word)] |= bit
        term_stats = {
            "texts": text_counts,
            "toxic": toxic_counts,
            "contexts": context_masks,
        }
        columns = {
            name: pa.array([stat.get(term, 0) for term in text_counts], pa.int64())
            for name, stat in term_stats.items()
        }
        yield pa.record_batch(
            {"term": pa.array(list(text_counts), pa.string()), **columns}
        )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = lexicon.matcher()
    for batch in filter(len, batches):
        tokenized_texts = (
            normalize_and_tokenize(text.as_py()) for text in batch["text"]
        )
        n_words, hits = zip(
            *((len(words), Counter(matcher.hits(words))) for words in tokenized_texts)
        )
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "toxic": batch["toxic"],
                "n_words": pa.array(n_words, pa.int64()),
                "terms": pa.array(
                    [list(doc_hits) for doc_hits in hits], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [list(doc_hits.values()) for doc_hits in hits], pa.list_(pa.int32())
                ),
            }
        )


def _fit_weights(lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit weights and bias by projected AdaGrad on the logistic loss, L2-regularized towards the current values."""
    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    example_ids = terms.value_parent_indices().to_numpy()
    term_ids = terms.flatten().to_numpy()
    feature_values = (
        counts.flatten().to_numpy()
        / length_scale(examples["n_words"].to_numpy())[example_ids]
    )
    labels = examples["toxic"].to_numpy()
    prior = np.array([*lexicon.weights.values(), lexicon.bias])
    lower_bounds = np.zeros_like(prior)
    upper_bounds = np.full_like(prior, np.inf)
    lower_bounds[-1], upper_bounds[-1] = lexicon.bias, _MAX_BIAS
    params, squared_grad_sum = prior, np.full_like(prior, 1e-9)
    for _ in range(_FIT_STEPS):
        error = (
            logistic(
                params[-1]
                + np.bincount(
                    example_ids, params[term_ids] * feature_values, len(labels)
                )
            )
            - labels
        )
        gradient = np.append(
            np.bincount(term_ids, error[example_ids] * feature_values, len(prior) - 1),
            error.sum(),
        )
        gradient += _PULL_TO_PRIOR * (params - prior)
        squared_grad_sum += gradient**2
        params = np.clip(
            params - _STEP_SIZE * gradient / np.sqrt(squared_grad_sum),
            lower_bounds,
            upper_bounds,
        )
    weights = {
        name: float(weight)
        for name, weight in zip(lexicon.weights, params)
        if weight > 0
    }
    return Lexicon(weights, lexicon.exceptions, float(params[-1]))
