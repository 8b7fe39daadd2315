"""Source mixing: temperature sampling sets the target weights, and documents are sampled from shuffled blocks."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    try_divide,
    xxhash64,
)

from stowledger.llm.corpus import Corpus
from stowledger.llm.hot_keys import salted_lookup
from stowledger.llm.staging import stored, workspace
from stowledger.operators.ordered import with_running_totals

SCHEDULE_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class Recipe:
    """Data mixture configuration. A source's weight is proportional to its token share raised to an exponent.

    The exponent ranges from 0 (uniform weights) to 1 (the corpus's original proportions). It is the largest value
    at which the weights reach `target_entropy`, given as a fraction of the entropy of uniform weights, and is
    raised if necessary so that no source is read more than `max_epochs` times.

    `budget` is the number of tokens to sample and defaults to the corpus total. Tokens are whitespace-separated
    words, unless `token_column` names a column of precomputed token counts.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 250_000
    token_column: str | None = None
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_tokens must be positive, and budget not negative"
            )


def mixture_schedule(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Sample documents so that each `source` contributes its weighted share of the token budget.

    Each source's documents are hashed into blocks of up to roughly `block_tokens` tokens. Blocks are reshuffled
    every epoch and read until the source's quota is reached; a document is sampled if its midpoint falls within
    the quota. Quotas are therefore met to within half a document, and no document repeats until all others in
    its source have been sampled. The result does not depend on input partitioning.

    Returns one row per sample: doc_id, source, n_tokens, exponent, the source's weight, epoch (zero-based), block
    and `position`, the fraction of the quota already consumed. Sorting by position interleaves the sources evenly.

    Null is treated as its own source. Documents without tokens, such as null and empty texts, are never sampled.
    Raises `ValueError` if the budget cannot be met within `max_epochs`. See `Corpus` for how edge-case rows
    are handled.
    """
    corpus = Corpus.of(docs)
    return corpus.with_ids(_schedule(corpus, recipe))


def mix_sources(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Return the rows of `docs` sampled by `mixture_schedule`.

    The schedule columns are appended and replace any input columns of the same name.
    """
    corpus = Corpus.of(docs)
    sampled_df = corpus.rows.join(_schedule(corpus, recipe), "serial")
    input_fields = col("original").dropFields(*SCHEDULE_COLUMNS).alias("own")
    return sampled_df.select(input_fields, *SCHEDULE_COLUMNS).select(
        "own.*", *SCHEDULE_COLUMNS
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, recipe: Recipe
) -> float:
    """Solve for the recipe's exponent by bisection, given `counts[i]` sources of `sizes[i]` tokens each."""
    if budget > recipe.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{recipe.max_epochs} epochs cannot fill a budget of {budget} tokens"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < recipe.target_entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= recipe.max_epochs

    return max(
        _turning_point(is_below_target_entropy), _turning_point(is_within_max_epochs)
    )


def _turning_point(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest value in [0, 1] that satisfies `predicate`. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _schedule(corpus: Corpus, recipe: Recipe) -> DataFrame:
    original = col("original")
    tokens = (
        original[recipe.token_column]
        if recipe.token_column
        else regexp_count(original["text"], lit(r"\S+"))
    )
    with workspace(corpus.rows.sparkSession, "mixing") as store:
        doc_sizes = corpus.rows.select(
            "serial",
            original["source"].alias("source"),
            tokens.cast("long").alias("n_tokens"),
        )
        doc_sizes = store(doc_sizes).filter("n_tokens > 0")
        sources = store(
            doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
        )
        n_blocks = (
            sources.agg(F.max("source_tokens")).first()[0] or 0
        ) // recipe.block_tokens + 1
        seed = lit(recipe.seed)
        doc_epochs = (
            salted_lookup(
                doc_sizes, _quotas(sources, recipe).filter("quota > 0"), "source"
            )
            .withColumn(
                "epoch", expr("explode(sequence(0, (quota - 1) DIV source_tokens))")
            )
            .withColumn("block", pmod(xxhash64(seed, "serial"), lit(n_blocks)))
            .withColumn("turn_of_block", xxhash64(seed, "source", "epoch", "block"))
            .withColumn("turn_in_block", xxhash64(seed, "serial", "epoch"))
        )
        sort_keys = ["epoch", "turn_of_block", "block", "turn_in_block", "serial"]
        sampled_df = (
            with_running_totals(doc_epochs, ["source"], sort_keys, tokens="n_tokens")
            .filter("2 * running_tokens - n_tokens <= 2 * quota")
            .withColumn("position", expr("(running_tokens - n_tokens) / quota"))
        )
        return stored(
            sampled_df.select("serial", "source", *SCHEDULE_COLUMNS), "mixture"
        )


def _quotas(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add the exponent, weight and token quota columns for each source."""
    # Collect only the distinct source sizes. T tokens give fewer than sqrt(2T) of them, regardless of source count.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(sizes @ counts) if recipe.budget is None else recipe.budget
    exponent = solve_exponent(sizes, counts, budget, recipe) if len(sizes) else 1.0
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(sizes**exponent @ counts))
    )
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )
