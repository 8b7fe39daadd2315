import math
import random
from collections import Counter
from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest

from stowledger.llm.mixing import Recipe, mixture_schedule, solve_exponent
from tests.support.compare import create_df, collect_sorted_rows

SIZES = np.array([100, 1_000, 20_000])
COUNTS = np.array([2, 1, 1])
RNG = random.Random(11)
DOCS = [
    (doc_id, RNG.choice(["web"] * 17 + ["books"] * 2 + [None]), RNG.randint(0, 40))
    for doc_id in range(1500)
]
RECIPE = Recipe(
    target_entropy=0.9,
    max_epochs=5,
    budget=25_000,
    block_tokens=500,
    token_column="tokens",
)


def weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent @ COUNTS)


def run_mixture_schedule(spark, recipe: Recipe, partitions: int) -> list[tuple]:
    docs_df = create_df(
        spark, DOCS, "doc_id BIGINT, source STRING, tokens INT"
    ).selectExpr("*", "'' AS text")
    return collect_sorted_rows(
        mixture_schedule(docs_df.repartition(partitions), recipe)
    )


@pytest.fixture(scope="module")
def draws(spark):
    return run_mixture_schedule(spark, RECIPE, partitions=5)


def test_exponent_meets_target_entropy():
    source_weights = weights(
        solve_exponent(
            SIZES, COUNTS, 21_200, Recipe(target_entropy=0.8, max_epochs=1000)
        )
    )
    assert -(source_weights * np.log(source_weights)) @ COUNTS == pytest.approx(
        0.8 * math.log(4)
    )


def test_max_epochs_overrides_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, COUNTS, 21_200, Recipe(target_entropy=1, max_epochs=3))
    )
    assert (21_200 * source_weights / SIZES).max() == pytest.approx(3)


def test_balanced_corpus_is_not_reweighted_and_infeasible_budget_raises():
    assert solve_exponent(np.array([90, 110]), np.array([3, 3]), 600, Recipe()) == 1
    with pytest.raises(ValueError, match="cannot fill"):
        solve_exponent(SIZES, COUNTS, 10**6, Recipe())


@pytest.mark.parametrize("source", ["web", "books", None])
def test_each_source_meets_token_quota_and_samples_documents_evenly(draws, source):
    token_totals = Counter()
    for _, name, tokens in DOCS:
        token_totals[name] += tokens
    source_draws = sorted(
        (draw for draw in draws if draw[1] == source), key=lambda draw: draw[-1]
    )
    doc_ids, _, tokens, exponents, source_weights, epochs, blocks, positions = zip(
        *source_draws
    )
    assert source_weights[0] == pytest.approx(
        token_totals[source] ** exponents[0]
        / sum(t ** exponents[0] for t in token_totals.values())
    )
    quota = round(source_weights[0] * RECIPE.budget)
    assert abs(sum(tokens) - quota) <= 20
    assert np.array(positions) * quota == pytest.approx(np.cumsum(tokens) - tokens)

    draw_counts = [
        doc_ids.count(doc_id) for doc_id, name, size in DOCS if name == source and size
    ]
    assert max(draw_counts) - min(draw_counts) <= 1 and list(epochs) == sorted(epochs)
    assert len(list(groupby(zip(epochs, blocks)))) == len(
        set(zip(epochs, blocks))
    ), "a block is read in one go"


def test_blocks_are_reshuffled_each_epoch(draws):
    sorted_draws = sorted(
        (draw for draw in draws if draw[1] is None), key=lambda draw: draw[-1]
    )
    first_epoch, second_epoch = (
        [draw[6] for draw in sorted_draws if draw[5] == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_schedule_depends_on_seed_but_not_partitioning(spark, draws):
    assert run_mixture_schedule(spark, RECIPE, partitions=1) == draws
    assert run_mixture_schedule(spark, replace(RECIPE, seed=1), partitions=5) != draws
