from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.rows import physical_plan
from tillhouse.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    fit_budget,
    apply_mix,
    plan_mix,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 2 * sizes[source]
            )
    return targets


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(histogram, budget_fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, seed=1)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*[range(count + 1) for count in counts])
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate_across_lengths():
    lengths = np.arange(1, 5001)
    counts = np.full(5000, 1_000_000)
    budget = int(lengths @ counts) * 3 // 10 + 7
    selected = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected == budget and np.abs(selected / counts - 0.3).max() < 0.01


@pytest.mark.parametrize(("repeats", "text_shuffles"), [(3, 1), (30_000, 2)])
def test_texts_are_reshuffled_only_when_heavily_duplicated(
    shuffling, repeats, text_shuffles
):
    docs = shuffling.range(repeats).selectExpr(
        "id DIV 1000000 AS doc_id", "'a b' AS text", "'only' AS source"
    )
    result = apply_mix(
        docs, MixConfig(assign_cyclic_weights(docs, [1]), budget=4 / 3, max_epochs=2)
    )
    plan = physical_plan(result)
    assert plan[: plan.index("Range (")].count("Exchange") == text_shuffles
    assert result.count() == repeats * 4 // 3


def test_excludes_sources_without_finite_positive_weight(spark):
    weights = [
        ("good", 1.0),
        ("zero", 0.0),
        ("negative", -1.0),
        ("null", None),
        ("nan", np.nan),
        ("infinite", np.inf),
    ]
    rows = [(doc_id, "a b", source) for source, _ in weights for doc_id in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    config = MixConfig(
        spark.createDataFrame(weights, "source string, weight double"), budget=0.1
    )
    assert Counter(row.source for row in apply_mix(docs, config).collect()) == {
        "good": 6
    }


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(-1, 1), (np.nan, 1), (np.inf, 1), (1, 0), (1, 1.5)]
)
def test_rejects_invalid_budget_or_max_epochs(spark, budget, max_epochs):
    with pytest.raises(ValueError, match="A mix needs"):
        MixConfig(spark.sql("SELECT 'a' AS source, 1 AS weight"), budget, max_epochs)
