"""Test mix targets against a reference, and that rounding preserves inclusion probabilities."""

from random import Random

import numpy as np
import pytest

from farehouse.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    pivotal_round,
    plan_mix,
)
from farehouse.llm.queries import source_mix
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)


def create_weights_df(spark, weights: dict):
    return create_local_df(spark, weights.items(), "source string, weight double")


def compute_capped_targets(sizes: dict, weights: dict, word_budget: float) -> dict:
    """Allocate words by weight, cap each source at twice its size, and redistribute the excess."""
    targets = {
        name: word_budget * weights[name] / sum(weights[n] for n in sizes)
        for name in sizes
    }
    capped = {
        name: 2 * size for name, size in sizes.items() if targets[name] > 2 * size
    }
    uncapped = {name: size for name, size in sizes.items() if name not in capped}
    return (
        capped
        | compute_capped_targets(uncapped, weights, word_budget - sum(capped.values()))
        if capped
        else targets
    )


def test_rounding_preserves_total_and_inclusion_probabilities():
    sizes = np.array([50, 20, 7, 7, 1])
    probabilities = np.array([0.1, 0.9, 0.5, 0.3, 0.7])
    masses = (sizes * probabilities).tolist()
    outcomes = []
    for draws in np.random.default_rng(0).random((20_000, len(sizes))):
        selected, residuals = pivotal_round(sizes.tolist(), masses, draws.tolist())
        assert np.count_nonzero(residuals) <= 1
        outcomes.append(selected + residuals / sizes)
    assert np.allclose(np.array(outcomes) @ sizes, sum(masses))
    assert np.mean(outcomes, axis=0) == pytest.approx(probabilities, abs=0.01)


def test_multilevel_rounding_is_within_one_document_of_each_target(spark):
    rng = Random(0)
    sources = ["hot"] * 6 + ["small", None]
    rows = [
        (n, "w " * rng.randint(1, 40), "en", rng.choice(sources)) for n in range(4_000)
    ]
    docs = documents(spark, rows)
    weights_df = create_weights_df(spark, {"hot": 2, "small": 1, None: 50})
    plan_df = plan_mix(docs, weights_df, scale=0.8, fan_in=16)
    plan_pdf = (
        plan_df.toPandas().fillna({"source": "none"}).eval("taken = copies * size")
    )
    totals = plan_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    sizes = totals["size"].to_dict()
    weights = {"hot": 2, "small": 1, "none": 50}
    targets = compute_capped_targets(sizes, weights, 0.8 * sum(sizes.values()))
    assert totals.target.to_dict() == pytest.approx(targets)
    assert (totals.taken - totals.target).abs().max() < 40

    hot_pdf = plan_pdf[plan_pdf.source == "hot"]
    sampling_rate = totals.target["hot"] / sizes["hot"]
    rates_by_length = hot_pdf.groupby(hot_pdf["size"] > 20).copies.mean().tolist()
    assert rates_by_length == pytest.approx([sampling_rate] * 2, abs=0.04)
    copies = values(plan_df, "doc_id", "copies")
    repartitioned_plan_df = plan_mix(
        docs.repartition(5), weights_df, scale=0.8, fan_in=16
    )
    assert values(repartitioned_plan_df, "doc_id", "copies") == copies
    assert (
        values(plan_mix(docs, weights_df, scale=0.8, seed=1), "doc_id", "copies")
        != copies
    )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "a b", None, "unweighted"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    plan_df = plan_mix(docs, create_weights_df(spark, {"web": 1, "absent": 9}), scale=5)
    assert values(plan_df, "size") == [0, 0, 0, 1, 1, 2, 2, 2, 7, 150_000]
    mixed_df = apply_mix(docs, plan_df)
    assert values(mixed_df, "doc_id") == [None] * 2 + sorted([3, 3, 4, 5, 6, 7] * 2)
    assert mixed_df.columns == docs.columns
    assert_columns_preserved(mixed_df)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "😀", None]
    docs = documents(spark, [(0, "", "en", source) for source in reversed(sources)])
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, (3, 1, 2, 3, 1))
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1, 2)))).collect()
        == []
    )


def test_sample_mix_meets_targets(spark, sample_folder):
    mix_pdf = source_mix(spark, sample_folder).toPandas()
    by_source = mix_pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(sorted(sizes))}
    targets = compute_capped_targets(sizes, weights, 1.5 * sum(sizes.values()))
    assert len(mix_pdf) == 1_000 and by_source.source_size.max().to_dict() == sizes
    assert by_source.target.max().to_dict() == pytest.approx(targets)
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs() < by_source["size"].max()
    ).all()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
