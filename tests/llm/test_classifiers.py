"""Tests for the toxicity and quality classifiers: gradients, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from farehouse.llm.attention import GatedAttention, describe_passages
from farehouse.llm.convolution import Convolution, word_slots
from farehouse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from farehouse.llm.queries import quality_scores, read_table, toxicity_scores
from farehouse.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from farehouse.llm.training import SampleLimit, fit_on_sample
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)]


def compute_numerical_gradient(loss_fn, weights: np.ndarray, index: tuple) -> float:
    losses = []
    for step in (1e-3, -2e-3, 1e-3):
        weights[index] += step
        losses.append(loss_fn())
    return (losses[0] - losses[1]) / 2e-3


def cross_entropy(scores: np.ndarray, labels: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels, scores, 1 - scores)))


def assert_gradients(loss_fn, weights: dict, gradients: dict) -> None:
    for name, gradient in gradients.items():
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        numerical_gradient = compute_numerical_gradient(
            loss_fn, weights[name], max_index
        )
        assert gradient[max_index] == pytest.approx(numerical_gradient, rel=0.02)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    model = GatedAttention(rng)
    model.weights = {
        name: rng.normal(0, 0.3, weight.shape) for name, weight in model.weights.items()
    }
    texts = [
        generate_random_text(0, 300) + " !!" * 200,
        "AB " * 200 + generate_random_text(1, 99),
        "",
    ]
    bags = describe_passages(pa.array(texts))
    assert_gradients(
        lambda: cross_entropy(model.forward(*bags).scores, labels),
        model.weights,
        model.gradients(*bags, labels),
    )


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0])
    model = Convolution(rng)
    model.embeddings[1:] = rng.normal(0, 0.3, model.embeddings[1:].shape)
    texts = pa.array([generate_random_text(0, 12), generate_random_text(1, 9)])
    slots, codes_by_text = word_slots(texts)
    gradients, embedding_indices, embedding_gradients = model.gradients(
        [slots[codes] for codes in codes_by_text], labels
    )
    gradients["embeddings"] = np.zeros(model.embeddings.shape)
    np.add.at(gradients["embeddings"], embedding_indices, embedding_gradients)
    weights = model.weights | {"embeddings": model.embeddings}
    assert_gradients(
        lambda: cross_entropy(model.score(texts), labels), weights, gradients
    )


def test_attention_localizes_low_quality_passage_from_document_labels():
    def make_text(n: int) -> str:
        passages = [generate_random_text(10 * n + i, 128) for i in range(8)]
        if n % 2:
            passages[n % 8] = passages[n % 8].upper()
        return " ".join(passages)

    model = GatedAttention.fit(
        pa.array(map(make_text, range(200))), 1 - np.arange(200) % 2
    )
    predictions = model.forward(
        *describe_passages(pa.array([make_text(203), make_text(204)]))
    )
    assert predictions.scores[0] < 0.1 < 0.9 < predictions.scores[1]
    assert predictions.attention[:8].argmax() == 203 % 8


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    def make_text(n: int) -> str:
        words = generate_random_text(n % 7, 20).split()
        rng = Random(n)
        for phrase in ["sour plum"] if n % 2 else ["plum", "sour x"]:
            words.insert(rng.randrange(20), phrase)
        return " ".join(words)

    model = Convolution.fit(
        pa.array(map(make_text, range(4_000))), np.arange(4_000) % 2
    )
    scores = model.score(pa.array(map(make_text, range(4_000, 4_200))))
    assert np.mean((scores > 0.5) == np.arange(200) % 2) > 0.95


def test_detects_single_toxic_word_at_end_of_long_text():
    texts = [
        generate_random_text(n, 40) + " Blargh!" * (n % 5 == 0) for n in range(200)
    ]
    model = Convolution.fit(pa.array(texts), np.arange(200) % 5 == 0)
    long_text = generate_random_text(1, 40) + f" {generate_random_text(2, 40)}" * 4_000
    clean_score, toxic_score = model.score(pa.array([long_text, f"{long_text} blargh"]))
    assert clean_score < 0.3 < toxic_score


def test_distinguishes_single_from_repeated_toxic_word_at_long_range():
    def make_text(n: int) -> str:
        return (
            "blargh " * (n % 8 < 3)
            + generate_random_text(n, 40)
            + " blargh" * (n % 8 < 2)
        )

    model = Convolution.fit(
        pa.array(map(make_text, range(800))), np.arange(800) % 8 < 2
    )
    long_text = "blargh" + f" {generate_random_text(3, 40)}" * 4_000
    single_score, repeated_score = model.score(
        pa.array([long_text, f"{long_text} blargh"])
    )
    assert single_score < 0.3 < repeated_score


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fit_and_score_handle_edge_case_rows(spark, fit, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    labels = [*((n, n % 2) for n in range(9)), (2, 1), (4, None), (4, 7), (None, 1)]
    scored = score(docs, fit(docs, create_local_df(spark, labels, LABELS_SCHEMA)))
    assert_columns_preserved(scored)
    scores = dict(values(scored, "doc_id", "score"))
    assert scored.count() == 10 and all(0 <= value <= 1 for value in scores.values())
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fit_and_score_handle_invalid_utf8(spark, fit, score):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text, 1 AS label"
    )
    assert values(score(docs, fit(docs, docs)), "score")[0] > 0.5


def test_models_fit_without_labels_reject_no_documents(spark):
    docs = documents(spark, [(1, "a text"), (2, None)])
    labels = create_local_df(spark, [], LABELS_SCHEMA)
    assert filter_by_quality(docs, fit_quality_model(docs, labels), 0.3).count() == 2
    model = fit_toxicity_model(docs.limit(0), labels)
    assert values(score_toxicity(docs, model), "score") == pytest.approx(
        [0.05] * 2, abs=0.01
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("bound", "taken"), [(SampleLimit(rows=7), 7), (SampleLimit(50, 45), 5)]
)
def test_sample_is_bounded_and_independent_of_partitioning(spark, bound, taken):
    docs = documents(spark, [(n, f"text {n:5}") for n in range(100)])
    labels = create_local_df(spark, [(n, 1) for n in range(1_000)], LABELS_SCHEMA)
    sample, repartitioned_sample = (
        fit_on_sample(df, labels, lambda texts, _: texts.to_pylist(), bound)
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == taken


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.05, 0.205), None: (0.605, 0.8)}
    rows = [
        (lang, scores_by_lang[lang][label], label)
        for lang in scores_by_lang
        for label in (0, 1)
    ] * 5
    rows = [(n, *row) for n, row in enumerate([*rows, ("rare", 0.2, 1)])]
    scored = create_local_df(
        spark, rows, "doc_id long, lang string, score double, label int"
    )
    thresholds = calibrate_thresholds(scored, scored, default=0.3)
    assert values(thresholds, "lang", "threshold") == [
        (None, 0.61),
        ("de", 0.2),
        ("en", 0.3),
    ]
    flagged = flag_toxic(with_colliding_columns(scored), thresholds, default=0.3)
    assert values(flagged.filter("int(flagged) <> label"), "lang") == ["rare"]
    assert_columns_preserved(flagged)


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.99)],
)
def test_held_out_f1_meets_minimum(spark, data_root, query, label, least_f1):
    folder = str(data_root / "sf0.1")
    labels = read_table(spark, folder, "labels")
    held_out = query(spark, folder).filter("held_out").join(labels, "doc_id")
    f1 = held_out.selectExpr(
        f"2 * sum(predicted * {label}) / sum(predicted + {label})"
    ).first()[0]
    assert f1 >= least_f1


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, sample_folder, tmp_path, query
):
    baseline = query(spark, sample_folder)
    labels = read_table(spark, sample_folder, "labels").join(baseline, "doc_id")
    flipped_labels = (
        f"IF(held_out, 1 - {name}, {name}) AS {name}" for name in ("toxic", "quality")
    )
    labels.selectExpr("doc_id", *flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = read_table(spark, sample_folder, "documents")
    swapped_docs = docs.selectExpr("doc_id", "text", "source AS lang", "lang AS source")
    swapped_docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_scores = dict(values(query(spark, str(tmp_path)), "doc_id", "score"))
    assert actual_scores == pytest.approx(dict(values(baseline, "doc_id", "score")))
