"""Shared utilities for the text classifiers: training data sampling, an optimiser, and scoring."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from farehouse.llm.arrays import rebatch_texts
from farehouse.llm.shipping import ship_library
from farehouse.operators.frames import materialize

Weights = dict[str, np.ndarray]


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Null is treated as empty."""


Model = TypeVar("Model", bound=TextModel)


@dataclass(frozen=True)
class SampleLimit:
    """Row and byte limits on the training sample. Documents are never truncated."""

    rows: int = 20_000
    text_bytes: int = 48_000_000


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Array, np.ndarray], Model],
    sample_limit: SampleLimit,
) -> Model:
    """Run ``fit(texts, labels)`` in a single task on a random sample of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and 1
    takes precedence if a document has both. The sample and its order depend only on ids and texts,
    so runs are reproducible.
    """
    ship_library(docs.sparkSession)
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        clean_labels(labels)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(sample_limit.rows)
    )
    examples = materialize(
        docs.select("doc_id", coalesce(make_valid_utf8("text"), lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    bytes_before = F.sum("size").over(Window.orderBy(id_hash, "doc_id")) - col("size")
    within_limit = (
        examples.select("doc_id", octet_length("text").alias("size"))
        .withColumn("bytes_before", bytes_before)
        .filter(col("bytes_before") < sample_limit.text_bytes)
    )
    sample = examples.join(broadcast(within_limit), "doc_id", "left_semi")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [pickle.dumps(fit(*_deduplicate_examples(batches)))]}
        )

    sorted_sample = sample.repartition(1).sortWithinPartitions(id_hash, "doc_id")
    model_rows = sorted_sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(*_deduplicate_examples([]))
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop invalid labels and return one binary ``label`` per ``doc_id``."""
    label = col("label").try_cast("double")
    valid_labels = labels.filter(label.isin(0, 1) & col("doc_id").isNotNull())
    return valid_labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def _deduplicate_examples(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct texts and their labels, so that duplicates can't dominate training."""
    label_by_text: dict[bytes, int] = {}
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        label_by_text.update(zip(texts, batch["label"].to_pylist(), strict=True))
    texts = pa.array(label_by_text.keys(), pa.large_binary()).view(pa.large_string())
    return texts, np.array(list(label_by_text.values()), np.float32)


def score_column(
    spark: SparkSession, model: TextModel, text_col: str = "text"
) -> Column:
    """Return a column that scores each full text. The model has a fixed size and is broadcast."""
    ship_library(spark)
    model_broadcast = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            yield pa.array(model_broadcast.value.score(texts).astype(np.float64))

    return score(make_valid_utf8(text_col))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minibatches(
    num_examples: int,
    size: int,
    epochs: int,
    least_steps: int,
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Return shuffled batches of example indices, adding epochs if needed to reach ``least_steps``."""
    if not num_examples:
        return []
    steps_per_epoch = -(-num_examples // size)
    epochs = max(epochs, -(-least_steps // steps_per_epoch))
    permutations = (random.permutation(num_examples) for _ in range(epochs))
    return [
        batch
        for indices in permutations
        for batch in np.array_split(indices, steps_per_epoch)
    ]


class Adam:
    """AdamW optimiser whose learning rate decays linearly to zero over ``steps`` updates."""

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.decay = decay
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.done = 0

    def update(self, gradients: Weights) -> None:
        rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            first_moment = self.means[name] / (1 - 0.9**self.done)
            rms = np.sqrt(self.squares[name] / (1 - 0.999**self.done)) + 1e-8
            self.weights[name] -= rate * (
                first_moment / rms + self.decay * self.weights[name]
            )
