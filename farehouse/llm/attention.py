"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018), in NumPy."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import (
    rebatch_texts,
    hash_strings,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    split_words,
    to_bytes,
)
from farehouse.llm.training import Adam, Weights, minibatches, sigmoid

PASSAGE_WORDS = 128
WORD_HASH_BUCKETS = 128
NUM_STATS = 5
NUM_FEATURES = 256 + WORD_HASH_BUCKETS + NUM_STATS
HIDDEN_DIM = 32
GATE_DIM = 16


class Activations(NamedTuple):
    """Forward pass outputs. The first four have one row per passage, the rest one per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention:
    """Scores a document from the attention-weighted mean of its encoded passages.

    Labels are document-level only; the model learns which passages determine them.
    """

    def __init__(self, random: np.random.Generator):
        def init_normal(std: float, *shape: int) -> np.ndarray:
            return random.normal(0, std, shape).astype(np.float32)

        self.weights: Weights = {
            "encoder": init_normal(0.05, NUM_FEATURES, HIDDEN_DIM),
            "encoder_bias": np.zeros(HIDDEN_DIM, np.float32),
            "content": init_normal(0.2, HIDDEN_DIM, GATE_DIM),
            "gate": init_normal(0.2, HIDDEN_DIM, GATE_DIM),
            "attention": init_normal(0.2, GATE_DIM),
            "output": np.zeros(HIDDEN_DIM, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = 0
    ) -> "GatedAttention":
        """Train a model by minimising cross-entropy with minibatch gradient descent."""
        rng = np.random.default_rng(seed)
        model = cls(rng)
        bags = [
            features[start:stop].astype(np.float16)
            for features, offsets in map(describe_passages, rebatch_texts([texts]))
            for start, stop in pairwise(offsets)
        ]
        batches = minibatches(
            len(labels), size=32, epochs=8, least_steps=800, random=rng
        )
        optimiser = Adam(model.weights, rate=0.01, steps=len(batches), decay=0.02)
        for batch_indices in batches:
            features = np.concatenate(
                [bags[i] for i in batch_indices], dtype=np.float32
            )
            offsets = sizes_to_offsets([len(bags[i]) for i in batch_indices])
            optimiser.update(model.gradients(features, offsets, labels[batch_indices]))
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Nulls are treated as empty strings."""
        return self.forward(*describe_passages(texts)).scores

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        """Run a forward pass. Document ``i`` spans passages ``offsets[i]:offsets[i + 1]``."""
        weights = self.weights
        starts = offsets[:-1]
        doc_indices = parent_indices(offsets)
        encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[doc_indices]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, starts)[doc_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradient of the mean document cross-entropy with respect to each weight."""
        weights = self.weights
        doc_indices = parent_indices(offsets)
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        grad_output = (scores - labels) / len(labels)
        weighted_grad = attention * grad_output[doc_indices]
        grad_attn_logits = weighted_grad * (
            (encoded - pooled[doc_indices]) @ weights["output"]
        )
        grad_product = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_grad, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attn_logits @ (content * gate),
            "output": grad_output @ pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and each text's offsets into it.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; an empty text yields
    one empty passage. The features are byte and hashed word frequencies, passage length, mean word
    length and word repetition rates.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    offsets = sizes_to_offsets(passage_counts)
    doc_indices = parent_indices(offsets)
    starts = (
        words.offsets[doc_indices]
        + local_indices(offsets)
        * word_counts[doc_indices]
        // passage_counts[doc_indices]
    )
    word_bounds = np.append(starts, words.offsets[-1])

    data, word_offsets = to_bytes(words.flat)
    byte_bounds = word_offsets[word_bounds]
    vocabulary, word_ids = words.coded()
    buckets = (hash_strings(vocabulary) % WORD_HASH_BUCKETS).astype(np.int64)[word_ids]

    passage_indices = parent_indices(word_bounds)
    sizes = np.diff(word_bounds)
    keys = passage_indices * len(vocabulary) + word_ids
    inv_sizes = 1 / np.maximum(sizes, 1)

    def compute_adjacent_repeat_rate(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                passage_indices[1:][values[1:] == values[:-1]], minlength=len(sizes)
            )
            * inv_sizes
        )

    features = [
        _sqrt_histograms(data, byte_bounds, 256),
        _sqrt_histograms(buckets, word_bounds, WORD_HASH_BUCKETS),
        np.log((sizes + 1) / PASSAGE_WORDS),
        4 / np.sqrt(sizes + 1),
        np.log((np.diff(byte_bounds) * inv_sizes + 1) / 6),
        compute_adjacent_repeat_rate(keys),
        compute_adjacent_repeat_rate(np.sort(keys)),
    ]
    return np.column_stack(features), offsets


def _sqrt_histograms(
    values: np.ndarray, bounds: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return each passage's normalized histogram, square-rooted to upweight rare values."""
    num_passages = len(bounds) - 1
    counts = np.bincount(
        parent_indices(bounds) * num_bins + values, minlength=num_passages * num_bins
    )
    return np.sqrt(
        counts.reshape(num_passages, num_bins) / np.maximum(np.diff(bounds), 1)[:, None]
    )
