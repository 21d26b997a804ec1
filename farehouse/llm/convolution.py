"""A convolutional text classifier over hashed word embeddings (Kim, 2014), in NumPy."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.arrays import rebatch_texts, hash_strings, splitmix64, split_words
from farehouse.llm.training import Adam, Weights, minibatches, sigmoid

NUM_HASH_BUCKETS = 1 << 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
WORDS_PER_BATCH = 1 << 16

# k-max pooling keeps each filter's top two activations (Kalchbrenner et al., 2014). With plain max
# pooling, a single word that happens to look offensive would count as much as repeated abuse.
POOLING_TOP_K = 2

# A word's embedding is the sum over four hash buckets: two for the full word, to tolerate a single
# hash collision, and two for its prefixes, to generalise to unseen inflections of a known stem.
STEM_LENGTHS = (4, 5)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"

# Bucket 0 is reserved for padding past the end of a text. Its embedding is always zero.
PADDING = 0


class Convolution:
    """Text CNN that scores a text from the top activations of filters one to three words wide.

    Pooling makes the contribution of a single offensive phrase independent of document length.
    """

    def __init__(self, random: np.random.Generator):
        num_filters = len(FILTER_WIDTHS)
        self.embeddings = np.zeros((NUM_HASH_BUCKETS, EMBEDDING_DIM), np.float32)
        self.reach = np.repeat(
            np.arange(MAX_FILTER_WIDTH) < FILTER_WIDTHS[:, None], EMBEDDING_DIM, axis=1
        )
        self.weights: Weights = {
            "filters": (random.normal(0, 0.3, self.reach.shape) * self.reach).astype(
                np.float32
            ),
            "filter_bias": np.zeros(num_filters, np.float32),
            "output": random.normal(0, 0.3, (POOLING_TOP_K, num_filters)).astype(
                np.float32
            ),
            "output_bias": np.full(1, -3, np.float32),
        }

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> "Convolution":
        """Train a model by minimising cross-entropy loss with minibatch gradient descent."""
        random = np.random.default_rng(seed)
        model = cls(random)
        documents = [
            (buckets, token_ids)
            for buckets, token_ids_by_text in map(word_slots, rebatch_texts([texts]))
            for token_ids in token_ids_by_text
        ]
        model._start_from_counts(documents, labels)
        batches = minibatches(
            len(labels), size=16, epochs=3, least_steps=300, random=random
        )
        optimiser = Adam(model.weights, rate=0.02, steps=len(batches))
        for indices in batches:
            batch = [
                buckets[token_ids]
                for buckets, token_ids in (documents[i] for i in indices)
            ]
            gradients, buckets, embedding_gradients = model.gradients(
                batch, labels[indices]
            )
            optimiser.update(gradients)
            model._move_embeddings(buckets, -0.05 * embedding_gradients)
        model.embeddings = model.embeddings.astype(np.float16)
        return model

    def _move_embeddings(self, buckets: np.ndarray, deltas: np.ndarray) -> None:
        """Scatter-add ``deltas`` to the embeddings at ``buckets``.

        ``np.add.at`` is only fast on flat arrays with matching dtypes.
        """
        flat_indices = buckets[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        updates = np.broadcast_to(deltas.astype(np.float32), flat_indices.shape)
        np.add.at(self.embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        self.embeddings[PADDING] = 0

    def _start_from_counts(self, documents: list[tuple], labels: np.ndarray) -> None:
        """Initialise the first embedding dimension and filter to detect predictive words.

        Max pooling backpropagates to only a few words per text, so a randomly initialised model
        overfits long before it finds the rare predictive words. Each bucket is initialised from
        the positive rate of the texts that contain it, with shrinkage to reduce noise.
        """
        doc_counts, positive_counts = np.zeros((2, NUM_HASH_BUCKETS), np.float32)
        for (buckets, token_ids), label in zip(documents, labels, strict=True):
            doc_buckets = buckets[token_ids].ravel()
            doc_counts[doc_buckets] += 1
            positive_counts[doc_buckets] += label
        base_rate = labels.sum() / (len(labels) + 1)
        excess_positives = np.maximum(positive_counts - base_rate * doc_counts, 0) / (
            1 - base_rate
        )
        self.embeddings[:, 0] = (excess_positives / (doc_counts + 2)) ** 2
        self.embeddings[PADDING] = 0
        self.weights["filters"][0, 0] = 1.5
        self.weights["filter_bias"][0] = -0.5
        self.weights["output"][:, 0] = 1.5

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text. Nulls are treated as empty."""
        buckets, token_ids_by_text = word_slots(texts)
        vectors = self._embed(buckets)
        pooled = [self._pool(vectors, token_ids)[0] for token_ids in token_ids_by_text]
        return self._probabilities(
            np.reshape(pooled, (len(texts), POOLING_TOP_K, len(FILTER_WIDTHS)))
        )

    def gradients(
        self, documents: list[np.ndarray], labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return (weight gradients, bucket indices, embedding gradients) for the mean loss.

        Each document is an array of its words' hash buckets, including padding.
        """
        pooled, top_buckets = [], []
        for buckets in documents:
            top_values, offsets = self._pool(
                self._embed(buckets), np.arange(len(buckets))
            )
            pooled.append(top_values)
            top_buckets.append(
                buckets[offsets[..., None] + np.arange(MAX_FILTER_WIDTH)]
            )
        pooled = np.array(pooled)
        top_buckets = np.array(top_buckets)
        grad_logits = (self._probabilities(pooled) - labels) / len(labels)
        grad_conv = grad_logits[:, None, None] * self.weights["output"] * (pooled > 0)
        windows = self._embed(top_buckets).reshape(*pooled.shape, -1)
        grad_windows = grad_conv[..., None] * self.weights["filters"]
        gradients = {
            "filters": (grad_conv[..., None] * windows).sum((0, 1)) * self.reach,
            "filter_bias": grad_conv.sum((0, 1)),
            "output": np.tensordot(grad_logits, pooled, 1),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return (
            gradients,
            top_buckets,
            grad_windows.reshape(*pooled.shape, MAX_FILTER_WIDTH, 1, EMBEDDING_DIM),
        )

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        return self.embeddings.take(np.moveaxis(buckets, -1, 0), axis=0).sum(
            0, dtype=np.float32
        )

    def _pool(
        self, vectors: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations and offsets in ``vectors[token_ids]``."""
        filter_ids = np.arange(len(FILTER_WIDTHS))
        top_values, offsets = [], []
        for start in range(0, len(token_ids) - MAX_FILTER_WIDTH + 1, WORDS_PER_BATCH):
            batch = vectors.take(
                token_ids[start : start + WORDS_PER_BATCH + MAX_FILTER_WIDTH - 1],
                axis=0,
            )
            windows = sliding_window_view(
                batch.ravel(), MAX_FILTER_WIDTH * EMBEDDING_DIM
            )[::EMBEDDING_DIM]
            feature_maps = self.weights["filters"] @ windows.copy().T
            for _ in range(POOLING_TOP_K):
                max_indices = feature_maps.argmax(1)
                top_values.append(
                    feature_maps[filter_ids, max_indices] + self.weights["filter_bias"]
                )
                offsets.append(start + max_indices)
                feature_maps[filter_ids, max_indices] = -np.inf
        top_values = np.maximum(top_values, 0)
        offsets = np.array(offsets)
        top_indices = np.argsort(-top_values, axis=0, kind="stable")[:POOLING_TOP_K]
        return top_values[top_indices, filter_ids], offsets[top_indices, filter_ids]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.weights["output"]).sum((1, 2), dtype=np.float64)
        return sigmoid(logits + self.weights["output_bias"])


def word_slots(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary's hash bucket table and each text as padded indices into it."""
    words = split_words(texts)
    vocab, token_ids = words.coded()
    normalised = pc.utf8_trim(pc.utf8_lower(vocab), PUNCTUATION)
    word_hashes = hash_strings(normalised)
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(normalised, 0, length))
        for length in STEM_LENGTHS
    ]
    hashes = np.column_stack([word_hashes, word_hashes, *stem_hashes])
    buckets = 1 + splitmix64(hashes + np.arange(hashes.shape[1], dtype=np.uint64)) % (
        NUM_HASH_BUCKETS - 1
    )
    table = np.pad(buckets.astype(np.int32), ((0, 1), (0, 0)), constant_values=PADDING)
    padding = np.full(MAX_FILTER_WIDTH, len(vocab), token_ids.dtype)
    return table, [
        np.concatenate([token_ids[a:b], padding]) for a, b in pairwise(words.offsets)
    ]
