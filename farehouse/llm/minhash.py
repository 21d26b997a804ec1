"""Word shingling, one-permutation MinHash signatures, and exact set overlaps within a task."""

import math
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    splitmix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max
MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``percent`` is the minimum Jaccard similarity of the shingle sets.

    The LSH bands are derived from this threshold. A pair exactly at the threshold shares no bucket
    with a probability of about ``miss_rate``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"{self} needs shingle_words >= 1, and shares strictly within 0-100%"
            )

    @property
    def band_rows(self) -> int:
        """Bins per band, targeting a 25% band collision probability for a pair at the threshold."""
        return min(max(1, int(math.log(0.25, self.percent / 100))), MAX_BAND_ROWS)

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate, 1 - (self.percent / 100) ** self.band_rows)
        )


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes. The set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    unique_words, codes = words.coded()
    word_hashes = np.pad(hash_strings(unique_words)[codes], (0, shingle_words))
    counts = np.diff(words.offsets)
    offsets = sizes_to_offsets(
        np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    )
    text_ids = parent_indices(offsets)
    starts = words.offsets[text_ids] + local_indices(offsets)
    text_lengths = counts[text_ids]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        hashes = splitmix64(hashes + word_hashes[starts + i] * (i < text_lengths))
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(hashes[is_new], sizes_to_offsets(is_new)[offsets])


def compute_signatures(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures with optimal densification (Shrivastava, 2017).

    Each shingle is hashed once into one of ``num_bins`` bins, and each bin keeps its minimum hash.
    An empty bin probes a random sequence of bins, shared by all texts, and copies the first
    non-empty one. Two texts then match in a bin with probability equal to their Jaccard similarity.
    """
    min_hashes = np.full(len(sets.sizes) * num_bins, EMPTY_BIN)
    bin_ids = (sets.hashes % num_bins).astype(np.int64)
    np.minimum.at(
        min_hashes, parent_indices(sets.offsets) * num_bins + bin_ids, sets.hashes
    )
    signatures = min_hashes.copy()
    empty_slots = np.flatnonzero(
        (min_hashes == EMPTY_BIN) & np.repeat(sets.sizes > 0, num_bins)
    )
    empty_bins = empty_slots % num_bins
    for attempt in count():
        if not len(empty_slots):
            return signatures.reshape(-1, num_bins)
        probes = (
            splitmix64(attempt * num_bins + np.arange(num_bins)) % num_bins
        ).astype(np.int64)
        signatures[empty_slots] = copied = min_hashes[
            empty_slots - empty_bins + probes[empty_bins]
        ]
        empty_slots = empty_slots[copied == EMPTY_BIN]
        empty_bins = empty_bins[copied == EMPTY_BIN]


def compute_lsh_buckets(sets: ShingleSets, similarity: SimilarityConfig) -> np.ndarray:
    """Return one LSH bucket per text and band. Buckets are not shared across bands."""
    bands = similarity.bands
    rows = similarity.band_rows
    banded = compute_signatures(sets, bands * rows).reshape(-1, bands, rows)
    buckets = splitmix64(np.arange(bands))
    for row in range(rows):
        buckets = splitmix64(buckets + banded[:, :, row])
    return buckets


class OverlapIndex:
    """Inverted index for computing exact intersection sizes between one set and all the others.

    Sets are delta-encoded against the shingles present in a majority of them. This preserves
    pairwise symmetric differences and keeps posting lists short when the sets are similar.
    """

    def __init__(self, sets: ShingleSets):
        self.sizes = sets.sizes
        num_sets = len(self.sizes)
        codes = (
            pa.array(sets.hashes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        majority_codes = np.flatnonzero(2 * np.bincount(codes) > num_sets)
        baseline = (majority_codes[:, None] * num_sets + np.arange(num_sets)).ravel()
        entries = np.setxor1d(
            codes * num_sets + parent_indices(sets.offsets),
            baseline,
            assume_unique=True,
        )
        shingles, self.holders = np.divmod(entries, num_sets)
        self.list_offsets = sizes_to_offsets(np.bincount(shingles))
        self.differences = shingles[np.argsort(self.holders)]
        self.counts = np.bincount(self.holders, minlength=num_sets)
        self.offsets = sizes_to_offsets(self.counts)

    def intersections(self, row: int) -> np.ndarray:
        delta = self.differences[self.offsets[row] : self.offsets[row + 1]]
        starts = self.list_offsets[delta]
        lengths = self.list_offsets[delta + 1] - starts
        postings = self.holders[
            np.repeat(starts, lengths) + local_indices(sizes_to_offsets(lengths))
        ]
        sym_diff_sizes = (
            len(delta)
            + self.counts
            - 2 * np.bincount(postings, minlength=len(self.sizes))
        )
        return (self.sizes[row] + self.sizes - sym_diff_sizes) // 2
