"""Flat array representations of text for vectorized batch processing with NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """A tokenized batch. The words of text ``i`` are ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return TokenizedTexts(
        tokens.values.filter(non_empty),
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def slice_by_bytes(sizes: pa.Array) -> Iterator[slice]:
    """Group rows of the given sizes into slices of about ``BATCH_BYTES``, never splitting a row."""
    byte_offsets = sizes_to_offsets(
        sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // BATCH_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def rebatch_texts(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into smaller ones to limit per-task memory usage."""
    for texts in batches:
        for row_slice in slice_by_bytes(pc.binary_length(texts)):
            yield texts[row_slice]


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their offsets."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to pseudorandom 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def uniform(counters: np.ndarray) -> np.ndarray:
    """Return a uniform value in [0, 1) per counter, deterministic across machines and runs."""
    return (splitmix64(counters) >> np.uint64(11)) * 2.0**-53


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit tabulation hashes by summing a pseudorandom value per (position, byte)."""
    data, offsets = to_bytes(strings)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64(local_indices(offsets) * 256 + data), out=prefix_sums[1:])
    return splitmix64(np.diff(prefix_sums[offsets]))
