"""Subword segmentation lattice with exact forward-filtering, backward-sampling of paths."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from farehouse.llm.arrays import from_bytes, local_indices, to_bytes, uniform

NO_PIECE = -1
SPANS_PER_BATCH = 1 << 18

# Spans are processed one byte at a time, so force a piece boundary at this character interval
# in very long runs (e.g. a million dashes). Normal words are far shorter.
MAX_SPAN_LENGTH = 1024
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Low enough that a byte-fallback piece is only sampled when no other path exists.
BYTE_LOG_WEIGHT = -1e4


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model, indexed by piece id.

    ``suffixes[d]`` is level ``d`` of a trie of the reversed pieces. It holds the edges, encoded as
    ``256 * parent + byte``, and the piece each edge completes. ``shorter`` maps a piece to its
    longest proper suffix that is also a piece. ``joined[a, b]`` is true if byte ``a`` can be
    followed by byte ``b`` within a piece or a UTF-8 character.
    """

    spellings: pa.Array
    lengths: np.ndarray
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    shorter: np.ndarray
    suffixes: list[tuple[pa.Array, np.ndarray]]
    joined: np.ndarray


@lru_cache(maxsize=2)
def read_vocabulary(model: bytes) -> Vocabulary:
    """Build a vocabulary from the contents of a ``.model`` file. Requires byte fallback."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    is_byte = np.array([processor.is_byte(piece) for piece in ids])
    if is_byte.sum() != 256:
        raise ValueError(
            "lossless encoding needs a SentencePiece model with byte fallback"
        )
    piece_bytes = [_piece_to_bytes(processor, piece) for piece in ids]
    lengths = np.array([len(encoded) for encoded in piece_bytes])
    normal_ids = np.flatnonzero(~is_byte & (lengths > 0))
    piece_to_id = {
        piece_bytes[piece]: piece for piece in [*np.flatnonzero(is_byte), *normal_ids]
    }

    log_probabilities = np.zeros(len(ids))
    log_probabilities[normal_ids] = _log_probabilities(
        np.array(processor.get_score(normal_ids.tolist()))
    )
    suffix_links = [
        next(
            (piece_to_id[s[n:]] for n in range(1, len(s)) if s[n:] in piece_to_id),
            NO_PIECE,
        )
        for s in piece_bytes
    ]
    piece_array = pa.array(piece_bytes, pa.large_binary())
    return Vocabulary(
        spellings=piece_array,
        lengths=lengths,
        log_probabilities=log_probabilities,
        is_byte=is_byte,
        shorter=np.array(suffix_links),
        suffixes=_build_suffix_trie(piece_to_id),
        joined=_joinable_byte_pairs(piece_array),
    )


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if (
        processor.is_control(piece_id)
        or processor.is_unknown(piece_id)
        or processor.is_unused(piece_id)
    ):
        return b""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(SPACE_MARK, " ").encode()


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are only ranks, so assume a Zipf distribution."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


def _build_suffix_trie(
    piece_to_id: dict[bytes, int],
) -> list[tuple[pa.Array, np.ndarray]]:
    levels, parents = [], {b"": 0}
    for length in range(1, max(map(len, piece_to_id)) + 1):
        suffixes = sorted(
            {piece[-length:] for piece in piece_to_id if len(piece) >= length}
        )
        edges = pa.array(
            [256 * parents[suffix[1:]] + suffix[0] for suffix in suffixes], pa.int64()
        )
        levels.append(
            (
                edges,
                np.array([piece_to_id.get(suffix, NO_PIECE) for suffix in suffixes]),
            )
        )
        parents = {suffix: node for node, suffix in enumerate(suffixes)}
    return levels


def _joinable_byte_pairs(piece_bytes: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(piece_bytes)
    inner_positions = np.flatnonzero(local_indices(offsets))
    joinable = np.zeros((256, 256), bool)
    joinable[data[inner_positions - 1], data[inner_positions]] = True
    joinable[:, 0x80:0xC0] = True
    return joinable


class Lattice:
    """Segmentation lattice and forward weights for a batch of text spans.

    Arrays are indexed by byte position. ``longest`` is the longest piece ending at each position;
    following ``Vocabulary.shorter`` gives the others. ``through`` is the log weight of all paths
    from the start of the span up to and including that byte, and ``before`` excludes that byte.
    """

    def __init__(self, vocabulary: Vocabulary, spans: pa.Array, alpha: float):
        self.vocabulary = vocabulary
        self.log_weights = np.where(
            vocabulary.is_byte,
            BYTE_LOG_WEIGHT * max(alpha, 1),
            alpha * vocabulary.log_probabilities,
        )
        data, self.offsets = to_bytes(spans)
        self.longest = self._longest_pieces(data)
        self.through = np.full(len(data), -np.inf)
        self.before = np.zeros(len(data))
        self._filter_forward()

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        longest = np.full(len(data), NO_PIECE)
        span_positions = local_indices(self.offsets)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for depth, (edges, pieces) in enumerate(self.vocabulary.suffixes):
            matches = (
                pc.index_in(256 * nodes + data[ends - depth], edges)
                .fill_null(-1)
                .to_numpy()
            )
            ends = ends[matches >= 0]
            nodes = matches[matches >= 0].astype(np.int64)
            is_terminal = pieces[nodes] != NO_PIECE
            longest[ends[is_terminal]] = pieces[nodes[is_terminal]]
            can_extend = span_positions[ends] > depth
            ends, nodes = ends[can_extend], nodes[can_extend]
        return longest

    def _filter_forward(self) -> None:
        """Run the forward pass one byte at a time, vectorized across spans."""
        positions = self.offsets[:-1]
        stops = self.offsets[1:]
        while len(positions):
            ends, pieces = positions, self.longest[positions]
            while len(ends):
                self.through[ends] = np.logaddexp(
                    self.through[ends], self._via(pieces, ends)
                )
                pieces = self.vocabulary.shorter[pieces]
                ends = ends[pieces != NO_PIECE]
                pieces = pieces[pieces != NO_PIECE]
            active = positions + 1 < stops
            positions = positions[active] + 1
            stops = stops[active]
            self.before[positions] = self.through[positions - 1]

    def _via(self, pieces: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the log weight of the paths ending at each of ``ends`` with the given piece."""
        return (
            self.log_weights[pieces]
            + self.before[ends + 1 - self.vocabulary.lengths[pieces]]
        )

    def sample(
        self, span_ids: np.ndarray, counters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Sample a path backwards through each of ``span_ids``, vectorized across spans.

        Each step yields the active rows, their pieces' start offsets, and the piece ids.
        """
        rows = np.arange(len(span_ids))
        span_starts = self.offsets[span_ids]
        remaining = self.offsets[span_ids + 1] - span_starts
        while len(rows):
            draws = uniform(counters[rows] + remaining)
            pieces = self._draw_last_pieces(span_starts[rows] + remaining - 1, draws)
            remaining = remaining - self.vocabulary.lengths[pieces]
            yield rows, remaining, pieces
            active = np.flatnonzero(remaining)
            rows, remaining = rows[active], remaining[active]

    def _draw_last_pieces(self, ends: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample the last piece at each of ``ends`` from its posterior, using uniform ``draws``."""
        sampled = self.longest[ends]
        pending = np.arange(len(ends))
        while len(pending):
            pieces = sampled[pending]
            draws = draws - np.exp(self._via(pieces, ends) - self.through[ends])
            next_pieces = self.vocabulary.shorter[pieces]
            skipped = np.flatnonzero((draws >= 0) & (next_pieces != NO_PIECE))
            pending = pending[skipped]
            ends = ends[skipped]
            draws = draws[skipped]
            sampled[pending] = next_pieces[skipped]
        return sampled


def sample_pieces(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the flattened piece ids and per-text offsets.

    Texts are split into spans at boundaries that no piece can cross. This preserves every path and
    lets identical spans share one forward pass. Each random draw depends only on the text's seed
    and the byte position. ``alpha`` is the inverse sampling temperature.
    """
    data, offsets = to_bytes(texts)
    bounds = _span_bounds(vocabulary, data, offsets)
    spans = from_bytes(data, bounds)
    counters = bounds[:-1] + np.repeat(
        seeds - offsets[:-1], np.diff(np.searchsorted(bounds, offsets))
    )

    piece_at = np.full(len(data), NO_PIECE, np.int32)
    for batch_start in range(0, len(spans), SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + SPANS_PER_BATCH)
        encoded = spans[batch].dictionary_encode()
        lattice = Lattice(vocabulary, encoded.dictionary, alpha)
        for rows, starts, pieces in lattice.sample(
            encoded.indices.to_numpy(), counters[batch]
        ):
            piece_at[bounds[batch_start + rows] + starts] = pieces
    starts = np.flatnonzero(piece_at != NO_PIECE)
    return piece_at[starts], np.searchsorted(starts, offsets)


def _span_bounds(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[data[:-1], data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    for span in np.flatnonzero(np.diff(bounds) > MAX_SPAN_LENGTH):
        is_char_start = data[bounds[span] : bounds[span + 1]] & 0xC0 != 0x80
        is_boundary[bounds[span] + np.flatnonzero(is_char_start)[::MAX_SPAN_LENGTH]] = (
            True
        )
    return np.flatnonzero(is_boundary)
