"""Test subword sampling against its exact distribution, and encode/decode round trips."""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from farehouse.llm.arrays import splitmix64
from farehouse.llm.lattice import Vocabulary, read_vocabulary, sample_pieces
from farehouse.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from farehouse.llm.queries import sampled_pieces
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_colliding_columns,
)
from tests.test_physical_plans import get_query_plan


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return read_vocabulary(model)


def all_segmentations(
    text: bytes, piece_to_id: dict[bytes, int]
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if text[:length] in piece_to_id:
            for suffix_ids in all_segmentations(text[length:], piece_to_id):
                yield piece_to_id[text[:length]], *suffix_ids


@pytest.mark.parametrize("sharpness", [0, 0.2, 1])
def test_sampled_segmentations_match_exact_distribution(vocabulary, sharpness):
    text, sample_count = " thé rest", 100_000
    entries = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in entries
        if not vocabulary.is_byte[piece_id]
    }
    paths = list(all_segmentations(text.encode(), piece_to_id))
    weights = np.exp(
        [sharpness * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )

    seeds = splitmix64(np.arange(sample_count)).view(np.int64)
    pieces, offsets = sample_pieces(
        vocabulary, pa.array([text] * sample_count), seeds, sharpness
    )
    path_counts = Counter(
        tuple(path.tolist()) for path in np.split(pieces, offsets[1:-1])
    )
    assert len(paths) > 50 and set(path_counts) <= set(paths)
    frequencies = [path_counts[path] / sample_count for path in paths]
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.005)


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=1, max_size=4))
def test_pieces_reconstruct_arbitrary_text(vocabulary, texts):
    pieces, offsets = sample_pieces(
        vocabulary, pa.array(texts), np.arange(len(texts)), 0.1
    )
    for path, text in zip(np.split(pieces, offsets[1:-1]), texts, strict=True):
        assert b"".join(vocabulary.spellings.take(path).to_pylist()).decode() == text


def test_edge_case_texts_round_trip_and_match_sentencepiece_decoding(spark, model):
    docs = with_colliding_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")])
    )
    decoded_df = decode_pieces(encode_pieces(docs), output="decoded")
    assert_columns_preserved(decoded_df)
    processor = SentencePieceProcessor(model_proto=model)
    for text, ids, decoded_text in decoded_df.select(
        "text", "piece_ids", "decoded"
    ).collect():
        assert decoded_text == text
        if text:
            assert processor.decode(ids) == text and min(ids) > processor.eos_id()
        else:
            assert ids == (None if text is None else [])


def test_segmentation_depends_on_key_and_seed_but_not_on_partitioning(spark):
    docs = documents(spark, [(n // 2, generate_random_text(0, 200)) for n in range(20)])
    baseline = values(encode_pieces(docs.coalesce(1)), "doc_id", "piece_ids")
    assert values(encode_pieces(docs.repartition(5)), "doc_id", "piece_ids") == baseline
    assert values(encode_pieces(docs, seed=1), "doc_id", "piece_ids") != baseline
    assert baseline[::2] == baseline[1::2]
    assert len({tuple(ids) for _, ids in baseline}) == 10


def test_decode_handles_special_and_invalid_ids(spark):
    invalid_byte_id = 3 + 0xFF
    encoded_df = create_local_df(
        spark, [([1, None, -5, 99_999, invalid_byte_id, 2],)], "piece_ids array<int>"
    )
    assert values(decode_pieces(encoded_df), "text") == ["\N{REPLACEMENT CHARACTER}"]


def test_round_trip_check_is_single_pass_and_detects_invalid_utf8(spark):
    # The second text is deliberately corrupted for this test.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "IF(id = 0, 'a', string(X'61FF')) AS text"
    )
    encoded_df = encode_pieces(docs, confirmed="round_trip")
    assert get_query_plan(encoded_df, "simple").count("encode(") == 1
    assert values(encoded_df, "doc_id", "round_trip") == [(0, True), (1, False)]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []


def test_every_sample_document_round_trips(spark, sample_folder):
    assert values(sampled_pieces(spark, sample_folder), "round_trip") == [True] * 1_000
