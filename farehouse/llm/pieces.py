"""SentencePiece encoding with subword sampling, and lossless decoding.

Training on varied segmentations of the same words makes a model robust to rare spellings (Kudo,
"Subword Regularization", 2018). Encoding and decoding are both row-wise and need no shuffle.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from farehouse.llm.arrays import slice_by_bytes, from_bytes, sizes_to_offsets, to_bytes
from farehouse.llm.lattice import Vocabulary, read_vocabulary, sample_pieces
from farehouse.llm.shipping import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    *,
    sharpness: float = 0.5,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    output: str = "piece_ids",
    confirmed: str | None = None,
) -> DataFrame:
    """Add an ``output`` column with the piece ids of a sampled segmentation of ``text_col``.

    Every possible segmentation is weighted by its probability raised to the power ``sharpness``: 0
    samples uniformly, and a large value picks the most likely one. Sampling depends only on
    ``seed``, ``key_cols`` and the text, so task retries and duplicate rows give the same result.
    Use a new seed for each epoch.

    ``model_file`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. Text is not
    normalised or truncated, unknown characters fall back to byte pieces, and strings such as
    ``</s>`` are treated as plain text. Null text returns null and empty text returns an empty
    array. Null keys are allowed. An existing ``output`` column is overwritten.

    ``confirmed`` names an optional boolean column with the result of a round-trip check. The check
    runs in the same UDF, whereas :func:`decode_pieces` would need a second Python worker per task.
    """
    if sharpness < 0:
        raise ValueError("sharpness must not be negative")
    model_broadcast = _broadcast_model(docs, model_file)

    @arrow_udf("ids array<int>, decodes boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = read_vocabulary(model_broadcast.value)
        for texts, seeds in batches:
            for rows in slice_by_bytes(pc.binary_length(texts)):
                ids = _encode(
                    vocabulary, texts[rows], seeds[rows].to_numpy(), sharpness
                )
                round_trip_ok = pa.nulls(len(ids), pa.bool_())
                if confirmed:
                    round_trip_ok = pc.equal(
                        _decode(vocabulary, ids), texts[rows]
                    ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip_ok], ["ids", "decodes"]
                )

    encoded = encode(text_col, xxhash64(lit(seed), *key_cols))
    check_cols = {confirmed: encoded["decodes"]} if confirmed else {}
    return docs.withColumns({output: encoded["ids"]} | check_cols)


def decode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    *,
    ids_col: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Add an ``output`` column with the original text decoded from the piece ids in ``ids_col``.

    A null array returns null. Null, control and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. An existing ``output`` column is overwritten.
    """
    model_broadcast = _broadcast_model(docs, model_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = read_vocabulary(model_broadcast.value)
        for id_lists in batches:
            for rows in slice_by_bytes(pc.list_value_length(id_lists)):
                yield _decode(vocabulary, id_lists[rows])

    return docs.withColumn(output, decode(ids_col))


def _broadcast_model(docs: DataFrame, model_file: str | None) -> Broadcast:
    """Validate the model on the driver and broadcast it, so executors don't need the file."""
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a model file, or name its folder in TOKENIZER_DIR")
    model_bytes = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    read_vocabulary(model_bytes)
    ship_library(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(model_bytes)


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, sharpness: float
) -> pa.Array:
    # SentencePiece prepends a space (the dummy prefix) so the first word is tokenized like the rest.
    filled = texts.fill_null("")
    prefixed = pc.if_else(
        pc.equal(filled, ""), filled, pc.binary_replace_slice(filled, 0, 0, " ")
    )
    piece_ids, offsets = sample_pieces(vocabulary, prefixed, seeds, sharpness)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), piece_ids, mask=texts.is_null()
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    piece_ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_invalid = (piece_ids < 0) | (piece_ids >= len(vocabulary.lengths))
    data, piece_offsets = to_bytes(
        vocabulary.spellings.take(pa.array(piece_ids, mask=is_invalid))
    )
    piece_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    byte_strings = from_bytes(
        data, piece_offsets[sizes_to_offsets(piece_counts)]
    ).to_pylist()
    texts = [raw.decode(errors="replace").removeprefix(" ") for raw in byte_strings]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
