"""A bounded-size Bloom filter for prefiltering rows before a shuffle."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at ``MAX_WORDS`` 64-bit words (32 MB), regardless of key count.

    There are no false negatives. The false positive rate is about 1 in 200 for up to 16 million
    keys and rises beyond that, so always follow the filter with an exact check.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_words: int = MAX_WORDS) -> "BloomFilter":
        """Build a filter from ``keys_df``, which is scanned twice and should be materialized."""
        size = min(max_words, keys_df.count() // KEYS_PER_WORD + 1)
        word_index, mask = _word_index_and_mask(keys_df.columns, size)
        word_masks = (
            keys_df.groupBy(word_index.alias("place"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        words_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
        return cls(keys_df.sparkSession.createDataFrame(words_table), size)

    def might_contain(self, *key_cols: Column | str) -> Column:
        """Test membership; false means definitely absent. Key types must match the build keys."""
        word_index, mask = _word_index_and_mask(key_cols, self.size)
        return bitwise_not(get(self.words.scalar(), word_index)).bitwiseAND(mask) == 0


def _word_index_and_mask(key_cols: list | tuple, size: int) -> tuple[Column, Column]:
    """Hash a key to a single word index and a bitmask, so a membership test needs one lookup."""
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    offsets = (
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % size
    return word_index.cast("int"), reduce(lambda a, b: a.bitwiseOR(b), bits)
