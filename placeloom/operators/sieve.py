"""Prefilter rows before a shuffle join, even when there are too many join keys to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from placeloom.functions.columns import quoted
from placeloom.operators.joins import prefilter
from placeloom.storage.scratch import materialize
from placeloom.storage.sizing import (
    Measured,
    get_broadcast_threshold,
    estimate_key_skew,
)

_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 48


class BloomFilter:
    """A single-hash Bloom filter stored as a broadcast bitmap.

    False positives are possible, but false negatives are not. The bitmap is capped at the broadcast
    threshold, so more keys only raise the false positive rate. If broadcasting is disabled, all
    rows pass.
    """

    def __init__(self, keys: Measured):
        max_words = get_broadcast_threshold(keys.frame.sparkSession) // _BYTES_PER_WORD
        self._words = min(keys.rows // _KEYS_PER_WORD + 1, max_words)
        self._bitmap = None
        if self._words > 0:
            word_index, bit_mask = self._place(keys.frame.columns)
            by_word = keys.frame.groupBy(word_index.alias("_word"))
            self._bitmap = materialize(by_word.agg(bit_or(bit_mask).alias("_bits")))

    def _place(self, columns: Sequence[str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*map(quoted, columns))
        bit_offset = pmod(key_hash, 64).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
        return pmod(shiftright(key_hash, 6), self._words), bit_mask

    def split(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose ``columns`` might match a key and rows that definitely do not."""
        if self._bitmap is None:
            return df, df.limit(0)
        word_index, bit_mask = self._place(columns)
        joined = df.join(broadcast(self._bitmap), word_index == col("_word"), "left")
        might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        candidates, unmatched_df = (
            joined.filter(cond).drop("_word", "_bits")
            for cond in (might_match, ~might_match)
        )
        return candidates, unmatched_df


def filter_by_keys(df: DataFrame, column: str, keys: Measured) -> DataFrame:
    """Keep rows whose ``column`` is in ``keys``, any number of distinct values of the same type.

    Very few non-matching rows are shuffled, and each shuffle task gets a bounded number of rows.
    """
    if keys.is_small:
        return prefilter(df, column, keys)
    candidates, _ = BloomFilter(keys).split(df, [column])
    key_skew = estimate_key_skew(candidates.select(quoted(column)).union(keys.frame))
    return prefilter(candidates, column, keys, key_skew)
