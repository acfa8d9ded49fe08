"""Approximate key membership filters that avoid shuffling the filtered table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, xxhash64

from covermart.operators.sizing import is_broadcastable, is_small, materialize_if_needed
from covermart.storage.scratch import materialize

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 6
_MIN_WORDS = 2**12
_MAX_WORDS = 2**20


def screen(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys``, possibly with false positives.

    Rows with the same key are either all kept or all dropped.
    """
    return split_by_key_membership(rows, keys)[0]


def split_by_key_membership(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches.

    A small key set is broadcast directly. A large one is encoded in a Bloom filter of bounded
    size, which yields more false positives as it fills up but never a false negative.
    """
    on = keys.columns
    if is_small(keys) and is_broadcastable(keys):
        return rows.join(keys, on, "left_semi"), rows.join(keys, on, "left_anti")
    if rows.select(on).dtypes != keys.dtypes:
        # Equal values of different types have different hashes.
        return rows, rows.limit(0)
    keys = materialize_if_needed(keys)
    (count,) = keys.select(approx_count_distinct(xxhash64(*on))).first()
    word, mask = _bloom_position_sql(
        on, min(max(count // _KEYS_PER_WORD, _MIN_WORDS), _MAX_WORDS)
    )
    words = keys.groupBy(expr(f"{word} AS _word")).agg(expr(f"bit_or({mask}) AS _bits"))
    bloom = broadcast(materialize(words))
    might_match = expr(f"{word} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def _bloom_position_sql(on: Sequence[str], num_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index and bitmask in a Bloom filter of 64-bit words."""
    hashed = f"xxhash64({', '.join(on)})"
    bits = [
        f"shiftleft(1L, int(shiftright({hashed}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    ]
    return f"pmod(shiftright({hashed}, {6 * _BITS_PER_KEY}), {num_words})", " | ".join(
        bits
    )
