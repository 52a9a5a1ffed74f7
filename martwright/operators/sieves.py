"""Bloom filters that separate out rows that cannot match a set of keys, without a shuffle.

Each is a blocked Bloom filter, stored as a table of at most `NUM_WORDS` rows regardless of the key
count. It has no false negatives but some false positives, so matches need an exact check. Beyond
roughly ten million keys the false positive rate keeps rising, which affects only performance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# A key's fingerprint selects a word and three of that word's 64 bits.
WORD_INDEX_BITS = 20
NUM_WORDS = 1 << WORD_INDEX_BITS
BIT_OFFSETS = range(WORD_INDEX_BITS, WORD_INDEX_BITS + 3 * 6, 6)


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter of `keys`. Their column types must match the columns to be probed."""
    return _build_filter_from_fingerprints(_hash_keys(keys))


def build_duplicate_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter of the duplicate keys. Only fingerprints are shuffled."""
    return _build_filter_from_fingerprints(
        _hash_keys(keys).groupBy("fingerprint").count().filter("count > 1")
    )


def split_by_bloom_filter(
    df: DataFrame, on: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in the filter and rows whose key definitely is not."""
    word_index, mask = _word_and_mask_exprs(_fingerprint_expr(on))
    might_contain = expr(f"{word_index} = sieve_word AND (({mask}) & ~sieve_bits) = 0")
    broadcast_filter = broadcast(bloom_filter)
    return df.join(broadcast_filter, might_contain, "left_semi"), df.join(
        broadcast_filter, might_contain, "left_anti"
    )


def _fingerprint_expr(columns: Sequence[str]) -> str:
    return (
        f"shiftrightunsigned(xxhash64({', '.join(columns)}), {64 - BIT_OFFSETS.stop})"
    )


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.selectExpr(f"{_fingerprint_expr(keys.columns)} AS fingerprint")


def _word_and_mask_exprs(fingerprint: str) -> tuple[str, str]:
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({fingerprint}, {offset}) & 63))"
        for offset in BIT_OFFSETS
    ]
    return f"({fingerprint} & {NUM_WORDS - 1})", " | ".join(bit_exprs)


def _build_filter_from_fingerprints(fingerprints: DataFrame) -> DataFrame:
    word_index, mask = _word_and_mask_exprs("fingerprint")
    grouped = fingerprints.groupBy(expr(word_index).alias("sieve_word"))
    return grouped.agg(bit_or(expr(mask)).alias("sieve_bits"))
