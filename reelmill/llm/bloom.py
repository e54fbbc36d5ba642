"""A size-bounded Bloom filter for dropping non-matching keys before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. Above about ten million keys, false positives rise, affecting speed but not correctness.
MAX_ADDRESS_BITS = 22

# A key's high bits select one 64-bit word; its six-bit fields at these offsets select bits within that word.
_BIT_OFFSETS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over uniformly distributed 64-bit keys. Allows false positives but no false negatives."""

    words: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the `keys` that may be in the filter."""
        keys = keys.view(np.uint64)
        words = self.words[
            (keys >> np.uint64(65 - len(self.words).bit_length())).view(np.int64)
        ]
        indices = np.flatnonzero(words)
        for offset in _BIT_OFFSETS:
            bit = (keys[indices] >> np.uint64(offset)) & np.uint64(63)
            indices = indices[((words[indices] >> bit) & np.uint64(1)).astype(bool)]
        return indices


def build_bloom_filter(df: DataFrame, key: str, bits_per_key: int = 32) -> BloomFilter:
    """Build a Bloom filter from a hash column. Bits are aggregated in Spark; only the filter's words are collected."""
    address_bits = min(
        max(df.count() * bits_per_key // 64, 1).bit_length(), MAX_ADDRESS_BITS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    address = F.shiftrightunsigned(key, 64 - address_bits).alias("address")
    nonzero_words = (
        df.groupBy(address).agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    )
    words = np.zeros(2**address_bits, np.int64)
    words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))
