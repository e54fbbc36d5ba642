"""A Bloom filter built from Spark expressions, used to prune non-matching rows before a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.runtime import staged

# 8 MB. Above roughly ten million keys the false positive rate rises, which affects speed but not correctness.
MAX_WORDS = 2**20

_BITS_PER_KEY = 16
_MAX_PROBES = 4


def with_bloom_filter_match(
    df: DataFrame,
    build_df: DataFrame,
    build_row_count: int,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`: true if the row's `keys`, nulls included, occur in `build_df`. False positives are possible."""
    if df.select(*keys).dtypes != build_df.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return df.withColumn(output_col, F.lit(True))
    num_words = min(build_row_count * _BITS_PER_KEY // 64 + 1, MAX_WORDS)
    num_probes = min(
        max(round(math.log(2) * 64 * num_words / (build_row_count + 1)), 1), _MAX_PROBES
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * _MAX_PROBES}), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * probe}) & 63))"
        for probe in range(num_probes)
    )
    bloom_filter = staged(
        build_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left")
    return joined.withColumn(
        output_col, F.expr(f"(({bitmask}) & ~coalesce(_bits, 0)) = 0")
    ).drop("_word", "_bits")
