"""An exact edit-distance join implemented as an equi-join on blocking keys.

Each text is split into segments. `k` edits affect at most `k` of them, so the others appear in the
edited text, shifted by at most `k` characters. Each text therefore gets one blocking key for every
way of masking `k` segments, and each probe gets the same masks under every possible shift.
The number of keys does not depend on the length of the text, and only texts that agree on
most of their characters are ever compared. Based on Li et al., "Pass-Join" (2011).

Texts with a long common substring create a hot key when their other segments are masked. Texts that
share a key differ only in the masked part, so hot keys are subdivided by blocking again on that part.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    get_max_parallelism,
)

NUM_SEGMENTS = 8


def edit_distance_join(
    probes: DataFrame, texts: DataFrame, max_edits: int, on: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct pairs with equal `on` columns whose `probe` and `text` are within `max_edits`.

    Adds their Levenshtein `distance`. A probe generates several times as many keys as a text, so
    pass the smaller table as `probes`, and deduplicate both sides first.
    """
    candidates = generate_candidate_pairs(probes, texts, max_edits, on)
    scored = candidates.withColumn(
        "distance", F.levenshtein("probe", "text", max_edits)
    )
    return scored.filter("distance >= 0").distinct()


def generate_candidate_pairs(
    probes: DataFrame, texts: DataFrame, max_edits: int, on: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that share a blocking key, with one row per shared key.

    Per key, a probe matches at most as many texts as it has keys, unless their unmatched part is so
    short that nearly all are within `max_edits`. Adaptive query execution splits such skewed keys.
    """
    if not 1 <= max_edits < NUM_SEGMENTS:
        raise ValueError(f"max_edits must be from 1 to {NUM_SEGMENTS - 1}")
    length_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    keys_per_probe = math.comb(NUM_SEGMENTS, max_edits) * sum(
        sum(map(abs, deltas)) <= max_edits for deltas in length_deltas
    )
    probes = probes.select(
        "*", F.col("probe").alias("_rest"), F.xxhash64(F.lit(0), *on).alias("_key")
    )
    texts = checkpoint_dataframe(
        texts.select(
            "*", F.col("text").alias("_rest"), F.xxhash64(F.lit(0), *on).alias("_key")
        )
    )
    candidate_dfs = []
    while True:
        probes, texts = _with_blocking_keys(
            probes, max_edits, max_edits
        ), _with_blocking_keys(texts, max_edits, 0)
        key_counts = texts.filter(F.length("_rest") > max_edits).groupBy("_key").count()
        hot_keys, metrics = checkpoint_with_metrics(
            key_counts.filter(f"count > {keys_per_probe}").select("_key"),
            keys=F.count("*"),
        )
        non_skewed_texts = (
            texts.join(hot_keys, "_key", "left_anti") if metrics["keys"] else texts
        )
        # Force a sort-merge join: Spark's size estimate ignores the key explosion, so a broadcast is unsafe.
        candidate_dfs.append(
            probes.drop("_rest")
            .join(non_skewed_texts.drop("_rest").hint("merge"), ["_key", *on])
            .drop("_key")
        )
        if not metrics["keys"]:
            return reduce(DataFrame.unionByName, candidate_dfs)
        probes, texts = (
            checkpoint_dataframe(side.join(hot_keys, "_key", "left_semi").distinct())
            for side in (probes, texts)
        )


def _with_blocking_keys(df: DataFrame, num_masked: int, max_shift: int) -> DataFrame:
    """Explode each row into one row per combination of masked `_rest` segments and their length changes.

    The unmasked segments are hashed into `_key`, and the masked segments become the new `_rest`.
    """
    variants = df.filter("_rest IS NOT NULL").repartition(
        get_max_parallelism(df.sparkSession), "_rest", "_key"
    )
    prev_segment = "-1"
    remaining_shift = str(max_shift)
    for i in range(num_masked):
        segments = f"sequence({prev_segment} + 1, {NUM_SEGMENTS - num_masked + i})"
        variants = variants.selectExpr("*", f"explode({segments}) AS _segment_{i}")
        variants = variants.selectExpr(
            "*",
            f"explode(sequence(-({remaining_shift}), {remaining_shift})) AS _growth_{i}",
        )
        prev_segment = f"_segment_{i}"
        remaining_shift = f"{remaining_shift} - abs(_growth_{i})"

    growth_cols = [f"_growth_{i}" for i in range(num_masked)]
    segments = [f"_segment_{i}" for i in range(num_masked)]
    variants = variants.selectExpr(
        "*", f"bigint(length(_rest)) - {' - '.join(growth_cols)} AS _length"
    )

    offsets = ["0"]
    for i, segment in enumerate(segments):
        offsets.append(
            " + ".join([f"_length * {segment} DIV {NUM_SEGMENTS}", *growth_cols[:i]])
        )
        offsets.append(
            " + ".join(
                [f"_length * ({segment} + 1) DIV {NUM_SEGMENTS}", *growth_cols[: i + 1]]
            )
        )
    bounds = list(zip(offsets, [*offsets[1:], "length(_rest)"]))
    substrings = [
        f"substring(_rest, int({start}) + 1, int({end} - ({start})))"
        for start, end in bounds
    ]
    key = F.expr(f"xxhash64(_key, _length, {', '.join(segments + substrings[::2])})")
    has_valid_bounds = " AND ".join(
        ["_length >= 0", *(f"{start} <= {end}" for start, end in bounds[1::2])]
    )
    masked_text = F.expr(" || ".join(substrings[1::2]))
    return (
        variants.filter(has_valid_bounds)
        .withColumns({"_key": key, "_rest": masked_text})
        .select(*df.columns)
    )
