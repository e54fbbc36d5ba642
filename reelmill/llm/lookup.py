"""Sum per-document key weights from a lookup table of any size.

Word and n-gram frequencies are heavily skewed, so a plain join would shuffle most rows to a few
hot keys. To avoid this, the table is split in two. The head, a bounded set of the most frequent keys,
is sent to every task. The tail stays partitioned by key and is joined to the remaining occurrences.
"""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.bloom import BloomFilter, build_bloom_filter
from reelmill.llm.tokens import group_by_text
from reelmill.runtime import staged

MAX_HEAD_KEYS = 500_000
HEAD_SUMS_SCHEMA = "weight double, found bigint, tail_keys array<bigint>"


@dataclass(frozen=True)
class HeadTable:
    """In-memory weights for the most frequent keys, with an optional Bloom filter of the tail keys."""

    keys: pd.Index
    weights: np.ndarray
    tail_filter: BloomFilter | None

    def sums(
        self,
        keys: np.ndarray,
        text_indices: np.ndarray,
        num_texts: int,
        codes: np.ndarray | None = None,
    ) -> dict[str, Any]:
        """Compute the `HEAD_SUMS_SCHEMA` columns for each text.

        `text_indices` maps each occurrence in `keys` (or `keys[codes]`, if `codes` is given) to its text.
        """
        keys = keys.view(np.int64)
        head_indices = self.keys.get_indexer(keys)
        if codes is not None:
            keys = keys.take(codes)
            head_indices = head_indices.take(codes)
        matched = np.flatnonzero(head_indices >= 0)
        unmatched = np.flatnonzero(head_indices < 0)
        if self.tail_filter:
            unmatched = unmatched[self.tail_filter.passing(keys[unmatched])]
        return {
            "weight": np.bincount(
                text_indices[matched], self.weights[head_indices[matched]], num_texts
            ).astype(float),
            "found": np.bincount(text_indices[matched], minlength=num_texts),
            "tail_keys": group_by_text(
                keys[unmatched], text_indices[unmatched], num_texts
            ),
        }


def split_table(
    lookup_df: DataFrame, max_head_keys: int, filter_tail: bool
) -> tuple[HeadTable, DataFrame]:
    """Split a materialized lookup table into an in-memory head and a distributed tail.

    `lookup_df` must have a unique `key`, a `weight` and a positive `frequency`.
    `filter_tail` builds a Bloom filter, which helps when most lookup keys are missing from the table.
    """
    frequency_bin = F.floor(F.log2("frequency") * 16)
    bin_counts = sorted(
        lookup_df.groupBy(frequency_bin).count().collect(), reverse=True
    )
    num_head_bins = np.searchsorted(
        np.cumsum([count for _, count in bin_counts]), max_head_keys, side="right"
    )
    in_head = (
        frequency_bin >= bin_counts[num_head_bins - 1][0]
        if num_head_bins
        else F.lit(False)
    )
    head = lookup_df.where(in_head).select("key", "weight").toArrow()
    tail_df = lookup_df.where(~in_head).select("key", "weight")
    tail_filter = build_bloom_filter(tail_df, "key") if filter_tail else None
    return (
        HeadTable(
            pd.Index(head["key"].to_numpy()), head["weight"].to_numpy(), tail_filter
        ),
        tail_df,
    )


def add_tail_sums(head_sums_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Add tail matches to `weight` and `found` in rows with the `HEAD_SUMS_SCHEMA` columns; other columns pass through."""
    indexed_df = staged(head_sums_df.withColumn("row", F.monotonically_increasing_id()))
    matches_df = indexed_df.select("row", F.explode("tail_keys").alias("key")).join(
        tail_df.hint("shuffle_hash"), "key"
    )
    tail_sums_df = matches_df.groupBy("row").agg(
        F.sum("weight").alias("tail_weight"), F.count("*").alias("tail_found")
    )
    totals = {
        name: F.expr(f"{name} + coalesce(tail_{name}, 0)")
        for name in ("weight", "found")
    }
    return (
        indexed_df.join(tail_sums_df, "row", "left")
        .withColumns(totals)
        .drop("row", "tail_keys", "tail_weight", "tail_found")
    )
