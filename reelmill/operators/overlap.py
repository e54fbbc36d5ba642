"""Exact top-k item similarity by audience overlap, without materializing all pairs.

Every member is counted; see `count_pairs`. Up to `min_shared - 1` of the most active members are
excluded from pair generation, since they cannot make a pair qualify on their own. They are
tracked in a per-item bitmask instead, with one bit per member.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.pairs import TILE_ENTRIES, Columns, PairFilter, count_pairs
from reelmill.operators.skew import detect_skew_from_counts
from reelmill.runtime import checkpoint_dataframe

HEAVY_MEMBER_ITEMS = 1_000

_MAX_BITS = 7


def rank_by_jaccard_similarity(
    memberships: DataFrame,
    top: int,
    min_shared: int,
    tile_entries: int = TILE_ENTRIES,
    heavy_member_items: int = HEAVY_MEMBER_ITEMS,
) -> DataFrame:
    """Rank each item's `top` neighbors by Jaccard similarity, breaking ties by lowest item ID.

    `memberships` holds distinct (`item`, `member`) integers and is read several times, so materialize
    it first. Returns `item`, `other`, `size`, `other_size`, `shared`, `similarity` and `rank_no`
    for pairs that share at least `min_shared` members.
    """
    heavy_members = checkpoint_dataframe(
        memberships.groupBy("member").count().filter(f"count > {heavy_member_items}")
    )
    bitmask_members = [
        row.member
        for row in heavy_members.orderBy(F.desc("count"), "member").take(
            min(min_shared - 1, _MAX_BITS)
        )
    ]
    member_bit = " + ".join(
        [
            f"IF(member = {member}, {1 << i}, 0)"
            for i, member in enumerate(bitmask_members)
        ]
        or ["0"]
    )
    items = memberships.groupBy("item").agg(
        F.expr("count(1) AS size"), F.expr(f"tinyint(bit_or({member_bit})) AS bits")
    )
    pairs = count_pairs(
        memberships.filter(f"{member_bit} = 0"),
        items.filter(f"size >= {min_shared}"),
        _make_top_k_filter(top, min_shared),
        detect_skew_from_counts(
            heavy_members.filter(f"{member_bit} = 0"), "member", "count"
        ),
        tile_entries,
    ).selectExpr(
        "item",
        "other",
        "size",
        "other_size",
        "counted + bit_count(bits & other_bits) AS shared",
    )
    scored = pairs.withColumn(
        "similarity", F.expr("shared / (size + other_size - shared)")
    )
    return top_n_per_key(scored, ["item"], [F.desc("similarity"), "other"], top)


def _make_top_k_filter(top: int, min_shared: int) -> PairFilter:
    """Build a filter that keeps a qualifying pair unless, for both items, `top` pairs in the tile provably outrank it."""

    def find_run_starts(*columns: np.ndarray) -> np.ndarray:
        is_run_start = np.any(
            [column != np.roll(column, 1) for column in columns], axis=0
        )
        return np.maximum.accumulate(
            np.where(is_run_start, np.arange(len(is_run_start)), 0)
        )

    def select_top_candidates(
        item: Columns, other: Columns, similarity: np.ndarray
    ) -> np.ndarray:
        order = np.lexsort((other["place"], -similarity, item["place"]))
        item_indices = item["place"][order]
        scores = similarity[order]
        num_more_similar = find_run_starts(item_indices, scores) - find_run_starts(
            item_indices
        )
        # `place` follows item ID order only among items with equal attributes, so only those ties can be broken.
        num_preceding_ties = np.arange(len(order)) - find_run_starts(
            item_indices, scores, other["size"][order], other["bits"][order]
        )
        return order[num_more_similar + num_preceding_ties < top]

    def filter_pairs(left: Columns, right: Columns, counts: np.ndarray) -> np.ndarray:
        shared = counts + np.bitwise_count(left["bits"] & right["bits"])
        eligible = np.flatnonzero(shared >= min_shared)
        left, right = (
            {name: values[eligible] for name, values in side.items()}
            for side in (left, right)
        )
        similarity = shared[eligible] / (
            left["size"] + right["size"] - shared[eligible]
        )
        return eligible[
            np.union1d(
                select_top_candidates(left, right, similarity),
                select_top_candidates(right, left, similarity),
            )
        ]

    return filter_pairs
