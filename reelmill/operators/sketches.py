"""Top-N item similarity, estimated from MinHash sketches of each item's member set.

Members are hashed into bins, and an item's sketch is the minimum hash per bin (Li, Owen and Zhang,
"One permutation hashing", 2012). The rate at which two items' bins match approximates their Jaccard similarity.

Each hash is stored as its member, which is more compact. Items that share a hash form a bucket and are
paired by `count_pairs`. A very active member creates a hot bucket, whose items are re-keyed on a
second bin. This is only an optimization: the result is the same as comparing all sketches.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.pairs import Columns, count_pairs
from reelmill.operators.skew import broadcast_or_salted_join
from reelmill.runtime import checkpoint_with_metrics, staged

HOT_BUCKET_THRESHOLD = 1_000


def estimate_jaccard_similarity(
    memberships: DataFrame,
    top: int,
    min_agreeing: int,
    bins: int = 256,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Given distinct (`item`, `member`) pairs, return each `item` with its `size` and `top` nearest neighbors.

    Each neighbor, `other`, has a Jaccard `similarity` and a `shared` member count, estimated from full
    sketches that match in at least `min_agreeing` bins. Ties go to the lowest `other`.
    `hot_threshold` affects only the query plan.
    """
    sketches = build_minhash_sketches(memberships, bins, hot_threshold)
    pairs = candidate_pairs(sketches, top, min_agreeing).groupBy("item", "other")
    pairs = pairs.agg(
        F.expr("sum(agreed) AS agreed"), F.expr("max(unchecked) AS unchecked")
    )
    left = sketches.select("item", "size", "filled", "crowded")
    right = left.toDF("other", "other_size", "other_filled", "other_crowded")
    pairs = (
        pairs.filter(f"agreed + unchecked >= {min_agreeing}")
        .join(right, "other")
        .join(left, "item")
    )
    match_count = F.expr("agreed + size(array_intersect(crowded, other_crowded))")
    qualified = pairs.withColumn("count", match_count).filter(
        f"count >= {min_agreeing}"
    )
    union_bins_sql = f"greatest(filled + other_filled - greatest(count, filled * other_filled / {bins}), count)"
    scored = qualified.selectExpr(
        "item", "size", "other", "other_size", f"count / {union_bins_sql} AS similarity"
    )
    return top_n_per_key(
        scored, ["item"], [F.desc("similarity"), "other"], top
    ).selectExpr(
        "item",
        "size",
        "other",
        "similarity",
        "similarity / (1 + similarity) * (size + other_size) AS shared",
    )


def build_minhash_sketches(
    memberships: DataFrame, bins: int, hot_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Build a sketch for each `item`: its `size`, its number of `filled` bins and their minimum hashes.

    Hashes shared by more than `hot_threshold` items go in the sorted array `crowded`, and the rest in `sparse`.
    """
    binned = memberships.withColumn("bin", F.expr(f"pmod(xxhash64(member), {bins})"))
    # Most bins hold one member, so map-side aggregation would only widen the shuffled rows.
    min_hashes = binned.repartition("item", "bin").groupBy("item", "bin")
    min_hashes = min_hashes.agg(
        F.expr("min_by(member, xxhash64(member)) AS member"),
        F.expr("count(1) AS members"),
    )
    min_hashes = staged(min_hashes.drop("bin"))
    hot_buckets, metrics = checkpoint_with_metrics(
        min_hashes.groupBy("member").count().filter(f"count > {hot_threshold}"),
        rows=F.count("*"),
    )
    entries = broadcast_or_salted_join(
        min_hashes, hot_buckets, metrics["rows"], "member", "item", "left"
    ).repartition("item")
    return staged(
        entries.groupBy("item").agg(
            F.expr("sum(members) AS size"),
            F.expr("count(1) AS filled"),
            F.expr("collect_list(IF(count IS NULL, member, NULL)) AS sparse"),
            F.expr(
                "sort_array(collect_list(IF(count IS NULL, NULL, member))) AS crowded"
            ),
        )
    )


def candidate_pairs(sketches: DataFrame, top: int, min_agreeing: int) -> DataFrame:
    """Generate (`item`, `other`) candidates that include every item's `top` neighbors. Pairs may repeat.

    Across a pair's rows, `agreed` sums to its matches in sparse buckets, and `unchecked` gives an
    upper bound on its matches in hot buckets.
    """

    def may_qualify(
        left: Columns, right: Columns, sparse_matches: np.ndarray
    ) -> np.ndarray:
        return (
            sparse_matches + np.minimum(left["crowds"], right["crowds"]) >= min_agreeing
        )

    entries = sketches.selectExpr("item", "explode(sparse) AS member")
    pair_counts = count_pairs(
        entries,
        sketches.selectExpr("item", "filled", "size(crowded) AS crowds"),
        may_qualify,
    )
    sparse_pairs = pair_counts.selectExpr(
        "item", "other", "counted AS agreed", "least(crowds, other_crowds) AS unchecked"
    )
    return sparse_pairs.union(
        _generate_hot_bucket_pairs(sketches, top, min_agreeing)
    ).filter("item != other")


def _generate_hot_bucket_pairs(
    sketches: DataFrame, top: int, min_agreeing: int
) -> DataFrame:
    """Generate the candidate pairs that qualify on hot bucket matches alone.

    Items with identical hot hashes share a `pattern` and are paired as a group. Among candidates with the same
    match count for a pattern and the same number of filled bins, a higher id can only outrank a lower one through
    a sparse bucket, which already yields that pair. The `top` lowest ids besides the item itself therefore suffice.
    """
    items = sketches.filter(f"size(crowded) >= {min_agreeing}").withColumn(
        "pattern", F.xxhash64("crowded")
    )
    first_hashes = (
        items.select("pattern", "crowded")
        .distinct()
        .selectExpr("*", "posexplode(crowded) AS (place, hash)")
    )
    second_hash_sql = (
        "explode(slice(crowded, place + 2, size(crowded)))"
        if min_agreeing > 1
        else "hash"
    )
    join_keys = staged(
        first_hashes.selectExpr("pattern", "hash", f"{second_hash_sql} AS second")
    )
    matches = join_keys.join(
        join_keys.withColumnRenamed("pattern", "other_pattern"), ["hash", "second"]
    )
    pattern_pairs = (
        matches.groupBy("pattern", "other_pattern")
        .count()
        .filter(f"count >= {math.comb(min_agreeing, 2)}")
    )

    neighbors = items.selectExpr("pattern AS other_pattern", "filled", "item AS other")
    neighbors = top_n_per_key(
        neighbors, ["other_pattern", "filled"], ["other"], top + 1
    )
    candidates = top_n_per_key(
        pattern_pairs.join(neighbors, "other_pattern"),
        ["pattern", "count", "filled"],
        ["other"],
        top + 1,
    )
    pairs = items.join(staged(candidates.select("pattern", "other")), "pattern")
    return pairs.selectExpr(
        "item", "other", "0 AS agreed", "size(crowded) AS unchecked"
    )
