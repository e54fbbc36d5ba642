"""Candidate generation for a set similarity join, using the Chosen Path algorithm.

The method is from Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).
Each set is embedded as a fixed number of MinHash tokens. A run starts with all sets in one
bucket, samples a few token positions and splits the bucket by the token at each position. This
recurses until a bucket is small, or its sets are too similar for splitting to help. These leaf
buckets are brute-forced on short sketches. Runs repeat until the target recall is reached.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate
from reelmill.llm.tokens import mix64
from reelmill.operators.skew import fits_broadcast
from reelmill.runtime import staged

NUM_MINHASHES = 128
EMBEDDING_SCHEMA = "tokens array<int>, sketch binary"

_MULTIPLIERS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_SKETCH_BITS = 2 * NUM_MINHASHES
# A pair is a candidate unless its sketch similarity is more than this many standard errors below the threshold.
_SKETCH_MARGIN = 5
# A bucket is split only while its average similarity is below this fraction of the threshold.
_SIMILARITY_RATIO = 0.75


def embed(elements: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Compute the `EMBEDDING_SCHEMA` columns for each set of hashes `elements[bounds[i]:bounds[i + 1]]`."""
    nonempty = np.flatnonzero(np.diff(bounds))
    tokens = np.zeros((len(bounds) - 1, NUM_MINHASHES), np.uint32)
    hashes32 = elements.astype(np.uint32)
    for position, multiplier in enumerate(_MULTIPLIERS):
        tokens[nonempty, position] = np.minimum.reduceat(
            hashes32 * multiplier, bounds[nonempty]
        )
    token_hashes = mix64(tokens.astype(np.uint64)).astype(np.uint8)
    sketches = np.packbits(np.hstack([token_hashes & 1, token_hashes & 2]), axis=1)
    offsets = np.arange(0, tokens.size + 1, NUM_MINHASHES, dtype=np.int32)
    return {
        "tokens": pa.ListArray.from_arrays(offsets, tokens.view(np.int32).ravel()),
        "sketch": pa.array(map(bytes, sketches), pa.binary()),
    }


def find_candidate_clusters(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int
) -> DataFrame:
    """Return candidate clusters as `members` arrays.

    Two sets with similarity `threshold` share a cluster with probability `recall`. `sets` must be a
    materialized table with a unique `set_id` and the `EMBEDDING_SCHEMA` columns. Each array is sorted
    and contains at most about twice `bucket_limit` ids.
    """
    leaves, num_runs, miss_rate, depth = [], 0, 1.0, 4
    while miss_rate > 1 - recall:
        new_runs = math.ceil(
            math.log((1 - recall) / miss_rate)
            / math.log(1 - estimate_recall_per_run(threshold, depth))
        )
        new_leaves = _build_leaves_by_level(
            sets, range(num_runs, num_runs + new_runs), threshold, bucket_limit
        )
        leaves = leaves + new_leaves
        num_runs = num_runs + new_runs
        depth = len(new_leaves)
        miss_rate *= (1 - estimate_recall_per_run(threshold, depth)) ** new_runs

    variance = (threshold + 0.5) * (1 - threshold) / NUM_MINHASHES
    min_similarity = threshold - _SKETCH_MARGIN * math.sqrt(variance)
    leaf_sketches = reduce(DataFrame.union, leaves).join(
        sets.select("set_id", "sketch"), "set_id"
    )
    buckets = _split_large_buckets(leaf_sketches, bucket_limit)
    clusters = annotate(
        buckets,
        lambda batch: _brute_force(batch, min_similarity),
        "clusters array<array<bigint>>",
    )
    return clusters.select(F.explode("clusters").alias("members")).distinct()


def estimate_recall_per_run(threshold: float, depth: int) -> float:
    """Return the probability that two sets with similarity `threshold` share a bucket after `depth` splits."""
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**num_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return collision_prob


def find_components(adjacency: np.ndarray) -> list[np.ndarray]:
    """Find connected components with more than one node. `adjacency` must be symmetric with a true diagonal."""
    if adjacency.all():
        return [np.arange(len(adjacency))] if len(adjacency) > 1 else []
    components = []
    pending = adjacency.sum(axis=1) > 1
    while pending.any():
        frontier = visited = adjacency[pending.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        components.append(np.flatnonzero(visited))
        pending &= ~visited
    return components


def _build_leaves_by_level(
    sets: DataFrame, run_ids: range, threshold: float, bucket_limit: int
) -> list[DataFrame]:
    """Return one DataFrame of leaf bucket members per tree level for the given runs."""
    pending = sets.select(
        "set_id",
        _sketch_prefix(),
        "tokens",
        F.explode(F.lit(list(run_ids))).alias("bucket"),
    )
    leaves = []
    tokens = sets.select("set_id", "tokens")
    while True:
        children = _split(pending, threshold)
        sizes = staged(children.groupBy("bucket").count().filter("count > 1"))
        members = staged(children.join(sizes, "bucket"))
        if sizes.filter(sizes["count"] > bucket_limit).isEmpty():
            return [*leaves, members]
        oversized = members.filter(members["count"] > bucket_limit)
        is_dense = (
            _estimate_average_similarity() >= _SIMILARITY_RATIO * threshold
        ).alias("alike")
        bucket_stats = staged(oversized.groupBy("bucket", "count").agg(is_dense))
        dense = oversized.join(bucket_stats.filter("alike"), "bucket", "left_semi")
        leaves.append(members.filter(members["count"] <= bucket_limit).union(dense))
        num_pending = bucket_stats.filter("NOT alike").agg(F.sum("count")).first()[0]
        if not num_pending:
            return leaves
        # Tokens dominate row size, so keep them only for the sets that continue to the next level.
        pending = oversized.join(
            bucket_stats.filter("NOT alike"), "bucket", "left_semi"
        )
        pending_ids = pending.select("set_id")
        pending_ids = (
            F.broadcast(pending_ids)
            if fits_broadcast(sets.sparkSession, num_pending)
            else pending_ids
        )
        tokens = staged(tokens.join(pending_ids, "set_id", "left_semi"))
        pending = pending.join(tokens, "set_id")


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket on 1 / threshold sampled positions on average, for one expected collision per similar pair."""
    jitter = F.pmod(F.xxhash64("bucket", F.lit("children")), F.lit(2**20)) / 2**20
    samples = members.withColumn(
        "child", F.explode(F.sequence(F.lit(1), F.floor(jitter + 1 / threshold)))
    )
    position = F.pmod(F.xxhash64("bucket", "child"), F.lit(NUM_MINHASHES)).cast("int")
    return samples.select(
        F.xxhash64("bucket", "child", F.col("tokens")[position]).alias("bucket"),
        "set_id",
        "bits",
    )


def _sketch_prefix() -> Column:
    """Return the first 56 bits of the sketch, enough to estimate a bucket's average similarity."""
    return F.expr("bigint(conv(hex(substring(sketch, 1, 7)), 16, 10)) AS bits")


def _estimate_average_similarity() -> Column:
    """Estimate a bucket's average pairwise similarity from sketch bit imbalances, without enumerating pairs."""
    imbalances = ", ".join(
        f"pow(2 * sum(getbit(bits, {bit})) - `count`, 2)" for bit in range(56)
    )
    return F.expr(
        f"(aggregate(array({imbalances}), 0D, (a, b) -> a + b) / 56 - `count`) / `count` / (`count` - 1)"
    )


def _split_large_buckets(leaves: DataFrame, bucket_limit: int) -> DataFrame:
    """Return the distinct buckets as arrays. Oversized buckets are sliced, and each pair of slices forms a bucket."""
    sliced = leaves.withColumn("slices", F.ceil(F.col("count") / bucket_limit))
    sliced = sliced.selectExpr(
        "*",
        "pmod(xxhash64(set_id), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    tiles = sliced.filter("own != other OR slices = 1").groupBy(
        "bucket", F.sort_array(F.array("own", "other"))
    )
    return (
        tiles.agg(
            F.sort_array(F.collect_list(F.struct("set_id", "sketch"))).alias("sets")
        )
        .select("sets")
        .distinct()
    )


def _brute_force(buckets: pa.RecordBatch, min_similarity: float) -> dict:
    clusters = []
    for bucket in buckets["sets"]:
        ids, sketches = bucket.values.flatten()
        bits = np.unpackbits(
            np.frombuffer(b"".join(sketches.to_pylist()), np.uint8)
        ).reshape(-1, _SKETCH_BITS)
        signs = bits.astype(np.float32) * 2 - 1
        adjacency = signs @ signs.T >= min_similarity * _SKETCH_BITS
        clusters.append(
            [ids.to_numpy()[members] for members in find_components(adjacency)]
        )
    return {"clusters": clusters}
