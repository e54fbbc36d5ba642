"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Documents with identical shingles are first deduplicated to one set. The Chosen Path algorithm then
finds candidate clusters, whose sets are compared exactly. Links are counted and merged within each
tile, so a group of near-duplicates is compared pairwise without materializing a row per pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.bloom import build_bloom_filter
from reelmill.llm.chosen_path import (
    EMBEDDING_SCHEMA,
    find_candidate_clusters,
    find_components,
    embed,
)
from reelmill.llm.corpus import annotate, doc_key, select_keyed_texts
from reelmill.llm.tokens import build_shingle_sets
from reelmill.operators.components import connected_components
from reelmill.runtime import staged

# Exact comparison runs on tiles (pairs of blocks). These are approximate limits on sets and shingles per block.
_BLOCK_SETS = 1_024
_BLOCK_SHINGLES = 1_000_000
_MAX_MATRIX_CELLS = 2**22
_LINK_SCHEMA = "set_id bigint, links bigint, peer bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.9999,
    bucket_limit: int = 1_024,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `class_id`, `class_size`, `n_links` and `is_representative` for each row.

    Two rows are linked if the Jaccard similarity of their lowercased shingle sets is at least
    `threshold`. Every link is verified exactly, and a pair right at the threshold is found with
    probability `recall`. A class is a connected component. Its representative has the smallest
    `doc_id` (nulls last, ties broken by a hash of the text), which is used as the `class_id`.

    A text with fewer than `shingle_size` words forms one shingle. Null texts and texts without words
    have no links. Identical rows are treated like other duplicates, except that they share the same
    `is_representative` flag. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall have to lie between 0 and 1")
    texts = select_keyed_texts(docs)

    def compute_signatures(chunk: pa.RecordBatch) -> dict:
        shingles, bounds = build_shingle_sets(chunk["text"], shingle_size)
        hash_sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[bounds]
        ).view(np.int64)
        set_ids = np.where(np.diff(bounds) > 0, hash_sums, chunk["doc_key"].to_numpy())
        return {"set_id": set_ids, "size": np.diff(bounds), **embed(shingles, bounds)}

    signatures = staged(
        annotate(
            texts,
            compute_signatures,
            f"set_id bigint, size bigint, {EMBEDDING_SCHEMA}",
            keep=["doc_id", "doc_key"],
        )
    )
    sets = signatures.groupBy("set_id", "size", "sketch").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")).alias(
            "first"
        ),
        F.first("tokens").alias("tokens"),
    )
    sets = staged(sets)
    clusters = staged(
        find_candidate_clusters(
            sets.filter("size > 0"), threshold, recall, bucket_limit
        )
    )
    links = _verify_candidates(clusters, sets, texts, threshold, shingle_size)

    linked_sets = links.groupBy("set_id").agg(
        F.sum("links").alias("links"), F.collect_set("peer").alias("peers")
    )
    linked_sets = staged(linked_sets.withColumn("node", F.array_min("peers")))
    # Sets are already merged within each tile, so connected components only needs to run on their peers.
    components = connected_components(
        linked_sets.selectExpr("node AS a", "explode(peers) AS b")
    )
    assignments = sets.join(
        linked_sets.join(components, "node", "left"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "copies",
        "first",
        "coalesce(root, node, set_id) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    assignments = staged(assignments)
    classes = staged(
        assignments.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
    )
    return signatures.join(assignments.join(classes, "root"), "set_id").selectExpr(
        "doc_id",
        "doc_key",
        "leader.doc_id AS class_id",
        "class_size",
        "IF(size > 0, n_links, 0) AS n_links",
        "doc_key = leader.doc_key AS is_representative",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep one full row per `cluster_near_duplicates` class: the minimum row with the representative's `doc_key`."""
    representative_keys = (
        cluster_near_duplicates(docs, threshold, shingle_size)
        .filter("is_representative")
        .select("doc_key")
        .distinct()
    )
    keyed_docs = docs.select(doc_key().alias("doc_key"), F.struct("*").alias("row"))
    return (
        keyed_docs.groupBy("doc_key")
        .agg(F.min("row").alias("row"))
        .join(staged(representative_keys), "doc_key")
        .select("row.*")
    )


def _verify_candidates(
    clusters: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_size: int,
) -> DataFrame:
    """Return the linked row count (`links`) and local component ID (`peer`) for each linked set in each tile.

    Sets are grouped by anchor (their smallest candidate), since most sets sharing one will be compared.
    Groups are split into blocks. When two groups share a cluster, each pair of their blocks forms a tile.
    Each set belongs to one block, so each pair belongs to one tile and is counted once.
    """
    members = clusters.selectExpr(
        "xxhash64(members) AS cluster",
        "members[0] AS anchor",
        "explode(members) AS set_id",
    )
    blocks = _assign_blocks(members, sets)
    groups = (
        members.drop("anchor")
        .join(blocks, "set_id")
        .select("cluster", "anchor", "slices")
        .distinct()
    )
    group_pairs = (
        groups.drop("slices")
        .join(groups.withColumnRenamed("anchor", "other"), "cluster")
        .drop("cluster")
    )
    partner_blocks = group_pairs.distinct().selectExpr(
        "anchor", "other", "explode(sequence(0L, slices - 1)) AS slice"
    )
    partner_blocks = staged(
        partner_blocks.selectExpr("anchor", "xxhash64(other, slice) AS partner")
    )
    tiles = blocks.join(partner_blocks, "anchor").selectExpr(
        "doc_key",
        "set_id",
        "copies",
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )

    candidate_filter = build_bloom_filter(blocks, "doc_key")

    def build_candidate_shingles(chunk: pa.RecordBatch) -> dict:
        is_candidate = np.isin(
            np.arange(len(chunk)), candidate_filter.passing(chunk["doc_key"].to_numpy())
        )
        shingles, bounds = build_shingle_sets(
            pc.if_else(is_candidate, chunk["text"], ""), shingle_size
        )
        return {
            "shingles": pa.ListArray.from_arrays(
                bounds.astype(np.int32), shingles.view(np.int64)
            )
        }

    doc_shingles = annotate(
        texts, build_candidate_shingles, "shingles array<bigint>", keep=["doc_key"]
    )
    tile_shingles = (
        doc_shingles.filter("size(shingles) > 0")
        .dropDuplicates(["doc_key"])
        .join(tiles, "doc_key")
    )
    return tile_shingles.groupBy("low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _LINK_SCHEMA
    )


def _assign_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each candidate set with its `anchor`, its group's block count (`slices`) and its `block`."""
    anchored_sets = members.groupBy("set_id").agg(F.min("anchor").alias("anchor"))
    anchored_sets = staged(
        anchored_sets.join(
            sets.select("set_id", "size", "copies", "first.doc_key"), "set_id"
        )
    )
    # Split medium-sized groups more finely than memory requires to improve parallelism.
    num_blocks = F.greatest(
        F.least(F.count("*") / 128, F.lit(16)),
        F.count("*") / _BLOCK_SETS,
        F.sum("size") / _BLOCK_SHINGLES,
    )
    split_groups = staged(
        anchored_sets.groupBy("anchor")
        .agg(F.ceil(num_blocks).alias("slices"))
        .filter("slices > 1")
    )
    sets_with_slices = anchored_sets.join(split_groups, "anchor", "left").fillna(
        1, ["slices"]
    )
    return staged(
        sets_with_slices.withColumn(
            "block", F.expr("xxhash64(anchor, pmod(xxhash64(set_id), slices))")
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    set_ids, blocks, copies = (
        tile[name].to_numpy() for name in ("set_id", "block", "copies")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    intersections = _count_intersections(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    if tile["low"][0] != tile["high"][0]:
        adjacency &= blocks[:, None] != blocks
    np.fill_diagonal(adjacency, True)
    link_counts = adjacency @ copies - copies
    peers = set_ids.copy()
    for members in find_components(adjacency):
        peers[members] = set_ids[members].min()
    return pa.table({"set_id": set_ids, "links": link_counts, "peer": peers}).filter(
        link_counts > 0
    )


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by blockwise multiplication of the incidence matrix."""
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][equals_prev | equals_next]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    width = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for first_column in range(0, columns.max(initial=-1) + 1, width):
        start, end = np.searchsorted(columns, [first_column, first_column + width])
        submatrix = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        submatrix[rows[start:end], columns[start:end] - first_column] = 1
        intersections += submatrix @ submatrix.T
    return intersections
