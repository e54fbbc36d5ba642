"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A small classifier assigns each vector to its most probable partition. Each query probes several
of its most probable partitions and runs an exact search within them. The number of probes is
calibrated to reach a target recall against brute-force search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate, hash_sample
from reelmill.llm.partition_router import Router, train_router
from reelmill.runtime import staged

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_MATRIX_CELLS = 2**21
_MAX_PARTITIONS = 1_024


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized `rows` (`vec_id`, `embedding`, `partition`), with partition `sizes` and a `router`."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    dimensions: int


def build_index(
    vectors_df: DataFrame, partitions: int | None = None, max_sample: int = 8_192
) -> VectorIndex:
    """Index `vectors_df` (`vec_id`, `embedding`), training the router on at most `max_sample` vectors.

    Rows are dropped if the id is null, or the vector is null, is zero, has a null or non-finite
    component, or differs from the most common length. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. `partitions` defaults to about sqrt(row count) / 3, capped so
    that the sample has at least 16 vectors per partition.
    """
    valid_df = staged(_clean_vectors(vectors_df))
    dimensions, num_vectors = valid_df.groupBy(F.size("embedding")).count().orderBy(
        F.desc("count"), 1
    ).first() or (1, 0)
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    sample = hash_sample(valid_df, max_sample, "vec_id").toArrow()["embedding"]
    unit_vectors = (
        _to_unit_vectors(sample, dimensions) if num_vectors else np.ones((1, 1))
    )
    partitions = partitions or min(
        math.isqrt(num_vectors) // 3, len(unit_vectors) // 16, _MAX_PARTITIONS
    )
    router = train_router(unit_vectors, min(max(partitions, 1), len(unit_vectors)))

    def assign_partitions(chunk: pa.RecordBatch) -> dict:
        return {
            "partition": router.routes(
                _to_unit_vectors(chunk["embedding"], dimensions)
            )[:, 0]
        }

    indexed_df = staged(
        annotate(
            valid_df, assign_partitions, "partition int", keep=["vec_id", "embedding"]
        )
    )
    partition_sizes = np.zeros(router.output.shape[1], np.int64)
    for partition, size in indexed_df.groupBy("partition").count().collect():
        partition_sizes[partition] = size
    return VectorIndex(indexed_df, partition_sizes, router, dimensions)


def estimate_recall_by_probes(
    index: VectorIndex, queries_df: DataFrame, k: int, max_sample: int = 256
) -> np.ndarray:
    """Estimate recall for 1, 2, ... probed partitions, using brute-force search on at most `max_sample` queries."""
    sample = hash_sample(
        _clean_queries(queries_df, index), max_sample, "vec_id"
    ).toArrow()
    dimensions = index.dimensions
    router = index.router

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = _find_exact_neighbours(sample, batch, k, dimensions)
            hit_partitions = batch["partition"].take(
                pc.index_in(hits["vec_id"], batch["vec_id"])
            )
            yield from hits.append_column("partition", hit_partitions).to_batches()

    ground_truth = _select_top_k(
        index.rows.mapInArrow(search_brute_force, f"{_HIT_SCHEMA}, partition int"), k
    ).collect()
    probe_ranks = dict(
        zip(
            sample["vec_id"].to_pylist(),
            router.routes(_to_unit_vectors(sample["embedding"], dimensions)).argsort(),
        )
    )
    hit_counts = np.bincount(
        [probe_ranks[hit.query_id][hit.partition] for hit in ground_truth] or [0],
        minlength=len(index.sizes),
    )
    return hit_counts.cumsum() / hit_counts.sum()


def search(
    index: VectorIndex, queries_df: DataFrame, k: int = 5, target_recall: float = 0.97
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (cosine similarity).
    The row with the query's own `vec_id` is excluded, and ties are broken by ascending id. If there are
    at most `k` other rows, all are returned. Queries are validated and deduplicated as in `build_index`.
    Other columns are ignored. The result is empty if there are no queries or the index is empty.
    """
    queries_df, (partition_sizes, router, dimensions) = staged(
        _clean_queries(queries_df, index)
    ), (
        index.sizes,
        index.router,
        index.dimensions,
    )
    num_probes = (
        np.searchsorted(estimate_recall_by_probes(index, queries_df, k), target_recall)
        + 1
    )

    def route_queries(chunk: pa.RecordBatch) -> dict:
        routes = router.routes(_to_unit_vectors(chunk["embedding"], dimensions))
        min_probes = (partition_sizes[routes].cumsum(axis=1) <= k).sum(axis=1) + 1
        return {
            "route": [
                route[:length]
                for route, length in zip(routes, np.maximum(min_probes, num_probes))
            ]
        }

    probes_df = annotate(
        queries_df, route_queries, "route array<int>", keep=["vec_id", "embedding"]
    )
    probes_df = staged(probes_df).select(
        "vec_id", "embedding", F.explode("route").alias("partition")
    )
    query_groups, candidate_groups = _group_by_tile(probes_df, index)
    hits_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _find_exact_neighbours(left, right, k, dimensions),
        _HIT_SCHEMA,
    )
    return _select_top_k(hits_df, k).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite_nonzero = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return (
        typed_df.filter(F.isnotnull("vec_id") & is_finite_nonzero)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _clean_queries(queries_df: DataFrame, index: VectorIndex) -> DataFrame:
    return _clean_vectors(queries_df).filter(F.size("embedding") == index.dimensions)


def _to_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().reshape(-1, dimensions)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _group_by_tile(probes_df: DataFrame, index: VectorIndex) -> tuple:
    """Group queries and indexed rows by tile: a block of a partition's queries paired with a slice of its rows.

    Skewed partitions are salted down to a typical size, and each side of a tile is limited to
    roughly `_MAX_MATRIX_CELLS` values.
    """
    max_rows = max(_MAX_MATRIX_CELLS // index.dimensions, 1)
    rows_per_slice = min(max(2 * np.median(index.sizes), 64), max_rows)
    query_counts = dict(probes_df.groupBy("partition").count().collect())
    num_blocks = F.lit(
        [
            math.ceil(query_counts.get(partition, 0) / max_rows)
            for partition in range(len(index.sizes))
        ]
    )[F.col("partition")]
    num_slices = F.lit([math.ceil(size / rows_per_slice) for size in index.sizes])[
        F.col("partition")
    ]
    grouped_sides = []
    for df, salt_column, replica_column in (
        (probes_df, "block", "slice"),
        (index.rows, "slice", "block"),
    ):
        with_counts_df = df.withColumns(
            {"block": num_blocks, "slice": num_slices}
        ).filter("block > 0 AND slice > 0")
        salted_df = with_counts_df.withColumn(
            salt_column, F.expr(f"int(pmod(xxhash64(vec_id), {salt_column}))")
        )
        replicated_df = salted_df.withColumn(
            replica_column, F.expr(f"explode(sequence(0, {replica_column} - 1))")
        )
        grouped_sides.append(replicated_df.groupBy("partition", "block", "slice"))
    return tuple(grouped_sides)


def _find_exact_neighbours(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> pa.Table:
    """Return the exact `k` nearest neighbours of each query among `candidates`."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors = _to_unit_vectors(queries["embedding"], dimensions)
    candidate_vectors = _to_unit_vectors(candidates["embedding"], dimensions)
    hits = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    for block in _iter_batch_slices(
        len(query_ids) if len(candidate_ids) else 0, len(candidate_ids)
    ):
        approx_scores = np.where(
            query_ids[block, None] == candidate_ids,
            -np.inf,
            query_vectors[block] @ candidate_vectors.T,
        )
        cutoff = np.partition(approx_scores, -min(k, len(candidate_ids)))[
            :, -min(k, len(candidate_ids)), None
        ]
        query_indices, candidate_indices = np.nonzero(
            (approx_scores >= cutoff - 1e-9) & np.isfinite(approx_scores)
        )
        # Rounding in a matrix product depends on position. Rescore pairwise so identical vectors get identical scores.
        scores = np.empty(len(query_indices))
        for pairs in _iter_batch_slices(len(query_indices), dimensions):
            scores[pairs] = (
                query_vectors[block][query_indices[pairs]]
                * candidate_vectors[candidate_indices[pairs]]
            ).sum(axis=1)
        order = np.lexsort((candidate_ids[candidate_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        hits.append(
            (
                query_ids[block][query_indices[top_k]],
                candidate_ids[candidate_indices[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), names=["query_id", "vec_id", "score"]
    )


def _iter_batch_slices(num_rows: int, row_width: int) -> Iterator[slice]:
    batch_size = max(_MAX_MATRIX_CELLS // max(row_width, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
