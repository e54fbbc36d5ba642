import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import partition_router
from reelmill.llm.neighbours import build_index, estimate_recall_by_probes, search
from reelmill.llm.queries import nearest_neighbours
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import assert_same_rows


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )


def compute_recall(results, rows, query_ids):
    ids = np.array([row[0] for row in rows])
    unit_vectors = np.array([row[1] for row in rows])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(
            zip(
                ids[ids != query_id],
                unit_vectors[ids != query_id] @ unit_vectors[ids == query_id][0],
            )
        )
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == [
            1,
            2,
            3,
            4,
            5,
        ] and neighbours == sorted(neighbours, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [cosines[row.vec_id] for row in neighbours], abs=1e-14
        )
        hits += sum(
            row.score >= sorted(cosines.values())[-5] - 1e-14 for row in neighbours
        )
    return hits / (5 * len(query_ids))


def test_recall_on_sample_data(spark, sample_source):
    rows = read_rows(sample_source, "embeddings", "vec_id", "embedding")
    result = nearest_neighbours(spark, sample_source)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result.collect(), rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3_000)] + rng.normal(
        0, 0.3, (3_000, 16)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(create_vectors_df(spark, rows), max_sample=1_500)
    queries = create_vectors_df(spark, rows[::20])
    assert index.sizes.sum() == len(rows) and len(index.sizes) > 15
    assert estimate_recall_by_probes(index, queries, 5)[2] >= 0.95
    results = search(index, queries).collect()
    assert compute_recall(results, rows, range(0, 3_000, 20)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(2)
    unit_vectors = rng.normal(size=(2_000, 3)).astype(np.float32)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    graph = partition_router.build_knn_graph(unit_vectors)
    partition_ids = partition_router.partition_graph(unit_vectors, graph, 10, rng)
    assert (
        np.bincount(partition_ids).max() <= 210
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.75
    )


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [1e-320, 0.0]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
        (3, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    result = search(
        build_index(vectors_df, partitions=3),
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
    )
    assert_same_rows(result, [(0, 1, 2, 1.0), (0, 2, 1, 0.5**0.5), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search(
            build_index(create_vectors_df(spark, rows)), create_vectors_df(spark, rows)
        ).collect()
        == []
    )
