"""Tests for Jaccard similarity ranking: shuffle volume and tie-breaking."""

import pytest

from reelmill.operators.overlap import rank_by_jaccard_similarity
from reelmill.plans.ratings.reports import similar_films
from reelmill.runtime import staged
from tests.support import (
    assert_same_rows,
    create_df,
    measured_work,
    physical_plan,
    write_source,
)


def test_shuffle_bytes_per_pair_are_bounded(spark):
    generated_df = spark.range(200 * 200).selectExpr(
        "pmod(xxhash64(id), 4000) AS item", "id % 200 AS member"
    )
    memberships_df = staged(generated_df.distinct())
    with measured_work(spark) as metrics:
        assert (
            rank_by_jaccard_similarity(
                memberships_df, 10, 5, tile_entries=200_000
            ).count()
            > 0
        )
    assert metrics["shuffled_bytes"] < 2 * (200 * 200 * 199 // 2)


def test_ties_break_by_lowest_id_regardless_of_item_size(spark):
    members_by_item = (
        {100: range(4)}
        | {item: range(8) for item in range(10)}
        | {item: range(2) for item in range(10, 20)}
    )
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    result_df = rank_by_jaccard_similarity(
        create_df(spark, "item bigint, member bigint", rows), 2, 2
    ).filter("item = 100")
    assert_same_rows(
        result_df.select("rank_no", "other", "similarity"), [(1, 0, 0.5), (2, 1, 0.5)]
    )


@pytest.mark.parametrize(("long_lists", "list_scans"), [(0, 1), (3, 3)])
def test_avoids_redundant_list_and_item_scans(
    spark, as_if_large, long_lists, list_scans
):
    num_members = 5_000
    light_members_df = spark.range(2 * num_members).selectExpr(
        "id % 20 AS item", "id DIV 2 AS member"
    )
    heavy_members_df = spark.range(20 * long_lists).selectExpr(
        "id % 20 AS item", "-1 - id DIV 20 AS member"
    )
    memberships_df = staged(light_members_df.union(heavy_members_df))
    with measured_work(spark) as metrics:
        result_df = rank_by_jaccard_similarity(
            memberships_df, 1, 2, heavy_member_items=10
        )
        rows = [(row.item, row.other, row.shared) for row in result_df.collect()]
    assert_same_rows(
        rows, [(item, item ^ 1, num_members // 10 + long_lists) for item in range(20)]
    )
    # Memberships are scanned three times: to count by member, to count by item, and to build the lists.
    assert metrics["rows_read"] < 3 * 2 * num_members + (list_scans + 0.5) * num_members
    assert "ReusedExchange [owner_place" in physical_plan(result_df)


@pytest.mark.parametrize(
    ("raters", "expected"),
    [(0, []), (4, []), (5, [(1, 1, 2, 5, 1.0), (2, 1, 1, 5, 1.0)])],
)
def test_shared_rater_count_ignores_duplicate_and_invalid_ratings(
    spark, tmp_path, raters, expected
):
    ratings = [
        (user, film, 4.0, 1) for user in (*range(raters), None) for film in (1, 2, None)
    ] * 2
    ratings += [
        (9, film, *invalid_values)
        for film in (1, 2)
        for invalid_values in ((None, 1), (0.7, 1), (4.0, None))
    ]
    source = write_source(
        tmp_path, ratings=[(line_no, *row) for line_no, row in enumerate(ratings)]
    )
    assert_same_rows(similar_films(spark, source), expected)
