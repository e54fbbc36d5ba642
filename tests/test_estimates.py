"""Test sketch-based estimates against exact counts."""

import math
from collections import defaultdict

import pytest

from reelmill.plans.profiles import approx_field_cardinality, approx_measure_quantiles
from reelmill.plans.ratings.estimates import (
    approx_distinct_raters,
    approx_most_rated_films,
)
from reelmill.sources.tables import CATALOG_COLUMNS
from tests.support import assert_same_rows, run_sql, query_spec_rows, write_source


@pytest.fixture(scope="module")
def crowd():
    """Return ratings with more distinct users and films than any sketch can count exactly.

    Includes films just above and below the heavy-hitter thresholds.
    """
    movie_ids = [1] * 30_000 + [2] * 240 + [3] * 119 + list(range(10, 89_651))
    return [
        (line_no, line_no % 70_001, movie_id, 3.0, 1 + line_no % 2 * 10**9)
        for line_no, movie_id in enumerate(movie_ids)
    ]


def assert_rater_estimates(rows, source):
    raters_by_group = defaultdict(list)
    columns = "user_id, movie_id, year(make_timestamp(epoch_seconds * 1000000))"
    for user_id, movie_id, year in query_spec_rows(source, "valid_ratings", columns):
        for group in (
            ("film_year", movie_id, year),
            ("film", movie_id, None),
            ("year", None, year),
            ("all", None, None),
        ):
            raters_by_group[group].append(user_id)
    assert_same_rows(
        [row[:4] for row in rows],
        [(*group, len(user_ids)) for group, user_ids in raters_by_group.items()],
    )
    assert all(
        row.rater_estimate
        == pytest.approx(len(set(raters_by_group[row[:3]])), rel=0.05)
        for row in rows
    )


def test_duplicate_rows_do_not_change_rater_estimates(spark, crowd, tmp_path):
    original_source = write_source(tmp_path / "once", ratings=crowd)
    duplicated_source = write_source(
        tmp_path / "twice",
        ratings=[(-1 - row[0], *row[1:]) for row in reversed(crowd)] + crowd,
    )
    estimates = approx_distinct_raters(spark, original_source).collect()
    assert_rater_estimates(estimates, original_source)
    estimates_with_duplicates = approx_distinct_raters(spark, duplicated_source).drop(
        "rating_count"
    )
    assert_same_rows(
        estimates_with_duplicates, [(*row[:3], row.rater_estimate) for row in estimates]
    )


def assert_most_rated(spark, source):
    counts = dict(
        run_sql(
            source,
            "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1",
        )[1]
    )
    total = sum(counts.values())
    rows = approx_most_rated_films(spark, source).collect()
    assert {
        movie_id for movie_id, count in counts.items() if count >= 0.002 * total
    } <= {row.movie_id for row in rows}
    for row in rows:
        assert row.total_rows == total and counts[row.movie_id] >= 0.001 * total
        assert abs(row.count_estimate - counts[row.movie_id]) <= math.ceil(
            0.001 * total
        )


def test_finds_most_rated_films_when_cardinality_exceeds_sketch_capacity(
    spark, crowd, tmp_path
):
    assert_most_rated(spark, write_source(tmp_path, ratings=crowd))


@pytest.mark.parametrize(
    "job", [approx_distinct_raters, approx_measure_quantiles, approx_most_rated_films]
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


def test_empty_columns_have_no_distinct_values(spark, empty_source):
    expected = [("film_catalog", name, 0, 0) for name in CATALOG_COLUMNS]
    assert_same_rows(approx_field_cardinality(spark, empty_source), expected)
