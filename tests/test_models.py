"""Tests for the models: held-out quality on the sample data, and valid output on edge-case and empty inputs."""

import math
import os
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from reelmill.models.genres import predict_missing_genres, predict_genres
from reelmill.models.links import learn_record_links
from reelmill.models.recommendations import recommend_films
from reelmill.models.revenue import impute_revenue
from reelmill.models.segments import rater_segments
from tests.support import assert_same_rows, create_df, query_spec_rows, write_source


def rmse(pairs):
    return math.sqrt(fmean((a - b) ** 2 for a, b in pairs))


def split_ratings(source):
    rows = query_spec_rows(
        source, "latest_ratings", "line_no % 5 = 0, user_id, movie_id, rating"
    )
    return [row[1:] for row in rows if not row[0]], [row[1:] for row in rows if row[0]]


def get_validated_revenues(spark, source):
    catalog = query_spec_rows(
        source,
        "clean_catalog",
        "line_no, revenue, revenue > 0 IS TRUE, id % 5 = 0 IS TRUE",
    )
    rows = impute_revenue(spark, source).collect()
    expected = [
        (line_no, labelled, revenue)
        for line_no, revenue, labelled, held_out in catalog
        if held_out or not labelled
    ]
    assert_same_rows([tuple(row[:3]) for row in rows], expected)
    assert all(0 < row.predicted_revenue < math.inf for row in rows)
    return rows, [
        revenue
        for _, revenue, labelled, held_out in catalog
        if labelled and not held_out
    ]


def test_revenue_imputation_outperforms_mean_baseline(spark):
    rows, training_revenues = get_validated_revenues(
        spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    )
    log_pairs = [
        (math.log(row.revenue), math.log(row.predicted_revenue))
        for row in rows
        if row.held_out
    ]
    baseline = fmean(map(math.log, training_revenues))
    assert rmse(log_pairs) <= 0.8 * rmse((actual, baseline) for actual, _ in log_pairs)


def test_genre_prediction_keeps_all_labels_and_rare_words(spark):
    def make_film(line_no, genre, overview):
        return line_no, 1, genre and f"[{{'id': 1, 'name': '{genre}'}}]", overview, None

    common_words = " ".join(f"w{i}" for i in range(70_000))
    training = [make_film(n, f"Genre {n}", f"only{n}") for n in range(150)] + [
        make_film(n, "Wordy", common_words) for n in (-1, -2)
    ]
    unlabelled = [make_film(1_000 + n, None, f"ONLY{n}") for n in range(150)] + [
        make_film(2_000, None, None)
    ]
    catalog_df = create_df(
        spark,
        "line_no bigint, id bigint, genres string, overview string, tagline string",
        training + unlabelled,
    )
    expected = [(1_000 + n, None, f"Genre {n}") for n in range(150)] + [
        (2_000, None, "Wordy")
    ]
    assert_same_rows(predict_genres(catalog_df), expected)


def test_fewer_profiles_than_segments(spark, tmp_path):
    ratings = [
        (user, user, 1, rating, 1) for user, rating in enumerate([1.0, 1.0, 3.0, 5.0])
    ]
    users_df = rater_segments(spark, write_source(tmp_path, ratings=ratings))
    segments = [row.segment_no for row in sorted(users_df.collect())]
    assert segments[0] == segments[1] and len(set(segments)) == 3
