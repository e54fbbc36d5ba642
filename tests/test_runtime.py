"""Tests for scratch paths and for the physical plans that matter most at scale."""

import re
from types import SimpleNamespace

import pytest

from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.movies.audits import date_conflicts
from reelmill.plans.movies.build import read_movies, with_star_counts
from reelmill.runtime import (
    make_scratch_path,
    session_settings,
    get_shared_folder,
    limit_shuffle_partitions,
)
from reelmill.sources.tables import read_table
from tests.support import physical_plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_scratch_path(spark, "x") != make_scratch_path(spark, "x")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("rows", "partitions"), [(10, "4"), (10**7, "20"), (10**12, "200")]
)
def test_shuffle_partition_limit_applies_only_within_context(spark, rows, partitions):
    setting = "spark.sql.shuffle.partitions"
    with session_settings(spark, {setting: "200"}):
        with limit_shuffle_partitions(spark, rows):
            assert spark.conf.get(setting) == partitions
        assert spark.conf.get(setting) == "200"


@pytest.fixture
def plan_of(spark):
    full_plan_settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with session_settings(spark, full_plan_settings):
        yield physical_plan


def test_film_plan_parses_json_once_and_aggregates_before_shuffle(
    spark, sample_source, plan_of
):
    plan = plan_of(
        with_star_counts(
            read_movies(spark, sample_source),
            read_table(spark, sample_source, "ratings"),
        )
    )
    assert plan.count("from_json(") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "partial_count" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_source, plan_of):
    assert "EqualTo(adult,False)" in plan_of(clean_catalog(spark, sample_source))
    assert not re.search(
        "overview|Starring", plan_of(date_conflicts(spark, sample_source))
    )
