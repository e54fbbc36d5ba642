"""Incremental and streaming tests: batching, ordering, redelivery and failures must not change the result."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.operators.ordering import split_into_ranges
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.ratings.validation import latest_ratings
from reelmill.plans.updates import catalog, incremental, movies, pages, ratings
from reelmill.sinks.warehouse import Table
from reelmill.sources.tables import read_table
from reelmill.specs import build_spec_sql
from reelmill.streaming import feed, wiki
from reelmill.streaming.runner import await_all, read_landing_folder, start
from tests.support import assert_same_rows, catalog_cells, run_sql, write_source


def assert_matches_spec(result_df, source, spec_name):
    columns, expected = run_sql(source, build_spec_sql(spec_name))
    assert_same_rows(result_df.select(*columns), expected)


def split_into_reversed_batches(df, order_col):
    return [
        (f"batch-{index}", batch_df)
        for index, batch_df in enumerate(split_into_ranges(df, order_col, 3))
    ][::-1]


def test_refresh_persists_changes_and_is_idempotent(spark, sample_source, warehouse):
    report_df = movies.refresh_movies(spark, sample_source, warehouse.root)
    table = movies.CurrentMovies(warehouse)
    remaining_df = report_df.filter("outcome != 'deleted'").drop("outcome")
    assert_same_rows(table.read().select(*remaining_df.columns), remaining_df)
    changes_df = report_df.filter("outcome != 'unchanged'").select(
        "kaggle_id", "outcome"
    )
    assert {row.outcome for row in changes_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }

    rerun_df = movies.refresh_movies(spark, sample_source, warehouse.root)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(
        table.changes.read().filter("refresh_no > 0").drop("refresh_no"), changes_df
    )


def test_refresh_updates_indirectly_affected_films(spark, warehouse, tmp_path):
    def make_page(url, imdb_number, budget):
        return json.dumps(
            {
                "url": url,
                "Director": "Ada",
                "imdb_link": f"tt000000{imdb_number}",
                "Budget": budget,
            }
        )

    initial_pages = [
        make_page("a", 1, "$1,000"),
        make_page("b", 1, "$2,000"),
        make_page("c", 3, "$1.234"),
        make_page("d", 4, "$4,000"),
    ]
    updated_pages = [make_page("a", 2, "$1,000"), make_page("c", 3, "$1.235")]
    source = write_source(
        tmp_path / "source",
        wiki_records=list(enumerate(initial_pages)),
        wiki_updates=[
            (index, datetime(2024, 1, 1), page_json)
            for index, page_json in enumerate(updated_pages)
        ],
        film_catalog=[
            (n, *catalog_cells(id=str(n), imdb_id=f"tt000000{n}", budget="0"))
            for n in range(1, 5)
        ],
    )
    report_df = movies.refresh_movies(spark, source, warehouse.root).select(
        "kaggle_id", "outcome"
    )
    assert_same_rows(
        report_df, [(1, "updated"), (2, "inserted"), (3, "unchanged"), (4, "unchanged")]
    )
    stored_df = (
        movies.CurrentMovies(warehouse)
        .read()
        .select("kaggle_id", "wikipedia_url", "budget")
    )
    assert_same_rows(
        stored_df,
        [(1, "b", 2000.0), (2, "a", 1000.0), (3, "c", 1.235), (4, "d", 4000.0)],
    )


def query_refreshed_films(source):
    return run_sql(
        source,
        f"SELECT * EXCLUDE (outcome) FROM ({build_spec_sql('refresh_movies')}) WHERE outcome != 'deleted'",
    )


def assert_rated_films_up_to_date(rated_df, source):
    columns, films = query_refreshed_films(source)
    ratings_sql = "SELECT movie_id, rating FROM (FROM ratings UNION ALL BY NAME FROM rating_feed) WHERE user_id IS NOT NULL"
    counts = Counter(run_sql(source, ratings_sql)[1])
    expected = [
        (*film, *(counts[film[0], half_stars / 2] for half_stars in range(1, 11)))
        for film in films
    ]
    assert len(rated_df.columns) == 41
    assert_same_rows(
        rated_df.select(*columns, *(f"`{name}`" for name in rated_df.columns[-10:])),
        expected,
    )


@pytest.mark.parametrize("data", ["sample_source", "empty_source"])
def test_incremental_etl_includes_all_films_and_ratings(spark, data, request):
    source = request.getfixturevalue(data)
    assert_rated_films_up_to_date(
        incremental.run_incremental_etl(spark, source), source
    )


def test_new_stream_does_not_reuse_batch_names(spark, warehouse, tmp_path):
    for job in ("first", "afresh"):
        spark.range(3).write.parquet(f"{tmp_path}/{job}")
        stream_df = read_landing_folder(spark, f"{tmp_path}/{job}", "id bigint")
        await_all(start(stream_df, warehouse, job, warehouse.table("copy").append))
    assert warehouse.table("copy").read().count() == 6


STREAMS = {
    "stream_clean_wiki": (
        wiki.keep_films,
        lambda warehouse: wiki.get_live_films_table(warehouse).read(),
    ),
    "stream_rating_histogram": (
        feed.keep_histogram,
        lambda warehouse: feed.live_histogram(warehouse).read(),
    ),
    "stream_dedup_ratings": (
        feed.keep_distinct_ratings,
        lambda warehouse: warehouse.table("distinct_ratings").read(),
    ),
    "stream_enrich_ratings": (
        feed.keep_enriched,
        lambda warehouse: warehouse.table("enriched_ratings").read(),
    ),
    "stream_daily_film_ratings": (
        feed.keep_daily_totals,
        lambda warehouse: feed.with_mean_rating(
            feed.get_daily_totals_table(warehouse).read()
        ),
    ),
    "stream_rating_sessions": (
        feed.keep_sessions,
        lambda warehouse: feed.with_mean_rating(feed.rating_sessions(warehouse).read()),
    ),
}


def test_query_failure_stops_other_active_queries(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/landing/first")
    stream_df = read_landing_folder(spark, f"{tmp_path}/landing", "id bigint")

    def fail(*_):
        raise OSError("made-up failure")

    healthy_query = start(
        stream_df,
        warehouse,
        "healthy",
        warehouse.table("copy").append,
        every="1 second",
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(
            healthy_query,
            start(stream_df, warehouse, "failing", fail, every="1 second"),
        )
    assert not spark.streams.active
