"""Streaming jobs that consume the ratings feed.

None of them uses a watermark. Event time is supplied by the client and may be years in the future;
one such row would advance the watermark past all other rows, and Spark would then drop them as late.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import since_epoch, utc_date, utc_time
from reelmill.operators.dedup import keep_last
from reelmill.operators.intervals import merge_intervals
from reelmill.operators.reconcile import left_enrich
from reelmill.plans.movies.build import deduplicate_films, read_movies
from reelmill.plans.ratings.histogram import (
    SANITIZED_COLUMN_NAMES,
    compute_star_histogram,
)
from reelmill.plans.ratings.loading import with_rated_at
from reelmill.plans.ratings.validation import get_invalid_ratings, valid
from reelmill.runtime import run_concurrently, staged
from reelmill.sinks.merged import MergedTable, make_counter_table
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table
from reelmill.streaming.runner import await_all, replay, start, use_rocksdb_state_store

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
SESSION_GAP_SECONDS = 1_800


def is_late() -> Column:
    """Return whether a valid rating arrived more than 24 hours after its event time."""
    return F.col("arrived_at") > utc_time(F.col("epoch_seconds")) + F.expr(
        LATENESS_THRESHOLD
    )


def live_histogram(warehouse: Warehouse) -> MergedTable:
    """Return the table of star counts per film.

    Counts only increase, so the row with the highest `rating_count` is the latest.
    """
    keep_latest = partial(keep_last, keys=["movie_id"], order=["rating_count"])
    return MergedTable(warehouse.table("live_histogram"), ["movie_id"], keep_latest)


def keep_histogram(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Update `live_histogram` from the feed. State is one row per film, and each batch upserts the changed films."""
    counts_df = compute_star_histogram(feed).withColumnsRenamed(SANITIZED_COLUMN_NAMES)
    counts_df = counts_df.selectExpr(
        "*", f"{' + '.join(SANITIZED_COLUMN_NAMES.values())} AS rating_count"
    )
    # Unlike `merge`, `put` never skips a retried batch. The batch must be evaluated for its state to be committed.
    await_all(
        start(
            counts_df,
            warehouse,
            "histogram",
            live_histogram(warehouse).put,
            every,
            "update",
        )
    )


def keep_distinct_ratings(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append deduplicated valid ratings to `distinct_ratings` and invalid rows to `rejected_live_feed`.

    Duplicates can arrive at any time, so every rating is retained in an on-disk state store.
    `dropDuplicates` would shuffle every input row. This aggregation deduplicates within each partition first,
    and uses the batch timestamp to emit a rating only in the batch where it first appears.
    """
    valid_df = valid(feed).withColumn("batch_time", F.current_timestamp())
    distinct_df = valid_df.groupBy(
        "user_id", "movie_id", "rating", "epoch_seconds"
    ).agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    new_df = with_rated_at(distinct_df.filter("is_new").drop("is_new"))
    with use_rocksdb_state_store(feed.sparkSession):
        dedup_query = start(
            new_df,
            warehouse,
            "distinct",
            warehouse.table("distinct_ratings").append,
            every,
            "update",
        )
    await_all(
        dedup_query,
        start(
            get_invalid_ratings(feed),
            warehouse,
            "rejected",
            warehouse.table("rejected_live_feed").append,
            every,
        ),
    )


def get_daily_totals_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of rating counts and star totals per film and UTC event date."""
    return make_counter_table(
        warehouse.table("daily_film_ratings"), ["movie_id", "rating_day"]
    )


def keep_daily_totals(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Merge valid, on-time ratings into `daily_film_ratings` and append late ones to `late_ratings`."""

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        on_time_df = batch_df.filter(~is_late()).withColumn(
            "rating_day", utc_date(F.col("epoch_seconds"))
        )
        increments_df = on_time_df.selectExpr(
            "movie_id", "rating_day", "1L AS rating_count", "rating AS stars"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: get_daily_totals_table(warehouse).merge(batch_name, increments_df),
            lambda: warehouse.table("late_ratings").append(
                batch_name, batch_df.filter(is_late())
            ),
        )

    await_all(start(valid(feed), warehouse, "daily", write_batch, every))


def rating_sessions(warehouse: Warehouse) -> MergedTable:
    """Return the table of sessions per user. A rating that bridges two stored sessions merges them."""
    merge_sessions = partial(
        merge_intervals,
        key="user_id",
        start="first_epoch",
        end="last_epoch",
        max_gap=SESSION_GAP_SECONDS,
        sums=["rating_count", "stars"],
    )
    return MergedTable(warehouse.table("rating_sessions"), ["user_id"], merge_sessions)


def keep_sessions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Merge valid, on-time ratings into `rating_sessions`. Sessions that are still open are also stored."""
    intervals_df = (
        valid(feed)
        .filter(~is_late())
        .selectExpr(
            "user_id",
            "epoch_seconds AS first_epoch",
            "epoch_seconds AS last_epoch",
            "1L AS rating_count",
            "rating AS stars",
        )
    )
    await_all(
        start(
            intervals_df, warehouse, "sessions", rating_sessions(warehouse).merge, every
        )
    )


def keep_enriched(
    feed: DataFrame, warehouse: Warehouse, films: DataFrame, every: str | None = None
) -> None:
    """Enrich valid ratings with film details and a `verdict`, and append them to `enriched_ratings`.

    `films` must have one row per `kaggle_id`. It is read for every batch, so pass a materialized table.
    """
    film_details_df = films.select("kaggle_id", "imdb_id", "title", "release_date")
    verdict = (
        F.when(F.isnull("imdb_id"), "unknown_film")
        .when(
            utc_date(F.col("epoch_seconds")) < F.col("release_date"), "before_release"
        )
        .otherwise("ok")
    )

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Include the partition ID so that salting also spreads a hot key caused by exact duplicates.
        salt_source = F.struct("user_id", "arrived_at", F.spark_partition_id())
        enriched_df = left_enrich(
            batch_df, film_details_df, "movie_id", "kaggle_id", salt_source
        )
        warehouse.table("enriched_ratings").append(
            batch_name, enriched_df.withColumn("verdict", verdict).drop("release_date")
        )

    await_all(start(valid(feed), warehouse, "enriched", write_batch, every))


def stream_rating_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Replay the feed through `keep_histogram`, and return each film's star counts."""
    return (
        live_histogram(_replay_feed(spark, source, keep_histogram))
        .read()
        .drop("rating_count")
    )


def stream_dedup_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Replay the feed through `keep_distinct_ratings`, and return the deduplicated ratings."""
    return (
        _replay_feed(spark, source, keep_distinct_ratings)
        .table("distinct_ratings")
        .read()
    )


def stream_daily_film_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Replay the feed through `keep_daily_totals`, and return each film's daily rating count and mean."""
    return with_mean_rating(
        get_daily_totals_table(_replay_feed(spark, source, keep_daily_totals)).read()
    )


def stream_rating_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Replay the feed through `keep_sessions`, and return each session with its rating count and mean."""
    return with_mean_rating(
        rating_sessions(_replay_feed(spark, source, keep_sessions)).read()
    )


def stream_enrich_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Build the film lookup table, replay the feed through `keep_enriched`, and return the enriched ratings."""
    films_df = staged(
        deduplicate_films(read_movies(spark, source)).select(
            "kaggle_id", "imdb_id", "title", "release_date"
        )
    )
    return (
        _replay_feed(spark, source, partial(keep_enriched, films=films_df))
        .table("enriched_ratings")
        .read()
    )


def with_mean_rating(totals_df: DataFrame) -> DataFrame:
    """Replace the `stars` total with a `mean_rating` column."""
    return totals_df.selectExpr("*", "stars / rating_count AS mean_rating").drop(
        "stars"
    )


def _replay_feed(
    spark: SparkSession, source: str, job: Callable[[DataFrame, Warehouse], None]
) -> Warehouse:
    return replay(
        read_table(spark, source, "rating_feed"),
        since_epoch("arrived_at", "SECOND"),
        job,
    )
