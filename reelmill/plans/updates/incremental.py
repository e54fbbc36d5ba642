"""Run the ETL job incrementally, one delivery at a time.

Each run reads only its delivery and the target, which persists the current pages, the catalog and the
star counts between runs. Ratings are appended and counted exactly once, and only films affected by
the delivery are rebuilt. Every step is idempotent, so an interrupted run can safely be retried.
"""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import since_epoch
from reelmill.operators.ordering import split_into_ranges
from reelmill.operators.reconcile import fill_nulls
from reelmill.plans.ratings.histogram import (
    SANITIZED_COLUMN_NAMES,
    STAR_COLUMNS,
    compute_star_histogram,
)
from reelmill.plans.ratings.loading import with_rated_at
from reelmill.plans.updates.movies import (
    CurrentMovies,
    FilmSources,
    read_film_updates,
    read_initial_film_sources,
)
from reelmill.runtime import run_concurrently
from reelmill.sinks.merged import make_counter_table
from reelmill.sinks.metrics import Load, load_report, measured_load
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table


class Delivery(NamedTuple):
    """A batch of wiki pages, catalog records and ratings. `name` may contain only a-z, 0-9 and hyphens."""

    name: str
    films: FilmSources
    ratings: DataFrame


def apply_delivery(delivery: Delivery, warehouse: Warehouse) -> None:
    """Apply a delivery to `movies`, `ratings` and `movies_with_ratings`, creating the tables if needed.

    Row counts and elapsed seconds are recorded in `delivery_report`. It is written last as a
    commit marker, and deliveries already recorded there are skipped.
    """
    report_table = warehouse.table("delivery_report")
    start_time = time.monotonic()
    if report_table.has_part(delivery.name):
        return
    movies = CurrentMovies(warehouse)
    star_counts = make_counter_table(warehouse.table("star_counts"), ["movie_id"])
    ratings = with_rated_at(
        delivery.ratings.select("user_id", "movie_id", "rating", "epoch_seconds")
    )

    def overwrite_table(name: str, df: DataFrame) -> Load:
        return measured_load(name, df, warehouse.table(name).replace)

    ratings_load, *_ = run_concurrently(
        warehouse.spark,
        lambda: measured_load(
            "ratings",
            ratings,
            lambda df: warehouse.table("ratings").append(delivery.name, df),
        ),
        lambda: star_counts.merge(delivery.name, compute_star_histogram(ratings)),
        lambda: (
            movies.apply(delivery.name, delivery.films)
            if movies.exists()
            else movies.start(delivery.films)
        ),
    )
    movies_load = overwrite_table("movies", movies.read())
    films = warehouse.table("movies").read()
    enriched = films.join(
        star_counts.read(), F.expr("kaggle_id = movie_id"), "left"
    ).drop("movie_id")
    loads = [
        movies_load,
        overwrite_table(
            "movies_with_ratings", fill_nulls(enriched, 0, list(STAR_COLUMNS))
        ),
        ratings_load,
    ]
    audit_columns = {
        "delivery": F.lit(delivery.name),
        "delivery_seconds": F.lit(time.monotonic() - start_time),
    }
    report_table.append(
        delivery.name, load_report(warehouse.spark, loads).withColumns(audit_columns)
    )


def read_snapshot(spark: SparkSession, source: str, name: str = "snapshot") -> Delivery:
    """Read the `wiki_records`, `film_catalog` and `ratings` tables as the initial delivery."""
    return Delivery(
        name,
        read_initial_film_sources(spark, source),
        read_table(spark, source, "ratings"),
    )


def read_updates(spark: SparkSession, source: str, name: str) -> Delivery:
    """Read the `wiki_updates`, `catalog_updates` and `rating_feed` tables as an incremental delivery."""
    return Delivery(
        name, read_film_updates(spark, source), read_table(spark, source, "rating_feed")
    )


def run_incremental_etl(
    spark: SparkSession, source: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay a source's history into a new warehouse, and return its final `movies_with_ratings`.

    Applies the snapshot, then the updates split into `num_deliveries` deliveries, then redelivers the first update.
    """
    target = Warehouse(spark).root
    backlog = read_updates(spark, source, "backlog")
    batches = zip(
        split_into_ranges(backlog.films.pages, F.col("update_no"), num_deliveries),
        split_into_ranges(backlog.films.catalog, F.col("update_no"), num_deliveries),
        split_into_ranges(
            backlog.ratings, since_epoch("arrived_at", "SECOND"), num_deliveries
        ),
    )
    updates = [
        Delivery(f"update-{index}", FilmSources(*films), ratings)
        for index, (*films, ratings) in enumerate(batches)
    ]
    for delivery in (read_snapshot(spark, source), *updates, updates[0]):
        apply_delivery(delivery, Warehouse(spark, target))
    return (
        Warehouse(spark, target)
        .table("movies_with_ratings")
        .read()
        .withColumnsRenamed(SANITIZED_COLUMN_NAMES)
    )
