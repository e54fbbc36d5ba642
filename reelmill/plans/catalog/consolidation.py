"""Consolidate catalog rows that describe the same film into one master record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.dedup import keep_last
from reelmill.operators.skew import broadcast_or_salted_join
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.catalog.identity import assign_identity_clusters
from reelmill.plans.ratings.validation import valid
from reelmill.runtime import staged
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

# Master record attributes, each mapped to the SQL condition for a row to have a usable value.
HAS_VALUE_CONDITIONS = {
    "title": "title != ''",
    "release_date": "release_date IS NOT NULL",
    "budget": "budget != 0",
    "revenue": "revenue != 0",
    "runtime": "runtime != 0",
}


def consolidate_films(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return `master_films`, with one row per identity cluster.

    Also writes `film_id_map`, which maps each film id to its cluster. Each attribute comes from the first
    row with a usable value. A user who rated the film under several ids counts once, with the latest rating.
    """
    warehouse = Warehouse(spark, target)
    catalog = clean_catalog(spark, source)
    cluster_rows = staged(
        catalog.select("line_no", "id", *HAS_VALUE_CONDITIONS).join(
            assign_identity_clusters(catalog), "line_no"
        )
    )
    id_map = warehouse.store(
        "film_id_map",
        cluster_rows.selectExpr("id AS movie_id", "cluster_line_no")
        .dropna()
        .distinct(),
    )

    # Deduplicating per film id first would give the same result, so rank the ratings only once, per cluster.
    ratings = broadcast_or_salted_join(
        valid(read_table(spark, source, "ratings")),
        id_map,
        id_map.count(),
        "movie_id",
        "line_no",
    )
    latest_ratings = keep_last(
        ratings, ["cluster_line_no", "user_id"], ["epoch_seconds", "line_no"]
    )
    rating_stats = latest_ratings.groupBy("cluster_line_no").agg(
        F.expr("count(1) AS rater_count"), F.expr("avg(rating) AS mean_rating")
    )

    attributes = (
        F.expr(f"min_by({name}, line_no) FILTER (WHERE {condition}) AS {name}")
        for name, condition in HAS_VALUE_CONDITIONS.items()
    )
    master_films = cluster_rows.groupBy("cluster_line_no").agg(
        F.expr("sort_array(collect_set(id)) AS film_ids"), *attributes
    )
    return warehouse.store(
        "master_films",
        master_films.join(rating_stats, "cluster_line_no", "left").fillna(
            0, ["rater_count"]
        ),
    )
