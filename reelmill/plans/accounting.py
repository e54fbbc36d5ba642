"""Row count reconciliation: how many rows reach each pipeline stage, and where rows are dropped."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.casts import to_integer
from reelmill.operators.dedup import get_first_with_aggregates
from reelmill.plans.catalog.cleaning import clean_catalog_rows, filter_non_adult
from reelmill.plans.movies.build import (
    is_false_match,
    join_wiki_and_catalog,
    read_matches,
)
from reelmill.plans.ratings.histogram import filter_countable_ratings
from reelmill.plans.wiki.cleaning import with_typed_columns
from reelmill.plans.wiki.records import read_film_records
from reelmill.runtime import checkpoint_dataframe
from reelmill.sources.tables import read_table


def etl_row_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report the input and output row counts of each ETL stage.

    `null_id_pairs` is the number of false matches that a null-safe join on the id would add.
    """
    catalog = read_table(spark, source, "film_catalog")
    ratings = read_table(spark, source, "ratings")
    typed = with_typed_columns(read_film_records(spark, source), ["release_date"])
    release_dates = typed.select("record_no", "imdb_id", "release_date")
    films = checkpoint_dataframe(
        get_first_with_aggregates(
            release_dates, ["imdb_id"], ["record_no"], copies=F.count("*")
        )
    )

    pairs = join_wiki_and_catalog(
        films, clean_catalog_rows(catalog), match_nulls=True
    ).withColumn("conflict", is_false_match())
    match_counts = pairs.groupBy("id").agg(
        F.expr("count_if(imdb_id IS NULL) AS null_pairs"),
        F.expr("count(imdb_id) AS pairs"),
        F.expr("count_if(imdb_id IS NOT NULL AND conflict IS NOT TRUE) AS films"),
    )
    rating_counts = (
        filter_countable_ratings(ratings)
        .groupBy(F.expr("movie_id AS id"))
        .agg(F.expr("count(1) AS ratings"))
    )

    stage_counts = (
        _count_rows_by_stage(
            read_table(spark, source, "wiki_records"), wiki_read="count(1)"
        ),
        _count_rows_by_stage(
            films, wiki_admitted="sum(copies)", wiki_deduplicated="count(1)"
        ),
        _count_rows_by_stage(catalog, catalog_read="count(1)"),
        _count_rows_by_stage(filter_non_adult(catalog), catalog_kept="count(1)"),
        _count_rows_by_stage(ratings, ratings_read="count(1)"),
        _count_rows_by_stage(
            match_counts.join(rating_counts, "id", "left"),
            joined="sum(pairs)",
            null_id_pairs="sum(null_pairs)",
            date_conflicts="sum(pairs - films)",
            movies="sum(films)",
            movies_unrated="sum(films) FILTER (WHERE ratings IS NULL)",
            ratings_counted="sum(ratings) FILTER (WHERE films > 0)",
        ),
    )
    return reduce(DataFrame.union, stage_counts)


def orphan_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Return the rated films missing from the film table, with the reason each was dropped."""
    catalog = read_table(spark, source, "film_catalog")
    # Tag each film id with every stage it reaches; the highest stage determines the drop reason.
    drop_reasons = ("not_in_catalog", "filtered_out", "no_wiki_match", "date_conflict")
    ids_by_stage = (
        read_table(spark, source, "ratings").selectExpr("movie_id", "0 AS stage"),
        catalog.select(to_integer("id"), F.lit(1)),
        clean_catalog_rows(catalog).select("id", F.lit(2)),
        read_matches(spark, source).select(
            "id", F.when(is_false_match(), 3).otherwise(4)
        ),
    )
    films = (
        reduce(DataFrame.union, ids_by_stage)
        .groupBy("movie_id")
        .agg(
            F.expr("count_if(stage = 0) AS rating_rows"),
            F.get(F.lit(list(drop_reasons)), F.max("stage")).alias("reason"),
        )
    )
    return films.filter(
        "movie_id IS NOT NULL AND rating_rows > 0 AND reason IS NOT NULL"
    )


def _count_rows_by_stage(df: DataFrame, **count_exprs: str) -> DataFrame:
    totals = df.selectExpr(
        *(f"coalesce({expr}, 0) AS {stage}" for stage, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "stage", "row_count")
