"""Fuzzy-match wiki film pages that have no IMDb ID to the catalog by title and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.titles import normalised_title
from reelmill.operators.fuzzy import edit_distance_join
from reelmill.operators.skew import join_many_to_one
from reelmill.plans.catalog.cleaning import (
    clean_catalog_rows,
    read_repartitioned_catalog,
)
from reelmill.plans.wiki.cleaning import with_typed_columns
from reelmill.plans.wiki.records import read_film_records
from reelmill.runtime import checkpoint_dataframe


def link_by_title(spark: SparkSession, source: str) -> DataFrame:
    """Link each film record without an IMDb ID to the closest catalog title. See `match_nearest_titles`."""
    unlinked = read_film_records(spark, source).filter("imdb_id IS NULL")
    pages = with_typed_columns(unlinked, ["title", "release_date"])
    return match_nearest_titles(
        pages, clean_catalog_rows(read_repartitioned_catalog(spark, source))
    )


def match_nearest_titles(
    pages: DataFrame, catalog: DataFrame, max_edits: int = 2, max_year_diff: int = 1
) -> DataFrame:
    """Return each page's number of catalog `candidates`, and the `line_no` and edit `distance` of the best match.

    Both sides are deduplicated by title and year first, so a title that many films
    share, such as a working title, is compared only once.
    """
    pages = pages.select(
        "record_no",
        normalised_title("title").alias("probe"),
        F.year("release_date").alias("year"),
    )
    pages = checkpoint_dataframe(
        pages.withColumn("wanted", F.expr("concat(probe, ' ', year)"))
    )
    probes = (
        pages.filter("wanted IS NOT NULL")
        .drop("record_no")
        .distinct()
        .withColumn(
            "year",
            F.expr(
                f"explode(sequence(year - {max_year_diff}, year + {max_year_diff}))"
            ),
        )
    )
    catalog_titles = catalog.groupBy(
        normalised_title("title").alias("text"), F.year("release_date").alias("year")
    ).agg(F.expr("count(1) AS copies"), F.expr("min(line_no) AS line_no"))
    best_matches = (
        edit_distance_join(probes, catalog_titles, max_edits, on=["year"])
        .groupBy("wanted")
        .agg(
            F.expr("sum(copies) AS candidates"),
            F.expr("min(struct(distance, line_no)) AS best"),
        )
    )
    linked = join_many_to_one(pages, best_matches, "wanted", "record_no", "left")
    return linked.selectExpr(
        "record_no",
        "coalesce(candidates, 0) AS candidates",
        "best.line_no",
        "best.distance",
    )
