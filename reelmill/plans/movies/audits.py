"""Audits of the wiki-catalog join: matches, unmatched rows, fan-out and conflict resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import profile
from reelmill.operators.reconcile import drop_rows_where, fill_zero_from
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.movies.build import (
    RECONCILED_MEASURES,
    is_false_match,
    read_matches,
    read_movies,
    reconcile_matches,
    drop_source_row_numbers,
)
from reelmill.plans.wiki.records import read_film_records

_MATCH_ID_COLUMNS = ("line_no", "record_no", "imdb_id")
_TITLE_COLUMNS = ("title_wiki", "title_kaggle")
_DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")


def match_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return the wiki and catalog values for every matched film, before conflict resolution."""
    measure_columns = (
        name
        for source_columns in RECONCILED_MEASURES.values()
        for name in reversed(source_columns)
    )
    return read_matches(spark, source).select(
        *_MATCH_ID_COLUMNS, "id", *_TITLE_COLUMNS, *measure_columns, *_DATE_COLUMNS
    )


def date_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return the false matches excluded from the film table because their release dates conflict."""
    return (
        read_matches(spark, source)
        .filter(is_false_match())
        .select(*_MATCH_ID_COLUMNS, *_TITLE_COLUMNS, *_DATE_COLUMNS)
    )


def blank_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return matched films with a blank catalog title, along with the wiki title that the film table drops."""
    return profile.find_blank_rows(read_matches(spark, source), "title_kaggle").select(
        *_MATCH_ID_COLUMNS, *reversed(_TITLE_COLUMNS)
    )


def source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows per IMDb ID in each source and classify the ID's join coverage."""
    wiki = read_film_records(spark, source).selectExpr("imdb_id", "true AS in_wiki")
    catalog = clean_catalog(spark, source).selectExpr("imdb_id", "false AS in_wiki")
    counts = (
        wiki.union(catalog)
        .filter("imdb_id IS NOT NULL")
        .groupBy("imdb_id")
        .agg(
            F.expr("count_if(in_wiki) AS wiki_copies"),
            F.expr("count_if(NOT in_wiki) AS catalog_rows"),
        )
    )
    coverage_sql = """
        CASE WHEN catalog_rows = 0 THEN 'wiki_only'
             WHEN wiki_copies = 0 THEN 'catalog_only'
             WHEN catalog_rows = 1 THEN 'matched'
             ELSE 'fan_out' END"""
    return counts.withColumn("coverage", F.expr(coverage_sql))


def source_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure source agreement on runtime, budget and revenue, and count the zeros the wiki can fill.

    Two positive values agree when they differ by at most 10% of the catalog value.
    """
    metrics_sql = ", ".join(
        _agreement_metrics_sql(name, *source_columns)
        for name, source_columns in RECONCILED_MEASURES.items()
    )
    return (
        read_matches(spark, source)
        .selectExpr(f"array({metrics_sql}) AS measures")
        .selectExpr("inline(measures)")
    )


def filled_figures(spark: SparkSession, source: str) -> DataFrame:
    """Return the film measures that were 0 in the catalog, with the wiki `value` that replaced each."""
    measure_structs = (
        F.struct(
            F.lit(name),
            F.expr(f"{catalog_column} = 0"),
            fill_zero_from(catalog_column, wiki_column),
        )
        for name, (catalog_column, wiki_column) in RECONCILED_MEASURES.items()
    )
    films = drop_rows_where(read_matches(spark, source), is_false_match())
    measures = films.select(
        *_MATCH_ID_COLUMNS,
        F.inline(F.array(*measure_structs)).alias("measure", "was_zero", "value"),
    )
    return measures.filter("was_zero").drop("was_zero")


def movie_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for each film table column, with budget and revenue rounded to whole dollars."""
    movies = drop_source_row_numbers(read_movies(spark, source))
    return profile.value_counts(
        movies.withColumns({name: F.round(name) for name in ("budget", "revenue")})
    )


def constant_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report which film columns are constant, also checking the dropped `status` and `video` columns."""
    movies = reconcile_matches(read_matches(spark, source), also=["status", "video"])
    return profile.profile_constant_columns(drop_source_row_numbers(movies))


def _agreement_metrics_sql(measure: str, catalog_column: str, wiki_column: str) -> str:
    both_positive = f"{catalog_column} > 0 AND {wiki_column} > 0"
    x = f"IF({both_positive}, double({catalog_column}), NULL)"
    y = f"IF({both_positive}, {wiki_column}, NULL)"
    # In ANSI mode, corr() raises an error if either input is constant.
    correlation = f"nanvl(try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    return f"""struct(
        '{measure}' AS measure,
        count_if({catalog_column} IS NULL) AS catalog_null,
        count_if({catalog_column} = 0) AS catalog_zero,
        count_if({catalog_column} = 0 AND {wiki_column} > 0) AS fillable,
        count_if({both_positive}) AS compared,
        count_if(10 * abs(round({x}) - round({y})) <= round({x})) AS agreeing,
        IF(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL) AS correlation)"""
