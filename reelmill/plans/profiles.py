"""Profile the source tables to assess a delivery's data quality before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.profile import profile_nulls
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.ratings.estimates import SKETCH_BITS
from reelmill.plans.wiki.cleaning import clean_films
from reelmill.plans.wiki.records import merge_synonym_fields, read_film_records
from reelmill.sources.tables import CATALOG_COLUMNS, read_table

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 2_000


def source_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values in every column of the raw catalog and ratings tables."""
    catalog, ratings = (
        profile_nulls(read_table(spark, source, name).drop("line_no")).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("film_catalog", "ratings")
    )
    return catalog.union(ratings)


def approx_field_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each wiki field and catalog column to find keys and near-constant columns."""
    wiki = merge_synonym_fields(spark, source).selectExpr(
        "'wiki_records' AS table_name", "field", "value_text"
    )
    catalog = read_table(spark, source, "film_catalog").unpivot(
        [], list(CATALOG_COLUMNS), "field", "value_text"
    )
    # Add a null placeholder per column so that each gets an output row even when the catalog is empty.
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(CATALOG_COLUMNS))), F.lit(None)
    )
    field_values = wiki.union(
        catalog.union(placeholders).selectExpr("'film_catalog'", "*")
    )
    # Prefix the values so that empty strings are counted; the sketch would otherwise skip them.
    sketch_sql = f"theta_sketch_agg(concat('=', value_text), {SKETCH_BITS})"
    return field_values.groupBy("table_name", "field").agg(
        F.expr("count(value_text) AS value_count"),
        F.expr(f"theta_sketch_estimate({sketch_sql}) AS distinct_estimate"),
    )


def approx_measure_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the positive budgets, revenues and runtimes in each source."""
    catalog = clean_catalog(spark, source).selectExpr(
        "double(budget) AS budget", "revenue", "runtime"
    )
    wiki_measures = ["budget", "box_office", "running_time"]
    wiki = clean_films(read_film_records(spark, source), wiki_measures).select(
        *wiki_measures
    )
    combined = catalog.selectExpr("'catalog' AS origin", "*").union(
        wiki.selectExpr("'wiki'", "*")
    )
    values = combined.unpivot("origin", catalog.columns, "measure", "value").filter(
        "value > 0"
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    summary = values.groupBy("origin", "measure").agg(
        F.expr("count(1) AS value_count"),
        F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
    )
    exploded = summary.selectExpr("*", "explode(quantiles) AS (percent_no, estimate)")
    return exploded.select("origin", "measure", "percent_no", "value_count", "estimate")
