"""Schemas and readers for the source tables, each a Parquet file or folder at `<source>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# The columns of the catalog export, in order.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

CATALOG_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"
_ARCHIVE_SCHEMA = "file_name string, body string"

SCHEMAS = {
    "wiki_records": "record_no bigint, record_json string",
    "film_catalog": f"line_no bigint, {CATALOG_SCHEMA}",
    "ratings": f"line_no bigint, {RATING_SCHEMA}",
    "wiki_updates": "update_no bigint, scraped_at timestamp_ntz, record_json string",
    "catalog_updates": f"update_no bigint, exported_at timestamp_ntz, {CATALOG_SCHEMA}",
    "rating_feed": f"{RATING_SCHEMA}, arrived_at timestamp_ntz",
    "wiki_files": _ARCHIVE_SCHEMA,
    "catalog_files": _ARCHIVE_SCHEMA,
    "rating_files": _ARCHIVE_SCHEMA,
}


class SourceError(ValueError):
    """Raised when a source fails validation and is unsafe to load."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def check_table(spark: SparkSession, source: str, name: str) -> None:
    """Validate that every declared column exists with the right type; a missing one would be read as all nulls."""
    actual_dtypes = spark.read.parquet(f"{source}/{name}.parquet").dtypes
    missing = [
        " ".join(column)
        for column in read_table(spark, source, name).dtypes
        if column not in actual_dtypes
    ]
    if missing:
        raise SourceError(f"Source {name} lacks the columns: {', '.join(missing)}")
