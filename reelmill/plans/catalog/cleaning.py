"""Cast the all-string catalog export to typed rows and explode its list columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.casts import to_decimal, to_integer, to_iso_date
from reelmill.functions.entries import extract_entries, extract_entry_code, entry_name
from reelmill.operators.casting import cast_cells
from reelmill.runtime import repartition_scan
from reelmill.sources.tables import read_table

ADULT_FLAGS = ("True", "False")

CASTS = {
    "budget": to_integer,
    "id": to_integer,
    "popularity": to_decimal,
    "release_date": to_iso_date,
    "revenue": to_decimal,
    "runtime": to_decimal,
    "vote_average": to_decimal,
    "vote_count": to_integer,
}

LIST_COLUMNS = (
    "belongs_to_collection",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)


def filter_non_adult(catalog: DataFrame) -> DataFrame:
    """Keep rows where `adult` is exactly `False` and drop that column. Also excludes rows with shifted fields."""
    return catalog.filter("adult = 'False'").drop("adult")


def clean_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Keep non-adult rows and cast their numeric and date columns. Invalid values become null."""
    return cast_cells(filter_non_adult(catalog), CASTS)


def read_repartitioned_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw catalog, repartitioned across all cores for jobs with expensive per-row work."""
    return repartition_scan(read_table(spark, source, "film_catalog"), "line_no")


def clean_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed catalog without adult or malformed rows. Duplicates are kept."""
    return clean_catalog_rows(read_table(spark, source, "film_catalog"))


def catalog_list_entries(spark: SparkSession, source: str) -> DataFrame:
    """Explode each catalog row's genres, companies, countries, languages and collection into one row per entry."""
    unpivoted = clean_catalog_rows(read_repartitioned_catalog(spark, source)).unpivot(
        "line_no", list(LIST_COLUMNS), "list_name", "cell"
    )
    entries = unpivoted.select(
        "line_no",
        "list_name",
        F.posexplode(extract_entries("cell")).alias("entry_no", "entry"),
    )
    entry_columns = {
        "entry_no": F.expr("entry_no + 1"),
        "code": extract_entry_code("entry"),
        "name": entry_name("entry"),
    }
    return entries.withColumns(entry_columns).drop("entry")
