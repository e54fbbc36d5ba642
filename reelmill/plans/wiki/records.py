"""Filter scraped records to films, normalise their field names, and deduplicate them by title id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_values import value_list, get_json_string
from reelmill.functions.titles import title_id
from reelmill.operators.dedup import get_first_with_aggregates, deduplicate_keep_first
from reelmill.operators.records import (
    filter_by_keys,
    get_first_present,
    nest_keys,
    has_any_key,
    merge_synonym_keys,
    select_keys,
    parse_records,
    explode_record_fields,
)
from reelmill.plans.wiki import fields
from reelmill.runtime import repartition_scan
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table


def read_records(
    spark: SparkSession, source: str, table: str = "wiki_records"
) -> DataFrame:
    """Read a table of scraped pages and parse each page into `record`."""
    pages = read_table(spark, source, table)
    return parse_records(repartition_scan(pages, pages.columns[0]))


def read_film_records(
    spark: SparkSession, source: str, table: str = "wiki_records"
) -> DataFrame:
    """Read the film records from a table of scraped pages."""
    return admitted(read_records(spark, source, table))


def admitted(records: DataFrame) -> DataFrame:
    """Filter to the records that describe a film, and add the `imdb_id` from their link."""
    films = filter_by_keys(
        records, fields.DIRECTOR_KEYS, [fields.LINK_KEY], [fields.SERIES_KEY]
    )
    return films.withColumn("imdb_id", extract_linked_title_id())


def extract_linked_title_id() -> Column:
    """Extract the title id from the record's link, if the link is a string."""
    return title_id(get_json_string(get_first_present(fields.LINK_KEY)))


def with_verdict(records: DataFrame) -> DataFrame:
    """Add a `verdict` column with the record's first rejection reason, or `admitted` if it passes every check."""
    verdict = (
        F.when(F.isnull("record"), "unreadable")
        .when(~has_any_key(*fields.DIRECTOR_KEYS), "no_director")
        .when(~has_any_key(fields.LINK_KEY), "no_link")
        .when(has_any_key(fields.SERIES_KEY), "series")
        .otherwise("admitted")
    )
    return records.withColumn("verdict", verdict)


def rejected(records: DataFrame) -> DataFrame:
    """Return the non-film records with their rejection reason in `verdict`, ready for quarantine."""
    return with_verdict(records).filter("verdict != 'admitted'").drop("record")


def nest_alternate_titles(films: DataFrame) -> DataFrame:
    """Nest each record's alternate titles under its `alt_titles` field."""
    return nest_keys(films, fields.ALTERNATE_TITLE_KEYS, fields.ALTERNATE_TITLES)


def normalise_records(films: DataFrame) -> DataFrame:
    """Nest each record's alternate titles under one field and merge its synonym keys."""
    return merge_synonym_keys(nest_alternate_titles(films), fields.SYNONYMS)


def standard_field(name: str) -> Column:
    """Return the value that `normalise_records` would put under `name`, without rebuilding the record."""
    return get_first_present(*fields.get_field_aliases(name))


def deduplicate_by_imdb_id(films: DataFrame) -> DataFrame:
    """Keep the earliest row for each `imdb_id`. Rows with a null `imdb_id` form a single group."""
    return deduplicate_keep_first(films, ["imdb_id"], ["record_no"])


def admit_film_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the `verdict` of every scraped record, and quarantine those that are not films."""
    records = read_records(spark, source)
    Warehouse(spark, target).table("rejected_wiki_records").replace(rejected(records))
    return with_verdict(records).select("record_no", "verdict")


def fold_alternate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return the alternate titles of each film record, one row per alternate title key present."""
    alternate_titles = select_keys(fields.ALTERNATE_TITLE_KEYS)
    titles = read_film_records(spark, source).select(
        "record_no", F.explode(alternate_titles).alias("alt_key", "titles")
    )
    return titles.withColumn("titles", value_list("titles"))


def merge_synonym_fields(spark: SparkSession, source: str) -> DataFrame:
    """Normalise each film record to its standard field names and explode it to one row per field."""
    return explode_record_fields(
        normalise_records(read_film_records(spark, source)), "record_no"
    )


def first_record_per_film(spark: SparkSession, source: str) -> DataFrame:
    """Return the first record for each title id, with the number of records sharing that id as `copies`."""
    ids = read_film_records(spark, source).select("record_no", "imdb_id")
    return get_first_with_aggregates(
        ids, ["imdb_id"], ["record_no"], copies=F.count("*")
    )
