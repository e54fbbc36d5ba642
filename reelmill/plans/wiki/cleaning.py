"""Clean and deduplicate film records into one typed row per film."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import chain_transforms
from reelmill.functions.dates import date_token, token_date
from reelmill.functions.durations import duration_minutes, parse_duration_parts
from reelmill.functions.json_values import value_list, value_text
from reelmill.functions.money import (
    collapse_money_range,
    money_token,
    strip_citations,
    token_dollars,
)
from reelmill.operators.records import (
    drop_keys,
    compute_field_density,
    collect_dense_fields,
    records_to_table,
)
from reelmill.plans.wiki import fields
from reelmill.plans.wiki.profiling import write_column_mapping
from reelmill.plans.wiki.records import (
    deduplicate_by_imdb_id,
    read_film_records,
    standard_field,
    nest_alternate_titles,
)
from reelmill.runtime import checkpoint_with_metrics, run_concurrently
from reelmill.sinks.warehouse import Warehouse

CLEAN_COLUMNS = ("record_no", "imdb_id", *fields.COLUMN_FIELDS)

# Transforms applied in order to convert a field's JSON value to each typed column.
_COLUMN_TRANSFORMS = {
    **dict.fromkeys(fields.TEXT_COLUMNS, (value_text,)),
    "box_office": (value_text, collapse_money_range, money_token, token_dollars),
    "budget": (
        value_text,
        collapse_money_range,
        strip_citations,
        money_token,
        token_dollars,
    ),
    "release_date": (value_text, date_token, token_date),
    "running_time": (value_text, duration_minutes),
    **dict.fromkeys(fields.LIST_COLUMNS, (value_list,)),
}


@cache
def typed_column(name: str) -> Column:
    """Return the expression that derives a column of the cleaned table from a film record."""
    return chain_transforms(
        standard_field(fields.COLUMN_FIELDS[name]), *_COLUMN_TRANSFORMS[name]
    )


def with_typed_columns(
    films: DataFrame, columns: Collection[str] = fields.COLUMN_FIELDS
) -> DataFrame:
    """Add the named columns of the cleaned table to film records."""
    return films.withColumns({name: typed_column(name) for name in columns})


def clean_films(
    films: DataFrame, columns: Collection[str] = fields.COLUMN_FIELDS
) -> DataFrame:
    """Convert film records to one typed row per title id. Only the typed columns are shuffled."""
    return deduplicate_by_imdb_id(
        with_typed_columns(films, columns).select("record_no", "imdb_id", *columns)
    )


def get_deduplicated_texts(films: DataFrame, **column_to_field: str) -> DataFrame:
    """Return `record_no` and the text of the given standard fields for the first record of each title id."""
    text_columns = {
        name: value_text(standard_field(field))
        for name, field in column_to_field.items()
    }
    return deduplicate_by_imdb_id(films.withColumns(text_columns)).select(
        "record_no", *text_columns
    )


def get_deduplicated_cells(films: DataFrame, *field_names: str) -> DataFrame:
    """Unpivot `get_deduplicated_texts` to one row per record and `field` with a non-null `value_text`."""
    texts = get_deduplicated_texts(films, **{name: name for name in field_names})
    return texts.unpivot("record_no", list(field_names), "field", "value_text").filter(
        "value_text IS NOT NULL"
    )


def clean_wiki(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one typed row per film to `wiki_films`, and return its standard columns.

    The table also has a column of JSON values for each extra field that is not too sparse;
    `wiki_films_columns` maps those fields to their column names.
    """
    standard_keys = [
        "imdb_id",
        *(
            key
            for field in fields.COLUMN_FIELDS.values()
            for key in fields.get_field_aliases(field)
        ),
    ]
    typed = with_typed_columns(read_film_records(spark, source))
    films = deduplicate_by_imdb_id(
        typed.select(*CLEAN_COLUMNS, drop_keys(standard_keys).alias("record"))
    )
    films, metrics = checkpoint_with_metrics(
        nest_alternate_titles(films), rows=F.count("*")
    )
    extra_fields = collect_dense_fields(compute_field_density(films, metrics["rows"]))
    table = records_to_table(films, extra_fields, as_text=False)

    warehouse = Warehouse(spark, target)
    stored, _ = run_concurrently(
        spark,
        lambda: warehouse.store("wiki_films", table),
        lambda: write_column_mapping(warehouse, "wiki_films", extra_fields),
    )
    return stored.select(*CLEAN_COLUMNS)


def parse_money(spark: SparkSession, source: str) -> DataFrame:
    """Parse each film's box office and budget into dollars. Citation marks are stripped from the budget only."""
    return clean_films(read_film_records(spark, source), ["box_office", "budget"]).drop(
        "imdb_id"
    )


def parse_release_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each film's release date and the text `token` it was parsed from."""
    texts = get_deduplicated_texts(
        read_film_records(spark, source), text="Release date"
    )
    tokens = texts.withColumn("token", date_token("text")).drop("text")
    return tokens.withColumn("release_date", token_date("token"))


def parse_running_times(spark: SparkSession, source: str) -> DataFrame:
    """Return each film's running time in minutes and the duration parts it was computed from."""
    texts = get_deduplicated_texts(
        read_film_records(spark, source), text="Running time"
    )
    parts = texts.withColumns(parse_duration_parts("text")._asdict())
    return parts.withColumn("running_time", duration_minutes("text")).drop("text")
