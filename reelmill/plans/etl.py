"""End-to-end ETL job: clean and reconcile both film sources, aggregate the ratings and overwrite three tables.

The tables are `movies`, `movies_with_ratings` and `ratings`; `load_report` records the row count and
duration of each load. A failed write fails the job. Every table is fully overwritten, so a failed
run can be recovered by rerunning the job.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.names import quoted
from reelmill.operators.numbering import with_split_index
from reelmill.operators.reconcile import left_enrich
from reelmill.plans.catalog.cleaning import clean_catalog_rows
from reelmill.plans.deliveries import (
    RATING_CASTS,
    accepted_rows,
    read_catalog_files,
    read_rating_files,
)
from reelmill.plans.movies.build import (
    join_wiki_and_catalog,
    reconcile_matches,
    with_star_counts,
    drop_source_row_numbers,
)
from reelmill.plans.ratings.histogram import SANITIZED_COLUMN_NAMES, STAR_COLUMNS
from reelmill.plans.ratings.loading import as_stored, with_rated_at
from reelmill.plans.wiki.cleaning import clean_films
from reelmill.plans.wiki.records import admitted, read_records, rejected
from reelmill.runtime import run_concurrently, repartition_scan, staged
from reelmill.sinks.database import Database
from reelmill.sinks.metrics import Load, load_report, measured_load
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.delivery import unpack_table
from reelmill.sources.json_files import read_json_arrays, read_json_lines
from reelmill.sources.tables import SourceError, check_table, read_table


def run_on_tables(
    spark: SparkSession, source: str, destination: Warehouse | Database
) -> list[Load]:
    """Run the job on the source tables. Nothing is written unless all three have their required columns."""
    required_tables = ("wiki_records", "film_catalog", "ratings")
    run_concurrently(
        spark, *(partial(check_table, spark, source, name) for name in required_tables)
    )
    catalog = read_table(spark, source, "film_catalog")
    ratings = read_table(spark, source, "ratings")
    return _replace_tables(
        read_records(spark, source), catalog, ratings, as_stored, destination
    )


def run_on_files(
    spark: SparkSession,
    wiki_folder: str,
    catalog_folder: str,
    ratings_folder: str,
    destination: Warehouse | Database,
    json_lines: bool = False,
    allow_empty: bool = False,
) -> list[Load]:
    """Run the job on folders of JSON and CSV files, ordering records by file name, then position.

    Unreadable input and non-film pages are quarantined in the `rejected_*` tables. A folder with no
    readable records usually indicates an error, so unless `allow_empty` is set the job fails before
    the three output tables are overwritten.
    """

    def ingest_wiki_records() -> DataFrame:
        reader = read_json_lines if json_lines else read_json_arrays
        pages = accepted_rows(reader(spark, wiki_folder), destination, "wiki_files")
        non_film_pages = rejected(
            pages.select(
                "file_name", "record", F.to_json("record").alias("record_json")
            )
        )
        destination.table("rejected_wiki_records").replace(non_film_pages)
        return repartition_scan(pages, "record_no")

    def ingest_catalog() -> DataFrame:
        return staged(
            accepted_rows(
                read_catalog_files(spark, catalog_folder), destination, "catalog_files"
            )
        )

    def ingest_ratings() -> DataFrame:
        return accepted_rows(
            read_rating_files(spark, ratings_folder), destination, "rating_files"
        )

    def build_ratings_table(ratings: DataFrame) -> DataFrame:
        indexed = with_split_index(
            ratings.drop("file_name"), "split", "position", stored=True
        )
        return with_rated_at(
            indexed.selectExpr("row_index", "row_index AS line_no", *RATING_CASTS)
        )

    inputs = run_concurrently(
        spark, ingest_wiki_records, ingest_catalog, ingest_ratings
    )
    for folder, df in zip((wiki_folder, catalog_folder, ratings_folder), inputs):
        if not allow_empty and df.isEmpty():
            raise SourceError(
                f"No readable record in {folder}; see the tables named rejected_*"
            )
    return _replace_tables(*inputs, build_ratings_table, destination)


def run_etl(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the job on the source tables and return a reconciliation of the three output tables.

    Each stored film is listed with the sum of its star counts and its number of stored ratings.
    """
    warehouse = Warehouse(spark, target)
    run_on_tables(spark, source, warehouse)

    movies, movies_with_ratings, ratings = (
        warehouse.table(name).read()
        for name in ("movies", "movies_with_ratings", "ratings")
    )
    star_total_sql = " + ".join(map(quoted, STAR_COLUMNS))
    histogram_totals = movies_with_ratings.selectExpr(
        "kaggle_id AS movie_id", f"{star_total_sql} AS counted", "0 AS stored"
    )
    totals = (
        histogram_totals.union(ratings.selectExpr("movie_id", "0", "1"))
        .groupBy("movie_id")
        .agg(
            F.expr("max(counted) AS histogram_total"),
            F.expr("sum(stored) AS stored_ratings"),
        )
    )
    films = movies.select(
        "imdb_id",
        "kaggle_id",
        "title",
        "runtime",
        "budget",
        "revenue",
        "release_date",
        "_metadata.row_index",
    )
    report = left_enrich(films, totals, "kaggle_id", "movie_id", "row_index")
    return report.drop("row_index").fillna(0, ["histogram_total", "stored_ratings"])


def etl_load_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the job on the source tables and return the rows loaded and seconds elapsed for each table."""
    warehouse = Warehouse(spark, target)
    run_on_tables(spark, source, warehouse)
    return warehouse.table("load_report").read()


def run_etl_from_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpack the three archived deliveries, run the job on their files and return `movies_with_ratings`."""
    archives = ("wiki_files", "catalog_files", "rating_files")
    folders = run_concurrently(
        spark, *(partial(unpack_table, spark, source, name) for name in archives)
    )
    warehouse = Warehouse(spark, target)
    run_on_files(spark, *folders, warehouse, allow_empty=True)
    return (
        warehouse.table("movies_with_ratings")
        .read()
        .withColumnsRenamed(SANITIZED_COLUMN_NAMES)
    )


def _replace_tables(
    wiki_records: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    build_ratings_table: Callable[[DataFrame], DataFrame],
    destination: Warehouse | Database,
) -> list[Load]:
    spark = wiki_records.sparkSession

    def replace_table(name: str, df: DataFrame) -> Load:
        return measured_load(name, df, destination.table(name).replace)

    def load_film_tables() -> list[Load]:
        movies = staged(
            reconcile_matches(
                join_wiki_and_catalog(
                    clean_films(admitted(wiki_records)), clean_catalog_rows(catalog)
                )
            )
        )
        return run_concurrently(
            spark,
            lambda: replace_table("movies", drop_source_row_numbers(movies)),
            lambda: replace_table(
                "movies_with_ratings",
                drop_source_row_numbers(with_star_counts(movies, ratings)),
            ),
        )

    film_loads, ratings_load = run_concurrently(
        spark,
        load_film_tables,
        lambda: replace_table("ratings", build_ratings_table(ratings)),
    )
    loads = [*film_loads, ratings_load]
    destination.table("load_report").replace(load_report(spark, loads))
    return loads
