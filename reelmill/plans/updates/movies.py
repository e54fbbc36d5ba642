"""Incrementally refresh the stored film table with updates from both sources.

A film depends only on the pages and catalog rows with its title id, so only the old and new title
ids of updated rows are rebuilt, and only the films that changed are written.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.dedup import keep_last
from reelmill.operators.profile import content_digest
from reelmill.operators.records import parse_records
from reelmill.operators.skew import detect_skew, join_many_to_one
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.plans.movies.build import (
    MOVIE_COLUMNS,
    join_wiki_and_catalog,
    reconcile_matches,
    drop_source_row_numbers,
)
from reelmill.plans.updates.catalog import (
    get_catalog_table,
    newest_versions,
    build_initial_versions,
    parse_update_versions,
)
from reelmill.plans.updates.pages import (
    extract_page_identifiers,
    newest_pages,
    get_page_table,
    build_page_updates,
    build_initial_pages,
)
from reelmill.plans.wiki.cleaning import clean_films
from reelmill.plans.wiki.records import admitted, read_records
from reelmill.runtime import (
    run_concurrently,
    repartition_scan,
    staged,
    stage_with_metrics,
)
from reelmill.sinks.merged import MergedTable
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

_REPORTED_COLUMNS = (
    "imdb_id",
    "title",
    "wikipedia_url",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "starring",
)


class FilmSources(NamedTuple):
    """Rows of the page and catalog tables, either full snapshots or updates."""

    pages: DataFrame
    catalog: DataFrame


def build_films(sources: FilmSources) -> DataFrame:
    """Build the film table from one scrape per page and one version per film id, so `kaggle_id` is unique.

    When pages share a title id, those from the initial scrape take precedence over those added later.
    """
    sort_key = F.expr(
        "struct(record_no IS NULL AS is_new, coalesce(record_no, update_no) AS number)"
    )
    records = parse_records(
        repartition_scan(sources.pages, "url").withColumn("record_no", sort_key)
    )
    active_catalog = sources.catalog.filter("NOT removed").selectExpr(
        "*", "id AS line_no"
    )
    return drop_source_row_numbers(
        reconcile_matches(
            join_wiki_and_catalog(clean_films(admitted(records)), active_catalog)
        )
    )


def rebuild_affected_films(
    source_tables: Sequence[MergedTable], updates: FilmSources
) -> tuple[DataFrame, DataFrame]:
    """Return the title ids that `updates` to the page and catalog tables may affect, and their rebuilt films."""
    previous_versions = (
        table.table.read().join(
            rows.select(*table.keys).distinct(), table.keys, "left_semi"
        )
        for table, rows in zip(source_tables, updates)
    )
    referenced_ids = (rows.select("imdb_id") for rows in (*previous_versions, *updates))
    title_ids = staged(reduce(DataFrame.union, referenced_ids).dropna().distinct())

    lookup_tasks = (
        partial(_lookup_by_title_ids, table, title_ids, rows)
        for table, rows in zip(source_tables, updates)
    )
    pages, catalog = run_concurrently(title_ids.sparkSession, *lookup_tasks)
    # Stage the catalog rows because matching reads them twice.
    return title_ids, build_films(FilmSources(pages, staged(catalog)))


class CurrentMovies:
    """Maintains the `current_movies` table and its per-refresh change log, `movie_changes`.

    The `movie_pages` and `movie_catalog` tables hold the source rows the films were last built from.
    """

    def __init__(self, warehouse: Warehouse):
        keep_latest = partial(keep_last, keys=["kaggle_id"], order=["refresh_no"])
        self.movies = MergedTable(
            warehouse.table("current_movies"), ["kaggle_id"], keep_latest
        )
        self.changes = warehouse.table("movie_changes")
        self.sources = get_page_table(warehouse, "movie_pages"), get_catalog_table(
            warehouse, "movie_catalog"
        )

    def exists(self) -> bool:
        """Return whether the initial load (`start`) has completed."""
        return self.changes.exists()

    def start(self, initial_sources: FilmSources) -> None:
        """Overwrite all four tables, recording every film as inserted by refresh 0."""
        load_tasks = (
            partial(table.start, table.combine(rows))
            for table, rows in zip(self.sources, initial_sources)
        )
        run_concurrently(self.changes.spark, *load_tasks)
        self.movies.start(
            build_films(self._stored()).selectExpr(
                "0 AS refresh_no", "'inserted' AS outcome", "*"
            )
        )
        self.changes.replace(_build_change_log(self.movies.read()))

    def read(self) -> DataFrame:
        """Return the current films, excluding deleted ones."""
        return _exclude_deleted(self.movies.read())

    def apply(self, batch_name: str, updates: FilmSources) -> DataFrame:
        """Apply a named batch of updates and return the affected films, old and new, with their `outcome`.

        The sources are written after the films, so a retry after a failure in between rebuilds the same films.
        """
        diff = self.refresh(*rebuild_affected_films(self.sources, updates))
        run_concurrently(
            self.changes.spark,
            *(
                partial(table.merge, batch_name, rows)
                for table, rows in zip(self.sources, updates)
            ),
        )
        return diff

    def refresh(self, title_ids: DataFrame, films: DataFrame) -> DataFrame:
        """Replace the stored films for `title_ids` with `films`. Return the old and new films with their `outcome`."""
        base, deltas = self.movies.table.read_apart()
        refresh_no = (
            (base if deltas is None else deltas)
            .selectExpr("coalesce(max(refresh_no), 0) + 1")
            .first()[0]
        )
        diff = staged(
            _diff_films(
                _exclude_deleted(_lookup_by_title_ids(self.movies, title_ids)), films
            )
        )
        changed_films = diff.filter("differs").selectExpr(
            f"{refresh_no} AS refresh_no", "outcome", *MOVIE_COLUMNS
        )
        if not changed_films.isEmpty():
            self.changes.append(
                f"refresh-{refresh_no}", _build_change_log(changed_films)
            )
            self.movies.put(f"refresh-{refresh_no}", changed_films)
        return diff.drop("differs")

    def _stored(self) -> FilmSources:
        return FilmSources(*(table.read() for table in self.sources))


def refresh_movies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored films with the source's updates, and report each film's outcome.

    If the target has no film table, it is first loaded from the source's initial scrape and export.
    """
    table = CurrentMovies(Warehouse(spark, target))
    updates = read_film_updates(spark, source)
    if not table.exists():
        table.start(read_initial_film_sources(spark, source))
    affected = table.apply("-".join(map(content_digest, updates)), updates)
    unaffected = (
        table.read()
        .join(affected, "kaggle_id", "left_anti")
        .withColumn("outcome", F.lit("unchanged"))
    )
    return affected.unionByName(unaffected).select(
        "kaggle_id", "outcome", *_REPORTED_COLUMNS
    )


def read_initial_film_sources(spark: SparkSession, source: str) -> FilmSources:
    """Read the pages from the initial scrape and the catalog from the initial export."""
    pages = build_initial_pages(extract_page_identifiers(read_records(spark, source)))
    return FilmSources(pages, build_initial_versions(clean_catalog(spark, source)))


def read_film_updates(spark: SparkSession, source: str) -> FilmSources:
    """Read, parse and stage the page and catalog updates."""
    pages = build_page_updates(
        extract_page_identifiers(read_records(spark, source, "wiki_updates"))
    )
    catalog = parse_update_versions(read_table(spark, source, "catalog_updates"))
    return FilmSources(
        *run_concurrently(spark, partial(staged, pages), partial(staged, catalog))
    )


def _lookup_by_title_ids(
    table: MergedTable, title_ids: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `table` that match `title_ids` once `updates` are merged.

    Keys are first found from a two-column scan of all versions, so full rows are read once and few are shuffled.
    """
    (key,) = table.keys
    versions = table.table.read().select(key, "imdb_id")
    if updates is not None:
        versions = versions.union(updates.select(key, "imdb_id"))
    skew = detect_skew(versions, "imdb_id")

    def filter_by_title_ids(df: DataFrame) -> DataFrame:
        return join_many_to_one(df, title_ids, "imdb_id", key, skew=skew)

    keys, metrics = stage_with_metrics(
        filter_by_title_ids(versions).select(key).distinct(), rows=F.count("*")
    )
    return filter_by_title_ids(table.lookup(keys, metrics["rows"], pending=updates))


def _exclude_deleted(movies: DataFrame) -> DataFrame:
    return movies.filter("outcome != 'deleted'").drop("refresh_no", "outcome")


def _diff_films(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each film's `outcome` with its new values, or its last known values if deleted.

    A budget or revenue change that rounds to the same dollar sets `differs` but is not reported as an update.
    """
    old = old.selectExpr("kaggle_id", "struct(*) AS old")
    new = new.selectExpr("kaggle_id", "struct(*) AS new")
    is_unchanged = " AND ".join(
        (
            f"round(old.{name}) <=> round(new.{name})"
            if name in ("budget", "revenue")
            else f"old.{name} <=> new.{name}"
        )
        for name in MOVIE_COLUMNS
    )
    outcome = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN {is_unchanged} THEN 'unchanged'
             ELSE 'updated' END AS outcome"""
    joined = old.join(new, "kaggle_id", "full").withColumn(
        "film", F.coalesce("new", "old")
    )
    return joined.selectExpr("NOT old <=> new AS differs", outcome, "film.*")


def _build_change_log(films: DataFrame) -> DataFrame:
    return films.filter("outcome != 'unchanged'").select(
        "refresh_no", "kaggle_id", "outcome"
    )
