"""Incrementally update the current ratings and their histogram from a feed of new and changed ratings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import since_epoch
from reelmill.operators.dedup import get_last_with_aggregates
from reelmill.plans.ratings.histogram import (
    SANITIZED_COLUMN_NAMES,
    STAR_COLUMNS,
    compute_star_histogram,
)
from reelmill.plans.ratings.validation import (
    RATING_KEY_COLUMNS,
    get_invalid_ratings,
    read_latest_ratings,
    valid,
)
from reelmill.plans.updates.batches import iter_named_batches, quarantine
from reelmill.runtime import run_concurrently, staged
from reelmill.sinks.merged import MergedTable, make_counter_table
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

_RATING_COLUMNS = (*RATING_KEY_COLUMNS, "rating", "epoch_seconds")
_PRECEDENCE_ORDER = ("epoch_seconds", "arrived_at", "rating")


def build_initial_rows(latest_ratings: DataFrame) -> DataFrame:
    """Convert current ratings to the ratings table's schema, which tracks each user-film pair's initial rating."""
    return latest_ratings.selectExpr(
        *_RATING_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS arrived_at",
        "rating AS first_rating",
        "epoch_seconds AS first_epoch",
    )


def build_feed_rows(feed: DataFrame) -> DataFrame:
    """Convert the valid ratings in a feed to the ratings table's schema."""
    return valid(feed).selectExpr(
        *_RATING_COLUMNS,
        "arrived_at",
        "double(NULL) AS first_rating",
        "bigint(NULL) AS first_epoch",
    )


def newest(rows: DataFrame) -> DataFrame:
    """Return the latest rating per user and film, breaking ties by latest arrival, then highest rating."""
    initial_value_aggs = {name: F.max(name) for name in ("first_rating", "first_epoch")}
    return get_last_with_aggregates(
        rows, RATING_KEY_COLUMNS, _PRECEDENCE_ORDER, **initial_value_aggs
    )


def get_current_ratings_table(
    warehouse: Warehouse, name: str = "current_ratings"
) -> MergedTable:
    """Return the current ratings table, with one row per user and film."""
    return MergedTable(
        warehouse.table(name), RATING_KEY_COLUMNS, newest, sorted_by="user_id"
    )


class CurrentHistogram:
    """Keeps the `current_histogram` table in sync with `counted_ratings` without a full recompute."""

    def __init__(self, warehouse: Warehouse):
        self.ratings = get_current_ratings_table(warehouse, "counted_ratings")
        self.counts = make_counter_table(
            warehouse.table("current_histogram"), ["movie_id"]
        )

    def start(self, latest_ratings: DataFrame) -> None:
        """Overwrite both tables from a snapshot with one rating per user and film."""
        self.ratings.start(build_initial_rows(latest_ratings))
        counts = compute_star_histogram(self.ratings.read()).withColumnsRenamed(
            SANITIZED_COLUMN_NAMES
        )
        self.counts.start(counts.selectExpr("*", "0L AS new_raters"))

    def merge(
        self, batch_name: str, feed: DataFrame, existing: DataFrame | None = None
    ) -> None:
        """Merge a batch, counting each new user-film pair and moving each changed rating to its new bucket.

        The ratings are written last and mark the batch as committed. After a failure between the
        two writes, retrying the batch overwrites the count deltas from the failed attempt.

        To skip the lookup, pass rows that include the current rating of each pair as `existing`.
        """
        if self.ratings.has_merged(batch_name):
            return
        incoming = build_feed_rows(feed)
        existing = self.ratings.lookup(incoming) if existing is None else existing
        self.counts.table.append(batch_name, _compute_count_deltas(existing, incoming))
        self.ratings.merge(batch_name, incoming)
        self.counts.compact_if_due()

    def merge_backlog(
        self, feed: DataFrame, batches: Iterable[tuple[str, DataFrame]]
    ) -> None:
        """Merge a few named `batches` of `feed` in order, sharing a single scan of the stored ratings."""
        pending_batches = [
            (name, batch)
            for name, batch in batches
            if not self.ratings.has_merged(name)
        ]
        if not pending_batches:
            return
        existing = staged(self.ratings.lookup(build_feed_rows(feed)))
        for batch_name, batch in pending_batches:
            self.merge(batch_name, batch, existing)
            existing = existing.unionByName(build_feed_rows(batch))


def upsert_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings, and report each user-film pair's outcome since the initial load.

    A missing table is created from the source's ratings. Invalid feed rows are quarantined in `rejected_feed`.
    """
    warehouse = Warehouse(spark, target)
    table = get_current_ratings_table(warehouse)
    feed = read_table(spark, source, "rating_feed")
    run_concurrently(
        spark,
        lambda: table.start_if_absent(
            lambda: build_initial_rows(read_latest_ratings(spark, source))
        ),
        lambda: quarantine(warehouse.table("rejected_feed"), get_invalid_ratings(feed)),
    )
    for batch_name, batch in iter_named_batches(
        feed, since_epoch("arrived_at", "SECOND"), redeliver=True
    ):
        table.merge(batch_name, build_feed_rows(batch))
    outcome = """
        CASE WHEN first_epoch IS NULL THEN 'inserted'
             WHEN rating = first_rating AND epoch_seconds = first_epoch THEN 'unchanged'
             ELSE 'updated' END AS outcome"""
    return table.read().selectExpr(*_RATING_COLUMNS, outcome)


def refresh_rating_histogram(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the feed to the stored histogram batch by batch, creating the histogram first if it is missing."""
    histogram = CurrentHistogram(Warehouse(spark, target))
    if not histogram.counts.table.exists():
        histogram.start(read_latest_ratings(spark, source))
    feed = read_table(spark, source, "rating_feed")
    histogram.merge_backlog(
        feed,
        iter_named_batches(feed, since_epoch("arrived_at", "SECOND"), redeliver=True),
    )
    return histogram.counts.read()


def _compute_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute per-film count deltas by comparing `incoming` ratings with each pair's latest `existing` row."""
    version = f"struct({', '.join(_PRECEDENCE_ORDER)})"
    old_versions = existing.selectExpr(*RATING_KEY_COLUMNS, f"{version} AS old")
    candidates = incoming.select(*RATING_KEY_COLUMNS, *_PRECEDENCE_ORDER).unionByName(
        old_versions, allowMissingColumns=True
    )
    latest_versions = get_last_with_aggregates(
        candidates, RATING_KEY_COLUMNS, _PRECEDENCE_ORDER, old=F.max("old")
    )
    resolved = latest_versions.selectExpr(
        "movie_id", f"greatest({version}, old).rating AS rating", "old.rating AS old"
    )
    bucket_deltas = (
        F.expr(
            f"count_if(rating = {level}D) - count_if(old = {level}D) AS {SANITIZED_COLUMN_NAMES[name]}"
        )
        for name, level in STAR_COLUMNS.items()
    )
    changed = resolved.filter("NOT rating <=> old")
    return changed.groupBy("movie_id").agg(
        *bucket_deltas, F.expr("count_if(old IS NULL) AS new_raters")
    )
