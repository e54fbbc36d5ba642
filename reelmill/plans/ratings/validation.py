"""Validate ratings and deduplicate them to the latest per user and film."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.dedup import keep_last, get_last_with_aggregates
from reelmill.operators.skew import detect_skew
from reelmill.runtime import (
    compute_partition_count,
    run_concurrently,
    estimate_size_bytes,
    get_max_parallelism,
)
from reelmill.sinks.metrics import IncompleteLoadError, measured_load
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

STAR_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))
ON_SCALE_CONDITION = f"rating IN ({', '.join(f'{level}D' for level in STAR_LEVELS)})"
END_OF_2099 = 4_102_444_799

RATING_KEY_COLUMNS = ("user_id", "movie_id")
_RECENCY_ORDER = ("epoch_seconds", "line_no")
# Sorting a partition of this many ratings takes about 140 MB of memory.
_RATINGS_PER_RANGE = 1_500_000

# Maps each rejection reason to the condition a valid rating must meet, in evaluation order.
VALIDATION_RULES = {
    "no_user": "user_id IS NOT NULL",
    "no_movie": "movie_id IS NOT NULL",
    "no_rating": "rating IS NOT NULL AND NOT isnan(rating)",
    "off_scale": ON_SCALE_CONDITION,
    "no_time": "epoch_seconds IS NOT NULL",
    "bad_time": f"epoch_seconds >= 1 AND epoch_seconds <= {END_OF_2099}",
}


def valid(ratings: DataFrame) -> DataFrame:
    """Return the ratings that pass every validation rule. The filter is pushed down to the Parquet scan."""
    return ratings.filter(" AND ".join(VALIDATION_RULES.values()))


def get_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that fail validation, with the first failed rule as `reason`."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in VALIDATION_RULES.items()
    )
    return ratings.selectExpr("*", f"CASE {cases} END AS reason").filter(
        "reason IS NOT NULL"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film, breaking timestamp ties by highest `line_no`.

    Rows are range-partitioned by user in one shuffle, which improves compression and avoids a second shuffle
    when sorting the result by user. Skewed users are deduplicated first, in case they rated one film many times.
    """
    valid_ratings = valid(ratings)
    user_skew = detect_skew(ratings.filter(VALIDATION_RULES["no_user"]), "user_id")
    if user_skew:
        with_slices = user_skew.sized(valid_ratings, "user_id")
        valid_ratings = (
            with_slices.filter("_slices = 1")
            .union(
                keep_last(
                    with_slices.filter("_slices > 1"),
                    RATING_KEY_COLUMNS,
                    _RECENCY_ORDER,
                )
            )
            .drop("_slices")
        )
    return keep_last(
        _repartition_by_range(valid_ratings, ratings),
        RATING_KEY_COLUMNS,
        _RECENCY_ORDER,
    )


def _repartition_by_range(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Range-partition `df`, a subset of `ratings`, using the session's partition count, or more if sorts would spill."""
    spark = ratings.sparkSession
    spill_threshold = get_max_parallelism(spark) * _RATINGS_PER_RANGE
    # Each rating takes more than one byte, so the size estimate lets small tables skip the count.
    if (
        estimate_size_bytes(ratings) > spill_threshold
        and (row_count := ratings.count()) > spill_threshold
    ):
        return df.repartitionByRange(
            compute_partition_count(spark, row_count, _RATINGS_PER_RANGE),
            *RATING_KEY_COLUMNS,
        )
    return df.repartitionByRange(*RATING_KEY_COLUMNS)


def read_latest_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read the source ratings and deduplicate them with `get_latest_ratings`."""
    return get_latest_ratings(read_table(spark, source, "ratings"))


def latest_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest valid rating per user and film, with the pair's number of valid ratings as `version_count`."""
    ratings = valid(read_table(spark, source, "ratings")).select(
        *RATING_KEY_COLUMNS, "rating", *_RECENCY_ORDER
    )
    return get_last_with_aggregates(
        ratings, RATING_KEY_COLUMNS, _RECENCY_ORDER, version_count=F.count("*")
    )


def validate_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the ratings into the tables `valid_ratings` and `rejected_ratings`, and return the latter."""
    ratings = read_table(spark, source, "ratings")
    warehouse = Warehouse(spark, target)
    valid_table = warehouse.table("valid_ratings")
    rejected_table = warehouse.table("rejected_ratings")
    *loads, rows_read = run_concurrently(
        spark,
        lambda: measured_load(valid_table.name, valid(ratings), valid_table.replace),
        lambda: measured_load(
            rejected_table.name, get_invalid_ratings(ratings), rejected_table.replace
        ),
        ratings.count,
    )
    rows_written = sum(load.rows_loaded for load in loads)
    if rows_written != rows_read:
        raise IncompleteLoadError(f"Read {rows_read} ratings but stored {rows_written}")
    return rejected_table.read()
