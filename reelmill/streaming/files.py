"""Streaming ingestion of ratings CSV files from a landing directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.ordering import split_into_ranges
from reelmill.plans.deliveries import RATING_CASTS, RATING_HEADER
from reelmill.runtime import run_concurrently, make_scratch_path
from reelmill.sinks.metrics import measured_load
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.csv_files import HeaderCheck, parse_typed_lines
from reelmill.sources.delivery import (
    ScanResult,
    batched_listing,
    passed_over,
    read_lines,
    unpack_files,
)
from reelmill.sources.tables import read_table
from reelmill.streaming.runner import REPLAY_BATCHES, await_all, start

_DEFAULT_LOAD_METRICS = (
    "false AS header_ok",
    "0L AS rows_loaded",
    "0L AS rows_rejected",
    "bigint(NULL) AS first_epoch",
    "bigint(NULL) AS last_epoch",
    "string(NULL) AS batch",
)


def ingest_ratings_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> None:
    """Ingest each new file under `landing_dir` once, using the same validation rules as the batch reader.

    Valid rows are written to `landed_ratings`, and rejected files and lines to
    `rejected_landed_ratings`. `landed_files` records each file's row counts and `batch`. Files that
    Spark skips are recorded there on every start, with a null `batch`.
    """
    ratings_table = warehouse.table("landed_ratings")
    files_table = warehouse.table("landed_files")

    def write_batch(batch_name: str, lines_df: DataFrame) -> None:
        header_check = HeaderCheck(lines_df, F.col("line") == RATING_HEADER)
        scan = parse_typed_lines(lines_df, header_check, RATING_CASTS)
        ratings_df = scan.rows.select("file_name", *RATING_CASTS)
        run_concurrently(
            spark,
            lambda: measured_load(
                f"{ratings_table.name}, {batch_name}",
                ratings_df,
                partial(ratings_table.append, batch_name),
            ),
            lambda: warehouse.table("rejected_landed_ratings").append(
                batch_name, scan.rejected
            ),
            lambda: files_table.append(
                batch_name, _compute_file_metrics(header_check, scan, batch_name)
            ),
        )

    files_table.append(
        "passed-over",
        passed_over(spark, landing_dir).selectExpr("file_name", *_DEFAULT_LOAD_METRICS),
    )
    stream_df = read_lines(
        spark, landing_dir, streaming=True, maxFilesPerTrigger=files_per_batch
    )
    # A query copies the session config at startup, but file listing for each batch uses the live session config.
    with batched_listing(spark):
        await_all(start(stream_df, warehouse, "rating-files", write_batch, every))


def stream_load_rating_files(spark: SparkSession, source: str) -> DataFrame:
    """Unpack the archived ratings files in batches, restart ingestion for each, and return per-file metrics."""
    warehouse = Warehouse(spark)
    landing_dir = make_scratch_path(spark, "landing")
    archive_df = read_table(spark, source, "rating_files")
    for batch_index, batch_df in enumerate(
        split_into_ranges(archive_df, F.hash("file_name"), REPLAY_BATCHES)
    ):
        unpack_files(batch_df, f"{landing_dir}/wave-{batch_index}")
        ingest_ratings_stream(spark, landing_dir, warehouse)
    return warehouse.table("landed_files").read().drop("batch")


def _compute_file_metrics(
    header_check: HeaderCheck, scan: ScanResult, batch_name: str
) -> DataFrame:
    files_df = header_check.files.selectExpr(
        "file_name",
        "header_ok",
        "0 AS loaded",
        "0 AS rejected",
        "NULL AS epoch_seconds",
    )
    loaded_df = scan.rows.selectExpr("file_name", "true", "1", "0", "epoch_seconds")
    rejected_df = scan.rejected.filter("text IS NOT NULL").selectExpr(
        "file_name", "true", "0", "1", "NULL"
    )
    return (
        files_df.union(loaded_df)
        .union(rejected_df)
        .groupBy("file_name")
        .agg(
            F.expr("bool_and(header_ok) AS header_ok"),
            F.expr("sum(loaded) AS rows_loaded"),
            F.expr("sum(rejected) AS rows_rejected"),
            F.expr("min(epoch_seconds) AS first_epoch"),
            F.expr("max(epoch_seconds) AS last_epoch"),
            F.lit(batch_name).alias("batch"),
        )
    )
