"""Helpers for running micro-batch streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmill.operators.ordering import split_into_ranges
from reelmill.runtime import (
    make_scratch_path,
    session_settings,
    limit_shuffle_partitions,
)
from reelmill.sinks.warehouse import Warehouse

REPLAY_BATCHES = 2

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_folder(
    spark: SparkSession, landing_dir: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files from `landing_dir` recursively. Pass `maxFilesPerTrigger` to limit the batch size."""
    return spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True, **options
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[str, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with the name and DataFrame of each micro-batch.

    A failed batch is retried under the same name. The name includes the query ID stored in the checkpoint,
    so a query started with a new checkpoint never reuses a batch name.
    """

    def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(f"batch-{batch_id}-{query_id}", batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(write_named_batch).trigger(**trigger)
    return writer.start(
        outputMode=output_mode,
        checkpointLocation=f"{warehouse.root}/_progress/{job_name}",
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB instead of on-heap state for queries started in this context. Existing settings take precedence."""
    missing_settings = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay(
    df: DataFrame,
    arrival_order: Column,
    job: Callable[[DataFrame, Warehouse], None],
    num_batches: int = REPLAY_BATCHES,
) -> Warehouse:
    """Backfill a new warehouse by writing `df` to a landing directory in batches and restarting `job` for each."""
    spark = df.sparkSession
    warehouse = Warehouse(spark)
    landing_dir = make_scratch_path(spark, "landing")
    with limit_shuffle_partitions(spark, df.count()):
        for batch_index, batch_df in enumerate(
            split_into_ranges(df, arrival_order, num_batches)
        ):
            batch_df.write.parquet(f"{landing_dir}/wave-{batch_index}")
            job(read_landing_folder(spark, landing_dir, df.schema), warehouse)
    return warehouse
