"""Cluster utilities for shared storage, reliable checkpointing and parallelism tuning."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 500_000
_REPARTITION_MIN_BYTES = 128 * 2**10
_REPARTITION_MAX_BYTES_PER_CORE = 32 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/reelmill/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate aggregate `metrics` over its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_dataframe(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return checkpointed_df, observation.get


def staged(df: DataFrame) -> DataFrame:
    """Materialise `df` like `checkpoint_dataframe`, but as Parquet, to allow column pruning on large tables."""
    staging_path = make_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` and evaluate aggregate `metrics` over its rows in the same pass."""
    observation = Observation()
    staged_df = staged(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return staged_df, observation.get


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate without running a job. PySpark has no public API for it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )


def compute_partition_count(
    spark: SparkSession, row_count: int, rows_per_partition: int
) -> int:
    """Return the smallest multiple of the core count whose partitions average at most `rows_per_partition` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / rows_per_partition / cores), 1)


def repartition_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a medium-sized scan across all cores before expensive per-row work.

    Parquet splits only at row group boundaries, so such an input may run on a single core. Large
    inputs have enough row groups and tiny ones too little work; neither is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _REPARTITION_MIN_BYTES
        <= estimate_size_bytes(df)
        <= cores * _REPARTITION_MAX_BYTES_PER_CORE
    )
    return df.repartition(cores, key) if should_repartition else df


def get_byte_setting(spark: SparkSession, key: str) -> int:
    """Parse a session size setting, such as `4000`, `64k` or `128MB`, into bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)i?b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily cap shuffle partitions based on `row_count`. The cap is at least one per core.

    The session default is sized for the largest table. Adaptive execution coalesces excess partitions,
    except in cached data and streaming state, where they add overhead to every iteration or batch.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_PARTITION),
    )
    should_limit = max_partitions < int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return session_settings(
        spark,
        {_SHUFFLE_PARTITIONS_SETTING: str(max_partitions)} if should_limit else {},
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
