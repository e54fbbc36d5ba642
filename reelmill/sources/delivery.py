"""Shared file reader utilities: the result type, file name resolution and archive unpacking."""

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, wraps
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.file_system import FileSystem
from reelmill.runtime import (
    get_byte_setting,
    run_concurrently,
    make_scratch_path,
    session_settings,
    repartition_scan,
    staged,
)
from reelmill.sources.tables import read_table

_UNPACKED_PATH_PATTERN = r"/name_3=x(\w*)/name_2=x(\w*)/name_1=x(\w*)(?:-\d+|/[^/]*)$"
_SUCCESS_MARKERS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 256 * 2**10
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
# Any other extension may indicate a compression codec, which only the text source applies.
_UNCOMPRESSED_NAME_PATTERN = r"(?i)\A[^.]*\z|\.(csv|json|txt)\z"

_batching_lock = threading.Lock()
_batching_blocks: Counter[SparkSession] = Counter()
_batching_settings: dict[SparkSession, ExitStack] = {}


class ScanResult(NamedTuple):
    """A reader's accepted and rejected rows. Rejected rows have the columns `file_name`, `reason` and `text`."""

    rows: DataFrame
    rejected: DataFrame


def to_rejected_rows(
    df: DataFrame, reason: str, text_sql: str = "CAST(NULL AS string)"
) -> DataFrame:
    """Project `df` to the schema of `ScanResult.rejected`."""
    return df.selectExpr("file_name", f"'{reason}' AS reason", f"{text_sql} AS text")


def unpack_files(archive_df: DataFrame, folder: str) -> str:
    """Write each `body` of an archive table, byte for byte, to its own file under the new `folder`.

    The executors write the files. Each path contains the hex-encoded `file_name`, split across three
    levels to stay within the length limit of a path segment.
    """
    # The x prefix keeps the partition value valid even when the substring is empty.
    partition_cols = {
        f"name_{level}": F.expr(
            f"'x' || substr(hex(file_name), {200 * level - 199}, 200)"
        )
        for level in (3, 2, 1)
    }
    files_df = archive_df.withColumns(partition_cols)
    fs = FileSystem(archive_df.sparkSession, folder)
    fs.make_folder(folder)
    if mounted_path := fs.mounted_path(folder):
        _write_directly(files_df, list(partition_cols), mounted_path)
    else:
        _write_with_committer(files_df, list(partition_cols), folder)
    return folder


def _write_directly(
    files_df: DataFrame, partition_cols: list[str], folder: str
) -> None:
    """Write file bodies to a folder mounted on all executors, in a single pass with no renames.

    Task retries are idempotent: they write the same bytes to the same paths without truncating.
    """

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                path = f"{folder}/{name}"
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                    file.write(body.as_buffer())
        yield from ()

    path_sql = " || '/' || ".join(
        f"'{col}=' || coalesce({col}, 'x')" for col in partition_cols
    )
    bodies_df = files_df.filter("body IS NOT NULL").selectExpr(
        f"{path_sql} AS path", "binary(body) AS body"
    )
    copy_number_sql = "row_number() OVER (PARTITION BY path ORDER BY body)"
    bodies_df.selectExpr(
        f"path || '-' || {copy_number_sql} AS name", "body"
    ).mapInArrow(write_batches, "name string").collect()


def _write_with_committer(
    files_df: DataFrame, partition_cols: list[str], folder: str
) -> None:
    """Write file bodies through Spark's committer, which works on any file system but has high per-file overhead.

    The committer chooses the file names, so each file gets a subfolder. Spark also appends a line
    separator to every row, so each body's last byte is stripped and used as that separator.
    """
    spark = files_df.sparkSession
    files_df, fs = files_df.withColumn(
        "ending", F.expr("hex(substr(binary(body), -1))")
    ), FileSystem(spark, folder)

    def write_group(last_byte_hex: str) -> None:
        bodies_df = files_df.filter(F.col("ending") == last_byte_hex)
        if last_byte_hex:
            options = {
                "lineSep": chr(int(last_byte_hex, 16)),
                "encoding": "ISO-8859-1",
                _SUCCESS_MARKERS_SETTING: False,
            }
            trimmed_body_sql = "string(substr(binary(body), 1, octet_length(body) - 1))"
            trimmed_df = repartition_scan(bodies_df, "file_name").selectExpr(
                *partition_cols, trimmed_body_sql
            )
            trimmed_df.write.options(**options).partitionBy(*partition_cols).text(
                f"{folder}/ending-{last_byte_hex}"
            )
        else:
            for row in bodies_df.select(*partition_cols).toLocalIterator():
                fs.touch(
                    "/".join(
                        [
                            folder,
                            "empty",
                            *(f"{col}={row[col]}" for col in partition_cols),
                            "body",
                        ]
                    )
                )

    if last_byte_rows := files_df.select("ending").distinct().collect():
        run_concurrently(
            spark, *(partial(write_group, row.ending) for row in last_byte_rows)
        )


def unpack_table(spark: SparkSession, source: str, name: str) -> str:
    """Unpack a source table of archived files into the shared folder."""
    return unpack_files(read_table(spark, source, name), make_scratch_path(spark, name))


def extract_original_file_name(path_col: str) -> Column:
    """Extract the original file name from a URI: the hex-decoded name for unpacked files, otherwise the basename."""
    unpacked_name = F.unhex(
        F.regexp_replace(path_col, f".*{_UNPACKED_PATH_PATTERN}", "$3$2$1")
    ).cast("string")
    basename = F.url_decode(
        F.regexp_replace(F.substring_index(path_col, "/", -1), r"\+", "%2B")
    )
    return F.coalesce(
        F.when(F.rlike(path_col, F.lit(_UNPACKED_PATH_PATTERN)), unpacked_name),
        basename,
    )


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to list subfolders with one task per core and read many small files per task.

    By default Spark starts one task per subfolder and counts every file as at least 4 MB. Contexts
    may overlap across threads: the settings are restored only when the last one exits, so all scans
    within a context use the same file splits.
    """
    with _batching_lock:
        if not _batching_blocks[spark]:
            cores = spark.sparkContext.defaultParallelism
            settings = {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
                _OPEN_COST_SETTING: spark.conf.get(_OPEN_COST_SETTING, None)
                or str(_OPEN_COST_BYTES),
            }
            _batching_settings[spark] = ExitStack()
            _batching_settings[spark].enter_context(session_settings(spark, settings))
        _batching_blocks[spark] += 1
    try:
        yield
    finally:
        with _batching_lock:
            _batching_blocks[spark] -= 1
            if not _batching_blocks[spark]:
                del _batching_blocks[spark]
                _batching_settings.pop(spark).close()


def batched(reader: Callable[..., ScanResult]) -> Callable[..., ScanResult]:
    """Decorate a reader to run under `batched_listing`. The reader must materialise its data before returning."""

    @wraps(reader)
    def wrapper(spark: SparkSession, *args, **kwargs) -> ScanResult:
        with batched_listing(spark):
            return reader(spark, *args, **kwargs)

    return wrapper


def open_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Recursively load all files under `folder` as a batch or streaming DataFrame."""
    reader = spark.readStream if streaming else spark.read
    with batched_listing(spark):
        return reader.load(folder, file_format, recursiveFileLookup=True, **options)


def open_by_size(
    spark: SparkSession, folder: str, **options
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `path` and full `body` of each small file under `folder`, and a text scan of the rest, if any.

    A file is small if it is uncompressed and Spark would never split it. The text source copies
    the Hadoop configuration for each file, which takes longer than reading a small file.
    """
    with batched_listing(spark):
        max_bytes = min(
            _OPEN_COST_BYTES,
            get_byte_setting(spark, _OPEN_COST_SETTING),
            get_byte_setting(spark, _SPLIT_SIZE_SETTING),
        )
    is_small = (F.col("_metadata.file_size") <= max_bytes) & F.col(
        "_metadata.file_name"
    ).rlike(_UNCOMPRESSED_NAME_PATTERN)
    files_df = open_files(spark, folder, "binaryFile")
    small_df = files_df.filter(is_small).selectExpr(
        "_metadata.file_path AS path", "string(content) AS body"
    )
    if files_df.filter(~is_small).isEmpty():
        return small_df, None
    return small_df, open_files(spark, folder, "text", **options).filter(~is_small)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and full `body` of each file under `folder`."""
    small_df, remaining_df = open_by_size(spark, folder, wholetext=True)
    return (
        small_df
        if remaining_df is None
        else small_df.union(remaining_df.select("_metadata.file_path", "value"))
    )


def read_lines(
    spark: SparkSession, folder: str, streaming: bool = False, **options
) -> DataFrame:
    """Read each LF- or CRLF-terminated `line` under `folder`, with its `path`, `file_bytes` and `split_start`.

    Large files are split across tasks. `ends_in_cr` is true if a trailing carriage return was stripped.
    """
    return to_line_rows(
        open_files(spark, folder, "text", streaming, lineSep="\n", **options)
    )


def to_line_rows(text_df: DataFrame) -> DataFrame:
    """Project an LF-delimited text scan to the schema of `read_lines`."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        r"endswith(value, '\r') AS ends_in_cr",
    )


def passed_over(
    spark: SparkSession, folder: str, num_files_read: int | None = None
) -> DataFrame:
    """Return the `file_name` and `byte_count` of each file that Spark skips.

    Spark skips empty files and those with a path segment starting with `_` or `.`. The
    folder is not walked if its file count equals `num_files_read`.
    """
    fs, skipped_files = FileSystem(spark, folder), []
    for path, segments, size in (
        fs.walk(folder) if fs.count_files(folder) != num_files_read else ()
    ):
        is_hidden = any(
            segment.startswith(".") or segment.startswith("_") and "=" not in segment
            for segment in segments
        )
        if is_hidden or not size:
            skipped_files.append({"path": path, "byte_count": size})
    schema = pa.schema({"path": pa.string(), "byte_count": pa.int64()})
    skipped_df = spark.createDataFrame(pa.Table.from_pylist(skipped_files, schema))
    return skipped_df.select(
        extract_original_file_name("path").alias("file_name"), "byte_count"
    )


def reject_skipped_files(
    scan: ScanResult, folder: str, empty_reason: str, num_files_read: int | None = None
) -> ScanResult:
    """Reject skipped files with the reason `hidden_name` or `empty_reason`, so that none is silently dropped."""
    skipped_df = passed_over(scan.rows.sparkSession, folder, num_files_read)
    reason_sql = f"IF(byte_count = 0, '{empty_reason}', 'hidden_name')"
    return ScanResult(
        scan.rows,
        scan.rejected.union(
            skipped_df.selectExpr("file_name", reason_sql, "string(NULL)")
        ),
    )


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `file_name`, `byte_count` and content `digest`, which is null for non-empty skipped files.

    Identical files split at the same offsets, so no task has to load a whole file. All empty files share one digest.
    """
    lines_df = read_lines(spark, folder).withColumn(
        "position", F.monotonically_increasing_id()
    )
    lines_df = staged(
        lines_df.selectExpr(
            "path",
            "file_bytes",
            "split_start",
            "position",
            "xxhash64(line, ends_in_cr) AS hash",
        )
    )
    splits_df = staged(
        lines_df.groupBy("path", "split_start").agg(F.expr("min(position) AS first"))
    )
    digest_sql = "concat(file_bytes, '-', bit_xor(xxhash64(split_start, position - first, hash))) AS digest"
    digests_df = (
        lines_df.join(splits_df, ["path", "split_start"])
        .groupBy("path", "file_bytes")
        .agg(F.expr(digest_sql))
    )
    skipped_df = passed_over(spark, folder, splits_df.select("path").distinct().count())
    skipped_df = skipped_df.selectExpr(
        "file_name", "byte_count", "IF(byte_count = 0, '0', NULL) AS digest"
    )
    return skipped_df.union(
        digests_df.select(extract_original_file_name("path"), "file_bytes", "digest")
    )
