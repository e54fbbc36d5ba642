"""Readers for files of JSON records with no fixed schema.

Both readers return `file_name`, `record` and `record_no`, a struct that sorts records by file
name and then by position in the file. They parse the files once and checkpoint the result.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_values import parse_object_array
from reelmill.operators.records import parse_records
from reelmill.runtime import checkpoint_dataframe, checkpoint_with_metrics
from reelmill.sources.delivery import (
    ScanResult,
    batched,
    extract_original_file_name,
    read_whole_files,
    read_lines,
    to_rejected_rows,
    reject_skipped_files,
)


@batched
def read_json_arrays(spark: SparkSession, folder: str) -> ScanResult:
    """Read files that each contain one JSON array, rejecting any other file in full.

    `element_no` is the zero-based array index; non-object elements have a null `record`.
    A task loads an entire file into memory, so use JSON Lines for very large scrapes.
    """
    files_df = read_whole_files(spark, folder).withColumn(
        "file_name", extract_original_file_name("path")
    )
    parsed_df = files_df.withColumn(
        "records", F.explode(F.array(parse_object_array("body")))
    )
    elements_df, metrics = checkpoint_with_metrics(
        parsed_df.selectExpr(
            "path",
            "file_name",
            "records IS NULL AS unreadable",
            "posexplode_outer(records) AS (element_no, record)",
        ),
        files=F.expr("count_if(coalesce(element_no, 0) = 0)"),
    )
    records_df = elements_df.filter("element_no IS NOT NULL").selectExpr(
        "file_name",
        "bigint(element_no) AS element_no",
        "struct(file_name, xxhash64(path) AS file, element_no) AS record_no",
        "record",
    )
    scan = ScanResult(
        records_df,
        to_rejected_rows(elements_df.filter("unreadable"), "not_a_json_array"),
    )
    return reject_skipped_files(scan, folder, "not_a_json_array", metrics["files"])


@batched
def read_json_lines(spark: SparkSession, folder: str) -> ScanResult:
    """Read JSON Lines files of any size, rejecting non-empty lines that are not JSON objects."""
    lines_df = read_lines(spark, folder).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "file_name": extract_original_file_name("path"),
        }
    )
    parsed_df = parse_records(lines_df.filter("line != ''"), "line")
    parsed_df = checkpoint_dataframe(
        parsed_df.withColumn("line", F.expr("IF(record IS NULL, line, NULL)"))
    )
    records_df = parsed_df.filter("record IS NOT NULL").selectExpr(
        "file_name",
        "struct(file_name, xxhash64(path) AS file, split_start, position) AS record_no",
        "record",
    )
    scan = ScanResult(
        records_df,
        to_rejected_rows(
            parsed_df.filter("record IS NULL"), "not_a_json_object", "line"
        ),
    )
    return reject_skipped_files(scan, folder, "zero_bytes")
