"""Pre-load audit that flags unreadable, empty, damaged or duplicate files in a delivery."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.skew import join_many_to_one
from reelmill.plans.deliveries import read_catalog_files, read_rating_files
from reelmill.runtime import run_concurrently, staged
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.delivery import ScanResult, build_file_inventory, unpack_table
from reelmill.sources.json_files import read_json_arrays

_VERDICT_SQL = """
    CASE WHEN unreadable THEN 'unreadable'
         WHEN records_accepted + records_rejected = 0 THEN 'empty'
         WHEN original != file_name THEN 'resent'
         WHEN records_rejected > 0 THEN 'damaged'
         ELSE 'ok' END AS verdict"""


def audit_folders(
    wiki_folder: str, catalog_folder: str, ratings_folder: str, warehouse: Warehouse
) -> DataFrame:
    """Write and return `delivery_audit`, with one row per file. No other table is modified.

    Files are parsed with the same readers as a load. For a duplicate, `copy_of` is the first file name
    in the same source with byte-identical content.
    """
    sources = {
        "wiki": (wiki_folder, read_json_arrays),
        "catalog": (catalog_folder, read_catalog_files),
        "ratings": (ratings_folder, read_rating_files),
    }

    def audit_source(source: str) -> DataFrame:
        folder, reader = sources[source]
        report = _classify_files(
            build_file_inventory(warehouse.spark, folder),
            reader(warehouse.spark, folder),
        )
        return report.select(F.lit(source).alias("source"), "*")

    reports = run_concurrently(
        warehouse.spark, *(partial(audit_source, source) for source in sources)
    )
    return warehouse.store("delivery_audit", reduce(DataFrame.union, reports))


def audit_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpack the three archived deliveries and audit their files; see `audit_folders`."""
    archives = ("wiki_files", "catalog_files", "rating_files")
    folders = run_concurrently(
        spark, *(partial(unpack_table, spark, source, name) for name in archives)
    )
    return audit_folders(*folders, Warehouse(spark, target))


def _classify_files(files: DataFrame, scan: ScanResult) -> DataFrame:
    # Non-object elements of a JSON array remain in `scan.rows` with a null record.
    accepted_sql = "record IS NOT NULL" if "record" in scan.rows.columns else "true"
    outcomes = scan.rows.selectExpr("file_name", f"{accepted_sql} AS accepted")
    outcomes = outcomes.union(
        scan.rejected.selectExpr("file_name", "IF(text IS NULL, NULL, false)")
    )
    counts = outcomes.groupBy("file_name").agg(
        F.expr("count_if(accepted) AS records_accepted"),
        F.expr("count_if(NOT accepted) AS records_rejected"),
        F.expr("bool_or(accepted IS NULL) AS unreadable"),
    )
    files = staged(files.join(counts, "file_name", "left").fillna(0))
    originals = files.groupBy("digest").agg(F.expr("min(file_name) AS original"))
    return join_many_to_one(files, originals, "digest", "file_name").selectExpr(
        "file_name",
        "byte_count",
        "records_accepted",
        "records_rejected",
        "nullif(original, file_name) AS copy_of",
        _VERDICT_SQL,
    )
