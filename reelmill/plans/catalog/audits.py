"""Data quality checks for the catalog export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.casting import audit_casts, cast_whole_columns
from reelmill.operators.profile import find_domain_violations
from reelmill.plans.catalog.cleaning import (
    ADULT_FLAGS,
    CASTS,
    clean_catalog_rows,
    filter_non_adult,
    read_repartitioned_catalog,
)
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table

AUDITED_CASTS = {
    name: CASTS[name] for name in ("budget", "id", "popularity", "release_date")
}


def adult_flag_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return raw rows whose adult flag is neither `True` nor `False`, which usually indicates a corrupt record."""
    return find_domain_violations(
        read_table(spark, source, "film_catalog"), "adult", ADULT_FLAGS
    )


def catalog_cast_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cast each audited column only if all its values convert, to avoid data loss, and report the failures.

    Writes the rows to `catalog_strictly_typed` and the report to `catalog_cast_audit`.
    """
    catalog = filter_non_adult(read_repartitioned_catalog(spark, source))
    warehouse = Warehouse(spark, target)
    audit = warehouse.store(
        "catalog_cast_audit",
        audit_casts(catalog, AUDITED_CASTS, "line_no", not_null=["budget"]),
    )
    warehouse.table("catalog_strictly_typed").replace(
        cast_whole_columns(catalog, AUDITED_CASTS, audit)
    )
    return audit


def catalog_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate film ids in the catalog and the columns in which their rows differ."""
    catalog = clean_catalog_rows(read_repartitioned_catalog(spark, source)).filter(
        "id IS NOT NULL"
    )
    # `overview` dominates the row size and is only compared, so shuffle its hash instead.
    catalog = catalog.withColumn("overview", F.sha2("overview", 256))
    value_columns = sorted(set(catalog.columns) - {"id", "line_no"})
    versions = catalog.groupBy("id", *value_columns).agg(
        F.expr("count(1) AS copies"), F.expr("min(line_no) AS line_no")
    )
    diff_sql = ", ".join(
        f"IF(count({name}) NOT IN (0, count(1)) OR min({name}) != max({name}), '{name}', NULL)"
        for name in value_columns
    )
    id_summary = versions.groupBy("id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(1) AS version_count"),
        F.expr("min(line_no) AS first_line_no"),
        F.expr(f"array_compact(array({diff_sql})) AS differing_columns"),
    )
    return id_summary.filter("row_count > 1")
