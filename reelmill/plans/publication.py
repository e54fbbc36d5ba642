"""Publish the three output tables with a manifest that consumers can use to validate them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from reelmill.functions.names import quoted, sql_string
from reelmill.plans.etl import run_on_tables
from reelmill.sinks.warehouse import Warehouse

PUBLISHED_TABLES = ("movies", "movies_with_ratings", "ratings")


def publish(
    spark: SparkSession, source: str, warehouse: Warehouse, expire: bool = False
) -> DataFrame:
    """Overwrite the tables in `PUBLISHED_TABLES`, then write and return the `manifest` table.

    The manifest is computed from `<root>/<table>` using a plain Parquet reader, as a consumer would.
    If `expire` is set, superseded versions written through this `warehouse` instance are deleted.
    """
    run_on_tables(spark, source, warehouse)
    for name in PUBLISHED_TABLES if expire else ():
        warehouse.table(name).expire()
    control_totals = (
        compute_control_totals(spark.read.parquet(f"{warehouse.root}/{name}"), name)
        for name in PUBLISHED_TABLES
    )
    return warehouse.store("manifest", reduce(DataFrame.union, control_totals))


def publish_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the full ETL job and return the manifest of its tables; see `publish`."""
    return publish(spark, source, Warehouse(spark, target))


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's position, row count, null count and `control_total` in a single pass.

    The control total sums absolute values of numbers, lengths of strings and arrays, or years of dates and timestamps.
    """
    metric_structs = (
        f"struct({sql_string(field.name)} AS column_name, {position} AS column_no, count(1) AS row_count, "
        f"count_if({quoted(field.name)} IS NULL) AS null_count, "
        f"coalesce(sum(double({_control_value_sql(field)})), 0D) AS control_total)"
        for position, field in enumerate(df.schema, start=1)
    )
    totals = df.selectExpr(f"array({', '.join(metric_structs)}) AS totals")
    return totals.selectExpr(
        f"{sql_string(table_name)} AS table_name", "inline(totals)"
    )


def _control_value_sql(field: StructField) -> str:
    templates = {
        NumericType: "abs(double({}))",
        StringType: "length({})",
        ArrayType: "array_size({})",
    }
    template = next(
        (
            sql
            for data_type, sql in templates.items()
            if isinstance(field.dataType, data_type)
        ),
        "year({})",
    )
    return template.format(quoted(field.name))
