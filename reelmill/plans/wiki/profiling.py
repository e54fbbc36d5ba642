"""Profile the fields of film records, their completeness, and schema drift between scrapes."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.names import column_name_for, quoted, sql_string
from reelmill.operators.numbering import with_sorted_index
from reelmill.operators.records import (
    MAX_COLUMNS,
    compute_field_density,
    collect_dense_fields,
    collect_record_keys,
    records_to_table,
    with_fields,
)
from reelmill.plans.wiki.fields import LINK_KEY
from reelmill.plans.wiki.records import (
    deduplicate_by_imdb_id,
    merge_synonym_fields,
    normalise_records,
    read_film_records,
)
from reelmill.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    run_concurrently,
)
from reelmill.sinks.warehouse import Warehouse


def write_column_mapping(
    warehouse: Warehouse, table: str, keys: Sequence[str]
) -> DataFrame:
    """Write a wide table's mapping of record keys to column names to `<table>_columns`."""
    mapping = {
        "field": list(keys),
        "column_name": [column_name_for(key) for key in keys],
    }
    arrow_table = pa.table(mapping, pa.schema(dict.fromkeys(mapping, pa.string())))
    return warehouse.store(
        f"{table}_columns", warehouse.spark.createDataFrame(arrow_table)
    )


def prune_sparse_fields(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Profile the nulls in each field, and write the films without the fields that are at least 90% null.

    The `wiki_pruned` table holds JSON values; `wiki_pruned_columns` maps fields to column names.
    """
    films = normalise_records(read_film_records(spark, source))
    title_id = F.expr("coalesce(CAST(imdb_id AS variant), parse_json('null'))")
    deduplicated = with_fields(
        deduplicate_by_imdb_id(films), {"imdb_id": title_id}
    ).select("record_no", "record")
    deduplicated, metrics = checkpoint_with_metrics(deduplicated, rows=F.count("*"))
    density = checkpoint_dataframe(
        compute_field_density(deduplicated, metrics["rows"], also=films)
    )
    dense_fields = collect_dense_fields(density)
    warehouse = Warehouse(spark, target)
    run_concurrently(
        spark,
        lambda: warehouse.table("wiki_pruned").replace(
            records_to_table(deduplicated, dense_fields, as_text=False)
        ),
        lambda: write_column_mapping(warehouse, "wiki_pruned", dense_fields),
    )
    return density


def records_to_wide_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write the film records to `wiki_wide`, one text column per raw key, and report each column's completeness.

    If there are more than `max_columns` keys, the job fails before writing instead of dropping any.
    """
    films = read_film_records(spark, source).select("record_no", "record")
    keys = collect_record_keys(films, max_columns)
    warehouse = Warehouse(spark, target)
    wide_table, column_mapping = run_concurrently(
        spark,
        lambda: warehouse.store("wiki_wide", records_to_table(films, keys)),
        lambda: write_column_mapping(warehouse, "wiki_wide", keys),
    )
    lengths = ", ".join(
        f"{sql_string(name)}, length({quoted(name)})"
        for name in map(column_name_for, keys)
    )
    cells = wide_table.selectExpr(
        f"explode(CAST(map({lengths}) AS map<string, int>)) AS (column_name, chars)"
    )
    column_stats = cells.groupBy("column_name").agg(
        F.expr("count(chars) AS filled_cells"),
        F.expr("coalesce(sum(chars), 0) AS total_chars"),
    )
    return column_mapping.join(column_stats, "column_name").select(
        "field", "column_name", "filled_cells", "total_chars"
    )


def list_fields(spark: SparkSession, source: str) -> DataFrame:
    """List every field of the normalised records, numbered in code point order, with counts by value type."""
    type_counts = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
        for kind in ("string", "list", "null")
    )
    counts = (
        merge_synonym_fields(spark, source)
        .groupBy("field")
        .agg(F.expr("count(1) AS record_count"), *type_counts)
    )
    return with_sorted_index(counts, ["field"]).selectExpr(
        "field", "row_index + 1 AS sort_no", *counts.columns[1:]
    )


def wiki_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the raw keys of later scrapes with those of the initial scrape to detect renamed fields."""
    old_keys, new_keys = (
        read_film_records(spark, source, table).selectExpr(
            "explode(map_keys(record)) AS field", f"{is_new} AS is_new"
        )
        for table, is_new in (("wiki_records", False), ("wiki_updates", True))
    )
    counts = (
        old_keys.union(new_keys)
        .groupBy("field")
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
    )
    # Every film record has a link, so the count of that key is the number of records.
    total_exprs = {
        side: F.expr(f"coalesce(max(IF(field = '{LINK_KEY}', {side}_count, 0)), 0)")
        for side in ("old", "new")
    }
    counts, record_totals = checkpoint_with_metrics(counts, **total_exprs)
    return counts.selectExpr(
        "*",
        f"try_divide(old_count, {record_totals['old']}) AS old_share",
        f"try_divide(new_count, {record_totals['new']}) AS new_share",
        "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'gone' ELSE 'both' END AS drift",
    )
