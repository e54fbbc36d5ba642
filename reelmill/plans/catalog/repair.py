"""Repair catalog records split across two rows by an unquoted line break in `overview`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.numbering import with_row_index
from reelmill.runtime import checkpoint_dataframe
from reelmill.sources.tables import CATALOG_COLUMNS, read_table

_SPLIT_INDEX = CATALOG_COLUMNS.index("overview")
_COLUMNS_BEFORE_SPLIT = CATALOG_COLUMNS[:_SPLIT_INDEX]
_COLUMNS_AFTER_SPLIT = CATALOG_COLUMNS[_SPLIT_INDEX + 1 :]

# A tail fragment starts with the rest of the overview, followed by the fields after the split.
_TAIL_FIELDS = CATALOG_COLUMNS[: 1 + len(_COLUMNS_AFTER_SPLIT)]
_TAIL_UNUSED = CATALOG_COLUMNS[1 + len(_COLUMNS_AFTER_SPLIT) :]


def repair_split_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the split catalog records, reassembled, with the `line_no` of both fragments."""
    return merge_split_rows(read_table(spark, source, "film_catalog"))


def merge_split_rows(catalog: DataFrame) -> DataFrame:
    """Merge each head fragment with the row immediately after it, if that row is a tail fragment.

    Finding the next row requires every `line_no`, but text columns are retained only for fragments.
    """
    has_valid_flag = "adult IN ('True', 'False')"
    fragments = catalog.selectExpr(
        "line_no",
        f"IF({has_valid_flag} AND {_all_null_sql(_COLUMNS_AFTER_SPLIT)}, struct({', '.join(_COLUMNS_BEFORE_SPLIT)}, overview), NULL) AS head",
        f"IF(NOT {has_valid_flag} AND {_all_null_sql(_TAIL_UNUSED)}, array({', '.join(_TAIL_FIELDS)}), NULL) AS tail",
    )
    fragments = checkpoint_dataframe(
        with_row_index(fragments, "line_no").filter(
            "head IS NOT NULL OR tail IS NOT NULL"
        )
    )
    heads = fragments.filter("head IS NOT NULL").selectExpr(
        "row_index + 1 AS row_index", "line_no", "head.*"
    )
    tails = fragments.filter("tail IS NOT NULL").selectExpr(
        "row_index", "line_no AS tail_line_no", "tail"
    )
    return heads.join(tails, "row_index").select(
        "line_no",
        "tail_line_no",
        *_COLUMNS_BEFORE_SPLIT,
        F.expr(r"concat(coalesce(overview, ''), '\n', tail[0]) AS overview"),
        *(
            F.expr(f"tail[{position}] AS {name}")
            for position, name in enumerate(_COLUMNS_AFTER_SPLIT, start=1)
        ),
    )


def _all_null_sql(columns: Sequence[str]) -> str:
    return f"coalesce({', '.join(columns)}) IS NULL"
