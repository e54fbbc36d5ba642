"""Upsert later exports into the stored catalog and build its SCD Type 2 history.

A film version is a typed catalog record with its `exported_at` and `update_no`, both null for
the initial row. An export flagged as adult becomes a tombstone, marked `removed`. Tombstones stay
in the table so that a late-arriving older export cannot restore the film.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.casts import to_integer
from reelmill.functions.times import since_epoch
from reelmill.operators.casting import cast_cells
from reelmill.operators.dedup import deduplicate_keep_first, keep_last
from reelmill.operators.ordering import with_preceding_aggregates
from reelmill.operators.skew import detect_skew
from reelmill.plans.catalog.cleaning import ADULT_FLAGS, CASTS, clean_catalog
from reelmill.plans.updates.batches import iter_named_batches, quarantine
from reelmill.runtime import checkpoint_dataframe, run_concurrently
from reelmill.sinks.merged import MergedTable
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import CATALOG_COLUMNS, read_table

TRACKED_COLUMNS = ("title", "budget", "revenue", "runtime")

_FILM_COLUMNS = [name for name in CATALOG_COLUMNS if name != "adult"]
_BEFORE_ALL_EXPORTS = -(2**62)


def build_initial_versions(catalog: DataFrame) -> DataFrame:
    """Build the initial version for each film ID from its first cleaned catalog row."""
    deduplicated = deduplicate_keep_first(
        catalog.filter("id IS NOT NULL"), ["id"], ["line_no"]
    )
    return deduplicated.selectExpr(
        "bigint(NULL) AS update_no",
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "false AS removed",
        *_FILM_COLUMNS,
    )


def parse_update_versions(updates: DataFrame) -> DataFrame:
    """Parse raw updates into typed versions, keeping those with a valid film ID and `adult` flag."""
    valid_updates = cast_cells(
        updates.filter(F.col("adult").isin(*ADULT_FLAGS)), CASTS
    ).filter("id IS NOT NULL")
    return valid_updates.selectExpr(
        "update_no", "exported_at", "adult = 'True' AS removed", *_FILM_COLUMNS
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the raw updates that have an invalid film ID or `adult` flag, with a rejection `reason`."""
    has_valid_flag = F.col("adult").isin(*ADULT_FLAGS).eqNullSafe(True)
    reason = F.when(F.isnull(to_integer("id")), "bad_id").when(
        ~has_valid_flag, "bad_adult_flag"
    )
    return updates.withColumn("reason", reason).filter("reason IS NOT NULL")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest export of each film, breaking timestamp ties by highest `update_no`."""
    return keep_last(versions, ["id"], ["exported_at", "update_no"])


def get_catalog_table(warehouse: Warehouse, name: str = "catalog") -> MergedTable:
    """Return the catalog table, which keeps the latest version per film ID."""
    return MergedTable(warehouse.table(name), ["id"], newest_versions)


def upsert_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert later exports into the `catalog` table and return the films not marked `removed`.

    A missing table is initialised from the cleaned catalog. Invalid updates go to `rejected_catalog_updates`.
    """
    warehouse = Warehouse(spark, target)
    table = get_catalog_table(warehouse)
    updates = read_table(spark, source, "catalog_updates")
    run_concurrently(
        spark,
        lambda: table.start_if_absent(
            lambda: build_initial_versions(clean_catalog(spark, source))
        ),
        lambda: quarantine(
            warehouse.table("rejected_catalog_updates"), get_rejected_updates(updates)
        ),
    )
    for name, batch in iter_named_batches(
        parse_update_versions(updates), F.col("update_no"), redeliver=True
    ):
        table.merge(name, batch)
    films = table.read().filter("NOT removed")
    return films.select(
        "id",
        "update_no",
        "imdb_id",
        *TRACKED_COLUMNS,
        "popularity",
        "release_date",
        "vote_count",
    )


def catalog_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the `catalog_history` table: the SCD Type 2 history of each film's title, budget, revenue and runtime."""
    updates = parse_update_versions(read_table(spark, source, "catalog_updates"))
    versions = build_initial_versions(clean_catalog(spark, source)).union(updates)
    return Warehouse(spark, target).store(
        "catalog_history", build_scd2_history(versions)
    )


def build_scd2_history(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with equal tracked values into one row. A tombstone only closes the current row."""
    states = keep_last(versions, ["id", "exported_at"], ["update_no"]).select(
        "id",
        "exported_at",
        F.coalesce(
            since_epoch("exported_at", "MICROSECOND"), F.lit(_BEFORE_ALL_EXPORTS)
        ).alias("moment"),
        F.expr(f"IF(removed, NULL, struct({', '.join(TRACKED_COLUMNS)})) AS state"),
    )
    states = checkpoint_dataframe(states)
    is_skewed = bool(detect_skew(states, "id"))

    def aggregate_preceding(
        df: DataFrame, order_by: str, **aggregates: tuple[str, str]
    ) -> DataFrame:
        if not is_skewed:
            return with_preceding_aggregates(df, ["id"], [order_by], aggregates)
        # Split skewed windows into time blocks of about two weeks and about one second.
        block_keys = [F.expr(f"shiftright({order_by}, {bits})") for bits in (40, 20)]
        return checkpoint_dataframe(
            with_preceding_aggregates(df, ["id"], [order_by], aggregates, block_keys)
        )

    changes = aggregate_preceding(
        states, "moment", previous=("max", "struct(moment, state)")
    ).filter("NOT state <=> previous.state")
    numbered = aggregate_preceding(
        changes, "moment", earlier=("sum", "bigint(state IS NOT NULL)")
    )
    intervals = aggregate_preceding(
        numbered, "-moment", valid_to=("min", "exported_at")
    )
    return intervals.filter("state IS NOT NULL").selectExpr(
        "id",
        "coalesce(earlier, 0) + 1 AS version_no",
        "state.*",
        "exported_at AS valid_from",
        "valid_to",
    )
