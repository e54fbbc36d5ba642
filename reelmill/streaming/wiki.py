"""Streaming job that cleans scraped wiki records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.dedup import get_first_with_aggregates
from reelmill.operators.records import parse_records
from reelmill.plans.wiki.cleaning import CLEAN_COLUMNS, with_typed_columns
from reelmill.plans.wiki.fields import PARSED_COLUMNS
from reelmill.plans.wiki.records import admitted, rejected
from reelmill.runtime import run_concurrently, repartition_scan
from reelmill.sinks.merged import MergedTable
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.tables import read_table
from reelmill.streaming.runner import await_all, replay, start


def get_live_films_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of cleaned films, deduplicated by `imdb_id`.

    The row with the lowest `record_no` is kept regardless of arrival order, and `copies` is summed.
    """

    def deduplicate(films_df: DataFrame) -> DataFrame:
        return get_first_with_aggregates(
            films_df, ["imdb_id"], ["record_no"], copies=F.sum("copies")
        )

    return MergedTable(warehouse.table("live_wiki_films"), ["imdb_id"], deduplicate)


def keep_films(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Merge cleaned films into `live_wiki_films` and append non-film pages to `rejected_live_wiki_records`."""

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        records_df = parse_records(repartition_scan(batch_df, "record_no"))
        films_df = with_typed_columns(admitted(records_df)).selectExpr(
            *CLEAN_COLUMNS, "1L AS copies"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: get_live_films_table(warehouse).merge(batch_name, films_df),
            lambda: warehouse.table("rejected_live_wiki_records").append(
                batch_name, rejected(records_df)
            ),
        )

    await_all(start(pages, warehouse, "films", write_batch, every))


def stream_clean_wiki(spark: SparkSession, source: str) -> DataFrame:
    """Replay the scraped records out of order through `keep_films`, and return each film's parsed columns."""
    warehouse = replay(
        read_table(spark, source, "wiki_records"), F.hash("record_no"), keep_films
    )
    return (
        get_live_films_table(warehouse)
        .read()
        .select("record_no", "imdb_id", "copies", *PARSED_COLUMNS)
    )
