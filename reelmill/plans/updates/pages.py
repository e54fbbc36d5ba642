"""Maintain a table with the latest scrape of every page, including non-film pages, keyed by `url`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_values import get_json_string
from reelmill.operators.dedup import deduplicate_keep_first, get_last_with_aggregates
from reelmill.operators.records import get_first_present
from reelmill.plans.updates.batches import iter_named_batches, quarantine
from reelmill.plans.wiki.records import extract_linked_title_id, read_records
from reelmill.runtime import checkpoint_dataframe, run_concurrently
from reelmill.sinks.merged import MergedTable
from reelmill.sinks.warehouse import Warehouse

_STORED_COLUMNS = (
    "url",
    "record_no",
    "update_no",
    "scraped_at",
    "imdb_id",
    "record_json",
)
_REJECTED_SCHEMA = "record_no bigint, update_no bigint, scraped_at timestamp_ntz, imdb_id string, record_json string"


def extract_page_identifiers(records: DataFrame) -> DataFrame:
    """Replace the parsed `record` with its `imdb_id` and `url`. The `url` is null unless it is a non-empty string."""
    url = F.nullif(get_json_string(get_first_present("url")), F.lit(""))
    return records.withColumns({"url": url, "imdb_id": extract_linked_title_id()}).drop(
        "record"
    )


def build_initial_pages(initial_scrape: DataFrame) -> DataFrame:
    """Return the earliest record of each page in the page table's schema."""
    deduplicated = deduplicate_keep_first(
        initial_scrape.filter("url IS NOT NULL"), ["url"], ["record_no"]
    )
    null_update_columns = {
        "update_no": F.lit(None).cast("bigint"),
        "scraped_at": F.lit(None).cast("timestamp_ntz"),
    }
    return deduplicated.withColumns(null_update_columns).select(*_STORED_COLUMNS)


def build_page_updates(updates: DataFrame) -> DataFrame:
    """Convert the updates that have a `url` to the page table's schema."""
    return (
        updates.filter("url IS NOT NULL")
        .withColumn("record_no", F.lit(None).cast("bigint"))
        .select(*_STORED_COLUMNS)
    )


def newest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest scrape of each page, keeping its original `record_no` to preserve page order."""
    return get_last_with_aggregates(
        pages, ["url"], ["scraped_at", "update_no"], record_no=F.min("record_no")
    )


def get_page_table(warehouse: Warehouse, name: str = "wiki_pages") -> MergedTable:
    """Return the page table, with one row per `url`."""
    return MergedTable(warehouse.table(name), ["url"], newest_pages)


def upsert_wiki_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert later scrapes into `wiki_pages`, creating the table from the initial scrape if it is missing.

    Records without a `url` are quarantined in `rejected_wiki_pages`.
    """
    warehouse = Warehouse(spark, target)
    table = get_page_table(warehouse)

    def read_scrape(table_name: str) -> DataFrame:
        records = checkpoint_dataframe(
            extract_page_identifiers(read_records(spark, source, table_name))
        )
        missing_url = spark.createDataFrame([], _REJECTED_SCHEMA).unionByName(
            records.filter("url IS NULL").drop("url"), True
        )
        quarantine(warehouse.table("rejected_wiki_pages"), missing_url)
        return records

    _, updates = run_concurrently(
        spark,
        lambda: table.start_if_absent(
            lambda: build_initial_pages(read_scrape("wiki_records"))
        ),
        lambda: read_scrape("wiki_updates"),
    )
    for batch_name, batch in iter_named_batches(
        build_page_updates(updates), F.col("update_no")
    ):
        table.merge(batch_name, batch)
    return table.read().drop("scraped_at", "imdb_id")
