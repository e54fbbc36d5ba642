"""Find mismatches between the default parsers that build the film table and more lenient ones.

Use these reports to assess how a parser change would affect the table before making it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.dates import EXTENDED_PATTERNS, date_token, token_date
from reelmill.functions.durations import duration_minutes, full_minutes
from reelmill.functions.money import full_dollars, token_dollars
from reelmill.plans.wiki.cleaning import get_deduplicated_texts
from reelmill.plans.wiki.records import read_film_records
from reelmill.plans.wiki.traces import trace_money_parsing


def release_date_misreads(spark: SparkSession, source: str) -> DataFrame:
    """Return the release dates that the extended patterns parse differently, such as those on days 1 to 9."""
    texts = get_deduplicated_texts(
        read_film_records(spark, source), value_text="Release date"
    )
    tokens = texts.withColumns(
        {
            "token": date_token("value_text"),
            "full_token": date_token("value_text", EXTENDED_PATTERNS),
        }
    )
    parsed_columns = {
        "default_date": token_date("token"),
        "full_date": token_date("full_token"),
    }
    return _find_parse_mismatches(tokens, ["record_no", "value_text"], parsed_columns)


def money_misreads(spark: SparkSession, source: str) -> DataFrame:
    """Return the amounts the default parser misses or truncates, such as `$5 million (1990–91)` and `$1,234 million`."""
    parsed_columns = {
        "default_dollars": token_dollars("token"),
        "full_dollars": full_dollars("value_text"),
    }
    return _find_parse_mismatches(
        trace_money_parsing(read_film_records(spark, source)),
        ["record_no", "field", "value_text"],
        parsed_columns,
    )


def running_time_misreads(spark: SparkSession, source: str) -> DataFrame:
    """Return the running times that are parsed incorrectly, such as `1.5 hours` as 300 and `unknown` as 0."""
    texts = get_deduplicated_texts(
        read_film_records(spark, source), value_text="Running time"
    )
    parsed_columns = {
        "default_minutes": duration_minutes("value_text"),
        "full_minutes": full_minutes("value_text"),
    }
    return _find_parse_mismatches(texts, ["record_no", "value_text"], parsed_columns)


def _find_parse_mismatches(
    texts: DataFrame, passthrough_columns: list[str], parsed_columns: dict[str, Column]
) -> DataFrame:
    # Filters are not pushed below a generator, so the comparison does not parse the text again.
    inlined = F.inline(F.array(F.struct(*parsed_columns.values()))).alias(
        *parsed_columns
    )
    return texts.select(*passthrough_columns, inlined).filter(
        f"NOT {' <=> '.join(parsed_columns)}"
    )
