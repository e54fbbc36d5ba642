"""Intermediate results of each cleaning step, for tracing a value in the film table back to its source page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_values import get_json_string, value_text
from reelmill.functions.money import (
    SCALE_WORD_PATTERN,
    collapse_money_range,
    money_token,
    strip_citations,
)
from reelmill.functions.names import sql_string
from reelmill.functions.patterns import matches
from reelmill.functions.titles import PLACEHOLDER_TITLE_ID, title_id
from reelmill.plans.wiki import fields
from reelmill.plans.wiki.cleaning import get_deduplicated_cells
from reelmill.plans.wiki.records import read_film_records, standard_field


def free_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each film's money, date and duration strings as passed to the parsers, with lists concatenated."""
    return get_deduplicated_cells(
        read_film_records(spark, source), *fields.PARSED_COLUMNS.values()
    )


def title_id_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return film records whose link yields a missing, truncated or placeholder title id."""
    links_df = read_film_records(spark, source).withColumn(
        "imdb_link", get_json_string(standard_field(fields.LINK_KEY))
    )
    problem = (
        F.when(F.isnull("imdb_id"), "no_id")
        .when(title_id("imdb_link", "tt[0-9]{7,}") != F.col("imdb_id"), "cut_short")
        .when(F.col("imdb_id") == PLACEHOLDER_TITLE_ID, "placeholder")
    )
    return links_df.select(
        "record_no", "imdb_link", "imdb_id", problem.alias("problem")
    ).filter("problem IS NOT NULL")


def overruled_synonyms(spark: SparkSession, source: str) -> DataFrame:
    """Return values dropped because the record also has a higher-precedence alias of the same field."""
    stack_args_sql = ", ".join(
        f"{sql_string(field)}, array_intersect(array({', '.join(map(sql_string, fields.get_field_aliases(field)))}), keys)"
        for field in fields.SYNONYMS
    )
    aliases_df = (
        read_film_records(spark, source)
        .withColumn("keys", F.map_keys("record"))
        .selectExpr(
            "record_no",
            "record",
            f"stack({len(fields.SYNONYMS)}, {stack_args_sql}) AS (field, present)",
        )
    )
    dropped_df = aliases_df.selectExpr(
        "*", "posexplode(present) AS (place, lost_key)"
    ).filter("place > 0")
    return dropped_df.select(
        "record_no",
        "field",
        F.expr("present[0] AS kept_key"),
        "lost_key",
        value_text(F.expr("record[lost_key]")).alias("lost_text"),
    )


def trace_money_parsing(films: DataFrame) -> DataFrame:
    """Return each film's money strings after every parsing step: `collapsed`, then `uncited`, then `token`."""
    cells_df = get_deduplicated_cells(films, "Box office", "Budget")
    collapsed_df = cells_df.withColumn("collapsed", collapse_money_range("value_text"))
    without_citations = F.when(
        F.col("field") == "Budget", strip_citations("collapsed")
    ).otherwise(F.col("collapsed"))
    return collapsed_df.withColumn("uncited", without_citations).withColumn(
        "token", money_token("uncited")
    )


def collapsed_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return money strings parsed as ranges, before and after collapsing them to the upper bound."""
    trace_df = trace_money_parsing(read_film_records(spark, source))
    return trace_df.filter("collapsed != value_text").select(
        "record_no", "field", "value_text", "collapsed"
    )


def cited_budgets(spark: SparkSession, source: str) -> DataFrame:
    """Return budget strings that contain citation markers, before and after stripping the markers."""
    trace_df = trace_money_parsing(read_film_records(spark, source))
    return trace_df.filter("uncited != collapsed").select(
        "record_no", "collapsed", "uncited"
    )


def money_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Return the amount token extracted from each money string, and whether it uses a scale word."""
    tokens_df = trace_money_parsing(read_film_records(spark, source)).select(
        "record_no", "field", "value_text", "token"
    )
    return tokens_df.withColumn("is_word_form", matches("token", SCALE_WORD_PATTERN))
