"""Data quality checks that report which free-text formats the parsers cover and which they miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import money
from reelmill.functions.dates import MONTHS
from reelmill.functions.json_values import value_text
from reelmill.functions.patterns import replace_all
from reelmill.operators.profile import (
    matches_none,
    compute_pattern_coverage,
    find_unmatched_rows,
)
from reelmill.operators.records import explode_record_fields
from reelmill.plans.wiki.cleaning import get_deduplicated_texts, with_typed_columns
from reelmill.plans.wiki.fields import PARSED_COLUMNS
from reelmill.plans.wiki.records import (
    deduplicate_by_imdb_id,
    read_film_records,
    standard_field,
)

# Patterns whose coverage is tracked, by field. Budget ranges are collapsed before matching.
KNOWN_FORMATS = {
    "Box office": {
        "strict_word": r"\$[0-9]+\.?[0-9]*\s*[mb]illion",
        "strict_grouped": r"\$[0-9]{1,3}(?:,[0-9]{3})+",
    },
    "Budget": {
        "word": money.SCALE_WORD_PATTERN,
        "grouped": money.GROUPED_DIGITS_PATTERN,
    },
    "Running time": {
        "minutes_only": r"^[0-9]*\s*minutes$",
        "leading_minutes": r"^[0-9]*\s*m",
        "any_minutes": r"[0-9]*\s*m",
    },
}

# Values that match none of these formats are flagged for review.
EXPECTED_FORMATS = {
    "Box office": ("strict_word", "strict_grouped"),
    "Budget": ("word", "grouped"),
    "Running time": ("leading_minutes",),
}

_MONTH_NAME_PATTERN = (
    r"\b(?:"
    + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in map(str.lower, MONTHS))
    + r")\b"
)


def non_string_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-null money, date and duration values that are not strings, such as lists and numbers."""
    field_names = list(PARSED_COLUMNS.values())
    free_text = F.map_from_arrays(
        F.lit(field_names), F.array(*map(standard_field, field_names))
    )
    deduplicated = deduplicate_by_imdb_id(
        read_film_records(spark, source).withColumn("record", free_text)
    )
    return explode_record_fields(deduplicated, "record_no").filter(
        "kind NOT IN ('string', 'null')"
    )


def format_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the money and duration values that match each known format."""
    texts = _read_texts_to_check(spark, source)
    return compute_pattern_coverage(
        texts.withColumns({field: _preprocess_field(field) for field in KNOWN_FORMATS}),
        KNOWN_FORMATS,
    )


def unmatched_formats(spark: SparkSession, source: str) -> DataFrame:
    """Return the money and duration values that match none of the expected formats."""
    unmatched = (
        F.when(
            matches_none(
                _preprocess_field(field),
                [KNOWN_FORMATS[field][name] for name in format_names],
            ),
            F.col(field),
        )
        for field, format_names in EXPECTED_FORMATS.items()
    )
    cells = F.explode(
        F.map_from_arrays(F.lit(list(EXPECTED_FORMATS)), F.array(*unmatched))
    ).alias("field", "value_text")
    return (
        _read_texts_to_check(spark, source)
        .select("record_no", cells)
        .filter("value_text IS NOT NULL")
    )


def irregular_running_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the running times that do not match the plain `<number> minutes` format."""
    texts = get_deduplicated_texts(
        read_film_records(spark, source), value_text="Running time"
    )
    return find_unmatched_rows(
        texts, "value_text", [KNOWN_FORMATS["Running time"]["minutes_only"]]
    )


def discover_value_formats(spark: SparkSession, source: str) -> DataFrame:
    """Group unparsed values into recurring formats, so that parsing rules can be written for them.

    Covers every film record in the initial and later scrapes. See `summarize_unparsed_formats`.
    """
    initial, updates = (
        read_film_records(spark, source, table).selectExpr(
            "record", f"{is_update} AS is_update"
        )
        for table, is_update in (("wiki_records", False), ("wiki_updates", True))
    )
    return summarize_unparsed_formats(initial.union(updates))


def summarize_unparsed_formats(films: DataFrame) -> DataFrame:
    """Aggregate the values that do not parse to an amount, date or positive duration by `field` and `format`.

    `text_count` is the number of values that a rule for the format would recover. `update_count` is
    how many of those have `is_update` set, which distinguishes new formats from existing ones.
    """
    unparsed = (
        F.when(
            F.col(name) == 0 if name == "running_time" else F.isnull(name),
            value_text(standard_field(field)),
        )
        for name, field in PARSED_COLUMNS.items()
    )
    cells = F.explode(
        F.map_from_arrays(F.lit(list(PARSED_COLUMNS.values())), F.array(*unparsed))
    ).alias("field", "text")
    texts = (
        with_typed_columns(films, PARSED_COLUMNS)
        .select("is_update", cells)
        .filter("text IS NOT NULL")
    )
    text_counts = texts.groupBy("field", "text").agg(
        F.expr("count(1) AS seen"), F.expr("count_if(is_update) AS updates")
    )
    return text_counts.groupBy("field", mask_text_format("text").alias("format")).agg(
        F.expr("sum(seen) AS text_count"),
        F.expr("sum(updates) AS update_count"),
        F.expr("count(1) AS distinct_texts"),
        F.expr("min(struct(-seen, text)).text AS commonest_text"),
    )


def mask_text_format(text: Column | str) -> Column:
    """Normalise the text and mask numbers and month names: `£3.5 Million [2]` becomes `£9 million [9]`."""
    masked = replace_all(F.lower(text), _MONTH_NAME_PATTERN, "MONTH")
    masked = replace_all(masked, r"[0-9]+(?:,[0-9]{3})+(?![0-9])", "9,9")
    masked = replace_all(
        masked, r"(?<![0-9.])[0-9]+\.[0-9]+(?![0-9]|\.[0-9])|[0-9]+", "9"
    )
    return F.trim(replace_all(masked, r"\s+", " "))


def _read_texts_to_check(spark: SparkSession, source: str) -> DataFrame:
    return get_deduplicated_texts(
        read_film_records(spark, source), **{field: field for field in KNOWN_FORMATS}
    )


def _preprocess_field(field: str) -> Column:
    return money.collapse_money_range(field) if field == "Budget" else F.col(field)
