"""Suggest aliases of the standard fields as candidates for the synonym table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_values import value_list
from reelmill.functions.names import sql_string
from reelmill.operators.dedup import deduplicate_keep_first
from reelmill.operators.skew import join_many_to_one
from reelmill.plans.wiki import fields
from reelmill.plans.wiki.formats import mask_text_format
from reelmill.plans.wiki.records import read_film_records
from reelmill.runtime import checkpoint_dataframe, checkpoint_with_metrics

# No single signal can reach this score, but any two combined can.
SUGGESTION_THRESHOLD = 0.5

_ALIAS_TO_FIELD = {
    key: field
    for field in fields.COLUMN_FIELDS.values()
    for key in fields.get_field_aliases(field)
}
_ALIAS_TO_FIELD_SQL = f"map({', '.join(sql_string(text) for pair in _ALIAS_TO_FIELD.items() for text in pair)})"
_KNOWN_KEYS_SQL = ", ".join(
    map(sql_string, [*_ALIAS_TO_FIELD, *fields.ALTERNATE_TITLE_KEYS])
)


def suggest_field_synonyms(spark: SparkSession, source: str) -> DataFrame:
    """Return the best-matching standard field for each unknown key across all scrapes. See `rank_synonyms`."""
    base_df, updates_df = (
        read_film_records(spark, source, table).select("record")
        for table in ("wiki_records", "wiki_updates")
    )
    return rank_synonyms(base_df.union(updates_df))


def rank_synonyms(
    films: DataFrame, threshold: float = SUGGESTION_THRESHOLD
) -> DataFrame:
    """Return one row per `unknown_key`, with its best `standard_field` and three signals, each from 0 to 1.

    * `name_similarity`: Levenshtein similarity between the key and the field's closest alias.
    * `value_overlap`: fraction of the key's values that also occur in the field, with digits and months masked.
    * `exclusiveness`: how much less often the two co-occur than by chance. A page normally lists a field once.

    A key is `suggested` as a synonym when its weighted `score` reaches `threshold`. Unknown
    keys are compared only with the fixed list of standard fields, never with each other.
    """
    standard_fields = list(fields.COLUMN_FIELDS.values())
    present_sql = f"array_distinct(array_compact(transform(map_keys(record), key -> {_ALIAS_TO_FIELD_SQL}[key]))) AS present"
    coverage_metrics = {
        f"share_{index}": F.expr(
            f"coalesce(avg(int(array_contains(present, {sql_string(field)}))), 0)"
        )
        for index, field in enumerate(standard_fields)
    }
    films, coverage = checkpoint_with_metrics(
        films.selectExpr("record", present_sql), **coverage_metrics
    )

    unknown_keys_df = films.selectExpr(
        "present", "explode(map_keys(record)) AS unknown_key"
    )
    unknown_keys_df = unknown_keys_df.filter(f"unknown_key NOT IN ({_KNOWN_KEYS_SQL})")
    candidate_exprs = (
        f"""struct({sql_string(field)} AS standard_field, {_normalised_aliases_sql(field)} AS spellings,
                   count_if(array_contains(present, {sql_string(field)})) AS together,
                   count(1) * {coverage[f"share_{index}"]!r}D AS expected)"""
        for index, field in enumerate(standard_fields)
    )
    pairs_df = unknown_keys_df.groupBy("unknown_key").agg(
        F.expr("count(1) AS record_count"),
        F.expr(f"array({', '.join(candidate_exprs)}) AS candidates"),
    )
    pairs_df = pairs_df.selectExpr(
        "unknown_key",
        "record_count",
        r"regexp_replace(lower(unknown_key), '\\P{L}', '') AS name",
        "inline(candidates)",
    )
    similarities_sql = "transform(spellings, other -> 1 - levenshtein(name, other) / greatest(length(name), length(other)))"
    signals_df = pairs_df.join(
        _compute_value_overlap(films), ["unknown_key", "standard_field"], "left"
    ).selectExpr(
        "unknown_key",
        "standard_field",
        "record_count",
        f"array_max({similarities_sql}) AS name_similarity",
        "coalesce(value_overlap, 0) AS value_overlap",
        "greatest(0, 1 - (together + 0.5D) / (expected + 1)) AS exclusiveness",
    )
    # Unrelated names often share half their letters, so square the similarity to favour close matches.
    score = F.expr(
        "0.4D * pow(name_similarity, 2) + 0.3D * value_overlap + 0.3D * exclusiveness"
    )
    scored_df = signals_df.withColumn("score", score)
    best_matches_df = deduplicate_keep_first(
        scored_df, ["unknown_key"], [F.desc("score"), "standard_field"]
    )
    return best_matches_df.withColumn("suggested", F.col("score") >= threshold)


def _normalised_aliases_sql(field: str) -> str:
    return f"array({', '.join(sql_string(re.sub('[^a-z]', '', key.lower())) for key in fields.get_field_aliases(field))})"


def _compute_value_overlap(films: DataFrame) -> DataFrame:
    """Compute the fraction of each unknown key's values that also occur in each standard field."""
    cells_df = films.selectExpr("explode(record) AS (key, cell)").withColumn(
        "text", F.explode(value_list("cell"))
    )
    counts_df = cells_df.groupBy("key", "text").count()
    values_df = counts_df.groupBy(
        "key", F.xxhash64(mask_text_format("text")).alias("value")
    ).agg(F.expr("sum(count) AS seen"))
    values_df = checkpoint_dataframe(values_df)
    fields_by_value_df = values_df.groupBy("value").agg(
        F.expr(f"collect_set({_ALIAS_TO_FIELD_SQL}[key]) AS held_by")
    )
    unknown_df = join_many_to_one(
        values_df.filter(f"key NOT IN ({_KNOWN_KEYS_SQL})"),
        fields_by_value_df,
        "value",
        "key",
    )
    overlaps_sql = ", ".join(
        f"{field}, sum(IF(array_contains(held_by, {field}), seen, 0)) / sum(seen)"
        for field in map(sql_string, fields.COLUMN_FIELDS.values())
    )
    overlaps_df = unknown_df.groupBy("key").agg(
        F.expr(f"map({overlaps_sql}) AS overlaps")
    )
    return overlaps_df.selectExpr(
        "key AS unknown_key", "explode(overlaps) AS (standard_field, value_overlap)"
    )
