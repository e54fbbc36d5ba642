"""Impute missing primary genres with a naive Bayes classifier on the overview and tagline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.entries import extract_first_entry_name
from reelmill.models import is_held_out
from reelmill.operators.dedup import deduplicate_keep_first
from reelmill.operators.skew import join_many_to_one
from reelmill.plans.catalog.cleaning import (
    clean_catalog_rows,
    read_repartitioned_catalog,
)
from reelmill.runtime import checkpoint_dataframe, checkpoint_with_metrics

SMOOTHING = 0.3

# Sum logarithms as fixed-point integers so identical texts get the same score regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000


def predict_missing_genres(spark: SparkSession, source: str) -> DataFrame:
    """Predict the primary genre for catalog rows that are missing one or are held out."""
    return predict_genres(clean_catalog_rows(read_repartitioned_catalog(spark, source)))


def predict_genres(catalog: DataFrame) -> DataFrame:
    """Train on the labelled, non-holdout rows of the typed catalog and predict the genre of the rest.

    Rows with no in-vocabulary words get the most frequent genre. The model is a DataFrame of counts
    by word and genre, so it scales to any number of either.
    """
    text = F.lower(F.upper(F.concat_ws(" ", "overview", "tagline")))
    # Append an empty-string token to every row; its counts per genre give the class priors.
    words = F.array_append(
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)), ""
    )
    df = catalog.withColumn(
        "genre", F.nullif(extract_first_entry_name("genres"), F.lit(""))
    )
    is_training = F.isnotnull("genre") & ~is_held_out("id")
    df = checkpoint_dataframe(
        df.select("line_no", "genre", is_training.alias("trains"), words.alias("words"))
    )
    train_df = df.filter("trains")
    inference_df = df.filter("NOT trains")

    counts = checkpoint_dataframe(
        train_df.select("genre", F.explode("words").alias("word"))
        .groupBy("word", "genre")
        .count()
    )
    weight_expr = f"bigint({_FIXED_POINT_SCALE} * IF(word = '', ln(count), ln(1 + count / {SMOOTHING}D))) AS gain"
    word_weights = counts.groupBy("word").agg(
        F.expr(
            f"collect_list(struct(genre AS predicted_genre, {weight_expr})) AS gains"
        )
    )
    word_weights, vocab_metrics = checkpoint_with_metrics(
        word_weights, size=F.count_if(F.col("word") != "")
    )
    # Per-genre log normaliser, subtracted for every in-vocabulary word whether or not it occurs in the genre.
    normaliser_expr = f"bigint({_FIXED_POINT_SCALE} * ln(sum(IF(word = '', 0, count)) / {SMOOTHING}D + {max(vocab_metrics['size'], 1)})) AS cost"
    normalisers = counts.groupBy(F.expr("genre AS predicted_genre")).agg(
        F.expr(normaliser_expr)
    )

    matched_words = join_many_to_one(
        inference_df.select("line_no", F.explode("words").alias("word")),
        word_weights,
        "word",
        "line_no",
    )
    doc_lengths = matched_words.groupBy("line_no").agg(
        F.expr("count(1) - 1 AS known_words")
    )
    doc_weights = matched_words.select("line_no", F.inline("gains")).groupBy(
        "line_no", "predicted_genre"
    )
    doc_weights = checkpoint_dataframe(
        doc_weights.agg(F.expr("sum(gain) AS gain")).join(doc_lengths, "line_no")
    )
    scored = join_many_to_one(doc_weights, normalisers, "predicted_genre", "line_no")
    predictions = deduplicate_keep_first(
        scored, ["line_no"], [F.expr("known_words * cost - gain"), "predicted_genre"]
    )
    return inference_df.join(predictions, "line_no", "left").select(
        "line_no", "genre", "predicted_genre"
    )
