"""Quality filtering that rejects documents with high perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.kneser_ney import compute_perplexities, train_kneser_ney
from reelmill.operators.skew import fits_broadcast
from reelmill.runtime import staged

# Quantiles are computed from a histogram of log10 perplexity with this many bins per unit.
_NUM_BINS = 1_000
# In a language with little training data, length and noise alone spread clean texts over this many bins.
_MIN_MARGIN = 100
# Minimum sample size for the median to be robust to a single outlier.
_MIN_MEDIAN_DOCS = 3


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.999,
    order: int = 3,
    min_held_out_docs: int = 10,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `lang`, `n_tokens`, `perplexity`, `max_perplexity`, `bucket` and `kept` for each row.

    `trusted` lists the `doc_id` of known-good documents, all of which are used. They are split in half
    by id hash: one half trains a Kneser-Ney model and the other is held out. A document is kept unless
    its perplexity exceeds the held-out `quantile` for its language, so the rejection rate tracks the
    amount of low-quality text. `bucket` is the document's perplexity tercile within its language:
    `head`, `middle` or `tail`.

    For a language with fewer than `min_held_out_docs` held-out documents, the threshold is its median
    plus a margin estimated from the held-out documents of all languages. The median comes from its
    held-out documents or, with fewer than three, from all its non-training texts, most of which must
    then be clean. If a language is entirely out of vocabulary, clean and low-quality texts are
    indistinguishable and both are kept.

    The threshold is inclusive. Texts with no words are rejected. A null `lang` forms its own group,
    a null id is never trusted, and duplicate rows get the same result. Without trusted documents,
    every perplexity is 1. Other columns are ignored, and empty input produces an empty result.
    """
    splits = staged(
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .selectExpr("*", "xxhash64(doc_id) >= 0 AS held_out")
    )
    train_ids = splits.filter("NOT held_out")
    if fits_broadcast(docs.sparkSession, train_ids.count()):
        train_ids = F.broadcast(train_ids)
    train_texts = (
        docs.select("doc_id", "text")
        .join(train_ids, "doc_id")
        .select("text")
        .distinct()
    )
    model = train_kneser_ney(train_texts, order)
    scored = compute_perplexities(docs, model, keep=["lang"])

    level = F.ceil(F.log10("perplexity") * _NUM_BINS)
    scored = staged(scored.join(splits, "doc_id", "left").withColumn("level", level))
    thresholds = _compute_thresholds(
        scored, -model.floor * _NUM_BINS, quantile, min_held_out_docs
    )
    return scored.join(thresholds, F.expr("lang <=> of_lang")).selectExpr(
        "doc_id",
        "doc_key",
        "lang",
        "n_tokens",
        "perplexity",
        f"pow(10, max_level / {_NUM_BINS}) AS max_perplexity",
        "CASE WHEN level <= head_level THEN 'head' WHEN level <= middle_level THEN 'middle' ELSE 'tail' END AS bucket",
        "level <= max_level AND n_tokens > 1 AS kept",
    )


def _compute_thresholds(
    scored: DataFrame, oov_level: float, quantile: float, min_held_out_docs: int
) -> DataFrame:
    """Compute the `max_level` threshold and the `head_level` and `middle_level` terciles per language (`of_lang`).

    A level is a histogram bin index. Perplexity saturates at `oov_level`, the level of out-of-vocabulary
    words, so the less training data a language has, the closer its clean and low-quality texts score.
    Margins are therefore transferred between languages as a fraction of the headroom between the median
    and that level. The fraction defaults to 0.5 when there are too few documents to estimate it.
    """
    histogram = staged(
        scored.groupBy("lang", "level").agg(
            F.count("*").alias("docs"),
            F.count_if("held_out").alias("trusted"),
            F.expr("count_if(held_out IS NOT FALSE AND n_tokens > 1) AS untrained"),
        )
    )
    median = F.when(
        F.sum("trusted") >= _MIN_MEDIAN_DOCS, _histogram_quantile(0.5, "trusted")
    )
    median = median.when(
        F.sum("untrained") > 0, _histogram_quantile(0.5, "untrained")
    ).otherwise(oov_level)
    lang_stats = staged(
        histogram.groupBy(F.col("lang").alias("of_lang")).agg(
            F.when(
                F.sum("trusted") >= min_held_out_docs,
                _histogram_quantile(quantile, "trusted"),
            ).alias("own_level"),
            median.alias("median_level"),
            _histogram_quantile(1 / 3, "docs").alias("head_level"),
            _histogram_quantile(2 / 3, "docs").alias("middle_level"),
        )
    )

    headroom = F.greatest(oov_level - F.col("median_level"), F.lit(_MIN_MARGIN))
    excess = F.col("level") - F.col("median_level")
    relative_excess = F.when(
        excess > _MIN_MARGIN, F.ceil(excess / headroom * _NUM_BINS)
    ).otherwise(0)
    held_out = histogram.filter("trusted > 0").join(
        lang_stats, F.expr("lang <=> of_lang")
    )
    pooled = held_out.groupBy(relative_excess.alias("level")).agg(
        F.sum("trusted").alias("trusted")
    )
    has_enough_docs, level = pooled.agg(
        F.sum("trusted") >= min_held_out_docs, _histogram_quantile(quantile, "trusted")
    ).first()
    margin = F.greatest(
        headroom * (level / _NUM_BINS if has_enough_docs else 0.5), F.lit(_MIN_MARGIN)
    )
    return lang_stats.withColumn(
        "max_level", F.coalesce("own_level", F.ceil(F.col("median_level") + margin))
    )


def _histogram_quantile(quantile: float, count_col: str) -> Column:
    """Return the lowest histogram level at which the cumulative sum of `count_col` reaches `quantile` of its total."""
    bins_expr = f"sort_array(collect_list(struct(level, {count_col} AS rows)))"
    update_expr = "struct(bin.level AS level, so_far.rows + bin.rows AS rows)"
    merge_expr = f"(so_far, bin) -> IF(so_far.rows >= {quantile}D * sum({count_col}), so_far, {update_expr})"
    return F.expr(
        f"aggregate({bins_expr}, struct(0L AS level, 0L AS rows), {merge_expr}).level"
    )
