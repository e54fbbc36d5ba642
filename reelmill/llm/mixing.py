"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Based on Rosén, "On sampling with probability proportional to size" (1997). A source upsampled
1.4 times gets one guaranteed copy of every document. For the remaining 0.4, each document gets
an inclusion probability and a uniform draw, and is ranked by the odds of the draw divided by its
inclusion odds. The sample is a prefix of that ranking. The sample size is fixed in units of `size`:
words by default, or documents if every size is 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.corpus import doc_key
from reelmill.operators.numbering import with_sorted_index
from reelmill.operators.ordering import with_preceding_aggregates
from reelmill.runtime import staged

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")

# Cumulative sums use two levels of rank bins so that no single task holds an entire source.
_RANK_BIN_COUNTS = (2**8, 2**18)


def word_count(text: str | Column = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources_df = docs_df.selectExpr("source IS NULL AS unnamed", "source").distinct()
    indexed_df = with_sorted_index(sources_df, ["unnamed", "source"], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return indexed_df.select(
        "source",
        weights[(F.col("place") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    volume: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    identity: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A budget of `volume` times the corpus size is allocated to sources by `weights_df` (`source`, `weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to the
    other sources. Each source's sampled size is within half a document of its target.

    Inclusion probabilities are proportional to a positive `priority` and capped at 1. The default priority
    is logarithmic in size. Draws are hashes of `identity` (id and text by default), so sampling is
    deterministic, and rows with equal identity and priority are selected or skipped together.
    Null or negative sizes count as 0. A source with zero size or no positive weight gets no copies.
    Input columns that share a name with a result column are replaced; all others are preserved.
    Empty input produces an empty result.
    """
    size = F.greatest(word_count() if size is None else size.cast("long"), F.lit(0))
    priority = F.log2(size + 2) if priority is None else priority
    identity = doc_key() if identity is None else identity
    sampling_columns = [
        _source_key().alias("source_key"),
        size.alias("size"),
        # Quantize to steps of 1/16 on a log2 scale to bound the number of distinct priorities per source.
        F.pow(2, F.coalesce(F.round(F.log2(priority) * 16), F.lit(0)) / 16).alias(
            "priority"
        ),
        (
            (F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 12) + 0.5) / 2**52
        ).alias("draw"),
    ]
    sampling_df = staged(docs_df.select(*sampling_columns))
    plan_df = staged(
        _with_inclusion_scale(
            _allocate_targets(sampling_df, weights_df, volume, max_copies), sampling_df
        )
    )
    plan_df = staged(
        plan_df.join(
            _find_rank_cutoffs(sampling_df.join(plan_df, "source_key")),
            "source_key",
            "left",
        )
    )

    rows_df = docs_df.select(
        F.struct(*_quote_identifiers(docs_df.drop(*_RESULT_COLUMNS).columns)).alias(
            "row"
        ),
        *sampling_columns
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    mixed_df = rows_df.join(plan_df, "source_key").withColumn(
        "copies", F.col("certain") + is_sampled.cast("int")
    )
    return mixed_df.select("row.*", *_RESULT_COLUMNS)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


def _allocate_targets(
    sampling_df: DataFrame, weights_df: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's target size, split into guaranteed full copies (`certain`) and a `remainder` to sample."""
    source_weights_df = weights_df.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sizes_df = sampling_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources_df = staged(
        sizes_df.join(source_weights_df, "source_key", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    )
    max_target = F.col("source_size") * float(max_copies)

    # Water-filling: increase the allocation per unit of weight until no more sources reach their cap.
    unit_share = 0.0
    while True:
        is_capped = F.col("weight") * unit_share >= max_target
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_unit_share = (
            (volume * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else unit_share
        )
        if next_unit_share <= unit_share:
            break
        unit_share = next_unit_share

    targets_df = sources_df.withColumn(
        "target", F.least(max_target, F.col("weight") * unit_share)
    )
    targets_df = targets_df.withColumn(
        "certain", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
    )
    return targets_df.withColumn(
        "remainder", F.expr("target - certain * source_size")
    ).drop("weight")


def _with_inclusion_scale(plan_df: DataFrame, sampling_df: DataFrame) -> DataFrame:
    """Add the `scale` at which probabilities min(1, scale * priority) give an expected sample size of `remainder`.

    Assuming the top n priorities are capped at probability 1 gives a lower bound on the scale for
    each n. The correct n gives the largest bound, so the scale is the maximum.
    """
    priority_sizes_df = sampling_df.groupBy("source_key", "priority").agg(
        F.sum("size").alias("size")
    )
    priority_window = Window.partitionBy("source_key").orderBy("priority")
    running_totals = {
        "uncertain": F.sum("size").over(priority_window),
        "mass": F.sum(F.expr("size * priority")).over(priority_window),
    }
    scale = F.expr(
        "max(try_divide(remainder - (source_size - uncertain), mass)) AS scale"
    )
    return (
        priority_sizes_df.withColumns(running_totals)
        .join(plan_df, "source_key")
        .groupBy(*plan_df.columns)
        .agg(scale)
    )


def _pareto_rank() -> Column:
    """Return the odds ratio Q as Q / (1 + Q), which preserves the sort order and stays finite.

    The rank is 0 when the inclusion probability is 1, and 1 when it is 0.
    """
    probability = F.least(F.lit(1.0), F.col("scale") * F.col("priority"))
    draw = F.col("draw")
    return (
        draw * (1 - probability) / (draw * (1 - probability) + probability * (1 - draw))
    )


def _find_rank_cutoffs(candidates_df: DataFrame) -> DataFrame:
    """Find the rank cutoff for each source that brings the cumulative document size closest to `remainder`."""
    ranked_df = candidates_df.filter("remainder > 0").select(
        "source_key", "remainder", "size", _pareto_rank().alias("rank")
    )
    rank_sizes_df = staged(
        ranked_df.groupBy("source_key", "remainder", "rank").agg(
            F.sum("size").alias("size")
        )
    )
    rank_bins = [F.floor(F.col("rank") * num_bins) for num_bins in _RANK_BIN_COUNTS]
    cumulative_df = with_preceding_aggregates(
        rank_sizes_df, ["source_key"], ["rank"], {"ahead": ("sum", "size")}, rank_bins
    )
    selected_df = cumulative_df.filter("coalesce(ahead, 0) + size / 2 < remainder")
    return selected_df.groupBy("source_key").agg(F.max("rank").alias("last_rank"))
