"""An interpolated modified Kneser-Ney n-gram language model with counts distributed in Spark.

The estimator follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Above the unigram level, all contexts and n-grams that determine a word's probability
share the preceding word, called the pivot. Counts are therefore partitioned into cells by pivot, and a
text is scored by routing each of its n-grams to a single cell and summing the lookup results. Only
counts are stored, since they take far less space than the probabilities derived from them.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import (
    BLOCK_SCHEMA,
    Blocks,
    to_blocks,
    pack_block,
    pack_blocks_by_cell,
    map_cells,
    unpack_matrix,
    unpacked,
)
from reelmill.llm.corpus import (
    iter_chunks,
    doc_key,
    select_keyed_texts,
    map_batches,
    select_texts,
)
from reelmill.llm.gram_counts import GramCounts
from reelmill.llm.lookup import MAX_HEAD_KEYS, HeadTable, split_table
from reelmill.llm.tokens import Tokens, add_boundary_markers, get_text_indices, mix64
from reelmill.runtime import (
    compute_partition_count,
    estimate_size_bytes,
    eager_shuffle_cleanup,
    staged,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
TOKENS_PER_CELL = 750_000
WAVE_BYTES = 16 * 2**20

# Every wave rereads the texts and reshuffles the counts, so the wave count must not grow with the input.
_MAX_WAVES = 6
_BATCH_TOKENS = 400_000
_LOOKUP_BATCH_SIZE = 100_000
_BUCKET_BITS = 16
# The low bits of `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33
_PAD, _BEGIN, _END = mix64(np.arange(1, 4, dtype=np.uint64))
_ROTATION_BITS = 7

# Block kinds: three for training, two for the stored model, and three for scoring.
(
    _GRAMS,
    _SHARED_PAIRS,
    _STATISTICS,
    _CELL_COUNTS,
    _WORD_COUNTS,
    _QUESTIONS,
    _HEAD_SUMS,
    _ANSWERS,
) = range(8)


@dataclass(frozen=True)
class CellLayout:
    """Partition layout that maps each pivot bucket to its `first` cell and the number of cells it `spans`.

    To limit skew, n-grams with a frequent pivot are spread over several cells by the word before the pivot.
    Each longer context stays in one cell; bigram counts are summed across these cells and replicated to each.
    """

    cells: int
    first: np.ndarray
    spans: np.ndarray

    def cell_of(self, ngrams: np.ndarray) -> np.ndarray:
        bucket = _get_bucket(ngrams)
        salt = ngrams[-3] if len(ngrams) > 2 else ngrams[-1]
        return self.first[bucket] + salt.view(np.int64) % self.spans[bucket]

    def is_spread(self, ngrams: np.ndarray) -> np.ndarray:
        return self.spans[_get_bucket(ngrams)] > 1

    def owns(self, cell: int, bigrams: np.ndarray) -> np.ndarray:
        """Return a mask of the bigrams owned by `cell`. A replicated bigram is owned by its first cell."""
        return self.first[_get_bucket(bigrams)] == cell


@dataclass(frozen=True)
class SmoothingParams:
    """The `discounts` for counts of 0, 1, 2 and 3+ by order, the unigram count `total`, and the probability `floor`."""

    discounts: dict[int, np.ndarray]
    total: int
    floor: float


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `counts` holds the blocks each cell needs to score the n-grams that `layout` routes to it."""

    order: int
    layout: CellLayout
    counts: DataFrame
    smoothing: SmoothingParams

    @property
    def floor(self) -> float:
        """The log10 probability of an unseen word."""
        return math.log10(self.smoothing.floor)


def train_kneser_ney(
    docs: DataFrame, order: int = 3, cell_tokens: int = TOKENS_PER_CELL
) -> KneserNeyModel:
    """Train the model on all texts in `docs`. Out-of-vocabulary words share the probability of one extra word.

    Texts are split on ASCII whitespace without normalization, and each gets one end token. A word that
    repeats the previous word becomes a distinct token for each run length; otherwise a text repeating
    one frequent word would be more probable than any prose. No n-grams are pruned.

    `cell_tokens` affects only the execution plan. Each task holds the counts for about that many tokens,
    plus the distinct continuations of a frequent word or bigram.
    """
    texts_df = select_texts(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        layout = _plan_layout(texts_df, order, cell_tokens)
        counts_df = staged(_build_cell_counts(texts_df, order, layout))
        totals_df = staged(
            _aggregate_stats(_compute_partial_stats(counts_df, layout), order, layout)
        )
    word_counts_df, stats_df = (
        totals_df.where(F.col("kind") == kind) for kind in (_WORD_COUNTS, _STATISTICS)
    )
    return KneserNeyModel(
        order,
        layout,
        counts_df.union(word_counts_df),
        _estimate_smoothing(stats_df, order),
    )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    keep: Sequence[str] = (),
    head_keys: int = MAX_HEAD_KEYS,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, the `keep` columns, `n_tokens`, `log10_probability` and `perplexity` per row.

    A null or empty text has only its end token. `head_keys` and `wave_bytes` affect only the execution
    plan: the `head_keys` most frequent n-grams are shipped with every task, and input larger than
    `wave_bytes` is scored in a few sequential waves, each freeing its shuffle files before the next starts.
    `docs` should be materialized, since every wave reads it.
    """
    num_waves = min(estimate_size_bytes(docs) // wave_bytes + 1, _MAX_WAVES)
    texts_df = select_texts(docs, doc_key().alias("doc_key"))
    with eager_shuffle_cleanup(docs.sparkSession):
        head = _build_head(model, head_keys)
        wave_dfs = [
            staged(
                _sum_log_probabilities(
                    texts_df.where(F.pmod("doc_key", num_waves) == wave), model, head
                )
            )
            for wave in range(num_waves)
        ]
    scored_df = select_keyed_texts(docs, *keep).join(
        reduce(DataFrame.union, wave_dfs), "doc_key"
    )
    scored_df = scored_df.select(
        "doc_id", "doc_key", *keep, "n_tokens", "log10_probability"
    )
    return scored_df.withColumn(
        "perplexity", F.expr("pow(10, -log10_probability / n_tokens)")
    )


def _plan_layout(texts_df: DataFrame, order: int, cell_tokens: int) -> CellLayout:
    """Count the tokens per bucket and range-partition the buckets into cells of roughly equal size."""

    def count_bucket_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(2**_BUCKET_BITS, np.int64)
        for chunk in iter_chunks(batches):
            sizes += np.bincount(
                _get_bucket(_extract_ngrams(chunk["text"], order)[0]),
                minlength=len(sizes),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(sizes), "tokens": sizes[sizes > 0]}
        )

    bucket_totals = (
        map_batches(texts_df, count_bucket_tokens, "bucket bigint, tokens bigint")
        .groupBy("bucket")
        .sum("tokens")
        .toArrow()
    )
    token_counts = np.zeros(2**_BUCKET_BITS, np.int64)
    token_counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    num_cells = compute_partition_count(
        texts_df.sparkSession, int(token_counts.sum()), cell_tokens
    )
    cell_size = token_counts.sum() // num_cells + 1
    cell_dtype = np.min_scalar_type(num_cells)
    first_cells = (np.cumsum(token_counts) - token_counts) // cell_size
    spans = np.maximum(token_counts // cell_size, 1)
    return CellLayout(
        num_cells, first_cells.astype(cell_dtype), spans.astype(cell_dtype)
    )


def _compute_partial_counts(
    texts_df: DataFrame, order: int, layout: CellLayout, only_spread: bool = False
) -> DataFrame:
    """Return blocks of highest-order n-grams with their counts, pre-aggregated per batch of texts."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _coalesce_matrices(
            _extract_ngrams(chunk["text"], order)[0] for chunk in iter_chunks(batches)
        ):
            ngram_counts = _count_ngrams(
                ngrams[:, layout.is_spread(ngrams)] if only_spread else ngrams
            )
            yield pack_blocks_by_cell(
                ngram_counts, layout.cell_of(ngram_counts[:-1]), _GRAMS
            )

    return map_batches(texts_df, count_batches, BLOCK_SCHEMA)


def _replicate_bigram_counts(
    texts_df: DataFrame, order: int, layout: CellLayout
) -> DataFrame:
    """Sum the bigram counts of buckets that span several cells and replicate them as blocks to each such cell."""

    def count_bigrams(cell: int, blocks: Blocks) -> Iterator[pa.RecordBatch]:
        bigram_counts = _compute_adjusted_counts(blocks, order, layout)[0]
        bucket = _get_bucket(bigram_counts[:-1])
        columns = np.vstack([layout.first[bucket], layout.spans[bucket], bigram_counts])
        yield pa.record_batch(list(columns.view(np.int64)), column_names)

    column_names = ["first", "spans", "before", "word", "count"]
    ngrams_df = _compute_partial_counts(texts_df, order, layout, only_spread=True)
    partial_counts_df = map_cells(
        ngrams_df,
        layout.cells,
        count_bigrams,
        ", ".join(f"{name} bigint" for name in column_names),
    )
    totals_df = partial_counts_df.groupBy(*column_names[:-1]).agg(
        F.expr("sum(count) AS count")
    )
    return to_blocks(
        totals_df.selectExpr(
            "explode(sequence(first, first + spans - 1)) AS cell", *column_names[2:]
        ),
        _SHARED_PAIRS,
    )


def _build_cell_counts(
    texts_df: DataFrame, order: int, layout: CellLayout
) -> DataFrame:
    """Build one block per cell, holding its partial unigram counts followed by its `GramCounts`."""

    def build_index(cell: int, blocks: Blocks) -> Iterator[pa.RecordBatch]:
        levels = _compute_adjusted_counts(blocks, order, layout)
        lowest_level = levels[0]
        highest_level = levels[-1]
        words = np.concatenate(
            [np.array([_BEGIN, _END]), *lowest_level[:-1], *highest_level[:-3]]
        )
        counts = GramCounts.of(words, levels if order > 1 else [])
        increments = (
            layout.owns(cell, lowest_level[:-1]) if order > 1 else lowest_level[-1]
        )
        partial_counts = np.bincount(
            counts.numbers(lowest_level[-2]), increments, len(counts.words)
        ).astype(np.int64)
        yield pack_block([partial_counts, *counts.to_arrays()], cell, _CELL_COUNTS)

    blocks_df = _compute_partial_counts(texts_df, order, layout)
    if order > 1 and layout.spans.max() > 1:
        blocks_df = blocks_df.union(
            staged(_replicate_bigram_counts(texts_df, order, layout))
        )
    return map_cells(blocks_df, layout.cells, build_index, BLOCK_SCHEMA)


def _compute_adjusted_counts(
    blocks: Blocks, order: int, layout: CellLayout
) -> list[np.ndarray]:
    """Return a cell's n-grams and their counts at each level, from bigrams up to `order`.

    Levels below the highest use continuation counts: the number of distinct preceding words.
    """
    levels = [np.zeros((order + 1, 0), np.uint64)]
    replicated_bigrams = []
    for kind, group in groupby(blocks, itemgetter(0)):
        for rows in _coalesce_matrices(
            (unpack_matrix(arrays) for _, arrays in group), TOKENS_PER_CELL
        ):
            if kind == _SHARED_PAIRS:
                replicated_bigrams.append(rows)
            else:
                combined = np.hstack([levels[0], rows])
                levels[0] = _count_ngrams(combined[:-1], combined[-1])
    for _ in range(order - 2):
        higher_level = levels[0]
        is_text_start = (higher_level[1] == _PAD) | (higher_level[1] == _BEGIN)
        levels.insert(
            0,
            _count_ngrams(
                higher_level[1:-1], np.where(is_text_start, higher_level[-1], 1)
            ),
        )
    if replicated_bigrams:
        levels[0] = np.hstack(
            [levels[0][:, ~layout.is_spread(levels[0][:-1])], *replicated_bigrams]
        )
    return levels


def _compute_partial_stats(cell_counts_df: DataFrame, layout: CellLayout) -> DataFrame:
    """Compute each cell's contribution (`part`) to the global model statistics.

    For `length` 1, `key` is one of the cell's words and the parts sum to its count. For other lengths,
    `key` is a count from 1 to 4 and the parts sum to the number of n-grams with that count.
    """

    def compute_cell_stats(cell: int, blocks: Blocks) -> Iterator[pa.RecordBatch]:
        def make_batch(*columns: int | np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [
                    column.astype(np.int64)
                    for column in np.broadcast_arrays(cell, *columns)
                ],
                column_names,
            )

        partial_counts, *arrays = dict(blocks)[_CELL_COUNTS]
        counts = GramCounts.from_arrays(arrays)
        yield make_batch(1, counts.words, partial_counts)
        for length, level in enumerate(counts.levels, start=2):
            owned_counts = (
                level.counts[layout.owns(cell, counts.spelled(2, slice(None)))]
                if length == 2
                else level.counts
            )
            yield make_batch(
                length,
                np.arange(1, 5),
                np.bincount(np.minimum(owned_counts, 5), minlength=5)[1:5],
            )

    column_names = ["cell", "length", "key", "part"]
    return map_cells(
        cell_counts_df,
        layout.cells,
        compute_cell_stats,
        ", ".join(f"{name} bigint" for name in column_names),
    )


def _aggregate_stats(
    partial_stats_df: DataFrame, order: int, layout: CellLayout
) -> DataFrame:
    """Return two blocks per cell: the global counts of its words in vocabulary order, and its share of the statistics.

    The statistics are the total unigram count and, per n-gram length, the counts of counts up to 4 and above.
    """

    def pack_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            cell, length, key, total, first_cell = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            word_counts = total[length == 1].take(
                np.argsort(key[length == 1].view(np.uint64))
            )
            yield pack_block([word_counts], int(cell[0]), _WORD_COUNTS)
            owned_word_counts = total[
                (cell == first_cell) & (length == 1) & (total > 0)
            ]
            higher_order_mask = (cell == first_cell) & (length > 1)
            counts_of_counts = np.zeros((order + 1, 6), np.int64)
            counts_of_counts[1] = np.bincount(
                np.minimum(owned_word_counts, 5), minlength=6
            )
            counts_of_counts[length[higher_order_mask], key[higher_order_mask]] = total[
                higher_order_mask
            ]
            yield pack_block(
                [owned_word_counts.sum(keepdims=True), counts_of_counts.ravel()],
                int(cell[0]),
                _STATISTICS,
            )

    window = "OVER (PARTITION BY key, length)"
    totals_df = partial_stats_df.selectExpr(
        "int(cell)",
        "length",
        "key",
        f"sum(part) {window} AS whole",
        f"min(cell) {window} AS first",
    )
    return map_batches(
        totals_df.repartitionById(layout.cells, "cell"), pack_stats, BLOCK_SCHEMA
    )


def _estimate_smoothing(stats_df: DataFrame, order: int) -> SmoothingParams:
    total, counts_of_counts = 0, np.zeros((order + 1, 6), np.uint64)
    for block in stats_df.collect():
        cell_total, cell_histogram = map(unpacked, block.arrays)
        total, counts_of_counts = total + int(
            cell_total[0]
        ), counts_of_counts + cell_histogram.reshape(counts_of_counts.shape)
    discounts = {
        length: _estimate_discounts(counts_of_counts[length, 1:5].tolist())
        for length in range(1, order + 1)
    }
    backoff_mass = counts_of_counts[1] @ discounts[1].take(range(6), mode="clip")
    return SmoothingParams(
        discounts,
        total,
        float(backoff_mass / total / (counts_of_counts[1].sum() + 1)) if total else 1.0,
    )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    discounts = FALLBACK_DISCOUNTS
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimated = [
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return np.array([0, *discounts])


def _build_head(model: KneserNeyModel, head_keys: int) -> HeadTable:
    """Precompute the weights of the most frequent n-grams, whose lookups would otherwise skew their cells."""
    order = model.order
    layout = model.layout
    smoothing = model.smoothing

    def score_repeated_ngrams(cell: int, blocks: Blocks) -> Iterator[pa.RecordBatch]:
        scorer = _CellScorer(dict(blocks), smoothing)
        frequencies = (
            scorer.counts.levels[-1].counts if order > 1 else scorer.word_counts
        )
        ngrams = (
            scorer.counts.spelled(order, frequencies > 1)
            if order > 1
            else scorer.counts.words[None, frequencies > 1]
        )
        columns = {
            "key": _hash_ngrams(ngrams).view(np.int64),
            "weight": scorer.weights(ngrams),
            "frequency": frequencies[frequencies > 1],
        }
        yield pa.record_batch(columns).filter(layout.cell_of(ngrams) == cell)

    weights_df = map_cells(
        model.counts,
        layout.cells,
        score_repeated_ngrams,
        "key bigint, weight double, frequency bigint",
    )
    return split_table(staged(weights_df), head_keys, filter_tail=False)[0]


def _sum_log_probabilities(
    texts_df: DataFrame, model: KneserNeyModel, head: HeadTable
) -> DataFrame:
    """Compute `n_tokens` and `log10_probability` for each distinct `doc_key`.

    The larger the model, the more cells contribute to each text. Lookup results are therefore shuffled
    back in blocks by the text's origin partition and accumulated as they arrive, so that only the final
    sum becomes a row.
    """

    def accumulate_scores(
        partition_id: int, blocks: Blocks
    ) -> Iterator[pa.RecordBatch]:
        for kind, group in groupby(blocks, itemgetter(0)):
            if kind == _HEAD_SUMS:
                weights, token_counts, doc_keys, row_ids = np.hstack(
                    list(_unpack_numbered_rows(group))
                )
                totals = weights.view(float)
                row_index = pd.Index(row_ids)
            else:
                for weights, row_ids in _coalesce_matrices(
                    _unpack_numbered_rows(group)
                ):
                    np.add.at(
                        totals, row_index.get_indexer(row_ids), weights.view(float)
                    )
        yield pa.record_batch(
            [
                doc_keys.view(np.int64),
                token_counts.view(np.int64),
                totals + token_counts * floor,
            ],
            column_names,
        )

    column_names = ["doc_key", "n_tokens", "log10_probability"]
    floor = model.floor
    responses_df = _resolve_lookup_requests(
        _build_lookup_requests(texts_df, model, head), model
    )
    sums_df = map_cells(
        responses_df,
        model.layout.cells,
        accumulate_scores,
        "doc_key bigint, n_tokens bigint, log10_probability double",
    )
    # Deduplicate by key: duplicate rows share a key, and each was scored separately.
    return sums_df.groupBy("doc_key").agg(
        *(F.max(name).alias(name) for name in column_names[1:])
    )


def _build_lookup_requests(
    texts_df: DataFrame, model: KneserNeyModel, head: HeadTable
) -> DataFrame:
    """Build blocks of the n-grams missing from `head` and of each text's summed head weights, tagged by row ID."""
    order, layout = model.order, model.layout

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_sums = []

        def probe_head(chunk: pa.RecordBatch) -> np.ndarray:
            ngrams, text_indices = _extract_ngrams(chunk["text"], order)
            doc_keys, row_ids = (
                chunk[name].to_numpy().view(np.uint64) for name in ("doc_key", "number")
            )
            head_indices = head.keys.get_indexer(_hash_ngrams(ngrams).view(np.int64))
            weights = np.bincount(
                text_indices[head_indices >= 0],
                head.weights[head_indices[head_indices >= 0]],
                len(chunk),
            ).astype(float)
            head_sums.append(
                np.stack(
                    [
                        weights.view(np.uint64),
                        np.bincount(text_indices).view(np.uint64),
                        doc_keys,
                        row_ids,
                    ]
                )
            )
            return np.vstack([ngrams, row_ids[text_indices]]).compress(
                head_indices < 0, axis=1
            )

        for requests in _coalesce_matrices(map(probe_head, iter_chunks(batches))):
            sums = np.hstack(head_sums)
            head_sums.clear()
            yield pack_blocks_by_cell(
                requests, layout.cell_of(requests[:-1]), _QUESTIONS, numbered=True
            )
            yield pack_blocks_by_cell(
                sums,
                _get_origin_partition(sums[-1]) % layout.cells,
                _HEAD_SUMS,
                numbered=True,
            )

    # Sort first so that a retried task assigns the same row ID to each text.
    indexed_df = texts_df.sortWithinPartitions("doc_key").withColumn(
        "number", F.monotonically_increasing_id()
    )
    return map_batches(indexed_df, build_requests, BLOCK_SCHEMA)


def _resolve_lookup_requests(
    requests_df: DataFrame, model: KneserNeyModel
) -> DataFrame:
    """Return blocks for each origin partition: its texts' head sums and at most one weight per requested n-gram."""
    smoothing = model.smoothing

    def resolve_requests(cell: int, blocks: Blocks) -> Iterator[pa.RecordBatch]:
        stored = {}
        for kind, group in groupby(blocks, itemgetter(0)):
            if kind == _QUESTIONS:
                scorer = _CellScorer(stored, smoothing) if stored else None
                for rows in _coalesce_matrices(
                    _unpack_numbered_rows(group) if scorer else (), _LOOKUP_BATCH_SIZE
                ):
                    codes, row_ids = pd.factorize(rows[-1])
                    weights = np.bincount(codes, scorer.weights(rows[:-1])).view(
                        np.uint64
                    )
                    yield pack_blocks_by_cell(
                        np.stack([weights, row_ids]),
                        _get_origin_partition(row_ids),
                        _ANSWERS,
                        numbered=True,
                    )
            elif kind == _HEAD_SUMS:
                for rows in _coalesce_matrices(_unpack_numbered_rows(group)):
                    yield pack_blocks_by_cell(
                        rows, _get_origin_partition(rows[-1]), _HEAD_SUMS, numbered=True
                    )
            else:
                stored.update(group)

    return map_cells(
        requests_df.union(model.counts),
        model.layout.cells,
        resolve_requests,
        BLOCK_SCHEMA,
    )


def _unpack_numbered_rows(blocks: Blocks) -> Iterator[np.ndarray]:
    return (unpack_matrix(arrays, numbered=True) for _, arrays in blocks)


def _get_origin_partition(row_ids: np.ndarray) -> np.ndarray:
    """Return the partition in which each row ID was assigned."""
    return (row_ids >> np.uint64(_ROW_BITS)).view(np.int64)


class _CellScorer:
    """Computes n-gram probabilities from a cell's two `stored` model blocks."""

    def __init__(self, stored: dict[int, list[np.ndarray]], smoothing: SmoothingParams):
        self.counts = GramCounts.from_arrays(stored[_CELL_COUNTS][1:])
        self.floor = smoothing.floor
        self.word_counts = stored[_WORD_COUNTS][0].astype(np.int64)
        discounted_counts = self.word_counts - smoothing.discounts[1].take(
            self.word_counts, mode="clip"
        )
        # Append a sentinel entry for index -1, which marks a lookup miss.
        self.words = np.append(discounted_counts, 0) / smoothing.total + smoothing.floor
        begin_id, end_id = self.counts.numbers(np.array([_BEGIN, _END]))
        self.words[begin_id], self.shares = self.words[end_id], []
        for length, level in enumerate(self.counts.levels, start=2):
            context = level.grams // self.counts.stride
            discount = smoothing.discounts[length].take(level.counts, mode="clip")
            backoff_mass = np.bincount(context, discount)
            total = np.bincount(context, level.counts)
            self.shares.append(
                (np.append(level.counts - discount, 0), backoff_mass, total)
            )

    def weights(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to its text's log10 probability, relative to the floor.

        The predicted word may be missing from the cell's vocabulary. The weight therefore combines the factor
        by which the context scales that word's probability with the unigram probability of the pivot, where
        the begin token takes the end token's probability.
        """
        counts = self.counts
        word_ids = self.counts.numbers(ngrams)
        # Search in key order for CPU cache locality.
        sort_order = np.argsort(_get_pivot(word_ids) * counts.stride + word_ids[-3:][0])
        word_ids = word_ids.take(sort_order, axis=1)
        probability = self.words[word_ids[-1]]
        scale = self.words[_get_pivot(word_ids)] / probability / self.floor
        matched, context = np.arange(len(sort_order)), 0
        for level, (discounted_counts, backoff_mass, total), context_word_ids in zip(
            counts.levels, self.shares, word_ids[-2::-1]
        ):
            context = counts.find(level.contexts, context, context_word_ids[matched])
            matched = matched[context >= 0]
            context = context[context >= 0]
            ngram_ids = counts.find(level.grams, context, word_ids[-1][matched])
            # Interpolate the n-gram's discounted estimate with the lower-order probability.
            probability[matched] = (
                discounted_counts[ngram_ids]
                + backoff_mass[context] * probability[matched]
            ) / total[context]
        weights = np.empty(len(sort_order))
        weights[sort_order] = np.log10(probability * scale)
        return weights


def _count_ngrams(ngrams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct n-grams followed by their summed `counts`, or by their frequencies if `counts` is None."""
    codes = pd.factorize(_hash_ngrams(ngrams))[0]
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return np.vstack(
        [
            ngrams.take(first_indices, axis=1),
            np.bincount(codes, counts).astype(np.uint64),
        ]
    )


def _coalesce_matrices(
    matrices: Iterable[np.ndarray], min_rows: int = _BATCH_TOKENS
) -> Iterator[np.ndarray]:
    pending, num_rows = [], 0
    for matrix in matrices:
        pending.append(matrix)
        num_rows += matrix.shape[1]
        if num_rows >= min_rows:
            yield np.hstack(pending)
            pending, num_rows = [], 0
    if pending:
        yield np.hstack(pending)


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and text offsets, with each text left-padded to a full context and given an end token."""
    tokenized = Tokens.of(texts)
    tokens, offsets = add_boundary_markers(
        tokenized.hashes(), tokenized.bounds, ([_PAD] * order + [_BEGIN])[2:], [_END]
    )
    positions = np.arange(len(tokens))
    is_repeat = (tokens == np.roll(tokens, 1)) & (tokens != _END) & (tokens != _PAD)
    run_positions = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    tokens[is_repeat] = mix64(
        tokens[is_repeat] + run_positions[is_repeat].astype(np.uint64)
    )
    return tokens, offsets


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, as one array per n-gram position, and the index of its text."""
    tokens, offsets = _tokenize(texts, order)
    target_positions = np.flatnonzero((tokens != _PAD) & (tokens != _BEGIN))
    return (
        np.stack([tokens[target_positions - lag] for lag in reversed(range(order))]),
        get_text_indices(offsets)[target_positions],
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        lambda key, word: (
            (key << np.uint64(_ROTATION_BITS)) | (key >> np.uint64(64 - _ROTATION_BITS))
        )
        ^ word,
        ngrams,
    )


def _get_pivot(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[-2] if len(ngrams) > 1 else ngrams[-1]


def _get_bucket(ngrams: np.ndarray) -> np.ndarray:
    return (_get_pivot(ngrams) >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
