"""A hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for fast maximum entropy training" (2001), and Mikolov et al., "Strategies
for training large scale neural network language models" (2011). A word's probability factors into
P(class) * P(slot | class) * P(word | slot). Frequent words get dedicated slots; other words are
hashed by suffix into shared slots and split the slot's probability by their exact counts.
The first two factors are softmaxes over hashed n-gram and skip-gram features of the preceding words
and their slots, which generalise to rare words. With all weights 0, this is the smoothed unigram model.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task runs gradient
descent on its own partition, and Spark averages the weight updates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate, iter_chunks, map_batches, select_texts
from reelmill.llm.lookup import (
    MAX_HEAD_KEYS,
    HEAD_SUMS_SCHEMA,
    add_tail_sums,
    split_table,
)
from reelmill.llm.tokens import (
    Tokens,
    add_boundary_markers,
    hash_ngrams,
    hash_strings,
    get_text_indices,
)
from reelmill.runtime import estimate_size_bytes, staged

# Number of classes, and number of slots per class.
WIDTH = 32
# Each feature uses the slots or words at these offsets before the target token: bigrams, skip-grams and a trigram.
FEATURES = (
    ("slot", (1,)),
    ("slot", (2,)),
    ("word", (1,)),
    ("word", (2,)),
    ("word", (1, 2)),
)
# Number of leading features also used to predict the slot. The rest are too sparse when crossed with the class.
SLOT_FEATURES = 3
SMOOTHING = 0.5

_NUM_SLOTS = WIDTH * WIDTH
_DEDICATED_SLOTS = _NUM_SLOTS // 2
_CONTEXT_LENGTH = max(max(offsets) for _, offsets in FEATURES)
# Words never contain whitespace, so none can collide with the end-of-text token.
_END_TOKEN = "\n"
_TOKENS_PER_STEP = 1_024
_PAIR_NUMBERS = np.tile(np.arange(WIDTH // 2), _TOKENS_PER_STEP)
_MAX_SCORE = 60
_SHARD_ROWS = 1_024
_MERGE_FAN_IN = 256
# Each task emits an update for all weights, so small partitions are coalesced up to this input size.
_TASK_BYTES = 32 * 2**20
_UPDATE_SCHEMA = "shard int, task int, seen array<float>, change binary"


class SoftmaxFactor(NamedTuple):
    """Softmax terms for each token in the mini-batch `step`.

    `rows` holds the weight row indices, `odds` the unnormalised probabilities, `totals` their
    per-token sums, and `true_cells` the flat indices of the target labels in `odds`.
    """

    step: slice
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    true_cells: np.ndarray


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """Model parameters sent to every task. Their size is independent of the corpus."""

    frequent: pd.Index
    slot_counts: np.ndarray
    weights: np.ndarray

    def slots_of(self, tokens: Tokens) -> np.ndarray:
        """Return the slot of each token."""
        ranks = self.frequent.get_indexer(tokens.keys.view(np.int64))
        return np.where(
            ranks >= 0, ranks, _assign_shared_slots(tokens.vocabulary)
        ).take(tokens.codes)

    def events(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and, per feature, the index of the weight row that scores classes in its context."""
        slots = self.slots_of(tokens)
        history = {
            kind: add_boundary_markers(
                values, tokens.bounds, [_NUM_SLOTS] * _CONTEXT_LENGTH, []
            )[0]
            for kind, values in (
                ("slot", slots.astype(np.uint64)),
                ("word", tokens.hashes()),
            )
        }
        starts = np.flatnonzero(history["slot"] < _NUM_SLOTS) - _CONTEXT_LENGTH
        num_rows = self.weights.shape[1]
        contexts = (
            hash_ngrams(
                history[kind], [_CONTEXT_LENGTH - offset for offset in offsets]
            )[starts]
            for kind, offsets in FEATURES
        )
        return slots, np.array(
            [context.view(np.int64) & (num_rows - 1) for context in contexts]
        )

    def factors(
        self, slots: np.ndarray, class_rows: np.ndarray
    ) -> Iterator[SoftmaxFactor]:
        """Yield two softmaxes per mini-batch: first over the classes, then over the slots of the target class."""
        classes, slot_offsets = np.divmod(slots, WIDTH)
        slot_rows = (class_rows[:SLOT_FEATURES] + classes + 1) & (
            self.weights.shape[1] - 1
        )
        counts = self.slot_counts.reshape(WIDTH, WIDTH)
        class_priors = np.log(
            np.tile(counts.sum(axis=1) / counts.sum(), (WIDTH, 1)), dtype=np.float32
        )
        slot_priors = np.log(
            counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
        )
        ones = np.ones(WIDTH, np.float32)
        row_starts = np.arange(_TOKENS_PER_STEP) * WIDTH
        for start in range(0, len(slots), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            for rows, priors, labels in (
                (class_rows, class_priors, classes),
                (slot_rows, slot_priors, slot_offsets),
            ):
                logits = priors.take(classes[batch], axis=0)
                for feature_weights, row_indices in zip(self.weights, rows[:, batch]):
                    logits += feature_weights.take(row_indices, axis=0)
                exp_logits = np.exp(
                    np.minimum(logits, _MAX_SCORE, out=logits), out=logits
                )
                yield SoftmaxFactor(
                    batch,
                    rows[:, batch],
                    exp_logits,
                    exp_logits @ ones,
                    row_starts[: len(exp_logits)] + labels[batch],
                )

    def gains(self, tokens: Tokens) -> np.ndarray:
        """Return log10(P(slot | context) / slot count) for each token."""
        slots, class_rows = self.events(tokens)
        ratios = 1 / self.slot_counts[slots]
        for factor in self.factors(slots, class_rows):
            ratios[factor.step] *= factor.odds.take(factor.true_cells) / factor.totals
        return np.log10(ratios)


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: softmax parameters, token `frequency` by `key`, and total and distinct token counts."""

    softmaxes: HierarchicalSoftmax
    counts: DataFrame
    tokens: int
    distinct: int


def train_maxent(
    docs_df: DataFrame,
    num_splits: int = 2,
    hash_bits: int = 15,
    learning_rate: float = 0.5,
) -> MaxEntModel:
    """Train on all texts in `docs_df`, using 2 ** `hash_bits` weight rows per feature.

    Texts are hashed into `num_splits` splits, and weights are averaged across tasks after each split.
    Tokenization splits on ASCII whitespace, lowercases A to Z, and appends an end-of-text token.
    """
    texts_df = select_texts(docs_df)
    partial_counts_df = map_batches(
        texts_df, _count_chunk_tokens, "key bigint, slot bigint, frequency bigint"
    )
    counts_df = staged(
        partial_counts_df.groupBy("key", "slot").agg(
            F.sum("frequency").alias("frequency")
        )
    )
    top_words = counts_df.orderBy(F.desc("frequency"), "key").take(_DEDICATED_SLOTS)
    slot_stats = (
        counts_df.groupBy("slot")
        .agg(F.sum("frequency").alias("tokens"), F.count("*").alias("distinct"))
        .collect()
    )

    # Each shared slot also treats its out-of-vocabulary words as one extra word.
    slot_counts = np.where(np.arange(_NUM_SLOTS) < _DEDICATED_SLOTS, 1e-12, SMOOTHING)
    for slot, num_tokens, num_distinct in slot_stats:
        slot_counts[slot] += num_tokens + SMOOTHING * num_distinct
    for rank, word in enumerate(top_words):
        slot_counts[rank] = word.frequency + SMOOTHING
        slot_counts[word.slot] -= slot_counts[rank]

    weights = np.zeros((len(FEATURES), 2**hash_bits, WIDTH), np.float32)
    softmaxes = HierarchicalSoftmax(
        pd.Index([word.key for word in top_words], dtype=np.int64), slot_counts, weights
    )
    num_tasks = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        min(estimate_size_bytes(docs_df) // _TASK_BYTES, 2**31 - 1),
    )
    for split_index in range(num_splits):
        split_df = select_texts(
            docs_df.where(F.pmod(F.xxhash64("text"), F.lit(num_splits)) == split_index)
        ).coalesce(num_tasks)
        softmaxes = replace(
            softmaxes,
            weights=softmaxes.weights
            + _compute_average_update(split_df, softmaxes, learning_rate),
        )
    return MaxEntModel(
        softmaxes,
        counts_df,
        sum(row.tokens for row in slot_stats),
        sum(row.distinct for row in slot_stats),
    )


def score_texts(
    docs_df: DataFrame,
    model: MaxEntModel,
    keep_columns: Sequence[str] = ("doc_id",),
    head_keys: int = MAX_HEAD_KEYS,
) -> DataFrame:
    """Return `keep_columns`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` for each row.

    `score` is the text's log10 probability under the model, and `base_score` under a unigram model with
    add-0.5 smoothing. A null or empty text has only the end-of-text token. Duplicate rows are
    scored separately, other columns are ignored, and empty input produces an empty result.
    """
    softmaxes = model.softmaxes
    lookup_df = model.counts.withColumn(
        "weight", F.log10(F.col("frequency") / SMOOTHING + 1)
    )
    head, tail_df = split_table(lookup_df, head_keys, filter_tail=False)

    def compute_head_sums(chunk: pa.RecordBatch) -> dict:
        tokens = _tokenize(chunk["text"])
        text_indices = get_text_indices(tokens.bounds)
        gain = np.bincount(text_indices, softmaxes.gains(tokens))
        head_sums = head.sums(tokens.keys, text_indices, len(chunk), tokens.codes)
        return {"n_tokens": np.diff(tokens.bounds), "gain": gain, **head_sums}

    sums_df = annotate(
        select_texts(docs_df, *keep_columns),
        compute_head_sums,
        f"n_tokens bigint, gain double, {HEAD_SUMS_SCHEMA}",
        keep_columns,
    )
    sums_df = add_tail_sums(sums_df, tail_df)
    log_counts = sums_df.weight + sums_df.n_tokens * F.log10(F.lit(SMOOTHING))
    log_total = F.log10(F.lit(model.tokens + SMOOTHING * (model.distinct + 1)))
    scores = (log_counts - sums_df.n_tokens * log_total).alias("base_score"), (
        log_counts + sums_df.gain
    ).alias("score")
    return sums_df.select(
        *keep_columns, "n_tokens", sums_df.found.alias("n_known"), *scores
    )


def _tokenize(texts: pa.Array) -> Tokens:
    words = Tokens.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return Tokens(
        vocabulary,
        *add_boundary_markers(words.codes, words.bounds, [], [len(words.vocabulary)]),
    )


def _assign_shared_slots(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    slots = (
        hash_strings(suffixes.dictionary).view(np.int64)
        % (_NUM_SLOTS - _DEDICATED_SLOTS)
        + _DEDICATED_SLOTS
    )
    return slots[suffixes.indices.to_numpy()]


def _count_chunk_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        keys = tokens.keys.view(np.int64)
        slots = _assign_shared_slots(tokens.vocabulary)
        yield pa.record_batch(
            {"key": keys, "slot": slots, "frequency": np.bincount(tokens.codes)}
        )


def _compute_average_update(
    texts_df: DataFrame, start: HierarchicalSoftmax, learning_rate: float
) -> np.ndarray:
    """Average the per-task updates to each weight row, weighted by how often each task used the row."""
    updates_df = map_batches(
        texts_df,
        lambda batches: _run_sgd_epoch(batches, start, learning_rate),
        _UPDATE_SCHEMA.replace("task int, ", ""),
    )
    updates_df = updates_df.withColumn("task", F.spark_partition_id())
    # Tree aggregation keeps group sizes bounded as the number of tasks grows.
    for level in range(1, 4):
        group = F.floor(F.col("task") / _MERGE_FAN_IN**level).alias("group")
        updates_df = (
            updates_df.select("*", group)
            .groupBy("shard", "group")
            .applyInArrow(_merge_updates, _UPDATE_SCHEMA)
        )
    deltas = np.zeros_like(start.weights).reshape(-1, _SHARD_ROWS * WIDTH)
    for shard, delta_bytes in updates_df.select("shard", "change").collect():
        deltas[shard] = np.frombuffer(delta_bytes, np.float16)
    return deltas.reshape(start.weights.shape)


def _run_sgd_epoch(
    batches: Iterable[pa.RecordBatch], start: HierarchicalSoftmax, learning_rate: float
) -> Iterator[pa.RecordBatch]:
    """Run one epoch of stochastic gradient descent on a task's texts and yield the weight deltas by shard."""
    local_model = replace(start, weights=start.weights.copy())
    usage_counts = np.zeros(start.weights.shape[:2], np.int64)
    for chunk in iter_chunks(batches):
        for _, rows, errors, totals, target_indices in local_model.factors(
            *local_model.events(_tokenize(chunk["text"]))
        ):
            errors.ravel()[target_indices] -= totals
            for feature_weights, counts, row_indices in zip(
                local_model.weights, usage_counts, rows
            ):
                prev_counts = counts.take(row_indices)
                np.add.at(counts, row_indices, 1)
                # Decay each row's learning rate with use, and bound its total step size within a mini-batch.
                step_sizes = (
                    -learning_rate
                    / totals
                    / (
                        np.sqrt(prev_counts + 1)
                        + (counts.take(row_indices) - prev_counts) / 8
                    )
                )
                _scatter_add(
                    feature_weights,
                    row_indices,
                    errors * step_sizes.astype(np.float32)[:, None],
                )
    if usage_counts.any():
        deltas = (
            (local_model.weights - start.weights)
            .astype(np.float16)
            .reshape(-1, _SHARD_ROWS * WIDTH)
        )
        shards = np.arange(len(deltas), dtype=np.int32)
        usage_counts = usage_counts.astype(np.float32).reshape(-1, _SHARD_ROWS)
        yield pa.record_batch(
            {
                "shard": shards,
                "seen": list(usage_counts),
                "change": list(map(bytes, deltas)),
            }
        )


def _scatter_add(
    weights: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to rows of `weights` in place, accumulating over duplicate indices.

    `np.add.at` is only fast on 1-D arrays. Viewing floats as complex numbers adds two at a time.
    """
    flat_indices = (row_indices * (WIDTH // 2)).repeat(WIDTH // 2)
    flat_indices += _PAIR_NUMBERS[: len(flat_indices)]
    np.add.at(
        weights.view(np.complex64).ravel(),
        flat_indices,
        values.view(np.complex64).ravel(),
    )


def _merge_updates(updates: pa.Table) -> pa.Table:
    updates = updates.sort_by("task")
    usage_counts = pc.list_flatten(updates["seen"]).to_numpy().reshape(-1, _SHARD_ROWS)
    deltas = np.frombuffer(b"".join(updates["change"].to_pylist()), np.float16).reshape(
        -1, _SHARD_ROWS, WIDTH
    )
    mean_delta = np.einsum(
        "tr,trw->rw", usage_counts / np.maximum(usage_counts.sum(axis=0), 1), deltas
    ).astype(np.float16)
    key_columns = {name: updates[name][:1] for name in ("shard", "task")}
    return pa.table(
        {
            **key_columns,
            "seen": [usage_counts.sum(axis=0)],
            "change": [mean_delta.tobytes()],
        }
    )
