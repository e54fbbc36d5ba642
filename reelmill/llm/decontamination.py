"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and
each candidate pair is then compared word by word at the alignments given by its seed hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.bloom import BloomFilter, build_bloom_filter
from reelmill.llm.corpus import (
    annotate,
    select_keyed_texts,
    select_texts,
    exclude_documents,
)
from reelmill.llm.tokens import (
    Tokens,
    hash_ngrams,
    group_by_text,
    get_text_indices,
    count_remaining_words,
)
from reelmill.runtime import staged

_SEED_SCHEMA = "words array<bigint>, seeds array<bigint>"
_OVERLAP_SCHEMA = "overlap struct<doc_start: int, item_start: int, n_words: int, n_matching: int, item_words: int>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    A shorter item must appear in full, with proportionally fewer substitutions. Items with fewer than
    `min_words` words are ignored because they can match by chance. The masks must detect every
    overlap regardless of where its substitutions fall; otherwise a `ValueError` is raised.
    """

    window: int = 16
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = ("1110111", "1011111", "11111001", "110010111")

    def __post_init__(self) -> None:
        for length in range(self.min_words, self.window + 1):
            seeds = [
                {start + offset for offset in offsets}
                for offsets in self.ones()
                for start in range(length - offsets[-1])
            ]
            for mismatch_positions in combinations(
                range(length), self.allowance(length)
            ):
                if not any(seed.isdisjoint(mismatch_positions) for seed in seeds):
                    raise ValueError(
                        f"The masks miss {length} words with substitutions at {mismatch_positions}"
                    )

    def ones(self) -> list[list[int]]:
        """Return the word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def allowance(self, length: int) -> int:
        """Return the maximum number of substitutions allowed in a window of `length` words."""
        return self.substitutions * length // self.window


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the best overlap for each overlapping pair of document and benchmark item (`item_id`, `text`).

    The output has `doc_id`, `doc_key`, `item_id`, the overlap's zero-based word offsets (`doc_start`,
    `item_start`), its length (`n_words`), its matching word count (`n_matching`) and the item length
    (`item_words`). The best overlap has the most matching words, with ties broken by earliest
    position. Matching ignores case and surrounding punctuation.

    Null and empty texts never match, null IDs are preserved, and duplicate rows count once.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    items = select_texts(
        benchmark, "item_id", F.xxhash64("item_id", "text").alias("item_key")
    ).distinct()
    items = staged(
        annotate(
            items,
            lambda chunk: _extract_seeds(chunk, rule),
            _SEED_SCHEMA,
            keep=["item_id", "item_key"],
        )
    )
    item_seeds = items.select(
        "item_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_filter = build_bloom_filter(item_seeds, "seed", bits_per_key=1_024)

    seeded_docs = annotate(
        select_keyed_texts(docs),
        lambda chunk: _extract_seeds(chunk, rule, seed_filter),
        _SEED_SCHEMA,
        keep=["doc_id", "doc_key"],
    )
    candidate_docs = staged(
        seeded_docs.filter("size(seeds) > 0").dropDuplicates(["doc_key"])
    )
    doc_seeds = candidate_docs.select(
        "doc_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = doc_seeds.join(item_seeds, "seed").select("doc_key", "item_key").distinct()
    pairs = pairs.join(
        items.selectExpr("item_key", "item_id", "words AS item"), "item_key"
    )
    pairs = pairs.join(candidate_docs.drop("seeds"), "doc_key")

    def verify_pairs(chunk: pa.RecordBatch) -> dict:
        word_columns = (
            chunk[name].to_numpy(zero_copy_only=False) for name in ("words", "item")
        )
        return {
            "overlap": [
                _find_best_overlap(doc.view(np.uint64), item.view(np.uint64), rule)
                for doc, item in zip(*word_columns)
            ]
        }

    overlaps = annotate(
        pairs, verify_pairs, _OVERLAP_SCHEMA, keep=["doc_id", "doc_key", "item_id"]
    )
    return overlaps.filter("overlap IS NOT NULL").select(
        "doc_id", "doc_key", "item_id", "overlap.*"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(
        docs, staged(find_contamination(docs, benchmark, rule).select("doc_key"))
    )


def _iter_seeds(
    words: np.ndarray, remaining_counts: np.ndarray, rule: OverlapRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(positions, seeds)` for each mask, skipping positions with too few words remaining."""
    for mask_index, offsets in enumerate(rule.ones()):
        positions = np.flatnonzero(remaining_counts > offsets[-1])
        yield positions, (
            hash_ngrams(words, offsets)[positions] ^ np.uint64(mask_index)
        ).view(np.int64)


def _extract_seeds(
    chunk: pa.RecordBatch, rule: OverlapRule, seed_filter: BloomFilter | None = None
) -> dict:
    """Return each text's seeds, optionally filtered by `seed_filter`, and its word hashes if any seeds remain."""
    tokens = Tokens.of(chunk["text"])
    words = tokens.folded_hashes()
    text_indices = get_text_indices(tokens.bounds)
    hits = []
    for positions, seeds in _iter_seeds(
        words, count_remaining_words(tokens.bounds), rule
    ):
        selected = seed_filter.passing(seeds) if seed_filter else slice(None)
        hits.append((seeds[selected], text_indices[positions[selected]]))
    seeds, seed_text_indices = map(np.concatenate, zip(*hits))
    has_seeds = np.isin(text_indices, seed_text_indices)
    return {
        "words": group_by_text(
            words[has_seeds].view(np.int64), text_indices[has_seeds], len(chunk)
        ),
        "seeds": group_by_text(seeds, seed_text_indices, len(chunk)),
    }


def _find_alignment_offsets(
    doc: np.ndarray, item: np.ndarray, rule: OverlapRule
) -> np.ndarray:
    """Return the offsets of the item relative to the document at which they share a seed."""
    has_hit = np.zeros(len(doc) + len(item), bool)
    seed_iterators = (
        _iter_seeds(words, np.arange(len(words), 0, -1), rule) for words in (doc, item)
    )
    for (_, doc_seeds), (_, item_seeds) in zip(*seed_iterators):
        order = np.argsort(doc_seeds)
        low, high = (
            np.searchsorted(doc_seeds[order], item_seeds, side)
            for side in ("left", "right")
        )
        for position in np.flatnonzero(high > low):
            has_hit[order[low[position] : high[position]] + len(item) - position] = True
    return np.flatnonzero(has_hit) - len(item)


def _find_best_overlap(
    doc: np.ndarray, item: np.ndarray, rule: OverlapRule
) -> tuple[int, ...] | None:
    window = min(rule.window, len(item))
    if window < rule.min_words:
        return None
    kernel, overlaps = np.ones(window), []
    for offset in _find_alignment_offsets(doc, item, rule).tolist():
        item_start = max(0, -offset)
        item_end = min(len(item), len(doc) - offset)
        if item_end - item_start < window:
            continue
        is_match = (
            item[item_start:item_end] == doc[item_start + offset : item_end + offset]
        )
        valid_windows = np.convolve(
            is_match, kernel, "valid"
        ) >= window - rule.allowance(window)
        span_bounds = np.flatnonzero(
            np.diff(np.convolve(valid_windows, kernel) > 0, prepend=False, append=False)
        )
        for start, end in span_bounds.reshape(-1, 2).tolist():
            matches = (
                np.flatnonzero(is_match[start:end]) + item_start + start
            ).tolist()
            overlaps.append(
                (
                    matches[0] + offset,
                    matches[0],
                    matches[-1] - matches[0] + 1,
                    len(matches),
                    len(item),
                )
            )
    return min(overlaps, key=lambda overlap: (-overlap[3], overlap), default=None)
