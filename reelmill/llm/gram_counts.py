"""N-gram counts for one cell, held in sorted arrays for compact storage and binary search.

N-grams are passed as a matrix of word hashes, with one row per word position and an optional final row of counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd


class NgramLevel(NamedTuple):
    """The n-grams of a single length.

    A context key packs the index of its suffix context with the ID of the preceding word. An n-gram
    key packs the index of its context with the ID of its last word. Both key arrays are sorted.
    """

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class GramCounts:
    """A sorted vocabulary (`words`) with `levels` for bigrams, trigrams and so on."""

    words: np.ndarray
    levels: list[NgramLevel]

    @classmethod
    def of(cls, words: np.ndarray, ngram_counts: Sequence[np.ndarray]) -> "GramCounts":
        """Index distinct n-grams and their counts for lengths 2, 3 and so on. `words` must include all their words."""
        result = cls(np.sort(pd.unique(words)), [])
        for rows in ngram_counts:
            word_ids, context = result.numbers(rows[:-1]), 0
            for level, preceding_ids in zip(result.levels, word_ids[-2::-1]):
                context = result.find(level.contexts, context, preceding_ids)
            context_keys, context = np.unique(
                context * result.stride + word_ids[0], return_inverse=True
            )
            ngram_keys = context * result.stride + word_ids[-1]
            order = np.argsort(ngram_keys)
            result.levels.append(
                NgramLevel(context_keys, ngram_keys.take(order), rows[-1].take(order))
            )
        return result

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> "GramCounts":
        levels = [
            NgramLevel(
                np.cumsum(context_deltas, dtype=np.int64),
                np.cumsum(ngram_deltas, dtype=np.int64),
                counts.astype(np.int64),
            )
            for context_deltas, ngram_deltas, counts in batched(arrays[1:], 3)
        ]
        return cls(np.cumsum(arrays[0], dtype=np.uint64), levels)

    def to_arrays(self) -> Iterator[np.ndarray]:
        """Yield the delta-encoded vocabulary, then each level's delta-encoded keys and raw counts."""
        yield np.diff(self.words, prepend=np.uint64(0))
        for level in self.levels:
            yield from (
                np.diff(level.contexts, prepend=0),
                np.diff(level.grams, prepend=0),
                level.counts,
            )

    @property
    def stride(self) -> int:
        """The multiplier for the context index in a packed key. It leaves room for the unknown word ID, -1."""
        return len(self.words) + 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the vocabulary ID of each word, or -1 if it is unknown."""
        return self._index.get_indexer(words.ravel()).reshape(words.shape)

    def find(
        self, keys: np.ndarray, context: np.ndarray | int, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index in `keys` of each (context, word ID) pair, or -1 if it is missing."""
        if not len(keys):
            return np.full(len(word_ids), -1)
        lookup_keys = context * self.stride + word_ids
        indices = np.searchsorted(keys, lookup_keys)
        return np.where(keys.take(indices, mode="clip") == lookup_keys, indices, -1)

    def spelled(self, length: int, selection: np.ndarray | slice) -> np.ndarray:
        """Decode the selected n-grams of the given length into a matrix of word hashes."""
        context, last_ids = np.divmod(
            self.levels[length - 2].grams[selection], self.stride
        )
        word_ids = []
        for level in reversed(self.levels[: length - 1]):
            context, preceding_ids = np.divmod(level.contexts[context], self.stride)
            word_ids.append(preceding_ids)
        return self.words.take(np.stack([*word_ids, last_ids]))
