"""Vectorised tokenisation and n-gram hashing for batches of texts, using flat arrays."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PUNCTUATION = string.punctuation + "‘’‚“”„«»‹›¡¿…–—"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Texts tokenised on ASCII whitespace. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise `texts`, which must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        bounds = np.concatenate([[0], np.cumsum(is_word)])[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @cached_property
    def keys(self) -> np.ndarray:
        """The hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.keys.take(self.codes)

    def folded_hashes(self) -> np.ndarray:
        """Return the hash of each word, ignoring case and surrounding punctuation."""
        normalised = pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)
        return hash_strings(
            pc.if_else(pc.equal(normalised, ""), self.vocabulary, normalised)
        )[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so that every input bit affects all output bits."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_ngrams(word_hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the words at the given `offsets` from each position, zero-padding past the end of the array."""
    ngram_hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes[: len(word_hashes[offset:])] += word_hashes[offset:]
    return mix64(ngram_hashes)


def get_text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each position belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """Count the words from each position (inclusive) to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def add_boundary_markers(
    values: np.ndarray, bounds: np.ndarray, prefix: Sequence[int], suffix: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text's values with `prefix` and `suffix` markers, and return the padded values and bounds."""
    num_markers = len(prefix) + len(suffix)
    padded_bounds = bounds + num_markers * np.arange(len(bounds))
    result = np.empty(padded_bounds[-1], values.dtype)
    result[
        np.arange(len(values)) + num_markers * get_text_indices(bounds) + len(prefix)
    ] = values
    result[padded_bounds[:-1, None] + np.arange(len(prefix))] = prefix
    result[padded_bounds[1:, None] + np.arange(-len(suffix), 0)] = suffix
    return result, padded_bounds


def group_by_text(
    values: np.ndarray | pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group `values` by `text_indices` into one list for each of the `num_texts` texts."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(text_indices, minlength=num_texts))]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(np.argsort(text_indices, kind="stable"))
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the per-text bounds."""
    tokens = Tokens.of(pc.utf8_lower(texts))
    word_hashes = tokens.hashes()
    shingle_sets = [np.zeros(0, np.uint64)]
    shingles = hash_ngrams(word_hashes, range(shingle_words))
    for start, end in zip(tokens.bounds, tokens.bounds[1:]):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], range(shingle_words))[:1]
            )
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return np.concatenate(shingle_sets), np.cumsum(list(map(len, shingle_sets)))
