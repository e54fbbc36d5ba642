"""Line and paragraph deduplication that keeps only the first occurrence of each normalised unit.

A paragraph pasted into the middle of a line has no line breaks to delimit it, so units include
content-defined substrings as well as lines. In each sliding window of word n-grams, the n-gram with
the minimum hash is selected as a unit (Schleimer et al., "Winnowing", 2003).
Every copy of a long passage therefore yields the same fingerprints.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate, select_keyed_texts
from reelmill.llm.tokens import (
    Tokens,
    hash_ngrams,
    group_by_text,
    get_text_indices,
    mix64,
    count_remaining_words,
)
from reelmill.runtime import staged

_UNITS_SCHEMA = (
    "units array<struct<digest: bigint, start: int, end: int, is_line: boolean>>"
)
_RESULT_SCHEMA = "text string, removed array<struct<start: int, end: int>>, removed_chars bigint, longest_removed_words bigint"


def find_duplicate_units(docs: DataFrame, passage_words: int | None = 50) -> DataFrame:
    """Return each occurrence of a unit after the first: `doc_id`, `doc_key`, `start`, `end`, `is_line`, `first_doc_id`.

    Offsets are end-exclusive code point positions in the original text. Comparison ignores case,
    whitespace and punctuation around words. Every line containing a word is a unit, regardless of
    length; blank lines are preserved. Any repeated passage of `passage_words` words contains a unit
    of half that length; pass None to match lines only. Occurrences are ordered by `doc_id` (nulls
    last), then by text hash, then by offset.
    """

    def extract_batch_units(chunk: pa.RecordBatch) -> dict:
        return {"units": _extract_units(chunk["text"], passage_words)}

    annotated = annotate(
        select_keyed_texts(docs),
        extract_batch_units,
        _UNITS_SCHEMA,
        keep=["doc_id", "doc_key"],
    )
    units = staged(annotated.select("doc_id", "doc_key", F.inline("units")))
    # Most digests are unique. Filter them out with a count before the more expensive ranking.
    duplicate_digests = staged(
        units.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = staged(units.join(duplicate_digests.hint("shuffle_hash"), "digest"))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "doc_key", "start", "end")
    first_occurrences = staged(
        candidates.groupBy("digest").agg(F.min(sort_key).alias("first"))
    )
    # In periodic text a duplicate can overlap the first occurrence. Clip it so that the first stays intact.
    clipped_start = F.expr(
        "IF(doc_key = first.doc_key, greatest(start, first.end), start)"
    )
    duplicates = (
        candidates.join(first_occurrences, "digest")
        .withColumn("start", clipped_start)
        .filter("start < end")
    )
    return duplicates.selectExpr(
        "doc_id", "doc_key", "start", "end", "is_line", "first.doc_id AS first_doc_id"
    )


def remove_duplicate_units(
    docs: DataFrame, passage_words: int | None = 50
) -> DataFrame:
    """Remove the spans found by `find_duplicate_units`, returning `doc_id`, `text` and removal details for each row.

    `removed` lists the merged spans as offsets into the original text, `removed_chars` is their total
    length, and `longest_removed_words` is their maximum word count. Lines are removed with their line break.
    Null text becomes an empty string. Rows with the same id and text count as one document and are not
    deduplicated against each other. Other columns are ignored, and empty input produces an empty result.
    """
    duplicates = find_duplicate_units(docs, passage_words)
    spans = staged(
        duplicates.groupBy("doc_key").agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
    )
    return annotate(
        select_keyed_texts(docs).join(spans, "doc_key", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
        keep=["doc_id"],
    )


def _extract_units(texts: pa.Array, passage_words: int | None) -> pa.ListArray:
    tokens = Tokens.of(texts)
    word_hashes = tokens.folded_hashes()
    text_indices = get_text_indices(tokens.bounds)
    # Concatenate all texts, with a line break before and after each one.
    code_points = np.frombuffer(
        "\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = np.cumsum(np.concatenate([[0], pc.utf8_length(texts).to_numpy()]) + 1)
    word_bounds = (
        np.flatnonzero(np.diff((code_points == 32) | (code_points - np.uint32(9) < 5)))
        + 1
    )
    word_starts = word_bounds[::2]
    word_ends = word_bounds[1::2]

    newlines = np.flatnonzero(code_points == 10)
    line_bounds = np.searchsorted(word_starts, newlines)
    positional_hashes = mix64(
        word_hashes + count_remaining_words(line_bounds).astype(np.uint64)
    )
    line_hashes = np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])[
            line_bounds
        ]
    )
    lines = np.flatnonzero(np.diff(line_bounds))
    units = [
        (
            text_indices[line_bounds[lines]],
            line_hashes[lines],
            newlines[lines] + 1,
            newlines[lines + 1] + 1,
        )
    ]
    if passage_words:
        ngram_size = (passage_words + 1) // 2
        digests = hash_ngrams(word_hashes, range(ngram_size))
        minima = _find_window_minima(
            digests,
            passage_words - ngram_size + 1,
            count_remaining_words(tokens.bounds) >= passage_words,
        )
        units.append(
            (
                text_indices[minima],
                digests[minima],
                word_starts[minima],
                word_ends[minima + ngram_size - 1],
            )
        )

    text_indices, digest, start, end = map(np.concatenate, zip(*units))
    end = np.minimum(end, text_starts[text_indices + 1] - 1)
    fields = {
        "digest": digest.view(np.int64),
        "start": (start - text_starts[text_indices]).astype(np.int32),
        "end": (end - text_starts[text_indices]).astype(np.int32),
        "is_line": np.arange(len(text_indices)) < len(lines),
    }
    return group_by_text(
        pa.record_batch(fields).to_struct_array(), text_indices, len(texts)
    )


def _find_window_minima(
    hashes: np.ndarray, window_size: int, is_window_start: np.ndarray
) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of `window_size` positions."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_size += step
    positions = (minima[is_window_start] & index_mask).view(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    result = {
        "text": [],
        "removed": [],
        "removed_chars": [],
        "longest_removed_words": [],
    }
    for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist()):
        merged = []
        for start, end in sorted(spans or ()):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        offsets = [0, *(offset for span in merged for offset in span), len(text)]
        result["text"].append(
            "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
        result["removed"].append(merged)
        result["removed_chars"].append(sum(end - start for start, end in merged))
        result["longest_removed_words"].append(
            max((len(text[start:end].split()) for start, end in merged), default=0)
        )
    return result
