"""PII detection and masking with a character-level BiLSTM-CRF.

Regex patterns match well-formed values. The tagger, trained on labelled spans and augmented variants
of them, adds what the patterns miss: phone numbers without a country code, grouped card numbers with
typos, and credentials. It processes the full text of every document in overlapping windows.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate, hash_sample, select_texts
from reelmill.llm.pii_patterns import (
    DIGIT_OR_AT_PATTERN,
    PII_KINDS,
    Span,
    base_spans,
    fails_validation,
    sort_spans,
    find_secret_spans,
)
from reelmill.llm.tagger import Weights, decode, fit, init_weights
from reelmill.runtime import staged

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Each character is tagged by the window that gives it at least MARGIN characters of context on both sides.
WINDOW, MARGIN = 288, 24
# A predicted span must be at least this long and contain a digit or "@".
MIN_SPAN_LENGTH = 7

_TRAILING_CHARS = string.punctuation + string.whitespace
_TRAINING_WINDOW = 64
_TRAINING_BATCH = 64
_DECODING_BATCH = 768
# The symbol vocabulary is ASCII, with all digits normalised to "0", plus these two special symbols.
_OTHER, _PADDING = 128, 129
_SYMBOL_TABLE = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(_OTHER + 1)], np.uint8
)
# Number formats used as negative examples: counts, prices, versions, dates and times.
_NON_PII_FORMATS = "# ## #### #.#. ##.## #.##.# #,###,### ####-##-## ##/##/#### ##:## ####-####".split()
_SHORT_NUMBER_PATTERN = re.compile(r"[0-9](?<![0-9].)[0-9]{0,5}(?![0-9])")
_AUGMENTATION_FORMATS = {
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "################",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
        "+# ### ### ####",
        "+###########",
    ),
}


def train_tagger(
    docs: DataFrame,
    spans: str | None = None,
    max_examples: int = 1_500,
    hidden_size: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> Weights | None:
    """Train the tagger on labelled spans (`kind`, `start`, `end`) of `text`, or return None if there are none.

    `spans` names the label column. If it is omitted, labels are generated from the regex patterns.
    Training samples at most `max_examples` excerpts around spans of each of the `PII_KINDS`, plus up to
    twice that many background excerpts. Null and invalid spans are ignored.
    """

    def extract_batch_excerpts(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        if spans:
            to_span = itemgetter("kind", "start", "end")
            labels = (
                [to_span(span) for span in row or () if span]
                for row in batch["spans"].to_pylist()
            )
        else:
            labels = (base_spans(text) + find_secret_spans(text) for text in texts)
        return {"excerpts": list(map(_extract_excerpts, texts, labels))}

    texts = select_texts(docs, *([F.col(spans).alias("spans")] if spans else []))
    annotated = annotate(
        texts,
        extract_batch_excerpts,
        f"excerpts array<struct<kind: string, text: string, spans: {SPANS_TYPE}>>",
    )
    excerpts = staged(annotated.select(F.inline("excerpts")).distinct())

    def sample_excerpts(kind: str) -> list[tuple[str, list[Span]]]:
        sampled = hash_sample(
            excerpts.filter(excerpts.kind == kind), max_examples, "text", "spans"
        )
        return [(row.text, row.spans) for row in sampled.collect()]

    plain_examples, number_examples, *pii_groups = map(
        sample_excerpts, ("plain", "number", *PII_KINDS)
    )
    if not any(pii_groups):
        return None
    groups = [
        group
        for group in (plain_examples, plain_examples, number_examples, *pii_groups)
        if group
    ]
    weights = init_weights(
        _PADDING + 1,
        len(PII_KINDS) + 1,
        hidden_size,
        hidden_size,
        np.random.default_rng(seed),
    )
    return fit(weights, _iter_training_batches(groups, Random(seed)), steps, rate=0.03)


def detect_pii(
    docs: DataFrame, tagger: Weights | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, the regex matches (`base_spans`) and all detected `spans` for each row.

    Spans are (`kind`, `start`, `end`) with end-exclusive code point offsets, sorted by start and kind.
    The tagger adds spans not covered by the base spans; without a tagger, both lists are identical.
    Null or empty text has no spans, and duplicate rows are preserved. Other columns are ignored, and
    empty input produces an empty result.
    """

    def detect_batch_spans(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("base_spans", "spans"),
                _detect_spans(batch["text"].to_pylist(), tagger),
            )
        )

    return annotate(
        select_texts(docs, *keep),
        detect_batch_spans,
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
        keep,
    )


def mask_pii(
    docs: DataFrame, tagger: Weights | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace PII spans with placeholders such as `[EMAIL]`, returning the `keep` columns, `text` and `n_masked`.

    Overlapping spans share one placeholder. Null text stays null; other edge cases match `detect_pii`.
    """

    def mask_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        null_mask = batch["text_is_null"].to_numpy(zero_copy_only=False)
        spans = _detect_spans(texts, tagger)[1]
        return {
            "text": pa.array(list(map(_mask_spans, texts, spans)), mask=null_mask),
            "n_masked": list(map(len, spans)),
        }

    texts = select_texts(docs, *keep, F.isnull("text").alias("text_is_null"))
    return annotate(texts, mask_batch, "text string, n_masked bigint", keep)


def tag_texts(texts: Sequence[str], tagger: Weights) -> list[list[Span]]:
    """Predict spans for each text by decoding windows independently and concatenating their tags, margins excluded."""
    stride = WINDOW - 2 * MARGIN
    # Align each text to a new window, with enough padding that no window contains two texts.
    starts = np.cumsum(
        [0, *(-(-(len(text) + MARGIN) // stride) * stride for text in texts)]
    )
    symbols = np.full(starts[-1] + 2 * MARGIN, _PADDING, np.uint8)
    for start, text in zip(starts + MARGIN, texts):
        symbols[start : start + len(text)] = _encode_symbols(text)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)[::stride]
    batches = np.array_split(windows, -(-len(windows) // _DECODING_BATCH))
    tags = np.concatenate(
        [decode(tagger, batch.T)[MARGIN:-MARGIN].T for batch in batches]
    ).ravel()
    tags[symbols[MARGIN:-MARGIN] == _PADDING] = 0

    spans = [[] for _ in texts]
    boundaries = np.flatnonzero(np.diff(tags, prepend=np.int8(0))).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        if tags[start]:
            text_idx = np.searchsorted(starts, start, side="right") - 1
            spans[text_idx].append(
                (
                    PII_KINDS[tags[start] - 1],
                    int(start - starts[text_idx]),
                    int(end - starts[text_idx]),
                )
            )
    return list(map(_clean_spans, texts, spans))


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _detect_spans(
    texts: Sequence[str], tagger: Weights | None
) -> tuple[list[list[Span]], list[list[Span]]]:
    base = list(map(base_spans, texts))
    return base, (
        list(map(_reconcile_spans, texts, base, tag_texts(texts, tagger)))
        if tagger
        else base
    )


def _clean_spans(text: str, runs: list[Span]) -> list[Span]:
    """Merge adjacent tag runs, strip trailing punctuation and whitespace, and drop implausible spans."""
    merged = []
    for kind, start, end in runs:
        # When adjacent runs have different kinds, use the kind of the longer one.
        if merged and merged[-1][2] == start:
            prev_kind, prev_start, _ = merged.pop()
            kind, start = (
                prev_kind if start - prev_start >= end - start else kind
            ), prev_start
        merged.append((kind, start, end))
    trimmed = (
        (kind, start, start + len(text[start:end].rstrip(_TRAILING_CHARS)))
        for kind, start, end in merged
    )
    return [
        span
        for span in trimmed
        if span[2] - span[1] >= MIN_SPAN_LENGTH
        and DIGIT_OR_AT_PATTERN.search(text, *span[1:])
    ]


def _reconcile_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """Combine the base spans with tagged spans that contain a digit or "@" not already covered.

    The tagger cannot distinguish digits, so validation decides whether bare digits are a card or, say, an order number.
    """
    covered = {pos for _, start, end in base for pos in range(start, end)}
    new_spans = []
    for kind, start, end in tagged:
        is_new = any(
            match.start() not in covered
            for match in DIGIT_OR_AT_PATTERN.finditer(text, start, end)
        )
        if is_new and not fails_validation(text[start:end]):
            new_spans.append((kind, start, end))
    return sort_spans([*base, *new_spans])


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_excerpts(
    text: str, labels: list[Span]
) -> list[tuple[str, str, list[Span]]]:
    """Extract labelled excerpts around each span, one random position and the first short non-PII number."""
    spans = (span for span in labels if None not in span)
    spans = sort_spans(
        span
        for span in spans
        if span[0] in PII_KINDS and 0 <= span[1] < span[2] <= len(text)
    )
    starts = np.array([span[1] for span in spans])
    max_ends = np.maximum.accumulate([span[2] for span in spans])
    random_pos = Random(len(text)).randint(0, len(text))
    excerpts = []
    covered = {pos for _, start, end in spans for pos in range(start, end)}
    numbers = (
        ("number", *match.span())
        for match in _SHORT_NUMBER_PATTERN.finditer(text)
        if match.start() not in covered
    )
    for kind, start, end in [
        ("plain", random_pos, random_pos),
        *islice(numbers, 1),
        *spans,
    ]:
        low, high = max(start - _TRAINING_WINDOW, 0), min(
            end + _TRAINING_WINDOW, len(text)
        )
        candidates = spans[
            np.searchsorted(max_ends, low, side="right") : np.searchsorted(starts, high)
        ]
        clipped = [
            (label, max(left, low) - low, min(right, high) - low)
            for label, left, right in candidates
            if right > low
        ]
        excerpts.append((kind, text[low:high], clipped))
    return excerpts


def _iter_training_batches(
    groups: list[list], rng: Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while True:
        examples = [
            _sample_training_window(*rng.choice(rng.choice(groups)), rng)
            for _ in range(_TRAINING_BATCH)
        ]
        yield tuple(np.array(examples).transpose(1, 2, 0))


def _sample_training_window(
    text: str, spans: Sequence[Span], rng: Random
) -> np.ndarray:
    """Sample a window of symbols and tags from an excerpt, randomly augmenting a span or inserting a non-PII number."""
    tags = np.zeros(len(text), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = PII_KINDS.index(kind) + 1
    insert_pos = text.find(" ", len(text) // 2) + 1
    kind, start, end = rng.choice(spans) if spans else ("", insert_pos, insert_pos)
    if rng.random() < 0.5:
        value = _augment_value(kind, text[start:end], rng)
        tags = np.concatenate(
            [
                tags[:start],
                np.full(len(value), tags[start] if kind else 0, np.uint8),
                tags[end:],
            ]
        )
        text = text[:start] + value + text[end:]
        end = start + len(value)
    # Drop the context on each side with 10% probability, so that the text starts or ends at the span.
    left = start if rng.random() < 0.1 else 0
    right = end if rng.random() < 0.1 else len(text)
    padded = np.zeros((2, len(text) + 2 * _TRAINING_WINDOW), np.uint8)
    padded[0] = _PADDING
    padded[:, _TRAINING_WINDOW + left : _TRAINING_WINDOW + right] = (
        _encode_symbols(text[left:right]),
        tags[left:right],
    )
    offset = rng.randint(*sorted((end, start + _TRAINING_WINDOW)))
    return padded[:, offset : offset + _TRAINING_WINDOW]


def _augment_value(kind: str, value: str, rng: Random) -> str:
    if not kind:
        return rng.choice(_NON_PII_FORMATS).replace("#", "0") + rng.choice(" \n")
    if kind in _AUGMENTATION_FORMATS:
        return rng.choice(_AUGMENTATION_FORMATS[kind]).replace("#", "0")
    if kind == "ip":
        return re.sub("[0-9]+", lambda _: "0" * rng.randint(1, 3), value)
    if kind == "secret":
        return "".join(
            rng.choices(string.ascii_letters + 2 * string.digits, k=len(value))
        )
    return re.sub("[.]?[0-9]+(?=[@.])", "", value)
