"""Detect licenses in texts using ordered signature rules.

A rule is evaluated only around occurrences of its keyword, so each text takes one pass over its words
regardless of the number of rules. When detections overlap, the more specific or more reliable one is kept.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import annotate, select_texts
from reelmill.llm.license_rules import PINNED_PHRASES, CONFIDENCE_TIERS

# Maximum number of words a match may extend from its keyword.
MAX_RULE_WORDS = 24

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    (
        ord(chr(code).lower())
        if chr(code) in string.ascii_letters + string.digits
        else 32 if code < 128 else code
    )
    for code in range(256)
)
_DETECTION_FIELDS = "label: string, first_word: bigint, end_word: bigint, confidence: double, pinned: boolean"


@dataclass(frozen=True)
class LicenseRule:
    """A license signature whose `pattern` matches whole, space-separated words that include `keyword`."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


def load_default_rules() -> list[LicenseRule]:
    """Parse the rules defined in `license_rules`, preserving their order."""
    rules = []
    for tier, (table, confidence) in enumerate(CONFIDENCE_TIERS):
        for label, keyword, pattern in (
            line.split(maxsplit=2) for line in table.strip().splitlines()
        ):
            pattern = re.sub(r"<(\d(?: \d)?)>", r"(?:version |v ?)?\1(?: 0)?", pattern)
            rules.append(
                LicenseRule(
                    label,
                    keyword,
                    re.sub(r"\blicense", "licen[sc]e", pattern),
                    -tier,
                    confidence,
                )
            )
    pinned_rules = (
        LicenseRule(label, phrase.split()[-1], phrase, 0, 0.9, pinned=True)
        for phrase, label in PINNED_PHRASES.items()
    )
    return [*rules, *pinned_rules]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, their sorted distinct `labels`, and a `score` for each row.

    Words are runs of digits, ASCII letters and non-ASCII characters. Each detection has a `label`,
    `first_word` and `end_word` (zero-based, end-exclusive), a `confidence` and its rule's `pinned`
    flag. A detection is suppressed by a longer one that contains it or by an overlapping one with higher
    priority. Ties on span and priority go to the earlier rule. Pinned detections are never suppressed
    and never suppress others. The score is the highest confidence, or 0 if there are no detections.

    A null or empty text has no words. Duplicate rows are scanned separately, other columns are ignored,
    and empty input produces an empty result.
    """
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(load_default_rules() if rules is None else rules):
        # Use a lookahead so that overlapping matches are also found.
        rules_by_keyword[rule.keyword.encode()].append(
            (rule_index, rule, re.compile(f" (?=({rule.pattern}) )".encode()))
        )

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        tokenized_texts = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in chunk["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {
            "n_words": list(map(len, tokenized_texts)),
            "detections": [
                _resolve_overlaps(_iter_matches(words, rules_by_keyword))
                for words in tokenized_texts
            ],
        }

    schema = f"n_words bigint, detections array<struct<{_DETECTION_FIELDS}>>"
    return annotate(
        select_texts(docs, "doc_id"), scan_chunk, schema, keep=["doc_id"]
    ).select(
        "*",
        F.expr("sort_array(array_distinct(detections.label)) AS labels"),
        F.expr("coalesce(array_max(detections.confidence), 0D) AS score"),
    )


def _iter_matches(
    words: list[bytes], rules_by_keyword: Mapping[bytes, list]
) -> Iterator[tuple[int, int, int, LicenseRule]]:
    """Yield the start and end word offsets, rule index and rule for every match that contains its keyword."""
    if rules_by_keyword.keys().isdisjoint(words):
        return
    for position in (
        position for position, word in enumerate(words) if word in rules_by_keyword
    ):
        offset = max(position - MAX_RULE_WORDS, 0)
        excerpt = b" ".join([b"", *words[offset : position + MAX_RULE_WORDS], b""])
        for rule_index, rule, pattern in rules_by_keyword[words[position]]:
            for match in pattern.finditer(excerpt):
                start = offset + excerpt.count(b" ", 0, match.start())
                end = start + match[1].count(b" ") + 1
                if start <= position < end:
                    yield start, end, rule_index, rule


def _resolve_overlaps(
    matches: Iterable[tuple[int, int, int, LicenseRule]],
) -> list[tuple]:
    pinned_matches, candidates, max_end = [], [], 0
    for start, end, _, rule in sorted(
        set(matches),
        key=lambda match: (match[0], -match[1], -match[3].priority, match[2]),
    ):
        if rule.pinned:
            pinned_matches.append((start, end, rule))
        elif end > max_end:
            max_end = end
            while (
                candidates
                and candidates[-1][1] > start
                and candidates[-1][2].priority < rule.priority
            ):
                candidates.pop()
            if not (
                candidates
                and candidates[-1][1] > start
                and candidates[-1][2].priority > rule.priority
            ):
                candidates.append((start, end, rule))
    resolved_matches = sorted(candidates + pinned_matches, key=lambda match: match[:2])
    return [
        (rule.label, start, end, rule.confidence, rule.pinned)
        for start, end, rule in resolved_matches
    ]
