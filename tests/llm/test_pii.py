"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from reelmill.llm import tagger
from reelmill.llm.corpus import read_corpus
from reelmill.llm.pii import WINDOW, detect_pii, mask_pii, tag_texts, train_tagger
from reelmill.llm.pii_patterns import base_spans, find_secret_spans
from reelmill.llm.queries import personal_data
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if re.search("[0-9@]", text or "") else ()
        ):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(reversed(digits))
            )
            valid = {
                "email": True,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if (
                max(map(int, match[0].split("."))) <= 255
                if kind == "ip"
                else valid[kind]
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(count):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "é😀",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "10.0.0.0255",
        "256",
        "x",
    ]
    return [
        "".join(random.Random(seed).choices(fragments, k=seed % 12))
        for seed in range(count)
    ]


@pytest.fixture(scope="module")
def trained(spark, sample_source):
    return train_tagger(
        read_corpus(spark, sample_source, "documents").filter("doc_id % 3 > 0")
    )


def test_base_spans_match_reference_patterns():
    assert list(map(base_spans, generate_fuzz_texts(5_000))) == list(
        map(plain_spans, generate_fuzz_texts(5_000))
    )


def test_patterns_avoid_catastrophic_backtracking_on_long_runs():
    assert (
        base_spans(
            "@ " + "a" * 300_000 + " " + "7" * 300_000 + ".1.1 +1" + "(" * 300_000
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in tagger.init_weights(5, 3, 2, 4, rng).items()
    }
    windows = rng.integers(5, size=(7, 3))
    tags = rng.integers(3, size=(7, 3))
    loss, gradients = tagger.loss_and_gradients(weights, windows, tags)
    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = tagger.loss_and_gradients(
            weights | {name: values + delta}, windows, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name


def test_decode_returns_most_probable_path():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in tagger.init_weights(5, 3, 2, 4, rng).items()
    }
    window = rng.integers(5, size=(4, 1))
    losses = {
        path: tagger.loss_and_gradients(weights, window, np.array(path)[:, None])[0]
        for path in np.ndindex(3, 3, 3, 3)
    }
    assert np.exp(-np.array(list(losses.values()))).sum() == pytest.approx(1)
    assert tuple(tagger.decode(weights, window)[:, 0]) == min(losses, key=losses.get)


def test_tagger_precision_and_recall_on_held_out_spans(trained, sample_source):
    texts = [
        text
        for doc_id, text in read_rows(sample_source, "documents", "doc_id", "text")
        if doc_id % 3 == 0
    ]
    expected = {
        (i, span)
        for i, text in enumerate(texts)
        for span in base_spans(text) + find_secret_spans(text)
    }
    predicted = {
        (i, span) for i, spans in enumerate(tag_texts(texts, trained)) for span in spans
    }
    assert len(expected & predicted) >= 0.8 * max(len(expected), len(predicted))


def test_spans_are_detected_across_window_boundaries(trained):
    prefixes = [("the and of " * 60)[-length:] for length in range(1, 2 * WINDOW)]
    predicted = tag_texts(
        [f"{text}+1 (555) 010-9999 and the" for text in prefixes], trained
    )
    assert predicted == [[("phone", len(text), len(text) + 17)] for text in prefixes]


def test_masks_pii_missed_by_patterns_and_preserves_other_text(spark, trained):
    long_text = generate_text("long", 60_000)
    masked_by_input = {
        "call me on (555) 010-9999 in the morning": "call me on [PHONE] in the morning",
        "the card 4111 1111 1111 1112 has a typing error": "the card [CARD] has a typing error",
        f"{long_text} 😀 ada.17@mail.example.com": f"{long_text} 😀 [EMAIL]",
    }
    clean_rows = [
        (20, "Order 1234567812345678 of version 2.0 costs 12.50."),
        *(row[:2] for row in edge_case_rows()),
    ]
    result = mask_pii(
        documents(spark, [*enumerate(masked_by_input), *clean_rows]), trained
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [*enumerate(masked_by_input.values()), *clean_rows],
    )


def test_tagger_learns_new_formats_from_labelled_spans(spark):
    docs = documents(
        spark,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 9)} #K{doc_id:03}-77-Z {generate_text(0, 9)}",
            )
            for doc_id in range(50)
        ],
    )
    valid_span = "named_struct('kind', 'secret', 'start', instr(text, '#') - 1, 'end', instr(text, '#') + 9)"
    invalid_spans = "NULL, named_struct('kind', 'secret', 'start', 5, 'end', int(NULL))"
    model = train_tagger(
        docs.selectExpr("text", f"array({valid_span}, {invalid_spans}) AS marked"),
        "marked",
        steps=150,
    )
    assert tag_texts(["kaka #K999-77-Z loka"], model) == [[("secret", 5, 15)]]


def test_counts_and_digests_match_base_spans(spark, tmp_path):
    rows = [*enumerate(generate_fuzz_texts(200)), *edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        spans = plain_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    result = personal_data(spark, write_corpus(tmp_path, rows)).collect()
    assert_same_rows([row[:6] for row in result], expected)
    spans_by_doc = {row.doc_id: row.spans.split(",") for row in result}
    assert all(
        ":".join(map(str, span)) in spans_by_doc[row[0]]
        for row in rows
        for span in plain_spans(row[1])
    )


def test_empty_input_returns_no_tagger_or_detections(spark):
    docs = documents(spark, [])
    assert train_tagger(docs) is None and detect_pii(docs, None).collect() == []
