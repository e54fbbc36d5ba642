import random

import numpy as np
import pytest

from reelmill.llm.decontamination import OverlapRule, decontaminate, find_contamination
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def overlaps(doc, item):
    match_matrix = np.array(doc.split())[:, None] == np.array(item.split())
    window = min(16, match_matrix.shape[1])
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(
            window - match_matrix.shape[0], match_matrix.shape[1] - window + 1
        )
    )
    match_counts = (
        np.convolve(diagonal, np.ones(window), "valid").max()
        for diagonal in diagonals
        if len(diagonal) >= window
    )
    return window >= 8 and max(match_counts, default=0) >= window - 3 * window // 16


@pytest.mark.usefixtures("as_if_large")
def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    items = [
        (i, generate_text(f"item {i}", length))
        for i, length in enumerate([7, 8, 10, 11, 15, 16, 17, 40])
    ]
    rows = []
    for i in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(len(words) // 2)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(
            (
                i,
                " ".join(
                    [generate_text(i, i % 7), *words, generate_text(-i - 1, i % 5)]
                ),
            )
        )
    expected = [
        (doc_id, item_id)
        for doc_id, doc in rows
        for item_id, item in items
        if overlaps(doc, item)
    ]
    assert 100 < len(expected) < 250
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(result_df.select("doc_id", "item_id"), expected)


def test_reports_overlap_positions_and_handles_edge_cases(spark):
    item = "What is the capital of the moon, and who was the first to draw a map of it?"
    contaminated_row = (
        1,
        generate_text("long", 60_000)
        + " what is THE capital of the sun and who was the first to draw a map of it",
    )
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (7, item),
            (7, item),
            (None, generate_text("repeated", 30)),
            (8, None),
            (9, ""),
            (10, "la " * 30),
        ],
    )
    docs_df = documents(spark, [contaminated_row, (2, "la " * 300), *edge_case_rows()])
    expected = [
        (1, 7, 60_000, 0, 18, 17, 18),
        (2, 10, 0, 0, 30, 30, 30),
        (9005, None, 0, 0, 30, 30, 30),
    ]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).drop("doc_key"), expected
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(edge_case_rows()) - 2
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss"):
        OverlapRule(masks=("111111",))


def test_empty_input_returns_no_overlaps(spark):
    assert (
        find_contamination(
            documents(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [(1, None)]), create_df(spark, BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )
