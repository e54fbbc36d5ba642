import random
from collections import Counter

import pytest

from reelmill.llm import jaccard_join
from reelmill.llm.chosen_path import estimate_recall_per_run
from reelmill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def cluster_by_brute_force(rows):
    tokenized_docs = [split_words((row[1] or "").lower()) for row in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized_docs
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        yield row[0], min(
            {rows[node][0] for node in visited} - {None}, default=None
        ), len(neighbors[i])


def corpus():
    chain_words = generate_text("chain", 400).split()
    boilerplate = generate_text("boilerplate", 40)
    texts = [
        apply_random_edits(generate_text("crowd", 120), i % 4, i) for i in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [f"{boilerplate} {generate_text(i // 2, 40)} {i}" for i in range(120)]
    # The first two texts have four and five shingles, so their Jaccard similarity is exactly at the threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i", "A  b\nc", "a b c", "a b"]
    return [
        *enumerate(texts),
        (None, texts[0]),
        (-1, apply_random_edits(generate_text("long", 60_000), 50, 0)),
        *edge_case_rows(),
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    result_df = cluster_near_duplicates(documents(spark, corpus()))
    assert_same_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        list(cluster_by_brute_force(corpus())),
    )


def test_oversized_buckets_and_large_groups_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 16)
    result_df = cluster_near_duplicates(documents(spark, corpus()), bucket_limit=30)
    assert_same_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        list(cluster_by_brute_force(corpus())),
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 100)),
        (2, apply_random_edits(generate_text(1, 100), 1, 0)),
        (None, generate_text(1, 100)),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 9001, 9002, 9003, 9004, 9005, 9005, None, None]
    )


def test_recall_per_run_decreases_slowly_with_depth():
    assert estimate_recall_per_run(0.8, 1) == pytest.approx(
        0.75 * 0.8 + 0.25 * (1 - 0.2**2)
    )
    assert (
        estimate_recall_per_run(0.8, 20) > 0.2
        and estimate_recall_per_run(0.5, 1) == 0.75
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
