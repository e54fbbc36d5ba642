from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmill.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from reelmill.llm.queries import source_mix
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, physical_plan


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * size_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tmp_path):
    sources = ["web"] * 6 + ["Web", "é", "😀", "￿", None]
    rows = [
        (n, generate_text(n, 5 + n % 90), "en", sources[n % len(sources)])
        for n in range(1_500)
    ] + edge_case_rows()
    result = source_mix(spark, write_corpus(tmp_path, rows))
    assert result.dtypes[:5] == [
        ("doc_id", "bigint"),
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    mixed_rows, sizes = result.collect(), Counter()
    assert_same_rows(
        [row[:2] for row in mixed_rows],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in mixed_rows:
        sizes[row.source] += row.size
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        min_copies = int(target // max(sizes[source], 1))
        assert {row.copies for row in source_rows} <= {
            min_copies,
            min(min_copies + 1, 2),
        }


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = documents(spark, [(doc_id, None) for doc_id in range(3_000)])
    weights = create_df(spark, "source string, weight double", [("web", 1.0)])
    priority = F.expr("CASE doc_id % 3 WHEN 0 THEN 1 WHEN 1 THEN 4 ELSE 64 END")
    mixed_df = mix_sources(docs, weights, volume=1.5, size=F.lit(1), priority=priority)
    assert "Python" not in physical_plan(
        mixed_df
    ) and "MapInArrow" not in physical_plan(mixed_df)

    second_copies = explode_copies(mixed_df).filter("copy = 2").collect()
    counts_by_tier = Counter(row.doc_id % 3 for row in second_copies)
    assert len(second_copies) == 1_500 and counts_by_tier[2] == 1_000
    assert counts_by_tier[0] == pytest.approx(100, abs=30)
    assert {(row.doc_key, row["a.b`c"], row.size) for row in second_copies} == {
        ("extra", "extra", 1)
    }

    rerun_df = mix_sources(
        docs.repartition(5), weights, volume=1.5, size=F.lit(1), priority=priority
    )
    assert_same_rows(
        rerun_df.filter("copies = 2").select("doc_id"),
        [(row.doc_id,) for row in second_copies],
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []
