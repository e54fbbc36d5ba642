"""The low-quality text, PII and benchmark item in these tests are synthetic."""

from collections import Counter
from functools import partial

import corpus_pipeline
from reelmill.llm import quality
from reelmill.runtime import staged
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import measured_work


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id), "en", "abc"[doc_id % 3])
        for doc_id in range(150)
    ]
    expected_drops = {
        "quality_classifier": (200, generate_text(200, 100).replace(" ", "!! ")),
        "ngram_jaccard_join": (201, rows[100][1] + " kaka"),
        "benchmark_decontamination": (
            202,
            f"{generate_text(202, 200)} {generate_text('item', 20)}",
        ),
    }
    pii_row = (203, f"{generate_text(203, 300)} ada@mail.example.com")
    labels = [(doc_id, 1, 0) for doc_id in range(150)]
    benchmark = [(0, generate_text("item", 20))]
    source = write_corpus(tmp_path, [], labels, benchmark)
    docs = documents(
        spark, [*rows, *expected_drops.values(), pii_row, *edge_case_rows()]
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = staged(stage(spark, docs, source))
        output_rows = docs.collect()
        dropped_ids = input_ids - {row.doc_id for row in output_rows}
        assert docs.columns == DOCUMENT_SCHEMA.names
        assert dropped_ids & set(range(200, 204)) == (
            {expected_drops[name][0]} if name in expected_drops else set()
        )
        assert len(dropped_ids & set(range(150))) <= (name == "quality_classifier")

    (masked_row,) = (row for row in output_rows if row.doc_id == 203)
    assert (
        masked_row.text == f"{generate_text(203, 300)} [EMAIL]"
        and masked_row.n_chars == len(masked_row.text)
    )
    mixed_rows = mix_stage(spark, docs, source).collect()
    assert {row[:5] for row in mixed_rows} <= set(output_rows) and max(
        Counter(row[:5] for row in mixed_rows).values()
    ) == 2


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        mixed_df.columns == [*DOCUMENT_SCHEMA.names, "size", "copy"]
        and mixed_df.collect() == []
    )


def test_quality_stage_shuffle_is_bounded_with_many_model_cells(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        quality, "train_kneser_ney", partial(quality.train_kneser_ney, cell_tokens=250)
    )
    source = write_corpus(tmp_path, [], [(doc_id, 1, 0) for doc_id in range(150)])
    low_quality_row = (1_000, generate_text(1_000, 60).replace(" ", "!! "))
    docs = staged(
        documents(
            spark,
            [
                *((doc_id, generate_text(doc_id, 60)) for doc_id in range(1_000)),
                low_quality_row,
            ],
        )
    )
    with measured_work(spark) as metrics:
        retained_ids = {
            row.doc_id
            for row in corpus_pipeline.keep_good_quality(spark, docs, source).collect()
        }
    assert len(retained_ids) > 900 and low_quality_row[0] not in retained_ids
    assert 0 < metrics["shuffled_rows"] < 15 * 1_000
