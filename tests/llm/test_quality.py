"""The low-quality texts in these tests are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from reelmill.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_perplexities,
    train_kneser_ney,
)
from reelmill.llm.quality import classify_quality
from reelmill.llm.queries import quality_verdicts
from reelmill.runtime import estimate_size_bytes
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df, measured_work


def extract_ngrams(text, order):
    word_tokens = [
        (word, run_index)
        for word, run in groupby(split_words(text))
        for run_index, _ in enumerate(run)
    ]
    tokens = ["pad"] * (order - 2) + ["begin", *word_tokens, "end"]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def fit_reference_model(texts, order):
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
    counts_by_context = defaultdict(dict)
    for ngram in ngram_counts:
        use_raw_count = len(ngram) == order or ngram[0] in ("pad", "begin")
        counts_by_context[ngram[:-1]][ngram[-1]] = (
            ngram_counts[ngram] if use_raw_count else continuation_counts[ngram]
        )
    discounts = []
    for length in range(order):
        n = Counter(
            count
            for context, counts in counts_by_context.items()
            if len(context) == length
            for count in counts.values()
        )
        estimated = [0]
        if n[3] and n[4]:
            estimated = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
        discounts.append(
            [0, *(estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS)]
        )
    totals = {
        context: (
            sum(counts.values()),
            sum(discounts[len(context)][min(count, 3)] for count in counts.values()),
        )
        for context, counts in counts_by_context.items()
    }

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(counts_by_context[()]) + 1)
        )
        if ngram[:-1] not in totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            counts_by_context[ngram[:-1]].get(ngram[-1], 0),
            totals[ngram[:-1]],
        )
        return (
            count
            - discounts[len(ngram) - 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    return probability


@pytest.mark.parametrize(("order", "head_keys"), [(3, 300), (4, 0)])
def test_scores_match_reference_kneser_ney(spark, order, head_keys):
    train_rows = [
        (doc_id, generate_text(doc_id % 130, 60)) for doc_id in range(150)
    ] + [(150, None), (151, "kaka kaka kaka")]
    eval_rows = [
        *train_rows[::20],
        (200, generate_text(200, 80) + " unheard of"),
        *edge_case_rows(),
    ]
    probability = fit_reference_model([text for _, text in train_rows], order)
    expected = [
        (
            row[0],
            len(split_words(row[1])) + 1,
            math.fsum(
                math.log10(probability(ngram))
                for ngram in extract_ngrams(row[1], order)
            ),
        )
        for row in eval_rows
    ]
    result = compute_perplexities(
        documents(spark, eval_rows),
        train_kneser_ney(documents(spark, train_rows), order),
        head_keys=head_keys,
    )
    assert_same_rows(result.select("doc_id", "n_tokens", "log10_probability"), expected)


def test_filters_low_quality_documents_with_per_language_thresholds(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(200)]
    unknown_language_rows = [
        (doc_id, generate_text(doc_id, 80).upper(), "xx", "web")
        for doc_id in range(200, 230)
    ]
    low_quality_rows = [
        (300, "kaka " * 80),
        (301, generate_text(301, 80).replace(" ", "!! ")),
        (302, generate_text(302, 80).replace(" ", " | ")),
    ]
    trusted_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in (*range(200), 5, None)]
    )
    rows = classify_quality(
        documents(
            spark,
            clean_rows + unknown_language_rows + low_quality_rows + edge_case_rows(),
        ),
        trusted_df,
        quantile=1,
    ).collect()
    retained_ids = {row.doc_id for row in rows if row.kept}
    assert len(rows) == 233 + len(edge_case_rows())
    assert retained_ids >= {*range(230), 9004} and not retained_ids & {
        300,
        301,
        302,
        9001,
        9002,
        9003,
    }
    assert {row.bucket for row in rows} == {"head", "middle", "tail"}


def test_filters_low_quality_documents_in_sparsely_labelled_languages(spark):
    def generate_mostly_oov_text(seed):
        return f"{generate_text(seed, 15)} {generate_text(-seed, 85).upper()}"

    cases_by_lang = {
        "en": ([generate_text(n, 20 + n) for n in range(200)], 200, 3),
        "distant": ([generate_mostly_oov_text(n) for n in range(200, 230)], 0, 3),
        "mostly junk": ([generate_text(n, 80) for n in range(300, 309)], 9, 30),
        None: ([generate_text(n, 80) for n in range(400, 420)], 0, 3),
        "unknown": (
            [generate_text(n, 10 * (n - 499)).upper() for n in range(500, 530)],
            0,
            0,
        ),
    }
    rows, clean_ids, trusted_rows = [], set(), []
    for lang, (clean_texts, num_labelled, num_low_quality) in cases_by_lang.items():
        first_id = len(rows)
        low_quality_texts = [
            generate_text(first_id + n, 80).replace(" ", "$$$ ")
            for n in range(num_low_quality)
        ]
        rows += [
            (doc_id, text, lang, "web")
            for doc_id, text in enumerate(
                clean_texts + low_quality_texts, start=first_id
            )
        ]
        clean_ids.update(range(first_id, first_id + len(clean_texts)))
        trusted_rows += [(first_id + n,) for n in range(num_labelled)]
    predictions = classify_quality(
        documents(spark, rows), create_df(spark, "doc_id bigint", trusted_rows)
    ).collect()
    assert {row.doc_id for row in predictions if row.kept} == clean_ids


def test_predictions_agree_with_labels(spark, sample_source):
    labels = dict(read_rows(sample_source, "labels", "doc_id", "quality"))
    confusion = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in quality_verdicts(spark, sample_source).collect()
    )
    assert (
        confusion[1, True] >= 30 * confusion[1, False]
        and confusion[0, False] >= 10 * confusion[0, True]
    )


def test_empty_input_returns_no_predictions(spark):
    assert (
        classify_quality(
            documents(spark, []), create_df(spark, "doc_id bigint", [])
        ).collect()
        == []
    )


def test_trains_on_full_training_split_of_large_trusted_set(spark):
    docs = documents(
        spark, [(doc_id, f"a{doc_id} b{doc_id} c{doc_id}") for doc_id in range(5_000)]
    )
    predictions = classify_quality(docs, docs.select("doc_id"))
    rows = predictions.selectExpr(
        "xxhash64(doc_id) < 0 AS trains", "perplexity"
    ).collect()
    train_perplexities, held_out_perplexities = (
        [row.perplexity for row in rows if row.trains == is_train]
        for is_train in (True, False)
    )
    assert len(train_perplexities) > 2_400 and 2 * max(train_perplexities) < min(
        held_out_perplexities
    )


@pytest.mark.parametrize("order", [2, 3])
def test_batched_scores_match_reference_when_a_word_spans_cells(spark, order):
    train_rows = [
        (doc_id, generate_text(doc_id % 50, 30).replace(" ", " the "))
        for doc_id in range(60)
    ]
    eval_rows = [
        *train_rows[::20],
        train_rows[0],
        (200, generate_text(200, 40).replace(" ", " the ", 20)),
        (201, None),
    ]
    probability = fit_reference_model([text for _, text in train_rows], order)
    expected = [
        (
            doc_id,
            len(split_words(text)) + 1,
            math.fsum(
                math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
            ),
        )
        for doc_id, text in eval_rows
    ]
    model = train_kneser_ney(documents(spark, train_rows), order, cell_tokens=500)
    assert model.layout.spans.max() > 1
    docs = documents(spark, eval_rows)
    result = compute_perplexities(
        docs, model, head_keys=50, wave_bytes=estimate_size_bytes(docs)
    )
    assert_same_rows(result.select("doc_id", "n_tokens", "log10_probability"), expected)


def test_ngrams_are_not_shuffled_individually(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id * i**2 % 307}" for i in range(400)))
        for doc_id in range(1, 200)
    ]
    docs = documents(spark, rows)
    with measured_work(spark) as metrics:
        assert len(
            compute_perplexities(docs, train_kneser_ney(docs), head_keys=0).collect()
        ) == len(rows)
    assert metrics["shuffled_rows"] < 400 * len(rows) / 5


def test_scoring_does_not_shuffle_one_row_per_document_and_cell(spark):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(1_000)]
    model = train_kneser_ney(documents(spark, rows[:100]), cell_tokens=400)
    assert model.layout.cells >= 16
    with measured_work(spark) as metrics:
        scores = compute_perplexities(
            documents(spark, rows), model, head_keys=0, wave_bytes=2**64
        ).collect()
    assert 0 < metrics["shuffled_rows"] < 5 * len(rows)
    probability = fit_reference_model([text for _, text in rows[:100]], 3)
    expected = [
        (
            doc_id,
            sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, 3)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.log10_probability) for row in scores], expected)
