import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.maxent import score_texts, train_maxent
from reelmill.llm.queries import language_model_scores
from reelmill.llm.tokens import Tokens
from tests.llm.corpora import (
    ascii_lower,
    documents,
    is_held_out,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), "\n"]


def compute_unigram_scores(rows, train_rows):
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )


def test_base_scores_are_exact_and_probabilities_sum_to_one(spark):
    train_rows = [*((i, generate_text(i, 200)) for i in range(40)), *edge_case_rows()]
    rows = [*train_rows, (100, "KAKA kaka unheard SÄKA")]
    model = train_maxent(documents(spark, train_rows))
    scored_df = score_texts(documents(spark, rows), model, head_keys=50)
    assert_same_rows(
        scored_df.drop("score"), list(compute_unigram_scores(rows, train_rows))
    )

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    oov_words = [f"new{i:04}{chr(0x100 + i % 97)}" for i in range(9_000)]
    oov_word_by_slot = dict(
        zip(model.softmaxes.slots_of(Tokens.of(pa.array(oov_words))), oov_words)
    )
    words = [*counts, *oov_word_by_slot.values()]
    token_ids = np.array([(0, 1, i) for i in range(len(words))]).ravel()
    gains = model.softmaxes.gains(
        Tokens(pa.array(words), token_ids, np.arange(0, len(token_ids) + 1, 3))
    )[2::3]
    assert sum(
        10**gain * (counts[word] + 0.5) for word, gain in zip(words, gains)
    ) == pytest.approx(1, abs=1e-4)


def test_skip_gram_features_capture_non_adjacent_dependencies(spark):
    rng = random.Random(0)
    trigrams = (
        f"open{pair_id} any{rng.randrange(300)} close{pair_id}"
        for pair_id in iter(lambda: rng.randrange(8), None)
    )
    model = train_maxent(
        documents(
            spark,
            [(n, " ".join(next(trigrams) for _ in range(60))) for n in range(200)],
        )
    )
    test_df = documents(
        spark, [(0, "open1 unheard close1"), (1, "open1 unheard close2")]
    )
    matched, mismatched = sorted(score_texts(test_df, model).collect())
    assert matched.score > mismatched.score + 0.5


def test_rare_words_with_same_suffix_are_distinct_contexts(spark):
    rng = random.Random(1)
    common_words = [f"word{i}" for i in range(600)]
    texts = [" ".join(rng.sample(common_words, len(common_words))) for _ in range(50)]
    texts += [
        f"{rng.choice(common_words)} {bigram}"
        for bigram in ("sailing word1", "baking word2")
        for _ in range(40)
    ]
    model = train_maxent(documents(spark, list(enumerate(texts))))
    assert (
        len(set(model.softmaxes.slots_of(Tokens.of(pa.array(["sailing baking"]))))) == 1
    )
    matched, mismatched = sorted(
        score_texts(
            documents(spark, [(0, "sailing word1"), (1, "baking word1")]), model
        ).collect()
    )
    assert matched.score > mismatched.score + 0.5


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_source):
    rows = read_rows(sample_source, "documents", "doc_id", "text")
    train_rows = [row for row in rows if not is_held_out(row[0], 5)]
    scored_rows = language_model_scores(spark, sample_source).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored_rows],
        list(compute_unigram_scores(rows, train_rows)),
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert all(
        row.held_out == is_held_out(row.doc_id, 5) and row.score < 0
        for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_maxent(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
