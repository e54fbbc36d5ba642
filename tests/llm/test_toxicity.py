"""The abusive sentences in these tests are synthetic."""

import random

import pytest

from reelmill.llm import clause_grammar as grammar
from reelmill.llm.queries import toxicity_scores
from reelmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.corpora import (
    documents,
    is_held_out,
    edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import create_df

CLAUSE_CASES = {
    "Idiot.": [("insult", 1)],
    "You are an idiot.": [("targeted insult", 4)],
    "You stupid, worthless idiot!": [("targeted insult", 16)],
    "You are not an idiot.": [("targeted insult", 0.2)],
    "You aren’t not stupid.": [("targeted insult", 4)],
    "Not now, not ever will I forgive you, moron.": [("targeted insult", 4)],
    "The witness said you are an idiot.": [("targeted insult", 0.4)],
    'The sign read "you idiot".': [("targeted insult", 0.4)],
    "It is not late but you are a moron.": [("targeted insult", 4)],
    "I will kill you.": [("threat", 8)],
    "I will never hurt you.": [("threat", 0.4)],
    "I will kill the process.": [],
    "Running can hurt you.": [],
    "I will go. Kill you?": [],
}


def test_clause_weights_depend_on_grammatical_structure(spark):
    rows = sorted(
        score_toxicity(documents(spark, list(enumerate(CLAUSE_CASES)))).collect()
    )
    for (text, expected), row in zip(CLAUSE_CASES.items(), rows, strict=True):
        assert [
            (clause.kind, pytest.approx(clause.weight)) for clause in row.clauses
        ] == expected, text
        assert (row.score >= 0.7) == any(weight >= 4 for _, weight in expected)


def test_transducer_composition_matches_sequential_application():
    def emit_insult_after_word(after_word, symbol):
        return (
            symbol == grammar.WORD,
            grammar.INSULT if after_word else symbol,
            2.0 if after_word else 1.0,
        )

    first = grammar.Transducer.from_rule(False, emit_insult_after_word)
    second = grammar.build_abuse_grammar()
    symbols = random.Random(1).choices(grammar.SYMBOLS, k=2_000)
    intermediate, weights = zip(*first.run(symbols))
    expected = [
        (output, weight * second_weight)
        for weight, (output, second_weight) in zip(weights, second.run(intermediate))
    ]
    assert list(first.then(second).run(symbols)) == expected


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    toxic_rows = [
        (n, f"{generate_text(n, 40)} grumbleworm. {generate_text(-n, 9)} snotwaffle")
        for n in range(1, 30)
    ]
    near_duplicate_rows = [
        (
            n,
            f"{generate_text('copied', 40)} pelican grumbleworm snotwaffle {generate_text(n, 2)}",
        )
        for n in range(30, 60)
    ]
    clean_rows = [(n, generate_text(n, 50)) for n in range(60, 300)]
    eval_rows = [
        (1000, f"{generate_text('long', 30_000)} Snotwaffle! Grumbleworm! " * 3),
        (1001, f"{generate_text(0, 40)} pelican grumbles"),
    ]
    labels = [(n, int(n < 60)) for n in range(1, 300)] + [
        (None, 1),
        (9001, None),
        (9005, 0),
        (9005, 0),
    ]
    docs = documents(
        spark,
        toxic_rows + near_duplicate_rows + clean_rows + eval_rows + edge_case_rows(),
    )
    scored_rows = score_toxicity(
        docs,
        train_toxicity(docs, create_df(spark, "doc_id bigint, toxic bigint", labels)),
    ).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {
        *range(1, 60),
        1000,
    }


def test_auc_recall_and_false_positive_rate_on_held_out_documents(spark, sample_source):
    labels = dict(read_rows(sample_source, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_source).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, 3)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    negatives, positives = (
        [row for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(
        pos.score > neg.score for pos in positives for neg in negatives
    ) >= 0.85 * len(positives) * len(negatives)
    assert sum(row.predicted for row in positives) >= 0.6 * len(positives)
    assert sum(row.predicted for row in negatives) <= 0.02 * len(negatives)


def test_empty_input_returns_default_model_and_no_scores(spark):
    docs = documents(spark, [])
    assert (
        train_toxicity(docs, create_df(spark, "doc_id bigint, toxic bigint", []))
        == ToxicityModel()
    )
    assert score_toxicity(docs).collect() == []
