"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon, seeded with hand-written English word lists, maps words to grammar classes. Labelled
documents extend it with insulting words and stems in their own languages, and calibrate the score.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm import clause_grammar as grammar
from reelmill.llm.chosen_path import EMBEDDING_SCHEMA, embed
from reelmill.llm.corpus import annotate, hash_sample, select_texts
from reelmill.llm.tokens import build_shingle_sets
from reelmill.runtime import staged

# English seed words for each grammar class.
WORD_CLASSES = {
    grammar.INSULT: "asshole bastard bitch clown cretin disgusting dumb dumbass fool halfwit idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless",
    grammar.HARM: "beat choke die hang hurt kill lynch murder punch rape shoot stab strangle torture",
    grammar.INTENT: "deserve deserves going gonna hope i'll must shall should wanna want we'll will",
    grammar.TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    grammar.NEGATION: "ain't aren't can't don't isn't never no nobody not wasn't won't wouldn't",
    grammar.REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.END: "; although but however whereas",
}
STEM_LENGTHS = range(4, 9)

_WORD_TO_CLASS = {
    word: word_class
    for word_class, words in WORD_CLASSES.items()
    for word in words.split()
}
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+[.!?]*[\"”»]?")
_TOKEN_PATTERN = re.compile(r"\w++(?:'\w++)?|[;\"“”„«»]")
_MINHASH_BANDS = 8
_MIN_LOG_RATIO = 6
# Prevents one word from overgeneralising to its stem, e.g. "pathetic" marking "path" as an insult.
_MIN_WORDS_PER_STEM = 3
_MAX_CLAUSE_WEIGHT = 1e6
_EVIDENCE_SMOOTHING = 0.05
_CLAUSES_SCHEMA = "n_words bigint, clauses array<struct<kind: string, start: int, end: int, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `severities` for words and stems (ending in `*`), and the score's logistic regression coefficients.

    The coefficients are the intercept, the log-evidence weight and the log-length weight.
    """

    severities: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (0.0, 2.0, 0.0)

    def entry(self, word: str) -> tuple[str, float]:
        """Return a word's class and severity. Seed insult and harm words have severity 1 unless a higher one was learned."""
        seed_class = _WORD_TO_CLASS.get(word)
        if seed_class and seed_class != grammar.INSULT:
            return seed_class, float(seed_class == grammar.HARM)
        severity = max(
            float(bool(seed_class)),
            *(self.severities.get(form, 0.0) for form in _expand_stems(word)),
        )
        return grammar.INSULT if severity else grammar.WORD, severity


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 20_000,
    max_entries: int = 3_000,
) -> ToxicityModel:
    """Learn up to `max_entries` words and stems from `labels` (`doc_id`, `toxic`) and calibrate the score.

    Trains on at most `max_training_docs` labelled documents, with near-duplicates removed. Null ids and
    labels other than 0 and 1 are ignored, and a text with conflicting labels is treated as toxic.
    Returns the default model unless both classes are present.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = select_texts(docs, "doc_id").join(
        F.broadcast(hash_sample(valid_labels, max_training_docs, "doc_id")), "doc_id"
    )
    examples = staged(
        examples.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    examples = _deduplicate_examples(examples, max_training_docs)
    total_count, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if toxic_count in (0, total_count):
        return ToxicityModel()

    model = ToxicityModel(
        _learn_severities(examples, toxic_count / total_count, max_entries)
    )
    features_df = _with_evidence(examples, model, "toxic").select("toxic", "features")
    train_data = np.array(
        sorted([row.toxic, *row.features] for row in features_df.collect())
    )
    return replace(
        model,
        coefficients=_fit_calibration(
            train_data[:, 1:], train_data[:, 0], np.array(model.coefficients)
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), matched `clauses` and their total weight as `evidence`.

    Each clause has a `kind`, the `start` and `end` offsets of its sentence in code points, and a `weight`:
    its grammar path weight times its maximum word severity. Null or empty text gets no clauses and
    a low score. Duplicate rows are scored separately, extra columns are ignored, and empty input
    returns an empty result.
    """
    features_df = _with_evidence(select_texts(docs, "doc_id"), model, "doc_id")
    logit = sum(
        F.col("features")[i] * coefficient
        for i, coefficient in enumerate(model.coefficients)
    )
    return features_df.select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "evidence", "clauses"
    )


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def _expand_stems(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _with_evidence(
    texts: DataFrame, model: ToxicityModel, passthrough_col: str
) -> DataFrame:
    transducer = grammar.build_abuse_grammar()

    def extract_clauses(batch: pa.RecordBatch) -> dict:
        lookup_entry = cache(model.entry)
        word_counts = []
        matches = []
        for text in batch["text"].to_pylist():
            word_count, clauses = 0, []
            for sentence in _SENTENCE_PATTERN.finditer(text):
                symbols, severities = zip(
                    *map(lookup_entry, _tokenize(sentence[0])), (grammar.END, 0.0)
                )
                word_count += len(symbols) - 1
                # Skip sentences with no insult or harm word, as they cannot match.
                if any(severities):
                    clauses += [
                        (kind, *sentence.span(), weight)
                        for kind, weight in _match_clauses(
                            transducer, symbols, severities
                        )
                    ]
            word_counts.append(word_count)
            matches.append(clauses)
        return {"n_words": word_counts, "clauses": matches}

    annotated = annotate(
        texts, extract_clauses, _CLAUSES_SCHEMA, keep=[passthrough_col]
    )
    annotated = annotated.withColumn(
        "evidence",
        F.expr("aggregate(clauses, 0D, (sum, clause) -> sum + clause.weight)"),
    )
    return annotated.withColumn(
        "features",
        F.expr(
            f"array(1D, ln(evidence + {_EVIDENCE_SMOOTHING}), ln(1 + n_words / 300))"
        ),
    )


def _match_clauses(
    transducer: grammar.Transducer,
    symbols: tuple[str, ...],
    severities: tuple[float, ...],
) -> Iterator[tuple]:
    path_weight, max_severity = 1.0, 0.0
    for (output, weight), severity in zip(transducer.run(symbols), severities):
        path_weight = min(path_weight * weight, _MAX_CLAUSE_WEIGHT)
        max_severity = max(max_severity, severity)
        if output in grammar.ABUSE_KINDS:
            yield output, path_weight * max_severity
        if output in (grammar.END, grammar.TARGETED_END, *grammar.ABUSE_KINDS):
            path_weight, max_severity = 1.0, 0.0


def _deduplicate_examples(examples: DataFrame, limit: int) -> DataFrame:
    """Keep examples with the lowest key in all their MinHash bands, capped at `limit` even with duplicate ids.

    Otherwise, near-duplicates of a toxic document would cause all its rare words to be learned as insults.
    """
    keyed = examples.withColumn("key", F.xxhash64("text"))
    embedded = annotate(
        keyed,
        lambda batch: embed(*build_shingle_sets(batch["text"], 5)),
        EMBEDDING_SCHEMA,
        keep=["key", "toxic"],
    )
    bands = F.array(
        *(
            F.xxhash64(F.lit(band), "toxic", F.slice("tokens", 2 * band + 1, 2))
            for band in range(_MINHASH_BANDS)
        )
    )
    band_min_keys = (
        embedded.select("key", F.explode(bands).alias("band"))
        .groupBy("band")
        .agg(F.min("key").alias("key"))
    )
    deduped_keys = staged(
        band_min_keys.groupBy("key")
        .count()
        .filter(f"count = {_MINHASH_BANDS}")
        .select("key")
    )
    return staged(
        keyed.join(F.broadcast(hash_sample(deduped_keys, limit, "key")), "key")
    )


def _learn_severities(
    examples: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Return severities for the words and stems most associated with toxic documents by a likelihood ratio test."""

    def extract_forms(batch: pa.RecordBatch) -> dict:
        expand_stems = cache(_expand_stems)
        return {
            "forms": [
                set().union(*map(expand_stems, set(_tokenize(text))))
                for text in batch["text"].to_pylist()
            ]
        }

    doc_forms = annotate(examples, extract_forms, "forms array<string>", keep=["toxic"])
    counts = doc_forms.select(F.explode("forms").alias("form"), "toxic").groupBy("form")
    counts = staged(
        counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")).filter(
            "toxic > 0"
        )
    )
    stems = F.array(
        *(
            F.when(F.length("form") >= n, F.expr(f"left(form, {n}) || '*'"))
            for n in STEM_LENGTHS
        )
    )
    words_per_stem = (
        counts.filter("NOT endswith(form, '*')")
        .select(F.explode(stems).alias("form"))
        .groupBy("form")
        .count()
    )

    toxic_count = F.col("toxic")
    clean_count = F.expr("docs - toxic")
    toxic_rate = F.expr("toxic / docs")
    log_ratio = toxic_count * F.log(toxic_rate / base_rate) + F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    significant_forms = counts.filter(
        (log_ratio >= _MIN_LOG_RATIO) & (toxic_rate > base_rate + (1 - base_rate) / 3)
    )
    eligible_forms = significant_forms.join(words_per_stem, "form", "left").filter(
        f"count IS NULL OR count >= {_MIN_WORDS_PER_STEM}"
    )
    return {
        row.form: (row.toxic / (row.docs + 1)) ** 2
        for row in eligible_forms.orderBy(log_ratio.desc(), "form").take(limit)
    }


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression regularised towards `prior`. Updates use a Hessian bound to avoid overshooting."""
    coefficients = prior.copy()
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(prior))
    )
    for _ in range(1_000):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        coefficients += inverse_hessian_bound @ (
            (labels - probabilities) @ features - (coefficients - prior)
        )
    return tuple(coefficients.tolist())
