"""Queries that run each operator with its production settings on the full tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import doc_key, read_corpus
from reelmill.llm.decontamination import find_contamination
from reelmill.llm.jaccard_join import cluster_near_duplicates
from reelmill.llm.licenses import scan_licenses
from reelmill.llm.maxent import score_texts, train_maxent
from reelmill.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from reelmill.llm.neighbours import build_index, search
from reelmill.llm.pii import detect_pii, train_tagger
from reelmill.llm.pii_patterns import BASE_KINDS
from reelmill.llm.quality import classify_quality
from reelmill.llm.substring_dedup import remove_duplicate_units
from reelmill.llm.toxicity import score_toxicity, train_toxicity
from reelmill.runtime import staged

SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the word count `taken` per document for a mix 150% the size of the corpus, with at most two copies of each."""
    docs = read_corpus(spark, source_dir, "documents")
    sizes = staged(
        docs.select(
            "doc_id", "source", word_count().alias("size"), doc_key().alias("doc_key")
        )
    )
    mixed = mix_sources(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        size=F.col("size"),
        identity=F.col("doc_key"),
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, fitting the lexicon and calibration on the labels of two thirds of the documents."""
    docs = read_corpus(spark, source_dir, "documents")
    scored = score_toxicity(
        docs,
        train_toxicity(
            docs, read_corpus(spark, source_dir, "labels").filter(~_is_holdout_fold(3))
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_holdout_fold(3),
        "score",
        predicted,
        "evidence",
        F.size("clauses").alias("n_clauses"),
    )


def deduplicated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with duplicate lines and passages removed, along with the removed spans."""
    return remove_duplicate_units(read_corpus(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    trusted = read_corpus(spark, source_dir, "labels").filter("quality = 1")
    return classify_quality(read_corpus(spark, source_dir, "documents"), trusted).drop(
        "doc_key"
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, with the positions and labels of pinned phrases as the base findings."""
    scanned = scan_licenses(read_corpus(spark, source_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(detections, found -> found.pinned)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus(spark, source_dir, "documents")).drop(
        "doc_key"
    )


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return documents that contain a passage from a benchmark item, with the matched item and position."""
    docs = read_corpus(spark, source_dir, "documents")
    benchmark = read_corpus(spark, source_dir, "benchmark")
    return find_contamination(docs, benchmark).drop("doc_key")


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the regex-matched spans."""
    docs = read_corpus(spark, source_dir, "documents")
    return detect_pii(docs, train_tagger(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a maximum-entropy model trained on 80% of the documents."""
    docs = read_corpus(spark, source_dir, "documents")
    model = train_maxent(docs.filter(~_is_holdout_fold(5)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_holdout_fold(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_holdout_fold(num_folds: int) -> Column:
    """Flag rows in the one fold out of `num_folds` that is held out from training. Null ids are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> 1 AS held_out")


def _format_spans(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
