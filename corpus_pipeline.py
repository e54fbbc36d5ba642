"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes the Spark session, the output of the previous stage and the source table directory.
All stages but the last return the `documents` schema; any other input columns are dropped,
regardless of name. Texts are never truncated, nulls in `doc_id`, `lang`, `source` and `n_chars`
are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import DOCUMENT_COLUMNS, read_corpus, exclude_documents
from reelmill.llm.decontamination import decontaminate
from reelmill.llm.jaccard_join import drop_near_duplicates
from reelmill.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from reelmill.llm.pii import mask_pii, train_tagger
from reelmill.llm.quality import classify_quality
from reelmill.llm.queries import SOURCE_WEIGHTS
from reelmill.runtime import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, such as null and empty texts. Duplicates get the same result."""
    classified = classify_quality(
        docs, read_corpus(spark, sf_dir, "labels").filter("quality = 1")
    )
    return exclude_documents(
        docs.select(*DOCUMENT_COLUMNS),
        staged(classified.filter("NOT kept").select("doc_key")),
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars` for modified texts. No rows are dropped, and null texts stay null."""
    metadata_columns = [name for name in DOCUMENT_COLUMNS if name != "text"]
    masked = mask_pii(docs, train_tagger(docs), keep=metadata_columns)
    return masked.withColumn(
        "n_chars", F.expr("IF(n_masked > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight into one row per `copy`, with its `size` in words. Duplicates get equal copy counts."""
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return explode_copies(mixed).select(*DOCUMENT_COLUMNS, "size", "copy")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
