"""Corpus table schemas and helpers for running NumPy and Arrow code over the tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Bytes of text a task processes at once. The derived arrays use a few dozen times as much memory.
CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read `<source_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{source_dir}/{table_name}.parquet"
    )


def doc_key() -> Column:
    """Return a non-null hash key that identifies a document even when IDs are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def select_texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` plus `text`, coerced to valid UTF-8 with nulls replaced by empty strings."""
    return docs.select(
        *columns, F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )


def select_keyed_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id` and `doc_key`, followed by the same columns as `select_texts`."""
    return select_texts(docs, "doc_id", doc_key().alias("doc_key"), *columns)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `doc_key` is not in `excluded_keys`."""
    keyed_docs = docs.select(F.struct("*").alias("row"), doc_key().alias("doc_key"))
    return keyed_docs.join(
        excluded_keys.select("doc_key"), "doc_key", "left_anti"
    ).select("row.*")


def hash_sample(df: DataFrame, max_rows: int, *keys: str | Column) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `keys`, so the result is stable across reruns and task retries.

    `df` is counted first so that tasks can prefilter it and together emit little more than the sample.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) / 2**53
    return (
        df.where(hash_fraction * df.count() < 2 * max_rows + 20)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about `CHUNK_BYTES` of `text`, if that column is present."""
    for batch in batches:
        if "text" not in batch.schema.names:
            yield batch
            continue
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow`, setting the session's batch size limit to `2 * CHUNK_BYTES` if it is unset.

    Spark's default is 64 MB, and every task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def annotate(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `keep` columns followed by the `schema` columns, which `func` computes per chunk."""
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pydict(
                {**{name: chunk[name] for name in keep}, **func(chunk)}, arrow_schema
            )

    return map_batches(df, annotate_batches, output_schema)
