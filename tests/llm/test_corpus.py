import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.bloom import build_bloom_filter
from reelmill.llm.corpus import (
    CHUNK_BYTES,
    annotate,
    hash_sample,
    map_batches,
    select_texts,
)


def test_batch_size_is_bounded_without_splitting_texts(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "repeat('x', IF(id = 7, 1500000, 50000)) AS text"
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in sizes_df.collect()) < 4 * CHUNK_BYTES
    lengths_df = annotate(
        texts_df,
        lambda chunk: {"n": pc.binary_length(chunk["text"])},
        "n int",
        keep=["id"],
    )
    assert dict(lengths_df.collect()) == dict.fromkeys(range(200), 50_000) | {
        7: 1_500_000
    }


def test_replaces_invalid_utf8_bytes(spark):
    # The malformed text is synthetic test data.
    assert (
        select_texts(spark.sql("SELECT string(X'61FF62') AS text")).first().text
        == "a�b"
    )


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        hash_sample(spark.range(0, 5_000, 1, num_partitions), 30, "id").collect()
        for num_partitions in (1, 4)
    )
    assert first == second and len(first) == 30


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    matched_indices = build_bloom_filter(keys_df.filter("id < 2000"), "key").passing(
        keys_df.toArrow()["key"].to_numpy()
    )
    assert (
        np.array_equal(matched_indices[:2_000], np.arange(2_000))
        and len(matched_indices) < 2_100
    )
