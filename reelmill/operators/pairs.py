"""Exact co-occurrence counts (shared members) for item pairs, without shuffling one row per pair.

Items get an index (`place`) in order of size, and the smaller item owns each pair, so popular items
own few pairs. Map tasks count pairs in their members' posting lists and shuffle them, compressed to two
or three bytes each, to the owner's tile. Each tile sums the partial counts and applies the pair filter.

The functions that run in tasks are closures, so executors need not import this package.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.numbering import with_sorted_index
from reelmill.operators.skew import (
    SkewProfile,
    fits_broadcast,
    get_hot_key_threshold,
    join_many_to_one,
    detect_skew_from_counts,
)
from reelmill.runtime import get_max_parallelism, staged, stage_with_metrics

TILE_ENTRIES = 4_000_000

Columns = dict[str, np.ndarray]
PairFilter = Callable[[Columns, Columns, np.ndarray], np.ndarray]


def count_pairs(
    memberships: DataFrame,
    items: DataFrame,
    pair_filter: PairFilter,
    member_skew: SkewProfile = SkewProfile(),
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Count the shared members of the item pairs selected by `pair_filter`, emitting both directions.

    `memberships` holds distinct (`item`, `member`) pairs, and `member_skew` its hot members. `items`
    has `item` and its attributes: size first, then any other low-cardinality integers. Their distinct
    combinations are collected. `pair_filter` receives the attributes and `place` of both sides of a tile's
    pairs, plus their counts, and returns the indices to keep. For equal attributes, `place` follows `item`.

    Returns `item` and its attributes, `other` and its attributes as `other_<attribute>`, and `counted`.
    """
    spark = items.sparkSession
    attr_cols = [name for name in items.columns if name != "item"]
    indexed_items = staged(
        with_sorted_index(items, [*attr_cols, "item"], "place").select(
            "place", "item", *attr_cols
        )
    )
    attr_groups = indexed_items.groupBy(*attr_cols).agg(
        F.expr("min(place) AS first"), F.expr("count(1) AS items")
    )
    attr_groups = attr_groups.toArrow().sort_by("first")
    num_items = sum(attr_groups["items"].to_pylist())

    index_lookup = indexed_items.select("item", "place")
    if fits_broadcast(spark, num_items):
        postings = memberships.join(F.broadcast(index_lookup), "item")
    else:
        item_skew = detect_skew_from_counts(indexed_items, "item", attr_cols[0])
        postings = join_many_to_one(
            memberships, index_lookup, "item", "member", skew=item_skew
        )
    posting_lists, total_pairs = _build_posting_lists(postings, member_skew)

    num_tiles = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_pairs / tile_entries)
    )
    partial_counts = posting_lists.mapInArrow(
        _make_partial_pair_counter(num_items, num_tiles, tile_entries),
        "tile int, pairs bigint, packed binary",
    )
    by_tile = partial_counts.repartitionById(
        min(num_tiles, get_max_parallelism(spark)), "tile"
    ).groupBy("tile")
    reducer = _make_tile_reducer(
        num_items,
        num_tiles,
        {name: attr_groups[name].to_numpy() for name in ("first", *attr_cols)},
        pair_filter,
    )
    pairs = by_tile.applyInArrow(
        reducer, "owner_place bigint, other_place bigint, counted bigint"
    )

    item_cols = ["item", *attr_cols]
    other_cols = ["other", *(f"other_{name}" for name in attr_cols)]
    owner_cols = [f"owner_{name}" for name in item_cols]
    # Rename all columns for both joins so that `indexed_items` is read and shuffled only once.
    enriched = pairs.join(indexed_items.toDF("other_place", *other_cols), "other_place")
    enriched = enriched.join(
        indexed_items.toDF("owner_place", *owner_cols), "owner_place"
    )
    directions = (
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(source_cols, item_cols + other_cols)
            )
        )
        for source_cols in (owner_cols + other_cols, other_cols + owner_cols)
    )
    return enriched.select(F.inline(F.array(*directions)), "counted")


def _build_posting_lists(
    postings: DataFrame, member_skew: SkewProfile
) -> tuple[DataFrame, int]:
    """Stage sorted posting lists (`places`) with their number of `pairs`: all pairs, or only those across a nonzero `cut`.

    A hot member's list is split into slices, with one row per pair of slices, to spread its work across tasks.
    Also returns the sum of `pairs`, which is computed while the rows are written.
    """
    spark = postings.sparkSession
    if member_skew:
        postings = member_skew.sized(postings, "member")
    slice_expr = (
        f"IF(_slices > 1, place DIV {get_hot_key_threshold(spark)}, NULL) AS slice"
    )
    keys = ["member", "slice"] if member_skew else ["member"]
    postings = postings.selectExpr(
        "member", "place", *([slice_expr] if member_skew else [])
    )
    # Repartition first: map-side partial aggregation does not shrink the lists.
    posting_lists = (
        postings.repartition(*keys)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(place)) AS places"))
    )
    within_list_exprs = (
        "places",
        "0 AS cut",
        "size(places) * (size(places) - 1L) DIV 2 AS pairs",
    )
    total_pairs = F.expr("coalesce(sum(pairs), 0)")
    if not member_skew:
        posting_lists, metrics = stage_with_metrics(
            posting_lists.selectExpr(*within_list_exprs).filter("pairs > 0"),
            pairs=total_pairs,
        )
        return posting_lists, metrics["pairs"]

    posting_lists, metrics = stage_with_metrics(
        posting_lists.selectExpr(*keys, *within_list_exprs), pairs=total_pairs
    )
    slices = posting_lists.filter("slice IS NOT NULL").select(*keys, "places")
    joined = join_many_to_one(
        slices,
        slices.toDF("member", "later", "later_places"),
        "member",
        "slice",
        skew=member_skew,
    )
    cross_slice = joined.filter("slice < later").repartition(
        get_max_parallelism(spark), *keys, "later"
    )
    cross_slice = cross_slice.selectExpr(
        "places || later_places",
        "size(places)",
        "bigint(size(places)) * size(later_places)",
    )
    cross_slice, cross_metrics = stage_with_metrics(
        cross_slice.toDF("places", "cut", "pairs"), pairs=total_pairs
    )
    return (
        posting_lists.filter("pairs > 0").drop(*keys).union(cross_slice),
        metrics["pairs"] + cross_metrics["pairs"],
    )


def _make_partial_pair_counter(
    num_items: int, num_tiles: int, chunk_size: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that counts pairs from `_build_posting_lists`, about `chunk_size` at a time, into one row per tile.

    Each pair is encoded as one integer key that sorts by tile, owner and partner.
    """
    keys_per_tile = math.ceil(num_items / num_tiles) * num_items

    def encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Delta-encode the sorted keys and byte-shuffle them with the counts. The deltas are small, so they compress well."""
        values = np.column_stack([np.diff(keys, prepend=0), counts])
        return pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)

    def count_table_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        posting_lists = table["places"].combine_chunks()
        cuts = table["cut"].to_numpy()
        postings = posting_lists.flatten().to_numpy()
        lengths = posting_lists.value_lengths().to_numpy()
        positions = np.arange(len(postings))
        ends = np.repeat(lengths.cumsum(), lengths)
        cut_positions = ends - np.repeat(lengths - cuts, lengths)
        starts = np.where(
            np.repeat(cuts == 0, lengths),
            positions + 1,
            np.where(positions < cut_positions, cut_positions, ends),
        )
        num_partners = ends - starts
        owner_keys = (
            postings % num_tiles * keys_per_tile + postings // num_tiles * num_items
        )
        for chunk in np.split(
            positions,
            np.flatnonzero(
                np.diff((num_partners.cumsum() - num_partners) // chunk_size)
            )
            + 1,
        ):
            fanout = num_partners[chunk]
            partner_positions = np.repeat(
                starts[chunk] - fanout.cumsum() + fanout, fanout
            ) + np.arange(fanout.sum())
            keys, counts = np.unique(
                np.repeat(owner_keys[chunk], fanout) + postings[partner_positions],
                return_counts=True,
            )
            bounds = np.searchsorted(keys, np.arange(num_tiles + 1) * keys_per_tile)
            nonempty_tiles = np.flatnonzero(np.diff(bounds))
            payloads = [
                encode_counts(keys[low:high], counts[low:high])
                for low, high in zip(bounds[nonempty_tiles], bounds[nonempty_tiles + 1])
            ]
            columns = [
                nonempty_tiles.astype(np.int32),
                np.diff(bounds)[nonempty_tiles],
                pa.array(payloads, pa.binary()),
            ]
            yield pa.record_batch(columns, ["tile", "pairs", "packed"])

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_pairs = [], 0
        for batch in batches:
            batch_pairs = batch["pairs"].to_numpy().sum()
            if buffer and buffered_pairs + batch_pairs > chunk_size:
                yield from count_table_pairs(pa.Table.from_batches(buffer))
                buffer, buffered_pairs = [], 0
            buffer.append(batch)
            buffered_pairs += batch_pairs
        if buffer:
            yield from count_table_pairs(pa.Table.from_batches(buffer))

    return count_partition_pairs


def _make_tile_reducer(
    num_items: int, num_tiles: int, attr_groups: Columns, pair_filter: PairFilter
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that sums and filters a tile's partial counts from `_make_partial_pair_counter`.

    `attr_groups` holds the attributes of each range of item indices, starting at `first`.
    """
    keys_per_tile = math.ceil(num_items / num_tiles) * num_items

    def decode_counts(payload: bytes, num_pairs: int) -> tuple[np.ndarray, np.ndarray]:
        byte_planes = np.frombuffer(
            pa.decompress(payload, 16 * num_pairs, "zstd"), np.uint8
        ).reshape(16, num_pairs)
        deltas, counts = byte_planes.T.copy().view(np.int64).T
        return deltas.cumsum(), counts

    def get_attributes(item_indices: np.ndarray) -> Columns:
        group_indices = np.searchsorted(attr_groups["first"], item_indices, "right") - 1
        return {"place": item_indices} | {
            name: values[group_indices]
            for name, values in attr_groups.items()
            if name != "first"
        }

    def reduce_tile(tile: pa.Table) -> pa.Table:
        partial_counts = map(
            decode_counts, tile["packed"].to_pylist(), tile["pairs"].to_pylist()
        )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        owners, partners = np.divmod(keys % keys_per_tile, num_items)
        owners = owners * num_tiles + tile["tile"][0].as_py()
        selected = pair_filter(get_attributes(owners), get_attributes(partners), counts)
        return pa.table(
            [owners[selected], partners[selected], counts[selected]],
            ["owner_place", "other_place", "counted"],
        )

    return reduce_tile
