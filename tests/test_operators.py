"""Tests for the generic operators, checked against brute-force results on small synthetic inputs."""

import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmill.operators import (
    centrality,
    numbering,
    ordering,
    overlap,
    pivot,
    profile,
    reconcile,
    records,
    sketches,
    skew,
)
from reelmill.operators.centrality import comembership_rank
from reelmill.operators.components import connected_components
from reelmill.operators.fuzzy import generate_candidate_pairs, edit_distance_join
from reelmill.operators.intervals import merge_intervals
from reelmill.runtime import session_settings
from tests.support import create_arrow_table, assert_same_rows, create_df, physical_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("how", "match_nulls"), [("inner", False), ("left", False), ("inner", True)]
)
def test_salting_distributes_hot_keys_without_changing_results(spark, how, match_nulls):
    keys = ["hot"] * 200 + [None] * 100 + ["cold", "unmatched"]
    fact_df = create_df(spark, "id bigint, key string", list(enumerate(keys)))
    lookup = {"hot": 1, "cold": 2, None: 3}
    lookup_df = create_df(spark, "key string, value bigint", list(lookup.items()))
    joined_df = skew.join_many_to_one(
        fact_df, lookup_df, "key", "id", how, match_nulls=match_nulls
    )

    expected = [
        (row_id, key, lookup.get(key) if key or match_nulls else None)
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows(joined_df, [row for row in expected if row[2] or how == "left"])
    hot_rows_by_partition = Counter(
        row[0]
        for row in joined_df.select(F.spark_partition_id(), "key").collect()
        if row.key == "hot"
    )
    assert max(hot_rows_by_partition.values()) < 120


def test_salt_bucket_count_scales_with_rows_per_hot_key(spark):
    counts_df = spark.range(1_500).selectExpr(
        "id AS key", "1000000 + id * 100000 AS rows"
    )
    salt_buckets_df = skew.detect_skew_from_counts(counts_df, "key", "rows").sized(
        counts_df, "key"
    )
    assert salt_buckets_df.filter("_slices = rows / 20000").count() == 1_500


def test_broadcasts_only_within_row_count_threshold(spark):
    fact_df = spark.range(100)
    lookup_df = spark.range(5)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            skew.BROADCAST_ROWS_SETTING: "5",
        },
    ):
        assert "Broadcast" in physical_plan(
            skew.broadcast_or_salted_join(fact_df, lookup_df, 5, "id", "id")
        )
        assert "Broadcast" not in physical_plan(
            skew.broadcast_or_salted_join(fact_df, lookup_df, 6, "id", "id")
        )


@pytest.mark.parametrize(
    "keys", [range(-40, 200, 3), [-(2**63), -1, 0, 5, 2**40, 2**63 - 1], [7], []]
)
def test_blockwise_index_is_dense_for_any_keys(spark, keys):
    df = create_df(spark, "key bigint", [(key,) for key in keys]).repartition(3)
    block_bits = 3 if isinstance(keys, range) else numbering.BLOCK_BITS
    assert_same_rows(
        numbering.with_blockwise_index(df, "key", block_bits=block_bits),
        list(enumerate(keys)),
    )


@pytest.mark.parametrize(
    ("files", "shuffled"),
    [
        ([range(900, 1_500, 2), range(-5, 300), []], False),
        ([[*range(250), 251, 250, *range(252, 300)]], True),
        ([range(0, 600, 2), range(1, 600, 2)], True),
        ([[*range(100), *range(200, 300)], range(100, 200)], True),
    ],
    ids=[
        "in order",
        "two rows swapped",
        "interleaved files",
        "one file inside another",
    ],
)
def test_row_index_shuffles_only_when_files_are_unsorted(
    spark, tmp_path, files, shuffled
):
    for index, keys in enumerate(files):
        pq.write_table(
            create_arrow_table("key bigint", list(zip(keys))),
            tmp_path / f"{index}.parquet",
            row_group_size=50,
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        source_df = spark.read.parquet(str(tmp_path))
        for condition in ("true", "key BETWEEN 70 AND 1000", "key % 7 != 0"):
            filtered_df = source_df.filter(condition)
            expected = list(enumerate(sorted(row.key for row in filtered_df.collect())))
            assert_same_rows(numbering.with_row_index(filtered_df, "key"), expected)
        assert (
            "hashpartitioning"
            in physical_plan(numbering.with_row_index(source_df, "key"))
        ) == shuffled


@pytest.mark.parametrize("partition_by", ["split", "position"])
def test_split_index_follows_split_order(spark, partition_by):
    rows = sorted(
        (split, 1_000 * i + 3 * line)
        for i, split in enumerate("bZaé")
        for line in range(30)
    )
    repartitioned_df = create_df(
        spark, "split string, position bigint", rows
    ).repartition(3, partition_by)
    expected = [(index, *row) for index, row in enumerate(rows)]
    assert_same_rows(
        numbering.with_split_index(repartitioned_df, "split", "position"), expected
    )


@pytest.mark.parametrize("step", [1, 3])
def test_split_index_handles_stored_rows_with_or_without_position_gaps(spark, step):
    rows = [(split, 5 + step * line) for split in "abc" for line in range(30)]
    stored_df = create_df(spark, "split string, position bigint", rows)
    expected = [(index, *row) for index, row in enumerate(rows)]
    assert_same_rows(
        numbering.with_split_index(stored_df, "split", "position", stored=True),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_sorted_index_is_contiguous_across_partitions(spark):
    words = sorted(
        {f"{letter}{number}" for letter in "aZé😀\uffff" for number in range(40)}
    )
    df = create_df(spark, "word string", [(word,) for word in words]).repartition(5)
    assert_same_rows(numbering.with_sorted_index(df, ["word"]), list(enumerate(words)))


def test_blockwise_running_aggregates_match_single_window(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), pos, rng.choice([None, None, *range(9)]))
        for pos in rng.sample(range(-300, 300), 150)
    ]
    aggregates = {name: (name, "value") for name in ("sum", "min", "max")}
    blocks = [F.shiftright("at", 6), F.shiftright("at", 3)]
    df = create_df(spark, "g string, at bigint, value bigint", rows)
    result_df = ordering.with_preceding_aggregates(
        df, ["g"], ["at"], aggregates, blocks
    )

    expected = []
    for group, pos, _ in rows:
        preceding = [
            value
            for other_group, other_pos, value in rows
            if other_group == group and other_pos < pos and value is not None
        ]
        expected.append(
            (
                pos,
                *(
                    (sum(preceding), min(preceding), max(preceding))
                    if preceding
                    else [None] * 3
                ),
            )
        )
    assert_same_rows(result_df.select("at", *aggregates), expected)


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_split_into_ranges_preserves_all_rows_in_order(spark, parts):
    values = sorted([3] * 10 + list(range(20)))
    range_dfs = ordering.split_into_ranges(
        create_df(spark, "at bigint", [(value,) for value in values]),
        F.col("at"),
        parts,
    )
    assert len(range_dfs) == parts
    assert [
        row.at for range_df in range_dfs for row in sorted(range_df.collect())
    ] == values


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1_000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges + edges[:9])),
        expected,
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_finds_all_matches(spark, max_edits):
    rng = random.Random(max_edits)
    texts = {
        "".join(
            rng.choices("abé😀", k=rng.choice([0, 1, 2, 3, 5, 8, 9, 15, 16, 17, 30]))
        )
        for _ in range(70)
    }
    probes = set()
    for probe in sorted(texts) * 4:
        for _ in range(rng.randrange(max_edits + 2)):
            pos = rng.randrange(len(probe) + 1)
            probe = (
                probe[:pos]
                + rng.choice(["", "a", "x"])
                + probe[pos + rng.randrange(2) :]
            )
        probes.add(probe)

    pairs = [
        (probe, text, levenshtein(probe, text)) for probe in probes for text in texts
    ]
    join_inputs = create_df(spark, "probe string", list(zip(probes))), create_df(
        spark, "text string", list(zip(texts))
    )
    assert_same_rows(
        edit_distance_join(*join_inputs, max_edits),
        [pair for pair in pairs if pair[2] <= max_edits],
    )


def test_common_prefix_does_not_cause_quadratic_candidate_growth(spark):
    def make_titles(count):
        rng = random.Random(1)
        return [
            (
                "theadventuresofthefamoussailor"
                + "".join(rng.choices(ascii_lowercase, k=4)),
            )
            for _ in range(count)
        ]

    def make_join_inputs(count):
        return create_df(spark, "probe string", make_titles(count)), create_df(
            spark, "text string", make_titles(count)
        )

    small_count, large_count = (
        generate_candidate_pairs(*make_join_inputs(count), max_edits=1).count()
        for count in (1_000, 4_000)
    )
    assert large_count < 5 * small_count and large_count < 100_000

    pairs = {
        (a, b, levenshtein(a[-4:], b[-4:]))
        for (a,) in make_titles(400)[:20]
        for (b,) in make_titles(400)
    }
    result_df = edit_distance_join(
        make_join_inputs(20)[0], make_join_inputs(400)[1], max_edits=2
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= 2])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"tile_entries": 600},
        {"heavy_member_items": 12},
        {"tile_entries": 600, "heavy_member_items": 12},
    ],
    ids=["plain", "split audiences", "heavy members", "both"],
)
def test_jaccard_top_k_matches_brute_force(spark, limits):
    rng = random.Random(4)
    memberships = {
        (rng.choice([0, rng.randrange(-5, 25)]), rng.randrange(-10, 140))
        for _ in range(900)
    }
    memberships |= {
        (item, 2**62 + member)
        for member in range(5)
        for item in range(-5, 28)
        if rng.random() < 0.9
    }
    members_by_item = defaultdict(set)
    for item, member in memberships:
        members_by_item[item].add(member)

    expected = []
    for item, members in members_by_item.items():
        overlaps = [
            (other, len(members & other_members), len(members | other_members))
            for other, other_members in members_by_item.items()
        ]
        ranked = sorted(
            (-shared / union_size, other, shared)
            for other, shared, union_size in overlaps
            if other != item and shared >= 3
        )
        expected += [
            (item, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(ranked[:4], start=1)
        ]
    result_df = overlap.rank_by_jaccard_similarity(
        create_df(spark, "item bigint, member bigint", list(memberships)),
        4,
        3,
        **limits,
    )
    assert_same_rows(
        result_df.select("item", "rank_no", "other", "shared", "similarity"), expected
    )


def test_members_shared_by_all_items_do_not_generate_all_pairs(spark):
    heavy_members_df = spark.range(20 * 3_000).selectExpr(
        "id DIV 20 AS item", "id % 20 AS member"
    )
    identical_items_df = spark.range(400).selectExpr(
        "id % 2 AS item", "100 + id DIV 2 AS member"
    )
    memberships_df = heavy_members_df.union(identical_items_df)
    candidates_df = sketches.candidate_pairs(
        sketches.build_minhash_sketches(memberships_df, bins=256), top=8, min_agreeing=3
    )
    assert candidates_df.count() <= 8 * memberships_df.count()
    nearest_df = sketches.estimate_jaccard_similarity(
        memberships_df, top=1, min_agreeing=3
    ).filter("item < 2")
    assert_same_rows(nearest_df, [(0, 220, 1, 1.0, 220.0), (1, 220, 0, 1.0, 220.0)])


def test_small_items_sharing_only_heavy_members_are_matched(spark):
    shared_rows = [(item, member) for item in range(100) for member in range(6)]
    exclusive_rows = [
        (item, 100 * item + member) for item in range(2, 100) for member in range(10)
    ]
    nearest_df = sketches.estimate_jaccard_similarity(
        create_df(spark, "item bigint, member bigint", shared_rows + exclusive_rows),
        1,
        3,
    )
    assert_same_rows(
        nearest_df.filter("item < 2"), [(0, 6, 1, 1.0, 6.0), (1, 6, 0, 1.0, 6.0)]
    )


@pytest.mark.parametrize(
    ("crowd", "min_agreeing"), [(1_000, 3), (12, 3), (0, 3), (12, 1)]
)
def test_jaccard_estimates_match_all_pairs_sketch_comparison(
    spark, crowd, min_agreeing
):
    rng, bins = random.Random(6), 32
    pairs = {(rng.randrange(150), rng.randrange(10, 70)) for _ in range(350)} | {
        (0, member) for member in range(400)
    }
    pairs |= {
        (item, member)
        for item in range(200)
        for member in range(6)
        if rng.random() < 0.85
    }
    memberships_df = create_df(spark, "item bigint, member bigint", list(pairs))
    min_hashes = defaultdict(dict)
    for item, hash_value in sorted(
        memberships_df.select("item", F.xxhash64("member")).collect()
    ):
        min_hashes[item].setdefault(hash_value % bins, hash_value)

    expected = []
    for item, sketch in min_hashes.items():
        ranked = sorted(
            (
                -matches
                / (
                    len(sketch)
                    + len(other_sketch)
                    - max(matches, len(sketch) * len(other_sketch) / bins)
                ),
                other,
            )
            for other, other_sketch in min_hashes.items()
            if other != item
            and (matches := len(sketch.items() & other_sketch.items())) >= min_agreeing
        )
        expected += [(item, other, -score) for score, other in ranked[:3]]
    result_df = sketches.estimate_jaccard_similarity(
        memberships_df, 3, min_agreeing, bins, crowd
    )
    assert_same_rows(result_df.select("item", "other", "similarity"), expected)


@pytest.mark.parametrize(
    "giant_size", [1_000, 10, 1], ids=["no giants", "a few giants", "all giants"]
)
def test_pagerank_counts_each_neighbour_once(spark, giant_size):
    rng = random.Random(5)
    extras = [f"extra {i}" for i in range(60)]
    regulars = [f"regular {i}" for i in range(15)]
    teams = [
        extras,
        extras,
        extras[20:] + regulars[:3],
        regulars[2:14],
        ["alone"],
        ["x", "y"],
    ]
    teams += [rng.sample(regulars + extras[:3], rng.randrange(1, 6)) for _ in range(25)]
    neighbours = defaultdict(set)
    for team in filter(lambda team: len(team) > 1, teams):
        for member in team:
            neighbours[member] |= set(team) - {member}

    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(3):
        contributions = {
            member: score / len(neighbours[member]) for member, score in scores.items()
        }
        scores = {
            member: 0.15 / len(scores) + 0.85 * sum(map(contributions.get, adjacent))
            for member, adjacent in neighbours.items()
        }
    rows = [
        (str(team_id), member) for team_id, team in enumerate(teams) for member in team
    ]
    ranked_df = comembership_rank(
        create_df(spark, "team string, member string", rows), 3, 0.85, giant_size
    )
    assert_same_rows(
        ranked_df,
        [(member, len(neighbours[member]), score) for member, score in scores.items()],
    )


def test_overlapping_large_teams_are_not_expanded_into_member_pairs(spark, monkeypatch):
    rng = random.Random(6)
    large_teams_by_member = {
        member: rng.sample(range(16), 2) for member in range(6_000)
    }
    rows = [
        (team, member)
        for member, teams in large_teams_by_member.items()
        for team in (*teams, 100 + member // 2)
    ]
    captured_dfs = []
    original_function = centrality._repeated_neighbours

    def spy_repeated_neighbours(*args):
        captured_dfs.append(original_function(*args))
        return captured_dfs[0]

    monkeypatch.setattr(centrality, "_repeated_neighbours", spy_repeated_neighbours)
    ranked_df = comembership_rank(
        create_df(spark, "team bigint, member bigint", rows), 1, 0.85, giant_size=100
    )
    neighbourhood = {
        member
        for member, teams in large_teams_by_member.items()
        if set(teams) & set(large_teams_by_member[0])
    } | {1}
    assert ranked_df.filter("member = 0").first().neighbours == len(neighbourhood) - 1
    assert captured_dfs[0].count() <= 3_000


def test_merges_intervals_that_are_nested_or_within_max_gap(spark):
    rows = [
        (1, -5, -5, 1),
        (1, 5, 60, 1),
        (1, 20, 20, 1),
        (1, 70, 70, 1),
        (1, 81, 81, 1),
        (2, 70, 70, 1),
    ]
    merged_df = merge_intervals(
        create_df(spark, "k bigint, a bigint, b bigint, n bigint", rows),
        "k",
        "a",
        "b",
        10,
        ["n"],
    )
    assert_same_rows(merged_df, [(1, -5, 70, 4), (1, 81, 81, 1), (2, 70, 70, 1)])


def test_fill_zero_from_replaces_only_zeros(spark):
    df = create_df(spark, "a double, b double", [(0, 7), (5, 7), (None, 7), (0, None)])
    assert [
        row[0] for row in df.select(reconcile.fill_zero_from("a", "b")).collect()
    ] == [7, 5, None, None]


def test_all_null_column_is_constant_but_partially_null_column_is_not(spark):
    df = create_df(
        spark,
        "a string, b string, c string, d array<string>",
        [("x", None, "x", []), ("x", None, None, [])],
    )
    assert_same_rows(
        profile.profile_constant_columns(df),
        [("a", True, 0), ("b", True, 2), ("c", False, 1), ("d", True, 0)],
    )


def test_exceeding_column_limit_raises_instead_of_truncating(spark):
    parsed_df = records.parse_records(
        create_df(spark, "record_json string", [('{"a": 1, "b": 2, "c": 3}',)])
    )
    with pytest.raises(ValueError, match="more than 2"):
        records.collect_record_keys(parsed_df, max_columns=2)
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError, match="more than 2"
    ):
        pivot.collect_pivot_values(spark.range(3), "id")
