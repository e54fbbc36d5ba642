"""PageRank on a team co-membership graph, computed from memberships without materialising the edges.

A team of size `n` implies `n * n` edges. Instead, the sum over a member's neighbours is computed from
its team totals, corrected for overcounting the member itself and any neighbours it shares more than
one team with. Only those repeated pairs are materialised, and very large teams do not add to them:

* Members with identical team sets collapse into one weighted node, however often a team is duplicated.
* Large teams are regrouped into pools, one per observed combination of large teams. A member
  belongs to one pool, whose total includes every pool that shares a large team with it.

Pairwise joins are therefore limited to nodes within a regular team and pools within a large team.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.skew import (
    SkewProfile,
    clustered,
    get_hot_key_threshold,
    join_many_to_one,
    detect_skew_from_counts,
)
from reelmill.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    limit_shuffle_partitions,
)

ITERATIONS_PER_CHECKPOINT = 4
LARGE_TEAM_THRESHOLD = 1_000

# Node ids count up from 0, team ids down from -1, and pool ids down from this value.
_FIRST_POOL_ID = -(2**62)


def comembership_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    giant_size: int = LARGE_TEAM_THRESHOLD,
) -> DataFrame:
    """Compute PageRank from distinct (`team`, `member`) pairs.

    Returns each non-isolated `member` with its degree (`neighbours`) and `score`.
    """
    spark = memberships.sparkSession
    memberships, input_metrics = checkpoint_with_metrics(memberships, rows=F.count("*"))
    skew = (
        SkewProfile() if input_metrics["rows"] <= get_hot_key_threshold(spark) else None
    )
    memberships, overlaps = _assign_teams_and_pools(memberships, giant_size, skew)
    members, member_metrics = checkpoint_with_metrics(
        _summarize_members(memberships), members=F.count("*")
    )
    nodes = checkpoint_dataframe(_collapse_equivalent_members(members))
    links = checkpoint_dataframe(
        join_many_to_one(
            memberships, nodes.drop("teams"), "member", "team", skew=skew
        ).drop("member")
    )
    to_hubs, from_hubs = _build_hub_links(links, _repeated_neighbours(links, overlaps))
    from_hubs = checkpoint_dataframe(from_hubs)

    hub_sizes = _sum_overlapping_pools(
        to_hubs.groupBy("hub").agg(F.expr("sum(weight) AS value")), overlaps
    )
    degrees = _sum_weighted_values(
        join_many_to_one(from_hubs, hub_sizes, "hub", "node", skew=skew), "node"
    )
    degrees = checkpoint_dataframe(degrees.toDF("node", "neighbours"))
    transition_weights = join_many_to_one(to_hubs, degrees, "node", "hub", skew=skew)
    transition_weights = checkpoint_dataframe(
        transition_weights.selectExpr("node", "hub", "weight / neighbours AS weight")
    )

    initial_score = 1 / max(member_metrics["members"], 1)
    scores = degrees.select("node", F.lit(initial_score).alias("value"))
    with (
        limit_shuffle_partitions(spark, input_metrics["rows"]),
        clustered(transition_weights, "node", "hub", skew) as outgoing,
        clustered(from_hubs, "hub", "node", skew) as incoming,
    ):
        for iteration in range(1, iterations + 1):
            hub_totals = _sum_overlapping_pools(
                _sum_weighted_values(outgoing.join(scores), "hub"), overlaps
            )
            contributions = _sum_weighted_values(incoming.join(hub_totals), "node")
            scores = contributions.selectExpr(
                "node",
                f"{(1 - damping) * initial_score!r}D + {damping!r}D * value AS value",
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint_dataframe(scores)

    scored_nodes = (
        nodes.select("teams", "node").join(degrees, "node").join(scores, "node")
    )
    return join_many_to_one(
        members, scored_nodes, "teams", "member", skew=skew
    ).selectExpr("member", "neighbours", "value AS score")


def _assign_teams_and_pools(
    memberships: DataFrame, giant_size: int, skew: SkewProfile | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return memberships of teams with at least two members, with numeric team ids and `team_size`.

    Teams larger than `giant_size` are regrouped into pools, which get the maximum `team_size`. Also returns
    all overlapping (`hub`, `pool`) pairs, including self-pairs, or None if there are no pools.
    """
    teams = (
        memberships.groupBy("team")
        .agg(F.expr("count(1) AS team_size"))
        .filter("team_size > 1")
    )
    teams, metrics = checkpoint_with_metrics(
        teams.selectExpr("*", "-1 - monotonically_increasing_id() AS number"),
        largest=F.max("team_size"),
    )
    indexed = join_many_to_one(memberships, teams, "team", "member", skew=skew)
    indexed = checkpoint_dataframe(
        indexed.selectExpr("member", "number AS team", "team_size")
    )
    if (metrics["largest"] or 0) <= giant_size:
        return indexed, None

    large_team_memberships = indexed.filter(f"team_size > {giant_size}")
    pooled_members = checkpoint_dataframe(_summarize_members(large_team_memberships))
    pools = checkpoint_dataframe(
        _collapse_equivalent_members(pooled_members).selectExpr(
            "teams", "member", f"{_FIRST_POOL_ID} - node AS pool"
        )
    )
    pool_memberships = join_many_to_one(
        pooled_members, pools.drop("member"), "teams", "member", skew=skew
    )
    regrouped = indexed.filter(f"team_size <= {giant_size}").union(
        pool_memberships.select("member", "pool", F.lit(2**63 - 1))
    )

    team_pools = checkpoint_dataframe(
        pools.join(large_team_memberships, "member").select("team", "pool")
    )
    team_skew = detect_skew_from_counts(
        team_pools.groupBy("team").agg(F.expr("pow(count(1), 2) AS pairs")),
        "team",
        "pairs",
    )
    pool_pairs = join_many_to_one(
        team_pools,
        team_pools.toDF("team", "hub").hint("merge"),
        "team",
        "pool",
        skew=team_skew,
    )
    return checkpoint_dataframe(regrouped), checkpoint_dataframe(
        pool_pairs.select("hub", "pool").distinct()
    )


def _summarize_members(memberships: DataFrame) -> DataFrame:
    """Return each member's team count, largest team and a 128-bit hash of its team set (`teams`)."""
    return memberships.groupBy("member").agg(
        F.expr(
            "concat_ws('-', hex(bit_xor(xxhash64(1, team))), hex(bit_xor(xxhash64(2, team)))) AS teams"
        ),
        F.expr("count(1) AS team_count"),
        F.expr("max(struct(team_size, team)) AS largest"),
    )


def _collapse_equivalent_members(members: DataFrame) -> DataFrame:
    """Assign each distinct team set a `node` id, a representative `member` and a member count (`twins`)."""
    nodes = members.groupBy("teams", "team_count", "largest").agg(
        F.expr("min(member) AS member"), F.expr("count(1) AS twins")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _sum_overlapping_pools(
    hub_totals: DataFrame, overlaps: DataFrame | None
) -> DataFrame:
    """Replace each pool's `value` with the sum over all pools that it overlaps."""
    if overlaps is None:
        return hub_totals
    grouped = hub_totals.join(overlaps, "hub", "left").groupBy(
        F.coalesce("pool", "hub").alias("hub")
    )
    return grouped.agg(F.expr("sum(value) AS value"))


def _repeated_neighbours(links: DataFrame, overlaps: DataFrame | None) -> DataFrame:
    """Return one row per node pair that shares multiple teams, with the shared team count minus one as `surplus`.

    The smaller of two shared teams cannot be either node's largest team. Each node's largest team is
    therefore excluded from the self-join and only looked up for the pairs that its other teams produce.
    """
    non_largest_links = links.filter("team != largest.team").select(
        "team", "node", "twins", "largest"
    )
    other_links = non_largest_links.toDF(
        "team", "other", "other_twins", "other_largest"
    )
    comparisons = non_largest_links.groupBy("team").agg(
        F.expr("pow(count(1), 2) AS comparisons")
    )
    team_skew = detect_skew_from_counts(comparisons, "team", "comparisons")
    # Force a sort-merge join: a broadcast would leave a hot team's salted rows in the task that read them.
    joined = join_many_to_one(
        non_largest_links, other_links.hint("merge"), "team", "node", skew=team_skew
    )
    pairs = (
        joined.filter(
            "largest < other_largest OR largest = other_largest AND node < other"
        )
        .groupBy(
            "node",
            "twins",
            "other",
            "other_twins",
            "largest.team",
            F.expr("other_largest.team AS other_team"),
        )
        .count()
    )
    pairs = pairs.join(
        links.selectExpr("node AS other", "team", "1 AS in_largest"),
        ["other", "team"],
        "left",
    )
    if overlaps is not None:
        pairs = pairs.join(
            overlaps.selectExpr("hub AS team", "pool AS other_team", "1 AS met"),
            ["team", "other_team"],
            "left",
        )
        pairs = pairs.withColumn("in_largest", F.coalesce("in_largest", "met"))
    overcounts = pairs.selectExpr(
        "node",
        "twins",
        "other",
        "other_twins",
        "count + coalesce(in_largest, 0) - 1 AS surplus",
    )
    return overcounts.filter("surplus > 0")


def _build_hub_links(
    links: DataFrame, repeated_pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build weighted node-to-hub and hub-to-node edges that together sum over each node's neighbours.

    Every team and pool is a hub. Each node is also a hub, so its value can be subtracted where it is overcounted.
    """
    nodes = links.filter("team = largest.team")
    to_hubs = links.selectExpr("node", "team AS hub", "twins AS weight").union(
        nodes.selectExpr("node", "node", "1")
    )
    from_hubs = (
        links.selectExpr("team AS hub", "node", "1L AS weight")
        .union(nodes.selectExpr("node", "node", "-(twins * (team_count - 1) + 1)"))
        .union(
            repeated_pairs.selectExpr(
                "stack(2, other, node, -other_twins * surplus, node, other, -twins * surplus)"
            )
        )
    )
    return to_hubs, from_hubs


def _sum_weighted_values(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.expr("sum(weight * value) AS value"))
