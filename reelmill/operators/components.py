"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.skew import SkewProfile, get_hot_key_threshold, join_many_to_one
from reelmill.runtime import checkpoint_dataframe, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `root`, its component's minimum node. Roots get no row."""
    pointers = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS target")
        .distinct()
    )
    pointers, metrics = checkpoint_with_metrics(
        pointers, edges=F.count("*"), moved=F.count("*")
    )
    while metrics["moved"]:
        is_small_graph = metrics["edges"] <= get_hot_key_threshold(edges.sparkSession)
        skew = SkewProfile() if is_small_graph else None
        redirected = _large_star(pointers, skew)
        pointers, metrics = checkpoint_with_metrics(
            _small_star(
                redirected if is_small_graph else checkpoint_dataframe(redirected), skew
            ),
            edges=F.count("*"),
            moved=F.count_if("moved"),
        )
    return pointers.selectExpr("node", "target AS root")


def _large_star(pointers: DataFrame, skew: SkewProfile | None) -> DataFrame:
    """Redirect each pointer to the minimum node that its target points to."""
    min_targets = pointers.groupBy(F.expr("node AS target")).agg(
        F.expr("min(target) AS least")
    )
    joined = join_many_to_one(pointers, min_targets, "target", "node", "left", skew)
    return joined.selectExpr(
        "node", "coalesce(least, target) AS target", "least IS NOT NULL AS moved"
    )


def _small_star(pointers: DataFrame, skew: SkewProfile | None) -> DataFrame:
    """Point each node, and all of its other targets, to the node's minimum target."""
    min_targets = pointers.groupBy("node").agg(F.expr("min(target) AS least"))
    redirected = join_many_to_one(
        pointers, min_targets, "node", "target", skew=skew
    ).selectExpr(
        "IF(target = least, node, target) AS node",
        "least AS target",
        "moved OR target != least AS moved",
    )
    return redirected.groupBy("node", "target").agg(F.expr("bool_or(moved) AS moved"))
