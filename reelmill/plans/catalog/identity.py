"""Entity resolution: identify the catalog rows that describe the same film."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.titles import valid_title_id_or_null
from reelmill.operators.components import connected_components
from reelmill.operators.skew import join_many_to_one
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.runtime import checkpoint_dataframe


def catalog_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the catalog rows that are connected through shared film ids and title ids."""
    return assign_identity_clusters(clean_catalog(spark, source))


def assign_identity_clusters(catalog: DataFrame) -> DataFrame:
    """Label each typed catalog row with its cluster's lowest `line_no` and size.

    Each identifier is represented by its first row. Only rows whose two identifiers have different
    first rows become edges, so connected components runs on a small subset of the catalog.
    """
    film_id = F.col("id").cast("string")
    title_id = valid_title_id_or_null("imdb_id")
    primary_id = F.coalesce(film_id, title_id, F.expr("concat('line ', line_no)"))
    identifiers = F.explode(
        F.array(primary_id, F.coalesce(title_id, primary_id))
    ).alias("identifier")
    row_identifiers = checkpoint_dataframe(catalog.select("line_no", identifiers))

    first_rows = row_identifiers.groupBy("identifier").agg(
        F.expr("min(line_no) AS first_row")
    )
    edges = checkpoint_dataframe(
        join_many_to_one(row_identifiers, first_rows, "identifier", "line_no")
        .groupBy("line_no")
        .agg(F.expr("min(first_row) AS a"), F.expr("max(first_row) AS b"))
    )
    components = connected_components(edges)
    labeled = join_many_to_one(
        edges.selectExpr("line_no", "a AS node"), components, "node", "line_no", "left"
    )
    assignments = checkpoint_dataframe(
        labeled.selectExpr("line_no", "coalesce(root, node) AS cluster_line_no")
    )
    cluster_sizes = assignments.groupBy("cluster_line_no").agg(
        F.expr("count(1) AS cluster_size")
    )
    return join_many_to_one(assignments, cluster_sizes, "cluster_line_no", "line_no")
