"""Impute missing catalog revenues with a linear regression on log-transformed values."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.models import is_held_out
from reelmill.plans.catalog.cleaning import clean_catalog
from reelmill.runtime import checkpoint_with_metrics

_NUMERIC_COLUMNS = ("budget", "popularity", "vote_count", "vote_average", "runtime")


def impute_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Predict revenue for catalog rows that are missing it or are held out."""
    return predict_revenues(clean_catalog(spark, source))


def predict_revenues(catalog: DataFrame) -> DataFrame:
    """Train on typed rows with positive revenue and return predictions clipped to the training label range."""
    feature_exprs = _build_feature_exprs()
    labelled = catalog.withColumn("label", F.expr("IF(revenue > 0, ln(revenue), NULL)"))
    features_df = labelled.withColumn(
        "held_out", F.isnotnull("label") & is_held_out("id")
    ).selectExpr(
        "line_no",
        "held_out",
        "revenue",
        "IF(held_out, NULL, label) AS label",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )
    features_df, label_range = checkpoint_with_metrics(
        features_df,
        low=F.expr("coalesce(min(label), 0)"),
        high=F.expr("coalesce(max(label), 0)"),
    )
    features_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features_df)

    inference_df = features_df.filter("label IS NULL")
    if label_range["low"] < label_range["high"]:
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            features_df.filter("label IS NOT NULL")
        )
        inference_df = model.transform(inference_df)
    else:
        inference_df = inference_df.withColumn("prediction", F.lit(label_range["low"]))
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(label_range["low"])), F.lit(label_range["high"])
    )
    return inference_df.select(
        "line_no",
        "held_out",
        "revenue",
        F.exp(clipped_prediction).alias("predicted_revenue"),
    )


def _build_feature_exprs() -> dict[str, str]:
    """Build the SQL feature expressions, including a log transform and a presence flag per numeric column.

    Interaction terms give the other numeric columns separate weights when the budget is missing.
    """
    feature_exprs = {
        "in_collection": "double(belongs_to_collection IS NOT NULL)",
        "decade": "least(greatest(coalesce(year(release_date), 2000), 1900), 2100) / 10 - 200",
    }
    for name in _NUMERIC_COLUMNS:
        feature_exprs[f"has_{name}"] = f"IF({name} > 0, 1D, 0D)"
        feature_exprs[f"log_{name}"] = f"IF({name} > 0, log1p({name}), 0D)"
        if name != "budget":
            feature_exprs[f"log_{name}_without_budget"] = (
                f"IF(budget > 0, 0D, {feature_exprs[f'log_{name}']})"
            )
    return feature_exprs
