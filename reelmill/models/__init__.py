"""Models for correcting, imputing and linking source data.

Prediction jobs hold out every fifth row by id and also return predictions for those rows, so
model quality can be evaluated on each run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the holdout set. Rows with a null id go to the training set."""
    return F.expr(f"{id_col} % 5 <=> 0")
