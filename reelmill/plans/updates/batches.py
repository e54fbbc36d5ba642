"""Helpers for applying a backlog of updates to a stored table in batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from reelmill.operators.ordering import split_into_ranges
from reelmill.operators.profile import content_digest
from reelmill.sinks.warehouse import Table


def iter_named_batches(
    updates: DataFrame,
    arrival_order: Column,
    num_batches: int = 2,
    redeliver: bool = False,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the updates as `num_batches` batches in arrival order, each named by its content hash.

    This lets a table skip batches it has already applied, without name collisions across runs. If
    `redeliver` is set, the first batch is yielded again under a new name to simulate a producer
    retry. This does not change the resulting tables in this package.
    """
    batches = [
        (f"batch-{content_digest(batch)}", batch)
        for batch in split_into_ranges(updates, arrival_order, num_batches)
    ]
    yield from batches
    if redeliver:
        yield f"{batches[0][0]}-redelivered", batches[0][1]


def quarantine(table: Table, rejected_rows: DataFrame) -> None:
    """Append a delivery's rejected rows to the quarantine table. Appending the same batch again is a no-op."""
    table.append(f"batch-{content_digest(rejected_rows)}", rejected_rows)
