"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.sources.tables import CATALOG_COLUMNS, SCHEMAS
from reelmill.specs import build_spec_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema, rows):
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_source(source_dir, **tables):
    """Write each source table to Parquet from row tuples. Omitted tables are written empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            Path(source_dir) / f"{name}.parquet",
        )
    return str(source_dir)


def catalog_cells(**overrides):
    """Return the 22 string fields of a catalog record. `adult` defaults to "False" and the rest to null."""
    return tuple({"adult": "False", **overrides}.get(name) for name in CATALOG_COLUMNS)


def run_sql(source, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_spec_rows(source, name, select="*"):
    return run_sql(source, f"SELECT {select} FROM ({build_spec_sql(name)})")[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_work(spark):
    """Yield a Counter of stage metrics, populated on exit: `tasks`, `rows_read`, `shuffled_rows`, `shuffled_bytes`."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            tasks=stage.numCompleteTasks(),
            rows_read=stage.inputRecords(),
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )


def _sorted_rows(rows):
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=_sort_key
    )


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
