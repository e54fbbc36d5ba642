"""Test the file readers against Python's built-in JSON and CSV parsers. The malformed files are synthetic."""

import csv
import io
import json
import math
import random
import re

import pytest
from reelmill.plans.delivery_audit import audit_delivery
from reelmill.runtime import session_settings
from reelmill.sources.json_files import read_json_lines
from reelmill.streaming.files import stream_load_rating_files
from tests.support import assert_same_rows, run_sql

JSON_TYPE_NAMES = {
    str: "string",
    list: "list",
    int: "number",
    bool: "boolean",
    dict: "object",
    type(None): "null",
}


def read_archived_files(source, table):
    return sorted(run_sql(source, f"SELECT file_name, body FROM {table}")[1])


def expected_pages(source):
    pages, rejected = [], []
    for file_name, body in read_archived_files(source, "wiki_files"):
        try:
            elements = json.loads(body)
        except ValueError:
            elements = None
        if isinstance(elements, list):
            pages += [
                (file_name, index, page)
                for index, page in enumerate(elements)
                if isinstance(page, dict)
            ]
        else:
            rejected.append((file_name, "not_a_json_array", None))
    return pages, rejected


def cast_field(text, numeric_type):
    if not text:
        return None
    if not re.fullmatch(r"[-+.eE0-9 ]+", text) or not math.isfinite(numeric_type(text)):
        raise ValueError(text)
    return numeric_type(text)


def value_text(value):
    if isinstance(value, list):
        return " ".join(value)
    return None if value is None or isinstance(value, dict) else str(value)


def test_json_lines_order_is_preserved_across_splits(spark, tmp_path):
    lines = [json.dumps({"n": n}) for n in range(2_000)]
    (tmp_path / "pages.jsonl").write_text("\n".join([*lines, "", "[]", '{"n":']))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        scan = read_json_lines(spark, str(tmp_path))
        rows = sorted(
            scan.rows.selectExpr("record_no", "int(record['n']) AS n").collect()
        )
    assert [row.n for row in rows] == list(range(2_000))
    assert_same_rows(scan.rejected.select("text"), [("[]",), ('{"n":',)])
