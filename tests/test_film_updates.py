"""Test how many stored film rows an incremental delivery scans and how it handles previously updated rows.

All pages and catalog records are synthetic.
"""

import json
from datetime import datetime

import pytest

from reelmill.plans.updates.incremental import (
    apply_delivery,
    read_snapshot,
    read_updates,
)
from tests.support import assert_same_rows, catalog_cells, measured_work, write_source


@pytest.fixture(autouse=True)
def filtered_as_if_large(as_if_large, monkeypatch):
    monkeypatch.setattr("reelmill.sinks.merged._FILTER_FROM_BYTES", 0)


def page(url, imdb_id):
    return json.dumps(
        {"url": url, "Director": "Ada", "imdb_link": imdb_id and f"tt{imdb_id:07d}"}
    )


def make_catalog_record(kaggle_id, imdb_id):
    return catalog_cells(
        id=kaggle_id and str(kaggle_id), imdb_id=imdb_id and f"tt{imdb_id:07d}"
    )


def snapshot(spark, base_dir, pages, catalog_rows):
    wiki_records = [(record_no, page(*row)) for record_no, row in enumerate(pages)]
    catalog_records = [
        (record_no, *make_catalog_record(*row))
        for record_no, row in enumerate(catalog_rows)
    ]
    return read_snapshot(
        spark,
        write_source(
            base_dir / "snapshot",
            wiki_records=wiki_records,
            film_catalog=catalog_records,
        ),
    )


def create_updates(spark, base_dir, day, pages, catalog_rows):
    updated_at = datetime(2024, 1, day)
    name = f"day-{day}"
    wiki_updates = [(day, updated_at, page(*row)) for row in pages]
    catalog_updates = [
        (day, updated_at, *make_catalog_record(*row)) for row in catalog_rows
    ]
    return read_updates(
        spark,
        write_source(
            base_dir / name, wiki_updates=wiki_updates, catalog_updates=catalog_updates
        ),
        name,
    )


def test_small_delivery_has_bounded_table_scans(spark, warehouse, tmp_path):
    film_ids = range(1, 3_001)
    apply_delivery(
        snapshot(
            spark,
            tmp_path,
            [(f"p{n}", n) for n in film_ids],
            [(n, n) for n in film_ids],
        ),
        warehouse,
    )
    apply_delivery(create_updates(spark, tmp_path, 1, [("p1", 2)], [(3, 4)]), warehouse)
    second_update = create_updates(spark, tmp_path, 2, [("p5", 6)], [(7, 8)])
    with measured_work(spark) as metrics:
        apply_delivery(second_update, warehouse)
    assert warehouse.table("movies_with_ratings").read().count() == len(film_ids) - 2
    assert metrics["rows_read"] < 15 * len(film_ids)


def test_changed_null_and_duplicate_join_keys_yield_one_row_per_film(
    spark, warehouse, tmp_path
):
    pages = [
        ("unlinked", None),
        ("a", 1),
        ("b", 2),
        ("moved", 1),
        ("early", 5),
        ("c", 3),
        ("d", 4),
        (None, 6),
    ]
    catalog_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, None),
        (6, 6),
        (None, 1),
    ]
    for delivery in (
        snapshot(spark, tmp_path, pages, catalog_rows),
        create_updates(
            spark, tmp_path, 1, [("moved", 2), ("early", 4)] * 2, [(2, 2)] * 2
        ),
        create_updates(
            spark,
            tmp_path,
            2,
            [("a", None), ("unlinked", 3), ("d", 4), (None, 6)],
            [(5, 3), (None, 3)],
        ),
    ):
        apply_delivery(delivery, warehouse)
    for table_name in ("movies", "movies_with_ratings"):
        films_df = (
            warehouse.table(table_name).read().select("kaggle_id", "wikipedia_url")
        )
        assert_same_rows(
            films_df, [(2, "b"), (3, "unlinked"), (4, "early"), (5, "unlinked")]
        )
