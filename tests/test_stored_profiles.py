"""Tests for the profiling jobs' output tables and the rule suggestion jobs. All pages are synthetic."""

import json

from reelmill.functions.names import column_name_for
from reelmill.plans.catalog.audits import catalog_cast_audit
from reelmill.plans.wiki.cleaning import CLEAN_COLUMNS, clean_wiki
from reelmill.plans.wiki.formats import discover_value_formats
from reelmill.plans.wiki.profiling import prune_sparse_fields, records_to_wide_table
from reelmill.plans.wiki.records import admit_film_records
from reelmill.plans.wiki.synonyms import suggest_field_synonyms
from tests.support import assert_same_rows, catalog_cells, write_source


def write_film_source(base_dir, pages):
    films = [
        {"Director": "Ada", "imdb_link": f"tt{i:07d}", **page}
        for i, page in enumerate(pages)
    ]
    return write_source(
        base_dir / "source", wiki_records=list(enumerate(map(json.dumps, films)))
    )


def test_prunes_fields_at_exactly_ninety_percent_null(spark, tmp_path, warehouse):
    pages = [{"Twice": ["a", "b"], "Once": "x"}, {"Twice": "", "Once": None}, *[{}] * 8]
    source = write_film_source(
        tmp_path, [*pages, {"imdb_link": "tt0000001", "Only in a copy": "x"}]
    )
    kept_by_field = {
        row.field: row.kept
        for row in prune_sparse_fields(spark, source, warehouse.root).collect()
    }
    dense_fields = ["Director", "Twice", "imdb_id", "imdb_link"]
    assert kept_by_field == dict.fromkeys(dense_fields, True) | {
        "Once": False,
        "Only in a copy": False,
    }
    assert warehouse.table("wiki_pruned").read().columns == [
        "record_no",
        *map(column_name_for, dense_fields),
    ]

    clean_wiki(spark, source, warehouse.root)
    films_df = warehouse.table("wiki_films").read()
    assert films_df.columns == [*CLEAN_COLUMNS, column_name_for("Twice")]
    assert_same_rows(
        films_df.select(column_name_for("Twice")).dropna(), [('["a","b"]',), ('""',)]
    )
    assert_same_rows(
        warehouse.table("wiki_films_columns").read(),
        [("Twice", column_name_for("Twice"))],
    )


def test_column_stays_string_if_any_value_fails_to_cast(spark, tmp_path, warehouse):
    rows = [
        (1, *catalog_cells(id="007", budget="1", popularity="1.5")),
        (2, *catalog_cells(popularity="high")),
    ]
    catalog_cast_audit(
        spark, write_source(tmp_path / "source", film_catalog=rows), warehouse.root
    )
    stored_df = (
        warehouse.table("catalog_strictly_typed")
        .read()
        .select("id", "budget", "popularity")
    )
    assert_same_rows(stored_df, [(7, "1", "1.5"), (None, None, "high")])


def test_suggests_spelling_variants_but_not_unrelated_keys(spark, sample_source):
    rows = suggest_field_synonyms(spark, sample_source).collect()
    suggested = {row.unknown_key: row.standard_field for row in rows if row.suggested}
    expected = {
        "Countries": "Country",
        "Languages": "Language",
        "Release dates": "Release date",
    }
    assert (
        suggested.items()
        >= {**expected, "Production company": "Production company(s)"}.items()
    )
    assert not suggested.keys() & {"year", "Narrated by", "Executive producer(s)"}


def test_detects_synonym_with_dissimilar_name_by_value_overlap(spark, tmp_path):
    keys = ["Box office", "Box office", "Box office", "Gross"] * 20
    pages = [
        {key: f"${i} million", "Budget": "$1 million"} for i, key in enumerate(keys)
    ]
    [row] = suggest_field_synonyms(spark, write_film_source(tmp_path, pages)).collect()
    assert (row.unknown_key, row.standard_field, row.value_overlap) == (
        "Gross",
        "Box office",
        1,
    )
    assert row.exclusiveness > 0.9 and row.suggested


def test_unparsed_values_are_grouped_by_format(spark, tmp_path):
    pages = [
        {"Budget": text}
        for text in (
            "£3 million",
            "£3 million",
            "£12.5 Million",
            "€1,200,000",
            "$4 million",
        )
    ]
    pages += [
        {"Running time": "1:42:10", "Release date": "Oct '90"},
        {"Running time": "90 min", "Budget": None},
    ]
    expected = [
        ("Budget", "£9 million", 3, 0, 2, "£3 million"),
        ("Budget", "€9,9", 1, 0, 1, "€1,200,000"),
        ("Running time", "9:9:9", 1, 0, 1, "1:42:10"),
        ("Release date", "MONTH '9", 1, 0, 1, "Oct '90"),
    ]
    assert_same_rows(
        discover_value_formats(spark, write_film_source(tmp_path, pages)), expected
    )


def test_empty_source_returns_no_rows(spark, empty_source):
    for job in (records_to_wide_table, suggest_field_synonyms, discover_value_formats):
        assert job(spark, empty_source).collect() == []
