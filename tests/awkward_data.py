"""Generators for small source tables with edge-case values, ties and skewed keys. All data is synthetic,
including the deliberately corrupted JSON and CSV."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from reelmill.plans.wiki import fields
from reelmill.sources.tables import CATALOG_COLUMNS

MONEY = [
    "$21.4 million",
    "$1.2 Billion",
    "$ 3 Millon",
    "$7\u00a0million",
    "$1,234,567",
    "$1.234",
    "$1.234.567",
    "$10–12 million",
    "$10-$12 million",
    "$5 million (1990–91)",
    "$5 million\n(1990–91)",
    "$5 million\r(1990–91)",
    "$5 million (re-release)",
    "$500",
    "£3 million",
    "$1,234 million",
    "$1,234,567 million",
    "$12[3] million",
    "$1.234 million",
    "$8.2 million",
    "$1.5M",
    ["$4", "million"],
    [],
    "",
    None,
    2500000,
]
DATES = [
    "July 11, 1990",
    "July 11, 1997",
    "July 4, 1991",
    "11 July 1990",
    "1990-07-11",
    "1999x07y11",
    "1990-07-04",
    "july 11, 1990",
    "February 30, 1990",
    "1990-19-39",
    "0000",
    "9999",
    "0001",
    "1996",
    "January 10, 1996",
    "TBA",
    "1989 (festival) July 11, 1990",
    ["May 18, 2018", "(", "2018-05-18", ")"],
    "",
    None,
    1991,
]
DURATIONS = [
    "102 minutes",
    "102 minutes\n",
    "1 hour 42 minutes",
    "1h 30m",
    "2 hours",
    "1 hour, 42 minutes",
    "1.5 hours",
    "90–95 minutes",
    "102 Minutes",
    "0 min",
    "1:42:10",
    "unknown",
    "minutes",
    ["95 minutes", "110 minutes"],
    "",
    None,
    88,
]
TITLES = [
    "Untitled",
    "untitled (film)",
    "Untitle (1990 film)",
    "Un-titled!",
    "Untitled (film) ",
    "Émile",
    "Emile",
    "A",
    "ab",
    "The Long Night of the Comet",
    "The Lng Night of the Comets",
    "映画 2",
    "!!!",
    " ",
    "",
    "NA",
    None,
]
PEOPLE = [
    "Ada",
    " Ada ",
    "ada",
    "Bo",
    "Cy, Jr.",
    "Dée",
    "",
    " ",
    "\tTab",
    *(f"Extra {i}" for i in range(25)),
]
EDGE_CASE_KEYS = [
    "directed by",
    "Budget ",
    "imdb_id",
    "record_no",
    "a.b",
    "`tick`",
    "it's",
    "back\\slash",
    "${x}",
    "",
    "😀",
]
INVALID_JSON_RECORDS = [
    "",
    "{",
    "[]",
    "{}",
    "null",
    "7",
    '{"Director": "A", "imdb_link": "tt0000001"} x',
    "{'Director': 'A'}",
]
GENRES = [
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': \"Children's\"}, {'id': 1, 'name': 'Drama'}]",
    "[{'name': '', 'id': 007}]",
    "[{'id': 3, 'name': None}]",
    "[{'iso_639_1': '', 'name': 'a\\'}]",
    "[{'name': 'Drama'}]",
    "[{}]",
    "[]",
    "",
    None,
    "{'iso_3166_1': 'XA', 'name': 'Two\nlines'}",
]
FILM_IDS = [*range(1, 25), -3, 0, 2**62 + 1, 2**62 + 2]
MALFORMED_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1,204",
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "9" * 20,
    None,
]
STARS = [half_stars / 2 for half_stars in range(1, 11)]
NEW_YEAR_EPOCH_SECONDS = 1_704_067_200


def _weighted_choice(rng, common_values, rare_values, common_probability=0.85):
    return rng.choice(
        common_values if rng.random() < common_probability else rare_values
    )


def _skewed_choice(rng, values):
    """Return the first value a third of the time, and a uniformly random value otherwise."""
    return _weighted_choice(rng, values, values[:1], 2 / 3)


def _number_and_shuffle(rng, rows):
    """Prepend increasing row numbers with both small and very large gaps, then shuffle the rows."""
    row_number, numbered_rows = -(2**56), []
    for row in rows:
        row_number += _weighted_choice(
            rng, [1, 1, 2, 7], [2**16, 2**33, 2**63 // len(rows)], 0.9
        )
        numbered_rows.append((row_number, *row))
    return rng.sample(numbered_rows, len(numbered_rows))


def _assign_file_names(rng, file_contents):
    names = [
        "",
        "_hidden",
        ".dot",
        "a b+c%20.gz",
        "sub/dir",
        "x=*?[1]:",
        "Ünï" * 51,
        "007",
        "7",
        "A",
        "a",
    ]
    names += [f"file-{i}" for i in range(len(file_contents))]
    return list(
        zip(names, rng.sample(["", "\n", *file_contents], len(file_contents) + 2))
    )


def _random_title_id(rng):
    return f"tt{_skewed_choice(rng, [*range(1, 60), 0]):07d}"


def _random_page(rng):
    edge_case_links = [None, "", "TT0000001", ["tt0000001"], "tt00000021"]
    link = _weighted_choice(
        rng, [f"https://titles.example/{_random_title_id(rng)}/"], edge_case_links
    )
    url = _weighted_choice(
        rng,
        [f"https://wiki.example/{_skewed_choice(rng, range(150))}"],
        [None, "", 5, ["x"]],
        0.95,
    )
    page = {
        "url": url,
        "imdb_link": link,
        "title": rng.choice(TITLES),
        "Director": "Ada",
    }
    values_by_field = {
        "Box office": MONEY,
        "Budget": MONEY,
        "Release date": DATES,
        "Running time": DURATIONS,
    }
    for field in (*fields.PARSED_COLUMNS.values(), *fields.LIST_COLUMNS.values()):
        for key in fields.get_field_aliases(field):
            if rng.random() < (0.8 if key == field else 0.2):
                people = rng.choices(PEOPLE, k=rng.choice([0, 1, 2, 3, 20]))
                page[key] = rng.choice(
                    values_by_field.get(
                        field, [people, people, people, rng.choice(PEOPLE), None]
                    )
                )
    for key in (*fields.ALTERNATE_TITLE_KEYS, *EDGE_CASE_KEYS, fields.SERIES_KEY):
        if rng.random() < (0.12 if key in EDGE_CASE_KEYS else 0.03):
            page[key] = rng.choice(["題名", ["x", "y"], [], "", None])
    if rng.random() < 0.1:
        del page[rng.choice(["Director", "imdb_link"])]
    return dict(rng.sample(list(page.items()), len(page)))


def _random_page_json(rng):
    return _weighted_choice(
        rng,
        [json.dumps(_random_page(rng), ensure_ascii=rng.random() < 0.5)],
        INVALID_JSON_RECORDS,
        0.93,
    )


def _random_catalog_records(rng):
    """Return a list with one complete record or, occasionally, one or both fragments of a split record."""
    film_id = _skewed_choice(rng, FILM_IDS)
    values = {
        "adult": _weighted_choice(
            rng, ["False"], ["True", "True", "false", "False ", "", None], 0.8
        ),
        "id": _weighted_choice(
            rng, [str(film_id), str(film_id), f" {film_id:+04d} "], MALFORMED_NUMBERS
        ),
        "imdb_id": _weighted_choice(
            rng,
            [_random_title_id(rng)],
            [None, "", " tt0000001", "tt00000021", "tt0000002\n"],
        ),
        "budget": _weighted_choice(
            rng, ["0", "0", "-5", "21400000", " 8200000 ", "1.5"], MALFORMED_NUMBERS
        ),
        "release_date": _weighted_choice(
            rng,
            [
                "1964-12-31",
                "1965-01-01",
                "1990-07-11",
                " 1991-02-28 ",
                "0001-01-01",
                "9999-12-31",
                "2024-01-02",
            ],
            ["0000-01-01", "2003-02-30", "1990", "1990-7-1", "1990-07-11T00", "", None],
        ),
        "title": rng.choice(TITLES),
        "original_title": rng.choice(TITLES),
        "overview": rng.choice(['Say "hi",\r\nthen\nleave\\', "plot " * 900, "", None]),
        "video": "False",
    }
    for name in ("popularity", "revenue", "runtime", "vote_average", "vote_count"):
        values[name] = _weighted_choice(
            rng,
            ["0", "0.0", "102", "90.5", ".5", "5.", "-1", " 2.14e7 ", "+12000000"],
            MALFORMED_NUMBERS,
        )
    for name in (
        "belongs_to_collection",
        "genres",
        "production_companies",
        "production_countries",
        "spoken_languages",
    ):
        values[name] = rng.choice(GENRES)
    record = [values.get(name) for name in CATALOG_COLUMNS]
    head = (*record[:9], *[None] * 13)
    tail = (" and the rest", *record[9:], *[None] * 8)
    return _weighted_choice(
        rng, [[tuple(record)]], [[head, tail], [head, tail], [head], [tail]]
    )


def _generate_rating(rng):
    return (
        _weighted_choice(
            rng, [_skewed_choice(rng, [*range(1, 60), -1, 2**62])], [None], 0.97
        ),
        _weighted_choice(rng, [_skewed_choice(rng, [*FILM_IDS, 999])], [None], 0.97),
        _weighted_choice(
            rng,
            STARS,
            [None, float("nan"), float("inf"), -0.0, 0.0, 3.25, 1e-7, -1.0],
            0.93,
        ),
        _weighted_choice(
            rng,
            [
                NEW_YEAR_EPOCH_SECONDS
                + 1800 * rng.randrange(-40, 40)
                + rng.choice([0, 0, 1])
            ],
            [
                None,
                0,
                -1,
                1,
                4_102_444_799,
                4_102_444_800,
                253_402_300_800,
                -62_135_596_801,
                2**63 - 1,
                -(2**63),
            ],
            0.93,
        ),
    )


def _generate_rating_delivery(rng):
    rating = _generate_rating(rng)
    event_time = (
        rating[3]
        if rating[3] and abs(rating[3] - NEW_YEAR_EPOCH_SECONDS) < 10**6
        else NEW_YEAR_EPOCH_SECONDS
    )
    delay = rng.choice([-300, 5, 5, 4_000, 80_000, 86_400, 86_400.5, 10**7])
    return (*rating, datetime(1970, 1, 1) + timedelta(seconds=event_time + delay))


def _generate_json_file(rng):
    elements = [
        _weighted_choice(
            rng, [_random_page(rng)], [None, {}, 3, '{"a": 1}', [{"a": 1}]]
        )
        for _ in range(rng.randrange(15))
    ]
    content = json.dumps(
        elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return _weighted_choice(
        rng,
        [content],
        [content[:-1], content + "]", content + " x", json.dumps(_random_page(rng))],
        0.75,
    )


def _generate_catalog_file(rng):
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    invalid_headers = [
        CATALOG_COLUMNS[:-1],
        (*CATALOG_COLUMNS, ""),
        CATALOG_COLUMNS[::-1],
    ]
    writer.writerow(_weighted_choice(rng, [CATALOG_COLUMNS], invalid_headers))
    for _ in range(rng.randrange(20)):
        row = _random_catalog_records(rng)[0]
        ragged_rows = [(), ("  ",), row[:5], row[:9], (*row, ""), (*row, "", "x")]
        writer.writerow(_weighted_choice(rng, [row], ragged_rows, 0.7))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))
