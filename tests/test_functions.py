"""Tests for the scalar parsers, using synthetic inputs and manually computed expected values."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reelmill.functions import (
    casts,
    dates,
    durations,
    entries,
    json_values,
    money,
    names,
    times,
    titles,
)
from tests.support import create_df


def apply_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"given {data_type}", [(value,) for value in inputs]).select(
        "given", function(F.col("given"))
    )
    return dict(df.collect())


def assert_function_returns(spark, function, expected, data_type="string"):
    assert apply_function(spark, function, expected, data_type) == expected


def box_office(text):
    return money.token_dollars(money.money_token(money.collapse_money_range(text)))


def test_money_parsing(spark):
    expected = {
        "$21.4 million": 21_400_000,
        "$1.2 billion": 1_200_000_000,
        "$ 3 Millon": 3_000_000,
        "$7\u00a0million": 7_000_000,
        "$8.2 million": 8.2 * 10**6,
        "$1,234,567": 1_234_567,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$10–12 million": 12_000_000,
        "$10-$12 million": 12_000_000,
        "$5 million (1990–91)": None,
        "$5 million\n(1990–91)": 5_000_000,
        "$5 million (re-release)": 5_000_000,
        "$500": None,
        "$1234567": None,
        "£3 million": None,
        "HK$30 million": 30_000_000,
        "$1,234 million": None,
        "$1,234,567 million": 1234,
        "$12[3] million": None,
        "$4 million $9 million": 4_000_000,
        "words " * 5_000 + "$2 million": 2_000_000,
        None: None,
    }
    assert_function_returns(spark, box_office, expected)


def test_strip_citations_also_removes_following_space(spark):
    assert_function_returns(
        spark,
        money.strip_citations,
        {"$12[3] million [4][5]": "$12million ", "[a] []": "[a] []"},
    )


def test_lenient_money_parsing(spark):
    expected = {
        "$500": 500,
        "$1.5M": 1_500_000,
        "$1.234.567": 1_234_567,
        "$5 million (1990–91)": 5e6,
        "$5 more": 5,
    }
    assert_function_returns(
        spark,
        money.full_dollars,
        {**expected, "$10–12 million": 12e6, "$1,234 million": 1234e6, "£3": None},
    )


def test_lenient_money_parses_ranges_and_scales_or_returns_null(spark):
    ranges = {
        "$5 million–$7 million": 7e6,
        "$10 to 12 million": 12e6,
        "$5 million - 1990": None,
    }
    scales = {
        "$2 bn": 2e9,
        "$500 thousand": 5e5,
        "$1,5 million": 1.5e6,
        "$1,23,456": None,
        "$7 total": 7,
    }
    assert_function_returns(spark, money.full_dollars, ranges | scales)


def test_lenient_duration_parses_common_formats_or_returns_null(spark):
    expected = {
        "1 hour and 42 minutes": 102,
        "1,440 minutes": 1440,
        "1:42": 102,
        "TBA 2019": None,
        "102:30": None,
    }
    assert_function_returns(spark, durations.full_minutes, expected)


def test_parse_object_rejects_input_that_closes_json_envelope(spark):
    expected = {'{"a":1}': False, '{"a":1},"end of text":null} junk': True}
    assert_function_returns(
        spark, lambda text: F.isnull(json_values.parse_object(text)), expected
    )


def test_date_parsing_with_default_patterns(spark):
    expected = {
        "July 11, 1990": date(1990, 7, 11),
        "July\u00a011,\u00a01990": date(1990, 7, 11),
        "July 4, 1990": date(1990, 1, 1),
        "1990-07-11": date(1990, 7, 11),
        "1990/07/11": date(1990, 7, 11),
        "1990007011": date(1990, 7, 11),
        "1990-07-04": date(1990, 1, 1),
        "11 July 1990": date(1990, 7, 1),
        "july 11, 1990": date(1990, 1, 1),
        "1989 (festival) July 11, 1990": date(1989, 1, 1),
        "February 30, 1990": None,
        "9999": date(9999, 1, 1),
        "0000": None,
        "TBA": None,
        None: None,
    }
    assert_function_returns(
        spark, lambda text: dates.token_date(dates.date_token(text)), expected
    )


def test_date_parsing_with_extended_patterns(spark):
    expected = dict.fromkeys(
        ["July 4, 1990", "4 July 1990", "04 July 1990", "1990.07.04"], date(1990, 7, 4)
    )
    assert_function_returns(
        spark,
        lambda text: dates.token_date(dates.date_token(text, dates.EXTENDED_PATTERNS)),
        expected,
    )


def test_duration_parsing(spark):
    expected = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h 30m": 90,
        "2 hours": 120,
        "1 hour, 42 minutes": 60,
        "1.5 hours": 300,
        "90–95 minutes": 95,
        "102 Minutes": 0,
        "unknown": 0,
        "95 minutes 110 minutes": 95,
        None: None,
    }
    assert_function_returns(spark, durations.duration_minutes, expected)


def test_lenient_duration_parsing(spark):
    expected = dict.fromkeys(
        ["1 hour, 42 minutes", "1:42:10", "102 Minutes", "102", "1.7 hours"], 102
    )
    assert_function_returns(
        spark, durations.full_minutes, {**expected, "unknown": None}
    )


@pytest.mark.parametrize(
    ("cast", "good", "bad"),
    [
        (
            casts.to_integer,
            {" +007 ": 7, str(-(2**63)): -(2**63)},
            ["1.5", "1.0", "1,204", str(2**63), "\t1", "1\n", "١"],
        ),
        (
            casts.to_decimal,
            {"5.": 5, ".5": 0.5, " -3e-06": -3e-06},
            ["NaN", "inf", "1e999", "1d", "6,5", ".", "0x1p3"],
        ),
        (
            casts.to_iso_date,
            {" 0001-01-01": date(1, 1, 1)},
            ["0000-01-01", "2003-02-30", "1990", "1990-7-1", "1990-07-11 x"],
        ),
    ],
)
def test_strict_casts(spark, cast, good, bad):
    assert_function_returns(spark, cast, good | dict.fromkeys([*bad, "", None]))


def test_epoch_times_are_utc(spark):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        -62_135_596_800: datetime.min,
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -(2**63): None,
        None: None,
    }
    assert_function_returns(spark, times.utc_time, expected, "bigint")
    assert_function_returns(
        spark,
        times.utc_date,
        {seconds: time and time.date() for seconds, time in expected.items()},
        "bigint",
    )


def test_title_id_extraction_and_title_normalisation(spark):
    ids = {
        "/tt12345678/": "tt1234567",
        "tt123 tt7654321": "tt7654321",
        "TT1234567": None,
    }
    assert_function_returns(spark, titles.title_id, ids)
    assert_function_returns(
        spark,
        titles.normalised_title,
        {"L'Été 2 (1999 film)": "lété2", "A (film) ": "afilm", "?!": None},
    )


def test_entry_code_and_name_extraction(spark):
    def extract_codes_and_names(column):
        return F.transform(
            entries.extract_entries(column),
            lambda e: F.array(entries.extract_entry_code(e), entries.entry_name(e)),
        )

    expected = {
        """[{'name': "Bo's", 'id': 07}, {'iso_639_1': '', 'name': ''}]""": [
            ["07", "Bo's"],
            ["", ""],
        ],
        "{'name': None, 'name': 'second'}": [[None, None]],
        "[]": [],
    }
    assert_function_returns(spark, extract_codes_and_names, expected)


def test_json_value_accessors(spark):
    def apply_accessors(text):
        value = F.parse_json(text)
        return F.struct(
            json_values.get_json_type(value),
            json_values.value_text(value),
            json_values.value_list(value),
        )

    expected = {
        '"[1]"': ("string", "[1]", ["[1]"]),
        '["a", " b"]': ("list", "a  b", ["a", " b"]),
        "[]": ("list", "", []),
        "12345678901234567890123": (
            "number",
            "12345678901234567890123",
            ["12345678901234567890123"],
        ),
        "true": ("boolean", "true", ["true"]),
        '{"a": 1}': ("object", None, ['{"a":1}']),
        "null": ("null", None, None),
        None: (None, None, None),
    }
    assert_function_returns(spark, apply_accessors, expected)


def test_duplicate_json_key_keeps_last_value(spark):
    objects = {'{"a":1,"b":2,"a":3}': '{"a":3,"b":2}'}
    arrays = {'[1,{"a":1,"a":3}]': '[null,{"a":3}]'}
    assert_function_returns(
        spark, lambda text: F.to_json(json_values.parse_object(text)), objects
    )
    assert_function_returns(
        spark, lambda text: F.to_json(json_values.parse_object_array(text)), arrays
    )


def test_malformed_json_rejection_matches_python(spark):
    rng = random.Random(3)
    valid_json = '{"a": ["x", "\\u00e9"], "A": null, "b": {"c": 10}}'
    texts = {
        valid_json,
        f"[{valid_json}, 1]",
        valid_json + valid_json,
        valid_json + ',"x":{}',
        f"[{valid_json}]]",
    }
    for _ in range(1_500):
        text = rng.choice([valid_json, f"[{valid_json}, null]"])
        start = rng.randrange(len(text) + 1)
        texts.add(
            text[:start]
            + rng.choice(["", *'{}[]",:\\ \n\tx'])
            + text[start + rng.choice([0, 1, 2, 99]) :]
        )

    def validate_with_python(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        return [isinstance(parsed, dict), isinstance(parsed, list)]

    def validate_with_spark(text):
        return F.array(
            F.isnotnull(json_values.parse_object(text)),
            F.isnotnull(json_values.parse_object_array(text)),
        )

    assert_function_returns(
        spark, validate_with_spark, {text: validate_with_python(text) for text in texts}
    )


def test_sql_literals_and_column_names_handle_special_characters(spark):
    texts = ["it's", "back\\slash", "${spark.master}", "a.b", "`tick`", "é\n"]
    assert (
        list(spark.range(1).selectExpr(*map(names.sql_string, texts)).first()) == texts
    )
    assert spark.range(1).toDF("a.`b`").select(names.quoted("a.`b`")).columns == [
        "a.`b`"
    ]
    keys = ["Release Date", "Release date", "Release date ", ""]
    assert len({names.column_name_for(key).lower() for key in keys}) == len(keys)
