"""Tests for column expressions on hand-picked values. The malformed JSON and unusual names are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from foreshock.functions import names, numeric, parsing, text


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        results = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_outputs


def test_parse_decimal_accepts_sign_and_exponent_and_rejects_other_formats(check):
    invalid_cases = dict.fromkeys(
        [
            "None",
            "-",
            "",
            "1,250,000",
            "NaN",
            "Infinity",
            "1d",
            " 1",
            "1\n",
            "1e999",
            None,
        ]
    )
    check(
        parsing.parse_decimal,
        {"0": 0.0, "-12.5": -12.5, "+.5": 0.5, "0.35E9": 3.5e8, **invalid_cases},
    )


def test_date_parsers_require_valid_dates_in_exact_format(check):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29",
            "2025-3-1",
            "2025-03",
            "2025-03-01 and later",
            "0000-01-01",
            "TBD",
            None,
        ]
    )
    check(parsing.parse_iso_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases})
    invalid_cases = dict.fromkeys(
        ["2/30/2025", "13/1/2025", "1/1/25", "001/1/2025", None]
    )
    check(
        parsing.parse_us_date,
        {"3/4/2025": date(2025, 3, 4), "03/04/2025": date(2025, 3, 4), **invalid_cases},
    )


def test_parse_utc_time_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    invalid_cases = dict.fromkeys(
        ["2025-03-09T25:00:00Z", "2025-03-09 02:30:00", "2025-03-09T02:30:00+01:00"]
    )
    check(
        parsing.parse_utc_time,
        {"2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30), **invalid_cases},
    )


def test_parse_json_records_rejects_malformed_json_and_schema_mismatches(check):
    malformed = [
        '{"a": [{"x": "1"}]',
        '{"a": []} junk',
        "{'a': []}",
        '{"a": [], "b": NaN}',
        "<html>",
        "",
        None,
    ]
    schema_mismatches = ['{"a": {"x": 1}}', '[{"a": []}]', "{}", "3"]
    expected = {
        '{\n "a": [{"x": "\\u00e9"}, {"x": 1.5}, {}]}': [
            {"x": "é"},
            {"x": "1.5"},
            {"x": None},
        ],
        '{"a": []}': [],
        **dict.fromkeys(malformed + schema_mismatches),
    }
    check(lambda body: parsing.parse_json_records(body, ["x"], "a"), expected)


def test_parse_json_records_rejects_trailing_content(check):
    invalid_bodies = ['[{"x": "1"}],"next":null', '[{"x": "1"}],[]', '[{"x": "1"}],']
    check(
        lambda body: parsing.parse_json_records(body, ["x"]),
        dict.fromkeys(invalid_bodies),
    )


def test_parse_json_records_keeps_non_object_elements_as_nulls(check):
    expected = {'[{"x": "1"}, 3, null, {"x": "2"}]': ["1", None, None, "2"]}
    check(lambda body: parsing.parse_json_records(body, ["x"])["x"], expected)


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.has_text,
        {"": False, " \t\n\u00a0\u2003\u3000": False, " x ": True, None: None},
    )
    check(text.strip, {"\u00a0\ta \n b\u3000": "a \n b", "x": "x", " ": ""})
    check(text.split_at_space, {" a\u00a0b\t\tc ": ["a", "b", "c"], "": []})


def test_contains_any_word_matches_whole_words_and_stems(check):
    word_cases = {
        "a rif.": True,
        "rif's": True,
        "tariff": False,
        "rif2": False,
        "érif": False,
        "\U00020001rif": False,
    }
    stem_cases = {"redundancies": True, "nonredundancy": False}
    check(
        lambda value: text.contains_any_word(value, ["rif"], ["redundanc"]),
        word_cases | stem_cases,
    )


def test_name_normalization(check):
    expected = {
        "Abc Inc.": "abc .",
        "Abc Co.Ltd, Town": "abc",
        "Abc Co-op": "abc -op",
        " ÉCO\u00a0\tHOLDINGS  Cobalt ": "éco cobalt",
        "Group.x inc_1": ".x inc_1",
        "Inc Group": "",
        ", Town": "",
        None: None,
    }
    check(names.normal_name, expected)
    check(names.sort_words, {"zeta éco . abc": ". abc zeta éco", "": ""})


def test_non_finite_numbers(check):
    check(
        numeric.finite,
        {
            1.5: 1.5,
            0.0: 0.0,
            math.nan: None,
            math.inf: None,
            -math.inf: None,
            None: None,
        },
        "double",
    )
    invalid_cases = dict.fromkeys([-0.1, 1.5, math.nan, math.inf, None], False)
    check(numeric.is_probability, {0.0: True, 1.0: True, **invalid_cases}, "double")


def test_kolmogorov_tail_matches_series_expansion(check):
    def sum_series(x_squared: float) -> float:
        return 2 * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * x_squared) for k in range(1, 20_000)
        )

    points = [1e-6, 0.01, 0.2, 0.999, 1.0, 1.844, 30.0]
    check(
        numeric.kolmogorov_tail,
        {0.0: 1.0} | {x: pytest.approx(sum_series(x), abs=1e-12) for x in points},
        "double",
    )
