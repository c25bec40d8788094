import csv
import random
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, struct, to_timestamp

from wardline.functions import clinical, dates, numbers, text
from wardline.functions.csv import count_fields, is_blank, split_fields


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over a string column maps each input to its expected value."""

    def assert_expression(expression, expected, column="value"):
        df = spark.createDataFrame(pa.table({column: pa.array(expected, pa.string())}))
        assert dict(df.select(column, expression).collect()) == expected

    return assert_expression


def test_missing_markers_require_exact_case_sensitive_match(spark):
    non_markers = [" ?", "none", " ", "NULL ", "na", "0"]
    raw_df = spark.createDataFrame(
        [(value, 1) for value in (*text.MISSING_MARKERS, *non_markers)], ["a.b-c", "n"]
    )
    assert [row[0] for row in text.replace_markers_with_null(raw_df).collect()] == [
        None
    ] * 20 + non_markers


def test_trimmed_strips_only_unicode_whitespace(check):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITESPACE}
    check(
        text.trimmed("value"),
        padded
        | {"a\xa0": "a", "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a", "": ""},
    )


def test_recode_handles_quotes_and_backslashes(check):
    check(
        text.recode("value", {"it's": "a\\b"}),
        {"it's": "a\\b", "its": None, None: None},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_count_accepts_only_integers_in_long_range(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_counts = {
        "3": 3,
        "03": 3,
        "+3.": 3,
        " 3.0\t": 3,
        "-1": -1,
        "1e1": 10,
        "250e-1": 25,
        "-0.0": 0,
        "0e999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "0" * 50 + "7": 7,
        "7." + "0" * 50: 7,
    }
    invalid_counts = [
        "3.5",
        ".5",
        "0.95",
        "3." + "0" * 40 + "1",
        "9223372036854775808",
        "1e19",
        "1e999999999",
        "1e-999999999",
        "3d",
        "3f",
        "3,0",
        "inf",
        "NaN",
        "0x10",
        "1e",
        ".",
        "",
        "3\xa0",
        "\x013",
        "\N{ARABIC-INDIC DIGIT THREE}",
        None,
    ]
    check(numbers.parse_count("value"), valid_counts | dict.fromkeys(invalid_counts))


def test_parse_count_matches_exact_arithmetic(check):
    rng = random.Random(1)

    def random_digits(max_length):
        return "".join(rng.choices("0001239", k=rng.randint(1, max_length)))

    def parse_exact(numeral):
        value = Fraction(numeral)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    numerals = [
        f"{rng.choice('+-')}{random_digits(20)}.{random_digits(4)}e{rng.randint(-6, 8)}"
        for _ in range(500)
    ]
    check(
        numbers.parse_count("value"),
        {numeral: parse_exact(numeral) for numeral in numerals},
    )


def test_parse_number_accepts_fractional_values(check):
    check(
        numbers.parse_number("value"),
        {"3.5": 3.5, " .5 ": 0.5, "1e1": 10.0, "3d": None, "Infinity": None},
    )


def test_parses_bracket_bounds(check):
    invalid = [
        "[60-70]",
        "[-5-10)",
        "[a-b)",
        "60-70",
        "[1-2-3)",
        "[1-" + "9" * 19 + ")",
        "[60\N{EN DASH}70)",
        None,
    ]
    check(
        array(
            numbers.bracket_lower_bound("value"), numbers.bracket_upper_bound("value")
        ),
        {"[60-70)": [60, 70], "\xa0[ 5 - +9 )\n": [5, 9], "[70-60)": [70, 60]}
        | dict.fromkeys(invalid, [None, None]),
    )


def test_diagnosis_groups(check):
    codes_by_group = {
        "diabetes": ["250", "250.83", "2501"],
        "circulatory": ["390", " 459 ", "459.0", "428x", "0431"],
        "respiratory": ["460", "519"],
        "digestive": ["520", "579"],
        "other": ["389.9", "459.9", "519.1", "579.1", "v57", "E885", "0250", "9" * 400],
        None: [None, " ? ", "  "],
    }
    expected = {
        code: group for group, codes in codes_by_group.items() for code in codes
    }
    check(clinical.diagnosis_group("value"), expected)
    check(clinical.diagnosis_group(clinical.diagnosis_code("value")), expected)


def test_dose_status_is_trimmed_and_case_sensitive(check):
    check(
        struct(clinical.dose_status("value"), clinical.active_flag("value")),
        {
            "No": ("no", 0),
            " Up\xa0": ("increased", 1),
            "Down": ("decreased", 1),
            "steady": (None, None),
        },
    )


def test_gender_is_not_trimmed_but_race_is(check):
    check(
        clinical.gender_code("value"),
        {"Female": "F", "Unknown/Invalid": "U", " Male": None},
    )
    races = {
        "AfricanAmerican": "African American",
        " Asian ": "Asian",
        "African American": None,
    }
    check(clinical.race_label("value"), races)


def test_lab_results(check):
    check(
        clinical.lab_result("value"),
        {" None ": None, " ": None, " >8": ">8", "none": "none"},
    )


def test_unknown_outcome_counts_as_readmitted_with_null_flags(check):
    indicators = struct(
        clinical.is_readmitted(),
        clinical.is_readmitted_30d(),
        clinical.readmitted_any_flag(),
        clinical.readmitted_30d_flag(),
    )
    known_outcomes = {
        " no ": (False, False, 0, 0),
        "<30": (True, True, 1, 1),
        ">30": (True, False, 1, 0),
    }
    check(
        indicators,
        known_outcomes | dict.fromkeys(["MAYBE", None], (True, False, None, None)),
        "readmitted",
    )


def test_split_fields_matches_python_csv_reader(check):
    rng = random.Random(2)
    fields = [
        "",
        "a",
        " b ",
        "c\\",
        'd"e',
        'f""',
        '""',
        '"g,h"',
        '"i""j"',
        '""""',
        '","',
        ' "k"',
        '"\\"',
    ]
    lines = {",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(400)}
    expected = {line: next(csv.reader([line])) for line in lines}
    check(split_fields(col("value")), expected)
    check(
        count_fields(col("value")),
        {line: len(parts) for line, parts in expected.items()},
    )


def test_long_quoted_field_is_not_truncated(check):
    check(
        split_fields(col("value")),
        {'1,"' + 'a,""' * 200_000 + '",2': ["1", 'a,"' * 200_000, "2"]},
    )


def test_is_blank_allows_only_spaces_and_tabs(check):
    check(is_blank(col("value")), {"": True, " \t ": True, "\xa0": False, " ,": False})


def test_day_and_week_boundaries_use_utc(check):
    timestamp = to_timestamp("value")
    check(
        array(dates.utc_day(timestamp), dates.utc_week_start(timestamp)),
        {
            "2025-01-05T23:59:59.999999Z": [date(2025, 1, 5), date(2024, 12, 30)],
            "2025-01-06T00:00:00Z": [date(2025, 1, 6), date(2025, 1, 6)],
            "1969-12-31T23:59:59.5Z": [date(1969, 12, 31), date(1969, 12, 29)],
        },
    )
