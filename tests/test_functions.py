from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, parse_json
from pyspark.sql.types import TimestampType

from askframe.functions import dates, numbers, sql_types, text
from askframe.functions.code_text import plotting_code
from askframe.functions.json_values import Json
from tests.support import evaluate, make_df, collect_sorted_rows


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_strip_and_squeeze_handle_unicode_whitespace(spark):
    padded = f"{text.WHITE_SPACE}a{text.WHITE_SPACE}b{text.WHITE_SPACE}"
    check(spark, text.strip, {padded: f"a{text.WHITE_SPACE}b", "​a": "​a", None: None})
    check(spark, text.squeeze, {padded: "a b", "\xa0": ""})


def test_capitalize_uppercases_only_first_character(spark):
    check(
        spark,
        text.capitalize,
        {"DE LA-cruz": "De la-cruz", "éVA": "Éva", "": "", None: None},
    )


def test_words_splits_on_non_alphanumeric_characters(spark):
    check(
        spark,
        text.words,
        {"Café's NIGHT-ferry_2": ["café", "s", "night", "ferry", "2"], "?!": []},
    )


def test_group_concat_skips_nulls_and_sorts(spark):
    df = make_df(
        spark, [(1, "b"), (1, None), (1, "a"), (1, "b"), (2, None)], "g int, v string"
    )
    result_df = df.groupBy("g").agg(
        text.group_concat("v").alias("all"), text.group_concat("v", "|", distinct=True)
    )
    assert collect_sorted_rows(result_df) == [(1, "a, b, b", "a|b"), (2, None, None)]


def test_collations_ignore_case_and_optionally_accents(spark):
    check(
        spark,
        lambda value: text.collate_case_insensitive(value) == "café",
        {"CAFÉ": True, "cafe": False},
    )
    check(
        spark,
        lambda value: text.collate_case_insensitive(value, ignore_accents=True)
        == "café",
        {"CAFE": True, "tea": False},
    )


def test_fill_template_preserves_braces_in_values(spark):
    check(
        spark,
        lambda _: text.fill_template("{{x}} {value}%"),
        {"{value}": "{x} {value}%", None: "{x} %"},
    )


def test_cents_rounds_half_up_and_returns_null_on_overflow(spark):
    cases = {
        2.675: Decimal("2.68"),
        -0.005: Decimal("-0.01"),
        1e16: None,
        float("inf"): None,
    }
    check(spark, numbers.cents, cases, "double")


def test_percentage_is_rounded_once(spark):
    counts_df = make_df(
        spark,
        [(1, 800), (12_344_999_999, 10**11), (3, 3), (0, 7)],
        "part bigint, whole bigint",
    )
    percentages_df = counts_df.select(
        numbers.rounded_percentage(col("part"), col("whole"))
    )
    assert collect_sorted_rows(percentages_df) == [
        (Decimal(pct),) for pct in ("0.00", "0.13", "12.34", "100.00")
    ]


def test_period_bounds_cross_year_boundary():
    periods = dates.period_bounds(date(2025, 1, 3))
    assert periods["last_month"] == (date(2024, 12, 1), date(2025, 1, 1))
    assert periods["past_7_days"] == (date(2024, 12, 27), None)


def test_date_parsers_return_null_for_invalid_or_malformed_input(spark):
    invalid_cases = dict.fromkeys(
        ["2025-02-29", "2025-2-3", " 2025-02-03", "2025-02-03\n", "0000-01-01", "2025"]
    )
    check(spark, dates.parse_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases})
    time_cases = {
        "2025-01-02T03:04:05Z": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T24:00:00": None,
        "2025-01-02": None,
    }
    check(spark, dates.parse_clock_time, time_cases)
    check(
        spark,
        dates.date_from_key,
        {20240229: date(2024, 2, 29), 20250229: None, 0: None, 2025011: None},
        "int",
    )


def test_boundaries_crossed_differs_from_units_elapsed(spark):
    year_end = date(2020, 12, 31)
    new_year = lit(date(2021, 1, 1))
    for unit, boundary_count in {
        "year": 1,
        "quarter": 1,
        "month": 1,
        "week": 0,
    }.items():
        check(
            spark,
            lambda start: dates.boundaries_crossed(unit, start, new_year),
            {year_end: boundary_count},
            "date",
        )
        check(
            spark,
            lambda start: dates.units_elapsed(unit, start, new_year),
            {year_end: 0},
            "date",
        )


def test_date_shift_clamps_to_month_end(spark):
    check(
        spark,
        lambda day: dates.date_shift(day, "month", 1),
        {date(2025, 1, 31): date(2025, 2, 28)},
        "date",
    )
    with pytest.raises(ValueError):
        dates.date_floor(col("day"), "fortnight")


def test_iso_week_wraps_at_year_end_but_calendar_week_does_not(spark):
    year_end = date(2025, 12, 31)
    check(
        spark,
        dates.calendar_week,
        {
            year_end: 53,
            date(2025, 1, 5): 1,
            date(2025, 1, 6): 2,
            date(2012, 12, 31): 54,
        },
        "date",
    )
    check(
        spark,
        dates.date_context,
        {year_end: "2025-12-31 (Wednesday, December 31, 2025), year 2025, Q4, week 1"},
        "date",
    )


def test_strftime_matches_python(spark):
    timestamp = datetime(2025, 3, 7, 15, 4, 5)
    pattern = "%Y-%m-%d %H:%M:%S, %I %p on %a/%A 'day' %j of %b/%B %y, 5%%"
    check(
        spark,
        lambda value: dates.strftime(value, pattern),
        {timestamp: timestamp.strftime(pattern)},
        "timestamp_ntz",
    )
    with pytest.raises(ValueError):
        dates.strftime(col("day"), "%Q")


def test_utc_date_just_before_midnight_and_before_epoch(spark):
    microsecond = timedelta(microseconds=1)
    cases = {
        dates.utc_midnight(date(year, 1, 1)) - microsecond: date(year - 1, 12, 31)
        for year in (1970, 2026)
    }
    check(spark, dates.utc_date, cases, "timestamp")


@pytest.mark.parametrize(
    "data_type, expected",
    [
        ("string", {'"7"': "7"}),
        ("int", {"7": 7}),
        ("bigint", {"7": 7, "3000000000": 3_000_000_000}),
        ("double", {"7": 7.0, "7.0": 7.0, "7e0": 7.0, "3000000000": 3e9}),
        ("boolean", {"true": True}),
        ("array<int>", {'[7, "7"]': [7, None]}),
    ],
)
def test_json_type_mismatch_returns_null(spark, data_type, expected):
    documents = dict.fromkeys(
        ['"7"', "7", "7.0", "7e0", "3000000000", "true", "null", '[7, "7"]', "{}"]
    )
    check(
        spark,
        lambda value: Json(parse_json(value)).typed(data_type),
        documents | expected,
    )


def test_json_distinguishes_missing_fields_from_nulls(spark):
    def extract_with_default(value):
        return Json(parse_json(value))["a.b"].typed_or_default("int", 10)

    check(
        spark,
        extract_with_default,
        {
            '{"a": {"b": 1}}': 1,
            '{"a": {"b": null}}': None,
            '{"a": {"B": 1}}': 10,
            '{"a": 3}': 10,
        },
    )
    check(
        spark,
        lambda value: Json(parse_json(value))["a"].is_defined(),
        {'{"a": null}': True, "{}": False},
    )


def test_sql_dialect_types_map_to_spark_types(spark):
    expected = {
        "NVARCHAR(MAX)": "string",
        "numeric(4, 2)": "decimal(4,2)",
        "text[]": "array<string>",
        "BIT": "boolean",
    }
    assert {name: sql_types.to_spark_type(name) for name in expected} == expected
    assert not sql_types.is_known_type("GEOGRAPHY")
    check(
        spark,
        lambda value: sql_types.cast_as(value, "MONEY"),
        {"1.5": Decimal("1.5"), "free": None},
    )


def test_plotting_code_uses_first_matching_rule(spark):
    cases = {
        "```\nbare\n``` and ```python\nfenced\n```": ("python_fence", "fenced\n"),
        "```\n```": ("bare_fence", ""),
        "```python\r\nimport matplotlib": (
            "whole_text",
            "```python\r\nimport matplotlib",
        ),
        "I cannot draw that.": None,
    }
    check(spark, plotting_code, cases)
