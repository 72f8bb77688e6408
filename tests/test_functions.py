"""Tests for column expressions on edge cases and malformed values."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from flowlens.functions import dates, numbers, regions, text
from flowlens.functions.columns import fill_missing, recode
from flowlens.functions.statistics import correlation


@pytest.fixture
def evaluate(frame):
    def apply(function, values, data_type="string"):
        return dict(
            frame([(value,) for value in values], f"x {data_type}")
            .select("x", function("x"))
            .collect()
        )

    return apply


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.clean_code,
            {" sgp\t": "SGP", "a b\r\n": "A B", "\va": "\vA", " ": "", None: None},
        ),
        (text.country_code, {" sgp\t": "SGP", "": None, " \n": None, None: None}),
        (text.clean_state, {"a_b_c": "a b_c", "_a": " a", "plain": "plain", None: ""}),
        (
            text.short_name,
            {" Chad , Republic, of": "Chad", "Peru": "Peru", ", x": "", None: None},
        ),
        (
            text.truncate_label,
            {"Long Federatio n": "Long Federatio ", "é" * 16: "é" * 15, None: None},
        ),
        (
            regions.map_region,
            {"SGP": "ASEAN", "TON": "Oceania", "XXX": "Other", None: "Other"},
        ),
        (
            regions.super_region_by_country,
            {"SGP": "Asia", "DNK": "Europe", "IND": "Others", "sgp": "Others"},
        ),
        (
            regions.super_region_by_region,
            {
                "East Asia": "Asia",
                "ASEAN": "Asia",
                "Europe": "Europe",
                "West Europe": "Others",
                None: "Others",
            },
        ),
    ],
)
def test_text_cleaning_and_region_mapping(evaluate, function, expected):
    assert evaluate(function, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    invalid_dates = [
        "2021-02-29",
        "2020-2-01",
        "2020-02-01 ",
        "2020-02-01\n",
        "2020-02-1T",
        "20200201",
        "0000-01-01",
        "",
    ]
    expected = {
        "2020-02-29": date(2020, 2, 29),
        None: None,
        **dict.fromkeys(invalid_dates),
    }
    assert evaluate(dates.parse_date, expected) == expected


def test_parse_date_supports_custom_format(evaluate):
    parsed = evaluate(
        lambda column: dates.parse_date(column, date_format="dd/MM/yyyy"),
        ["31/12/2022", "31/14/2022"],
    )
    assert parsed == {"31/12/2022": date(2022, 12, 31), "31/14/2022": None}


def test_strict_parsing_raises_on_invalid_dates_but_allows_blanks(evaluate):
    def parse_strict(column):
        return dates.parse_date(column, strict=True)

    assert evaluate(parse_strict, ["2020-01-31", " ", None]) == {
        "2020-01-31": date(2020, 1, 31),
        " ": None,
        None: None,
    }
    with pytest.raises(Exception, match="Unparseable date: 2020-02-30"):
        evaluate(parse_strict, ["2020-02-30"])


def test_calendar_periods(frame):
    period_funcs = [
        dates.extract_year,
        dates.quarter_period,
        dates.quarter_start,
        dates.quarter_end,
        dates.month_start,
    ]
    row = (
        frame([(date(2020, 5, 31),)], "x date")
        .select(*(func("x") for func in period_funcs))
        .first()
    )
    assert row == (
        2020,
        "2020Q2",
        date(2020, 4, 1),
        date(2020, 6, 30),
        date(2020, 5, 1),
    )


def test_number_parsers_match_reference_implementation(evaluate):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product("059.+- \t\v/:e", repeat=length)
    ]
    inputs += [
        "999999999999.9995",
        "1000000000000",
        "-1.0005",
        "0." + "4" * 60,
        "٣",
        "NaN",
    ]
    expected = {
        raw: (
            Decimal(raw.strip())
            if re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]+)?", raw.strip(" \t"))
            else None
        )
        for raw in inputs
    }
    assert evaluate(numbers.parse_count, inputs) == {
        raw: value and int(value) for raw, value in expected.items()
    }
    assert evaluate(numbers.parse_number, inputs) == {
        raw: value and value.quantize(Decimal("0.001"), ROUND_HALF_UP)
        for raw, value in expected.items()
    }


def test_percentages_round_half_away_from_zero(frame, evaluate):
    shares_df = frame([(57, 200), (-57, 200), (1, 0)], "part long, whole long")
    rounded_df = shares_df.select(
        numbers.round_percent(numbers.percent("part", "whole"))
    )
    assert [share for (share,) in rounded_df.collect()] == [29, -29, None]
    labels = {0.25: "0.3%", 0.15: "0.2%", -0.04: "0.0%", 67.0: "67.0%", None: None}
    assert evaluate(text.format_percent, labels, "double") == labels


def test_compose_label_propagates_nulls(frame):
    label = text.compose_label(
        text.format_count("n"), " by ", F.col("mode"), " in ", 2023
    )
    rows = (
        frame([(1234567, "Air"), (-1000, "Sea"), (5, None)], "n long, mode string")
        .select(label)
        .collect()
    )
    assert [row[0] for row in rows] == [
        "1,234,567 by Air in 2023",
        "-1,000 by Sea in 2023",
        None,
    ]


def test_row_shares_and_fallbacks(frame):
    df = frame([(1, 3, "a"), (0, 0, None)], "sea long, air long, code string").select(
        *numbers.row_shares(["sea", "air"]),
        fill_missing("code", "none"),
        recode("code", {"a": "A"}, "?"),
    )
    assert df.columns[:2] == ["sea_pct", "air_pct"]
    assert df.collect() == [(25, 75, "a", "A"), (None, None, "none", "?")]


def test_correlation_with_constant_column_is_null(frame):
    df = frame(
        [(1.0, 0.1, 6.0), (2.0, 0.1, 4.0), (3.0, 0.1, 2.0)],
        "x double, flat double, falling double",
    )
    assert df.agg(correlation("x", "flat"), correlation("x", "falling")).first() == (
        None,
        pytest.approx(-1),
    )
