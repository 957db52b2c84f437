"""Test column functions against input/output pairs. The malformed strings are synthetic test data."""

import random
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES
from bateia.functions import kpis, numbers, text, times
from bateia.functions.columns import sql_name, sql_text
from bateia.operators.shape import create_local_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over `x` (or a given schema) maps each input to its output."""

    def assert_cases(expression, cases: dict, schema: str = "x string") -> None:
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = [
            row[0]
            for row in create_local_df(spark, inputs, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_only_spaces_are_trimmed(check):
    check(
        text.normalize_text("x"),
        {" são ": "SÃO", "a\t": "A\t", "a\u00a0": "A\u00a0", "  ": "", None: None},
    )
    check(text.trim_only("x"), {" p1 ": "p1", None: None})


def test_canonicalize_maps_aliases_to_canonical_values(check):
    names = {
        " sc ": "SANTA CATARINA",
        "Paraná": "PARANA",
        "Parana\u0301": "PARANA\u0301",
        "ba": "BA",
        None: None,
    }
    check(text.canonicalize("x", DEFAULT_RULES.state_names), names)
    check(
        text.canonicalize("x", DEFAULT_RULES.state_codes),
        {"S. Catarina": "SC", "São Paulo": "SP", "sp": "SP"},
    )
    check(
        text.canonicalize("x", DEFAULT_RULES.region_codes),
        {"Centro-Oeste": "CO", "Sudest": "SUDEST", "": ""},
    )
    check(
        text.canonicalize("x", DEFAULT_RULES.region_codes, trim_first=False),
        {"sul": "S", " sul ": "SUL"},
    )
    check(text.canonicalize("x", {}), {" a": "A"})


def test_substring_match_replaces_entire_value(check):
    cases = {
        "Serras do Sul": "SUL",
        "Consultas": "SUL",
        " sudeste": "SUDESTE",
        None: None,
    }
    check(text.rewrite_if_contains("x", "SUL", "SUL"), cases)


def test_null_and_blank_string_handling(check):
    check(text.default_if_null("x", "?"), {None: "?", "": ""})
    check(
        text.clean_str("x", "?"),
        {None: "?", "": "?", "  ": "?", "\t": "\t", " a ": "a"},
    )
    check(text.is_missing("x"), {None: True, " ": False})
    check(text.is_missing("x", blank=True), {None: True, " ": True, "a": False})


def test_parse_int_accepts_only_valid_integers(check):
    invalid_cases = dict.fromkeys(["3.0", "1e1", "4\t", "١", "", "2147483648", None])
    check(
        numbers.parse_int("x"),
        {" +7 ": 7, "-2147483648": -(2**31), "007": 7, **invalid_cases},
    )


def test_amounts_are_rounded_half_away_from_zero(check):
    cases = {
        "0.005": D("0.01"),
        "-0.005": D("-0.01"),
        " 1e2 ": D(100),
        ".5": D("0.5"),
        "5.": D(5),
        "1e-400": D(0),
    }
    cases |= {
        "1e-10000": D(0),
        "-7E-" + "9" * 400: D(0),
        "0e999999999": D(0),
        "1" + "0" * 30 + "e-0030": D(1),
    }
    invalid_inputs = [
        "12,50",
        "1.5\t",
        "NaN",
        "1e",
        "9999999999999999.995",
        "1e999999999",
        None,
    ]
    check(numbers.parse_decimal("x"), {**cases, **dict.fromkeys(invalid_inputs)})


def test_parses_amounts_with_decimal_comma(check):
    check(
        numbers.parse_decimal_comma("x"),
        {"12,50": D("12.5"), "12.50": D("12.5"), "1.234,50": None},
    )
    cases = {
        "1.234,50": D("1234.5"),
        "r$ 12,50": D("12.5"),
        "1 000.25": D("1000.25"),
        "R$R$1": None,
        "1,2,3": None,
    }
    check(numbers.parse_formatted_amount("x"), cases)


def test_multiply_divide_is_exact_beyond_38_digits(check):
    rng, cases = random.Random(0), {}
    for digits in [*range(1, 29)] * 4:
        count = rng.randrange(10 ** rng.randint(1, 18))
        total = rng.randrange(1, 10**digits)
        weight = rng.randint(0, total)
        cases[count, D(weight), D(total)] = divmod(count * weight, total)
    result = F.struct(*numbers.multiply_divide(F.col("n"), F.col("w"), F.col("t")))
    check(result, cases, "n bigint, w decimal(28,0), t decimal(28,0)")


def test_date_parsing_is_strict(check):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "29/02/2024", "2024/02/29"], date(2024, 2, 29)
    )
    invalid_inputs = [
        "2025-02-29",
        "3/1/2025",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05 00:00",
        "0000-01-01",
        None,
    ]
    check(times.parse_date_multi("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)})
    check(
        times.parse_date_multi("x", ["MM.dd.yyyy"]),
        {"02.01.2025": date(2025, 2, 1), "02x01x2025": None},
    )
    check(times.parse_date_multi("x"), {date(2025, 1, 2): date(2025, 1, 2)}, "x date")


def test_incomplete_date_format_is_rejected(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        times.parse_date_multi("x", ["MM/yyyy"])


def test_ntz_timestamps_ignore_daylight_saving_time(check):
    cases = {
        "2025-03-09T02:30:15": datetime(2025, 3, 9, 2, 30, 15),
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
    }
    invalid_inputs = [
        "2025-01-31T10:00:00Z",
        "2025-01-31T10:00:00.5",
        "2025-01-31T24:00:00",
        "2025-01-31T23:59:60",
    ]
    check(times.parse_timestamp_multi("x"), {**cases, **dict.fromkeys(invalid_inputs)})
    dst_interval = (datetime(2025, 3, 8, 23), datetime(2025, 3, 9, 5, 30))
    check(
        times.hours_between("a", "b"),
        {dst_interval: 6.5},
        "a timestamp_ntz, b timestamp_ntz",
    )


def test_iso_timestamps_are_normalized_to_utc(check):
    same_instant = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30Z",
        "2025-03-08T23:30:00-03:00",
        "2025-03-09T08:00:00+0530",
    ]
    cases = {
        **dict.fromkeys(same_instant, datetime(2025, 3, 9, 2, 30)),
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00.250Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
    }
    check(
        times.parse_iso_timestamp("x"),
        {**cases, **dict.fromkeys(["today", "2025-14-02T08:00:00", "10:00", None])},
    )


def test_lead_time_counts_calendar_days(check):
    start = datetime(2025, 1, 1, 23)
    end = datetime(2025, 1, 2, 1)
    cases = {(start, end): 1, (end, start): -1, (start, None): None}
    check(kpis.lead_time_days("a", "b"), cases, "a timestamp_ntz, b timestamp_ntz")


def test_flags_are_zero_for_null_input(check):
    check(kpis.flag_equals("x", "HIGH"), {"HIGH": 1, "URGENT": 0, None: 0})
    check(kpis.flag_above("x", 3), {4: 1, 3: 0, None: 0}, "x int")


def test_net_revenue(check):
    cases = {
        ("CANCELADO", D(5)): 0,
        ("CANCELADA", D(5)): 5,
        (None, D(5)): 0,
        ("FATURADO", None): None,
    }
    check(
        kpis.net_revenue("status", "amount"),
        cases,
        "status string, amount decimal(18,2)",
    )


def test_safe_ratio_returns_zero_for_zero_or_null_divisor(check):
    cases = {
        (D("0.05"), 2): D("0.03"),
        (D("0.05"), -2): D("-0.03"),
        (D(1), 0): 0,
        (None, None): 0,
        (None, 2): None,
    }
    check(kpis.safe_ratio("amount", "units"), cases, "amount decimal(18,2), units int")


def test_issues_are_reported_in_check_order(check):
    checks = {"big": F.col("x") > 10, "even": F.col("x") % 2 == 0}
    check(
        kpis.first_issue(checks), {12: "big", 2: "even", 1: None, None: None}, "x int"
    )
    check(kpis.all_issues(checks), {12: "big,even", 2: "even", 1: ""}, "x int")


def test_sql_literals_and_identifiers_are_escaped(spark):
    special_chars = "d'Água \\ `x` ${env:HOME}"
    assert spark.sql(
        f"SELECT {sql_text(special_chars)} AS {sql_name('a`b')}"
    ).first().asDict() == {"a`b": special_chars}
