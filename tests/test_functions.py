"""Tests for the scalar column functions. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockwire.functions.amounts import (
    AMOUNT_TYPE,
    is_number_or_blank,
    abs_or_zero,
    receivable,
    abs_numeric_text,
    text_to_amount,
)
from stockwire.functions.dates import (
    clean_expiry_date,
    truncate_to_hour,
    clean_production_date,
)
from stockwire.functions.predicates import is_true, is_non_empty, translate
from tests.support import collect_sorted


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column `value` against {input: expected}."""

    def assert_results(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(collect_sorted(input_df.select("value", expression))) == cases

    return assert_results


def test_abs_or_zero_handles_negatives_and_nulls(check):
    check(
        abs_or_zero("value"),
        AMOUNT_TYPE,
        {Decimal("-1.5"): 1.5, Decimal(2): 2, None: 0},
    )


def test_receivable_preserves_decimal_precision(check):
    max_amount = Decimal("99999999999999.9999")
    cases = {
        Decimal("-0.0001"): Decimal("0.00000001"),
        max_amount: Decimal("9999999999999999980000000000.00000001"),
        None: 0,
    }
    check(receivable("value", "value"), AMOUNT_TYPE, cases)


def test_is_number_or_blank_accepts_only_plain_decimals_and_blanks(check):
    valid_inputs = [None, "", "0", "-1.50", "+7", "9" * 60]
    invalid_inputs = [
        "n/a",
        "1,204.50",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1e3",
        "１２",
        "-",
        " ",
    ]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    check(is_number_or_blank("value"), "string", cases)


def test_abs_numeric_text_preserves_digits(check):
    unchanged = {text: text for text in ("3.0", "+0.0", "-0.00", "007")}
    tiny_decimal = "0." + "0" * 50 + "1"
    changed = {None: "0", "": "0", "-12.50": "12.50", f"-{tiny_decimal}": tiny_decimal}
    check(abs_numeric_text("value"), "string", unchanged | changed)


def test_text_to_amount_requires_valid_format_precision_and_scale(check):
    cases = {
        "-1.25": -1.25,
        "1" * 14: int("1" * 14),
        "1" * 15: None,
        "0.12345": None,
        "1 ": None,
    }
    check(text_to_amount("value"), "string", cases)


def test_null_and_out_of_range_dates_are_replaced(check):
    valid_cases = {day: day for day in (date(1000, 1, 1), date(2099, 12, 31))}
    invalid_dates = (None, date(999, 12, 31), date(2100, 1, 1))
    run_time = datetime(2030, 5, 6, 23, 59)
    production_date = clean_production_date("value", run_time)
    check(
        production_date,
        "date",
        valid_cases | dict.fromkeys(invalid_dates, run_time.date()),
    )
    check(
        clean_expiry_date("value"),
        "date",
        valid_cases | dict.fromkeys(invalid_dates, date(2099, 1, 1)),
    )


def test_truncate_to_hour_ignores_daylight_saving(check):
    dst_gap_hour = datetime(2023, 3, 12, 2)
    cases = {dst_gap_hour: dst_gap_hour, dst_gap_hour.replace(minute=59): dst_gap_hour}
    check(truncate_to_hour("value"), "timestamp_ntz", cases)


def test_predicates_treat_null_as_false_and_whitespace_as_non_empty(check):
    check(~is_true("value"), "boolean", {True: False, False: True, None: True})
    check(
        is_non_empty("value"), "string", {"a": True, " ": True, "": False, None: False}
    )


def test_unknown_codes_translate_to_null(check):
    check(
        translate("value", {"a": 1, "b": 2}), "string", {"b": 2, "B": None, None: None}
    )
