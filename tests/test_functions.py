"""Table-driven tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from shelfcast.functions import calendar, labels, measures, parsing
from tests.builders import NAN, collect_column, table


@pytest.fixture
def check(spark):
    """Assert that an expression on ``value`` maps each key of ``cases`` to its expected result."""

    def assert_cases(expression, data_type, cases):
        df = table(spark, f"place int, value {data_type}", enumerate(cases))
        results = collect_column(df.withColumn("result", expression), "result", "place")
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_clean_field_trims_only_spaces_and_tabs(check):
    cases = {" a b\t": "a b", "a\xa0": "a\xa0", "\na": "\na", "na": "na"}
    check(
        parsing.clean_field("value"),
        "string",
        cases | dict.fromkeys(["", " \t", " NA ", None]),
    )


def test_parse_date_requires_valid_year_first_dates(check):
    valid = ["2016-02-29", "2016/02/29", "20160229", "2016-02-29 23:59:59"]
    invalid = [
        "2017-02-29",
        "29.02.2016",
        "2016",
        "2016-2-9",
        "2016-02/29",
        "0000-01-01",
    ]
    invalid += ["2016-02-29T10:00:00", "2016-02-29 24:00:00", "2016-02-29\n", None]
    cases = dict.fromkeys(valid, date(2016, 2, 29)) | dict.fromkeys(invalid)
    check(parsing.parse_date("value"), "string", cases)


def test_parse_number_requires_finite_decimals(check):
    cases = {"+5.0": 5.0, "1.2e+02": 120.0, ".5": 0.5, "7.": 7.0, "-3": -3.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "7 pcs",
        "12d",
        "0x10",
        ".",
        "1e",
        None,
    ]
    check(parsing.parse_number("value"), "string", cases | dict.fromkeys(invalid))


def test_parse_integer_truncates_toward_zero_without_precision_loss(check):
    cases = {"12.9": 12, "-12.9": -12, "0012": 12, "1.29e1": 12, "-.5": 0, "+3": 3}
    cases |= {str(2**63 - 1): 2**63 - 1, f"{2**53 + 1}.5": 2**53 + 1}
    invalid = [str(2**63), "1e19", "9.223372036854775808e18", "S-12", None]
    check(parsing.parse_integer("value"), "string", cases | dict.fromkeys(invalid))


def test_parse_flag_converts_boolean_strings(check):
    cases = {"True": True, "FALSE": False, "t": True, "0": False, "maybe": None}
    check(parsing.parse_flag("value"), "string", cases)


def test_weeks_start_on_sunday(check):
    cases = {
        date(2017, 1, 1): date(2017, 1, 1),
        date(2017, 1, 7): date(2017, 1, 1),
        date(2016, 12, 31): date(2016, 12, 25),
        date(1969, 12, 20): date(1969, 12, 14),
        None: None,
    }
    check(calendar.week_start("value"), "date", cases)


def test_percent_change_is_null_for_zero_base(check):
    cases = {4.0: 50.0, -4.0: -250.0, 0.0: None, None: None}
    check(measures.percent_change(lit(6.0), "value"), "double", cases)


def test_promotion_label_is_null_for_missing_values(check):
    cases = {2.0: "promotion day", 0.0: "non-promotion day", -1.0: "non-promotion day"}
    label = labels.promotion_label(measures.is_on_promotion("value"))
    check(label, "double", cases | {NAN: None, None: None})


def test_format_amount_rounds_half_to_even_without_exponent(check):
    cases = {0.125: "0.12", 0.375: "0.38", 12345678.9: "12345678.90", None: None}
    check(labels.format_amount("value"), "double", cases)


def test_format_count_adds_thousands_separators(check):
    check(
        labels.format_count("value"),
        "bigint",
        {7: "7", 1019: "1,019", 10**6: "1,000,000"},
    )


def test_format_bullet_list_keeps_each_item_on_one_line(check):
    cases = {"a\r\nb": "Head\n• Top: a b", None: "Head\n• Top: NA"}
    check(labels.format_bullet_list("Head", {"Top": "value"}), "string", cases)
