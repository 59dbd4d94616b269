"""Tests for year-over-year same-store growth, using hand-computed expected values."""

from datetime import date

from shelfcast import clean_sales, same_store_growth
from tests.builders import NAN, bookings, series, collect_tuples
from tests.comparison import assert_same_table

# Days 1 to 31 are January 2017, and days 366 to 396 are January 2018.
STORE_SERIES = [
    series({1: 10, 31: 10, 366: 25, 396: NAN, None: 99}, 1),
    series({-5: 7, 400: 7}, None),
    series({2: 4, 400: 1}, 2),
    series({380: 6}, 3),
    series({1: 8, 395: 1}, 4),
    series({1: 0, 396: 3}, 1, None),
    series({20: 5}, 1, "GONE"),
    series({40: 5, 365: 5}, 1, "BETWEEN"),
]


def test_growth_is_decomposed_by_series_date_range(spark):
    growth_df = same_store_growth(bookings(spark, *STORE_SERIES))
    assert collect_tuples(growth_df, growth_df.columns) == [
        ("GONE", date(2018, 1, 1), 0, 5, 0, 0, -5, 0, None),
        ("TEA", date(2018, 1, 1), 32, 32, 2, 5, 2, -7, 25),
        (None, date(2018, 1, 1), 3, 0, 1, 3, 0, 0, None),
    ]


def test_growth_matches_for_raw_and_cleaned_sales(spark):
    sales = bookings(spark, *STORE_SERIES)
    assert_same_table(same_store_growth(clean_sales(sales)), same_store_growth(sales))


def test_partial_months_are_excluded(spark):
    for sales_by_day in ({2: 1, 396: 1}, {1: 1, 395: 1}):
        assert same_store_growth(bookings(spark, series(sales_by_day))).isEmpty()
