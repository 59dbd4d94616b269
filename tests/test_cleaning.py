"""Example-based and property-based tests for sales cleaning and validation."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import analytic_table, clean_sales, sales_metrics, validate_sales
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.parquet import read_tables
from tests.builders import (
    NAN,
    bookings,
    collect_column,
    day,
    series,
    table,
    collect_tuples,
)
from tests.comparison import assert_same_table


@pytest.fixture
def crowded_date(spark):
    """Return sales, stores and holidays for a series with a date gap and four holidays on day 2."""
    holidays = [
        (n, day(2), "Event", "Local", "Far", f"fair {n}", False) for n in (3, 1, 4, 2)
    ]
    holidays.append((5, day(3), "Holiday", "National", "All", "in the gap", False))
    return (
        bookings(spark, series({1: 7, 2: 10, 4: 4})),
        table(spark, "stores", [(1, "Quay", "North", "D", 3)]),
        table(spark, "holidays", holidays),
    )


@pytest.mark.parametrize(
    ("match", "repair", "sales", "peaks"),
    [
        ("first", True, [7, 10, 0, 4], 2),
        ("first", False, [7, 10, 4], 1),
        ("all", True, [7, 40, 0, 4], 2),
        ("all", False, [7, 10, 10, 10, 10, 4], 0),
    ],
)
def test_holiday_match_and_repair(crowded_date, match, repair, sales, peaks):
    clean_df = clean_sales(
        analytic_table(*crowded_date, holiday_match=match), repair=repair
    )
    assert collect_column(clean_df, "sales") == sales
    assert (
        sales_metrics(clean_df, as_booked=not repair).metrics.first().number_of_peaks
        == peaks
    )


def test_gap_filled_day_has_store_attributes_but_no_holiday(crowded_date):
    clean_df = clean_sales(analytic_table(*crowded_date, holiday_match="all"))
    assert collect_column(clean_df, "city") == ["Quay"] * 4
    assert collect_column(clean_df, "holiday_name") == [None, "fair 1", None, None]


def test_validation_summary_matches_detail_tables(spark, crowded_date):
    duplicates_report = validate_sales(
        analytic_table(*crowded_date, holiday_match="all")
    )
    assert [row.n for row in duplicates_report.summary.collect()] == [10, 1, 0, 0, 1, 0]
    assert collect_tuples(duplicates_report.duplicates, ["date", "n"]) == [(day(2), 4)]
    assert collect_tuples(
        duplicates_report.date_gaps, ["observed_days", "missing_days"]
    ) == [(3, 1)]
    assert dict(duplicates_report.missing_values.collect())["holiday_name"] == 2

    rows = series({1: -1, 2: NAN, None: 0}, promoted=[0, -2, NAN])
    invalid_report = validate_sales(bookings(spark, rows))
    assert collect_column(invalid_report.negative_sales, "row_id") == [1]
    assert collect_column(invalid_report.invalid_promotions, "row_id") == [2]
    assert collect_column(invalid_report.invalid_dates, "row_id") == [3]


def test_store_attributes_fill_forward_then_backward(spark):
    cities = [None, "X", None, "Y", None]
    rows = [(*row, city) for row, city in zip(series([1] * 5), cities)]
    rows += [(*row, None) for row in series([1], store=2)]
    schema = "date date, store_nbr int, family string, sales int, onpromotion int, city string"
    clean_df = clean_sales(table(spark, schema, rows))
    assert collect_column(clean_df, "city", "store_nbr", "date") == [
        "X",
        "X",
        "X",
        "Y",
        "Y",
        None,
    ]


def test_dimensions_can_be_joined_before_or_after_cleaning(spark, awkward_dir):
    sales_df, stores_df, holidays_df = read_tables(
        spark, awkward_dir, "daily_sales", "stores", "holidays"
    )
    joined_after_df = clean_sales(sales_df, stores=stores_df, holidays=holidays_df)
    assert_same_table(
        clean_sales(analytic_table(sales_df, stores_df, holidays_df)), joined_after_df
    )
    assert_same_table(clean_sales(joined_after_df), joined_after_df)


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_output_is_sorted_by_series_key_and_date(spark, awkward_dir, grain):
    sales_df, stores_df, holidays_df = read_tables(
        spark, awkward_dir, "daily_sales", "stores", "holidays"
    )
    clean_df = clean_sales(sales_df, grain, stores=stores_df, holidays=holidays_df)
    actual_keys = [(row.store_nbr, row.family, row.date) for row in clean_df.collect()]
    assert actual_keys == collect_tuples(clean_df, [*SERIES_KEYS, "date"])


def test_missing_weeks_are_zero_filled_only_with_repair(spark):
    sales_df = bookings(spark, series({7: 1, 8: 2, 14: 3, 25: 4, None: 5}))
    assert collect_tuples(clean_sales(sales_df, "week"), ["date", "sales"]) == [
        (day(1), 1),
        (day(8), 5),
        (day(15), 0),
        (day(22), 4),
    ]
    assert collect_column(clean_sales(sales_df, "week", repair=False), "sales") == [
        1,
        5,
        4,
        5,
    ]


def test_rejects_invalid_arguments(crowded_date):
    with pytest.raises(ValueError, match="grain"):
        clean_sales(crowded_date[0], "year")
    with pytest.raises(ValueError, match="family"):
        clean_sales(crowded_date[0].drop("family"))
    with pytest.raises(ValueError, match="holiday match"):
        analytic_table(*crowded_date, holiday_match="last")


AMOUNT_STRATEGY = st.sampled_from([None, NAN, -2.5, 0.0, 1.0, 8.25])
SALES_ROW_STRATEGY = st.tuples(
    (st.none() | st.integers(-20, 40)).map(day),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "TEA", "tea"]),
    AMOUNT_STRATEGY,
    AMOUNT_STRATEGY,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(SALES_ROW_STRATEGY, max_size=60), partitions=st.integers(1, 5))
def test_cleaning_matches_brute_force_reference(spark, rows, partitions):
    sales_by_series = defaultdict(lambda: defaultdict(float))
    for date, store, family, sales, _ in rows:
        if date is not None:
            sales_by_series[store, family][date.toordinal()] += (
                sales if sales not in (None, NAN) else 0
            )
    expected = {
        (*key, ordinal): daily_sales.get(ordinal, 0)
        for key, daily_sales in sales_by_series.items()
        for ordinal in range(min(daily_sales), max(daily_sales) + 1)
    }
    clean_rows = clean_sales(bookings(spark, rows).repartition(partitions)).collect()
    assert len(clean_rows) == len(expected)
    assert {
        (r.store_nbr, r.family, r.date.toordinal()): r.sales for r in clean_rows
    } == expected
