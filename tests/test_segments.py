"""Tests for row filters and segment analysis."""

import pytest

from shelfcast import (
    EmptySegmentError,
    Segment,
    analyze_saved_segments,
    analyze_segment,
    clean_sales,
)
from shelfcast.operators.filters import (
    filter_dates,
    filter_series,
    filter_trailing_days,
)
from shelfcast.sources.parquet import read_tables
from tests.builders import bookings, collect_column, day, series
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    ("stores", "kept"),
    [
        (None, [1, 2, None]),
        (2, [2]),
        ("2", [2]),
        ([], []),
        ([1, None], [1, None]),
        ({7}, []),
    ],
)
def test_filter_series_by_store(spark, stores, kept):
    sales = bookings(spark, series([1], 1), series([1], 2), series([1], None))
    assert (
        collect_column(filter_series(sales, stores), "store_nbr", "store_nbr") == kept
    )


def test_date_bounds_are_inclusive(spark):
    sales = bookings(spark, series([1, 2, 3, 4]), series({None: 5}))
    assert collect_column(filter_dates(sales, "2017/01/02", day(3)), "sales") == [2, 3]
    assert collect_column(filter_dates(sales, date_to="20170101"), "sales") == [1]
    with pytest.raises(ValueError):
        filter_dates(sales, "2017-02-30")


def test_trailing_days_are_relative_to_global_max_date(spark):
    sales = bookings(spark, series([1, 2, 3, 4], 1), series([9], 2))
    assert collect_column(filter_trailing_days(sales, 2), "sales") == [2, 3, 4]


def test_windows_exclude_rows_outside_segment(spark):
    analysis = analyze_segment(
        bookings(spark, series([100, 6, 2])), Segment(date_from=day(2))
    )
    assert collect_column(analysis.time_series, "peak") == [True, False]
    assert collect_column(analysis.trends, "moving_average") == [6, 4]
    assert analysis.top_series().first().total_sales == 8


def test_saved_segment_matches_standalone_analysis(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "daily_sales", "stores", "segment_filters")
    sales, stores, segment_filters = tables
    clean_df = clean_sales(sales, stores=stores)
    combined = analyze_saved_segments(*tables)
    for segment_id, *conditions in segment_filters.filter(
        "segment_id BETWEEN 2 AND 5"
    ).collect():
        standalone = analyze_segment(clean_df, Segment(*conditions))
        assert_same_table(
            combined.only(segment_id).data.select(*clean_df.columns), standalone.data
        )


def test_empty_segment_raises_when_requested_individually(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "daily_sales", "stores", "segment_filters")
    with pytest.raises(EmptySegmentError, match="saved segment 6"):
        analyze_saved_segments(*tables).only(6)
    with pytest.raises(EmptySegmentError, match="UNSOLD"):
        analyze_segment(tables[0], Segment(category="UNSOLD"))
