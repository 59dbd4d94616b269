"""Tests for date-filtered series histories: daily values and shuffle volume of earlier data."""

import pytest
from pyspark.sql.functions import lit

from shelfcast.forecasting.histories import series_histories
from shelfcast.operators import weeks
from tests.builders import NAN, bookings, day, series, collect_tuples


@pytest.mark.parametrize("first", [15, 18, 21], ids=["Sunday", "Wednesday", "Saturday"])
def test_earlier_records_start_history_at_date_from_without_adding_sales(spark, first):
    sales = bookings(
        spark,
        series({-300: 9, first - 1: 9, first: 1, first + 2: 2}, 1),
        series({-300: NAN, first + 9: 3}, 2),
        series({None: 9, first + 1: 4}, 3),
        series({-300: 9, first - 1: 9}, 4),
        series({first - 8: 9, first + 1: 5}, None, None),
    )
    histories = series_histories(sales, date_from=lit(day(first)))
    assert collect_tuples(histories, ["store_nbr", "last_date", "sales"]) == [
        (1, day(first + 2), [1, 0, 2]),
        (2, day(first + 9), [0] * 9 + [3]),
        (3, day(first + 1), [4]),
        (None, day(first + 1), [0, 5]),
    ]


def test_records_before_date_from_collapse_to_one_weekly_row(spark, monkeypatch):
    close_gaps, row_counts = weeks.close_gaps, []

    def close_gaps_spy(df, **options):
        row_counts.append(df.count())
        return close_gaps(df, **options)

    monkeypatch.setattr(weeks, "close_gaps", close_gaps_spy)
    series_histories(
        bookings(spark, series([1] * 714, start=-699)), date_from=lit(day(1))
    )
    assert row_counts == [3]


@pytest.mark.parametrize(("repair", "unbooked"), [(True, 0), (False, None)])
def test_gaps_are_filled_without_higher_order_functions(spark, repair, unbooked):
    sparse_series = [
        {start: 1, start + gap: 2} for start in range(1, 8) for gap in (1, 2, 7, 8, 30)
    ]
    sales = bookings(
        spark,
        *(
            series(sales_by_day, store)
            for store, sales_by_day in enumerate(sparse_series)
        )
    )
    histories = series_histories(sales, repair=repair).select("store_nbr", "sales")

    assert dict(histories.collect()) == {
        store: [
            sales_by_day.get(n, unbooked)
            for n in range(min(sales_by_day), max(sales_by_day) + 1)
        ]
        for store, sales_by_day in enumerate(sparse_series)
    }
    assert "lambda" not in histories._jdf.queryExecution().executedPlan().toString()
