"""Tests for metrics, trends and summaries against hand-computed results."""

import pytest
from pytest import approx

from shelfcast import (
    analytic_table,
    clean_sales,
    management_summary,
    sales_metrics,
    sales_trends,
)
from shelfcast.operators.metrics import metrics_preview, top_series
from shelfcast.operators.rankings import category_ranking, store_ranking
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


def test_computes_metrics_for_single_series(spark):
    rows = series([10, 0, 5, 2, 20, 20, 8, 30], promoted=[0, 0, 1, 2, 0, 0, 0, 3])
    result = sales_metrics(bookings(spark, rows), window=3)

    time_series = result.time_series
    assert collect_column(time_series, "moving_average") == approx(
        [10, 5, 5, 7 / 3, 9, 14, 16, 58 / 3]
    )
    assert collect_column(time_series, "sales_change_pct") == [
        None,
        -100,
        None,
        -60,
        900,
        0,
        -60,
        275,
    ]
    assert collect_column(time_series, "peak") == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert collect_column(result.peaks, "days_between_peaks") == [None, 2, 5]
    assert result.metrics.drop(*SERIES_KEYS).first().asDict() == {
        "total_sales": 95,
        "average_sales": 11.875,
        "max_sales": 30,
        "min_sales": 0,
        "sales_sd": approx(10.453127),
        "promotion_share": 0.375,
        "number_of_peaks": 3,
        "last_sales": 30,
        "first_sales": 10,
        "total_change_pct": 200,
        "average_days_between_peaks": 3.5,
    }


def test_peak_flag_is_null_when_undetermined_by_missing_neighbour(spark):
    result = sales_metrics(
        bookings(spark, series([5, NAN, 3, 7, 7, 1, 2])), as_booked=True
    )
    assert collect_column(result.time_series, "peak") == [
        None,
        None,
        False,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("max_series_rows", [2, 100])
def test_raw_sales_report_all_peaks_on_duplicate_dates(spark, max_series_rows):
    same_day_series = [series({1: amount}) for amount in (1, 5, 1, 6, 1)]
    sales = bookings(spark, *same_day_series, series({4: 9}))
    result = sales_metrics(sales, as_booked=True, max_series_rows=max_series_rows)

    assert collect_tuples(result.peaks, ["sales", "days_between_peaks"]) == [
        (5, None),
        (6, 0),
        (9, 3),
    ]
    assert collect_tuples(
        result.metrics, ["number_of_peaks", "average_days_between_peaks"]
    ) == [(3, 1.5)]


@pytest.mark.parametrize(
    ("grain", "periods", "recent"),
    [("week", [7] * 13, 7), ("month", [31, 28, 31, 1], 1)],
)
def test_weekly_and_monthly_data_is_analyzed_at_its_own_grain(
    spark, grain, periods, recent
):
    cleaned = clean_sales(bookings(spark, series([1] * 91)), grain)
    trend = sales_trends(cleaned)

    assert collect_column(trend, "sales") == periods
    assert collect_column(trend, "moving_average")[-1] == 91 / len(periods)
    assert management_summary(cleaned).digest.first().last_30_days_avg == recent


def test_undefined_metrics_are_null(spark):
    sales = bookings(
        spark, series([None, 5], 1), series([0], 2), series([None, NAN], 3)
    )
    columns = [
        "total_sales",
        "max_sales",
        "sales_sd",
        "number_of_peaks",
        "total_change_pct",
    ]
    assert collect_tuples(
        sales_metrics(sales, as_booked=True).metrics, columns, "store_nbr"
    ) == [
        (5, 5, None, 0, None),
        (0, 0, None, 1, None),
        (0, None, None, 0, None),
    ]


def test_window_must_be_positive(spark):
    with pytest.raises(ValueError, match="window"):
        sales_metrics(bookings(spark, series([1])), window=0)


def test_top_series_applies_both_store_and_category_filters(spark):
    all_series = [
        series([store], store, family)
        for store in (1, 2, 3)
        for family in ("JAM", "TEA")
    ]
    metrics = sales_metrics(bookings(spark, *all_series)).metrics
    filtered = top_series(metrics, stores=[1, 2], categories=["TEA"])
    assert collect_tuples(filtered, ["position", *SERIES_KEYS]) == [
        (1, 2, "TEA"),
        (2, 1, "TEA"),
    ]
    assert collect_tuples(metrics_preview(metrics, 3), SERIES_KEYS) == [
        (1, "JAM"),
        (1, "TEA"),
        (2, "JAM"),
    ]


def test_trend_skips_dates_outside_all_series_ranges(spark):
    sales = bookings(
        spark, series({1: 6, 3: 3}, 1), series({9: 11}, 2), series([9], 1, "JAM")
    )
    trend = sales_trends(sales, categories="TEA", repair=True)
    assert collect_column(trend, "date") == [day(1), day(2), day(3), day(9)]
    assert collect_column(trend, "moving_average") == [6, 3, 3, 5]
    assert collect_column(sales_trends(sales, "1", ["TEA"]), "moving_average") == [
        6,
        4.5,
    ]


def test_missing_month_counts_as_drop_only_after_repair(spark):
    sales = bookings(
        spark,
        series({1: 100, 32: 300, 91: 150}, family="A"),
        series({1: 0, 32: 50, 60: 5}, family="B"),
    )
    columns = ["kind", "family", "change_pct"]
    assert collect_tuples(management_summary(sales).growth_extremes, columns) == [
        ("fastest_growth", "A", 200),
        ("largest_drop", "B", -90),
    ]
    repaired = collect_tuples(
        management_summary(sales, repair=True).growth_extremes, columns
    )
    assert repaired[1] == ("largest_drop", "A", -100)


def test_recent_average_covers_31_dates(spark):
    digest = management_summary(bookings(spark, series(range(1, 41)))).digest
    assert digest.first().last_30_days_avg == 25


def test_summary_text_handles_ties_and_undefined_values(spark):
    sales = bookings(spark, series([2.125], 5, "B"), series([2.125], 3, "A"))
    assert management_summary(sales).digest.first().summary_text.splitlines() == [
        "Management summary:",
        "• Best store: 3",
        "• Weakest store: 5",
        "• Top category: A",
        "• Fastest growth: NA",
        "• Largest drop: NA",
        "• Recent average sales: 2.12",
    ]


def test_top_n_rankings_are_prefixes_of_full_rankings(spark):
    sales = bookings(
        spark, series([5], None, None), series([5], 2, "b"), series([5], 1, "B")
    )
    stores = table(spark, "stores", [(2, "Quay", "North", "D", 3)])
    assert collect_tuples(store_ranking(sales, stores, 2), ["position", "city"]) == [
        (1, None),
        (2, "Quay"),
    ]
    assert [row.family for row in category_ranking(sales).collect()] == ["B", "b", None]
    assert [row.family for row in category_ranking(sales, 2).collect()] == ["B", "b"]


@pytest.mark.parametrize("part", ["digest", "promotion_effect"])
def test_summary_with_repair_matches_summary_of_cleaned_sales(spark, awkward_dir, part):
    sales = analytic_table(
        *read_tables(spark, awkward_dir, "daily_sales", "stores", "holidays")
    )
    assert_same_table(
        getattr(management_summary(sales, repair=True), part),
        getattr(management_summary(clean_sales(sales)), part),
    )
