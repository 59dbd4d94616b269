"""Analyze a segment: cleaned sales filtered by location, store type, category and date range.

Filters are applied before any window function, so moving averages and peaks only use rows within
their segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.functions.measures import sum_counts, total
from shelfcast.operators.filters import FilterValues, DateLike, filter_dates, is_one_of
from shelfcast.operators.joins import join_lookup, join_stores, union_by_name
from shelfcast.operators.metrics import sales_metrics, top_series
from shelfcast.operators.rollups import daily_rollup
from shelfcast.operators.trends import trend_lines
from shelfcast.operators.weeks import clip_weeks, gap_filled_weeks, unpack_days
from shelfcast.schema import SALES_COLUMNS, SERIES_KEYS, require_columns
from shelfcast.session import fits_broadcast, shuffle_partitions, tasks_for_input

# Maps each filter list of a saved segment to the column it filters, most selective first.
SEGMENT_FILTER_COLUMNS = {
    "cities": "city",
    "states": "state",
    "families": "family",
    "store_types": "type",
}


class EmptySegmentError(ValueError):
    """Raised when an individually requested segment matches no rows."""


@dataclass(frozen=True)
class Segment:
    """A set of row filters. Each field takes one or more values; ``None`` disables the filter."""

    city: FilterValues = None
    state: FilterValues = None
    store_type: FilterValues = None
    category: FilterValues = None
    date_from: DateLike = None
    date_to: DateLike = None

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows that match every filter."""
        filters = {
            "city": self.city,
            "state": self.state,
            "type": self.store_type,
            "family": self.category,
        }
        active_filters = {
            column: values for column, values in filters.items() if values is not None
        }
        require_columns(df.columns, active_filters)
        for column, values in active_filters.items():
            df = df.filter(is_one_of(column, values))
        return filter_dates(df, self.date_from, self.date_to)


@dataclass(frozen=True)
class SegmentAnalysis:
    """The filtered rows (``data``) and their lazy analyses, grouped by the ``within`` columns."""

    data: DataFrame
    within: Sequence[str]

    @property
    def metrics(self) -> DataFrame:
        """Metrics for each series, computed over the segment's dates."""
        return sales_metrics(self.data, keys=(*self.within, *SERIES_KEYS)).metrics

    @property
    def time_series(self) -> DataFrame:
        """The segment's daily rows with moving average, change, promotion flag and peak flag."""
        return sales_metrics(self.data, keys=(*self.within, *SERIES_KEYS)).time_series

    @property
    def trends(self) -> DataFrame:
        """The trend line of each category in the segment."""
        keys = (*self.within, "family")
        lines = trend_lines(daily_rollup(self.data, keys, repair=False), keys)
        return lines.select(*self.within, "date", "family", "sales", "moving_average")

    def top_series(self, n: int = 10) -> DataFrame:
        """Return the ``n`` best-selling series in the segment."""
        return top_series(self.metrics, n, within=self.within)


@dataclass(frozen=True)
class SavedSegmentsAnalysis(SegmentAnalysis):
    """The combined analysis of all saved segments. Every table has a ``segment_id`` column."""

    segments: DataFrame

    @property
    def overview(self) -> DataFrame:
        """Counts, date range and sales per segment. Empty segments are flagged and do not raise."""
        series_stats = self.data.groupBy("segment_id", *SERIES_KEYS).agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total("sales").alias("sales"),
        )
        return (
            union_by_name(series_stats, self.segments.select("segment_id"))
            .groupBy("segment_id")
            .agg(
                sum_counts("n_rows").alias("n_rows"),
                count("n_rows").alias("n_series"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                total("sales").alias("total_sales"),
            )
            .withColumn("is_empty", col("n_rows") == 0)
        )

    def only(self, segment_id: int) -> SegmentAnalysis:
        """Return one saved segment's analysis; raises ``EmptySegmentError`` if it has no rows."""
        segment_sales = self.data.filter(col("segment_id") == segment_id).drop(
            "segment_id"
        )
        return _analyze_single_segment(segment_sales, f"saved segment {segment_id}")


def analyze_segment(cleaned_sales: DataFrame, segment: Segment) -> SegmentAnalysis:
    """Analyze one segment of the cleaned sales; raises ``EmptySegmentError`` if it has no rows."""
    require_columns(cleaned_sales.columns, SALES_COLUMNS)
    return _analyze_single_segment(segment.select(cleaned_sales), str(segment))


def analyze_saved_segments(
    sales: DataFrame, stores: DataFrame, segments: DataFrame
) -> SavedSegmentsAnalysis:
    """Clean ``sales`` once and filter it by each segment defined in ``segments``.

    A null list or date bound disables that filter, an empty list matches nothing, and a null list
    element matches null values, such as the city of an unknown store. Segments may overlap.
    """
    required_columns = ("segment_id", *SEGMENT_FILTER_COLUMNS, "date_from", "date_to")
    require_columns(segments.columns, required_columns, source="segments")
    segment_index = _build_segment_index(segments.select(*required_columns))
    # Each series probes five index keys, so its fan-out is at most five times the largest per key.
    max_segments_per_key = (
        segment_index.groupBy("entry").count().agg(F.max("count")).first()[0] or 1
    )
    weeks = gap_filled_weeks(sales, max_segments_per_key)
    # The array is bounded by the number of weeks in the series, regardless of its record count.
    weeks_array = collect_list(struct(*weeks.drop(*SERIES_KEYS).columns)).alias("weeks")
    series = join_stores(weeks.groupBy(*SERIES_KEYS).agg(weeks_array), stores)
    matches = _match_segments(series, segment_index)
    if not (fits_broadcast(segment_index) and fits_broadcast(stores)):
        # After a shuffle join, repartition by series before exploding into daily rows.
        num_partitions = max(
            tasks_for_input(sales, max_segments_per_key),
            shuffle_partitions(sales.sparkSession),
        )
        matches = matches.repartition(num_partitions, *SERIES_KEYS)
    matched_weeks = matches.select("*", inline("weeks"))
    clipped_weeks = clip_weeks(
        matched_weeks.drop("weeks"), col("date_from"), col("date_to")
    )
    daily_sales = unpack_days(clipped_weeks.drop("date_from", "date_to")).drop("filled")
    return SavedSegmentsAnalysis(daily_sales, ["segment_id"], segments)


def _analyze_single_segment(
    segment_sales: DataFrame, description: str
) -> SegmentAnalysis:
    if segment_sales.isEmpty():
        raise EmptySegmentError(f"no sales match {description}")
    return SegmentAnalysis(segment_sales, within=())


def _index_key(column: str, *value: Column) -> Column:
    return xxhash64(lit(column), *value)


def _build_segment_index(segments: DataFrame) -> DataFrame:
    """Index each segment by the values of its most selective filter list.

    The hashed join key is stored in ``entry``. Segments without a list get a wildcard key.
    """

    def hash_filter_values(filter_name: str, column: str) -> Column:
        return array_distinct(
            transform(filter_name, lambda value: _index_key(column, value))
        )

    key_arrays = (hash_filter_values(*pair) for pair in SEGMENT_FILTER_COLUMNS.items())
    index_keys = coalesce(*key_arrays, array(_index_key("anything")))
    null_flags = {
        f"null_in_{filter_name}": exists(filter_name, isnull)
        for filter_name in SEGMENT_FILTER_COLUMNS
    }
    return segments.withColumns(null_flags).withColumn("entry", explode(index_keys))


def _match_segments(series: DataFrame, segment_index: DataFrame) -> DataFrame:
    """Join each series to every segment whose filter lists match it, avoiding a cross join.

    An equi-join on the index key finds candidate segments, and only those are checked against all
    the filter lists.
    """

    def matches_filter(filter_name: str, column: str) -> Column:
        value = col(column)
        contains_null = col(f"null_in_{filter_name}")
        is_in_list = when(value.isNull(), contains_null).otherwise(
            array_contains(filter_name, value)
        )
        return col(filter_name).isNull() | is_in_list

    lookup_keys = [
        _index_key(column, col(column)) for column in SEGMENT_FILTER_COLUMNS.values()
    ]
    return join_lookup(
        series.withColumn(
            "entry", explode(array(*lookup_keys, _index_key("anything")))
        ),
        segment_index,
        ["entry"],
        *(matches_filter(*pair) for pair in SEGMENT_FILTER_COLUMNS.items()),
        how="inner",
    ).select("segment_id", *series.columns, "date_from", "date_to")
