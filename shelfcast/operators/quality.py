"""Report-only data quality checks. Violations never fail a job or modify the data."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from shelfcast.functions import named
from shelfcast.functions.measures import nan_to_null, sum_counts, total
from shelfcast.operators.coercion import normalize_types
from shelfcast.operators.coverage import (
    date_gaps,
    duplicate_keys,
    expected_days,
    missing_days,
    series_coverage,
)
from shelfcast.operators.joins import join_lookup, join_stores, union_by_name
from shelfcast.schema import SALES_COLUMNS, STORE_ATTRIBUTES, require_columns

# SQL predicates that flag invalid rows. Missing measures and unknown stores are not flagged.
ROW_PROBLEM_CONDITIONS = {
    "negative_sales": "sales < 0",
    "invalid_promotions": "onpromotion < 0",
    "invalid_dates": "date IS NULL",
}


@dataclass(frozen=True)
class ValidationResult:
    """Validation results for one table, each exposed as a lazy DataFrame."""

    bookings: DataFrame
    stores: DataFrame | None

    @property
    def sales(self) -> DataFrame:
        """The checked rows, joined to their store attributes if ``stores`` is given."""
        return (
            self.bookings
            if self.stores is None
            else join_stores(self.bookings, self.stores)
        )

    @property
    def summary(self) -> DataFrame:
        """Six rows of ``problem`` and ``n``, computed in a single pass over the table."""
        coverage_df = series_coverage(
            self.bookings, **problem_count_aggregates(self.bookings)
        )
        if self.stores is not None:
            null_attribute_count = sum(
                isnull(name).cast("int") for name in STORE_ATTRIBUTES
            )
            missing_cells = col("missing_cells") + col("n_rows") * null_attribute_count
            coverage_df = join_stores(coverage_df, self.stores).withColumn(
                "missing_cells", missing_cells
            )
        return count_problems(coverage_df)

    @property
    def missing_values(self) -> DataFrame:
        """The number of missing values in each column."""
        return missing_values(self.sales)

    @property
    def duplicates(self) -> DataFrame:
        """The duplicate keys, with their row counts."""
        return duplicate_keys(self.bookings)

    @property
    def negative_sales(self) -> DataFrame:
        """The rows with negative sales."""
        return self.sales.filter(ROW_PROBLEM_CONDITIONS["negative_sales"])

    @property
    def invalid_promotions(self) -> DataFrame:
        """The rows with a negative promotion count."""
        return self.sales.filter(ROW_PROBLEM_CONDITIONS["invalid_promotions"])

    @property
    def invalid_dates(self) -> DataFrame:
        """The rows with a null date."""
        return self.sales.filter(ROW_PROBLEM_CONDITIONS["invalid_dates"])

    @property
    def date_gaps(self) -> DataFrame:
        """The series with missing dates."""
        return date_gaps(self.bookings)


def validate_sales(
    sales: DataFrame, stores: DataFrame | None = None
) -> ValidationResult:
    """Check sales for missing values, duplicate keys, negative values, null dates and date gaps.

    If ``stores`` is given, the results describe the sales joined to it. The summary performs that
    join only after aggregating to one row per series.
    """
    require_columns(sales.columns, SALES_COLUMNS)
    return ValidationResult(
        sales if stores is None else sales.drop(*STORE_ATTRIBUTES), stores
    )


def problem_count_aggregates(sales: DataFrame) -> dict[str, Column]:
    """Return the aggregates that ``count_problems`` needs on top of the default series coverage."""
    missing_counts = (count_if(flag) for flag in _missing_flags(sales).values())
    return {
        "missing_cells": reduce(operator.add, missing_counts),
        "negative_sales": _count_problem_rows("negative_sales"),
        "invalid_promotions": _count_problem_rows("invalid_promotions"),
    }


def count_problems(coverage_df: DataFrame) -> DataFrame:
    """Aggregate series coverage into the six problem counts, including zero counts.

    ``coverage_df`` must include the columns from ``problem_count_aggregates``.
    """
    counts_df = coverage_df.agg(
        sum_counts("missing_cells").alias("missing_cells"),
        sum_counts("duplicate_keys").alias("duplicate_keys"),
        sum_counts("negative_sales").alias("negative_sales"),
        sum_counts("undated_rows").alias("invalid_dates"),
        count_if(missing_days() > 0).alias("series_with_gaps"),
        sum_counts("invalid_promotions").alias("invalid_promotions"),
    )
    return counts_df.unpivot([], None, "problem", "n")


def missing_values(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column. Holiday columns count as missing on non-holidays."""
    counts = [count_if(flag).alias(name) for name, flag in _missing_flags(df).items()]
    return df.agg(*counts).unpivot([], None, "column_name", "n_missing")


def has_problem() -> Column:
    """Return true for rows matching any of ``ROW_PROBLEM_CONDITIONS``, otherwise false or null."""
    return expr(" OR ".join(ROW_PROBLEM_CONDITIONS.values()))


def invalid_rows(sales: DataFrame) -> DataFrame:
    """Return the invalid rows, exploded to one row per ``problem``."""
    problems = [
        when(expr(condition), problem)
        for problem, condition in ROW_PROBLEM_CONDITIONS.items()
    ]
    invalid_df = normalize_types(sales.filter(has_problem()))
    return invalid_df.withColumn("problem", explode(array_compact(array(*problems))))


def store_quality_scorecard(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Count data quality problems per store.

    ``listed`` is false for stores missing from ``stores``. Stores with no sales rows get zeros.
    """
    coverage_df = series_coverage(
        sales,
        missing_sales=count_if(nan_to_null("sales").isNull()),
        negative_sales=_count_problem_rows("negative_sales"),
        invalid_promotions=_count_problem_rows("invalid_promotions"),
    )
    known_stores_df = stores.select("store_nbr", lit(True).alias("listed"))
    return (
        union_by_name(coverage_df, known_stores_df)
        .groupBy("store_nbr")
        .agg(
            (count("listed") > 0).alias("listed"),
            sum_counts("n_rows").alias("n_rows"),
            sum_counts("missing_sales").alias("missing_sales"),
            sum_counts("duplicate_keys").alias("duplicate_keys"),
            sum_counts("negative_sales").alias("negative_sales"),
            sum_counts("invalid_promotions").alias("invalid_promotions"),
            sum_counts("undated_rows").alias("invalid_dates"),
            count_if(missing_days() > 0).alias("series_with_gaps"),
        )
    )


def cleaning_reconciliation(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Reconcile, per store, the rows and units that cleaning drops, merges and adds.

    ``repeated_sales`` is the inflated total that joining every holiday on a date would produce.
    """
    holiday_counts_df = holidays.groupBy("date").agg(count("*").alias("n_holidays"))
    fanout_factor = coalesce("n_holidays", lit(1))
    coverage_df = series_coverage(
        join_lookup(sales, holiday_counts_df, ["date"], nulls_match=True),
        raw_sales=total("sales"),
        clean_sales=total(when(col("date").isNotNull(), col("sales"))),
        repeated_sales=total(col("sales") * fanout_factor),
    )
    dated_row_count = col("n_rows") - col("undated_rows")
    return coverage_df.groupBy("store_nbr").agg(
        sum_counts("n_rows").alias("raw_rows"),
        sum_counts("undated_rows").alias("undated_rows"),
        sum_counts(dated_row_count - col("observed_days")).alias("merged_rows"),
        sum_counts(missing_days()).alias("filled_days"),
        sum_counts(expected_days()).alias("clean_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("raw_sales", "clean_sales", "repeated_sales")
        ),
    )


def _count_problem_rows(problem: str) -> Column:
    return count_if(expr(ROW_PROBLEM_CONDITIONS[problem]))


def _missing_flags(df: DataFrame) -> dict[str, Column]:
    """Return a null-or-NaN flag for each column, except the metadata column ``holiday_seq``."""
    return {
        name: (
            nan_to_null(named(name))
            if data_type in ("float", "double")
            else named(name)
        ).isNull()
        for name, data_type in df.dtypes
        if name != "holiday_seq"
    }
