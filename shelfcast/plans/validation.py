"""Publish all data quality issues so that the source records can be corrected."""

from pyspark.sql import DataFrame

from shelfcast.operators.quality import validate_sales
from shelfcast.sources.results import ResultFolder, Snapshot

VALIDATION_TABLES = (
    "summary",
    "missing_values",
    "duplicates",
    "negative_sales",
    "invalid_promotions",
    "invalid_dates",
    "date_gaps",
)


def publish_validation(sales: DataFrame, output_folder: str) -> Snapshot:
    """Validate ``sales`` and write one table per issue type, replacing the previous results."""
    validation = validate_sales(sales)
    tables = {name: getattr(validation, name) for name in VALIDATION_TABLES}
    return ResultFolder(sales.sparkSession, output_folder).publish(tables)
