"""Retail sales time-series analytics on Spark: load, validate, clean, analyze and forecast."""

from shelfcast.forecasting.fitting import ADDITIVE, ARIMA
from shelfcast.forecasting.planning import forecast_from_models
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.joins import analytic_table
from shelfcast.operators.metrics import sales_metrics
from shelfcast.operators.quality import validate_sales
from shelfcast.operators.same_store import same_store_growth
from shelfcast.operators.segments import (
    EmptySegmentError,
    Segment,
    analyze_saved_segments,
    analyze_segment,
)
from shelfcast.operators.summary import management_summary
from shelfcast.operators.trends import sales_trends
from shelfcast.sources.csv_files import load_sales
from shelfcast.sources.results import ResultFolder
from shelfcast.streaming.outputs import read_output

__all__ = [
    "ADDITIVE",
    "ARIMA",
    "EmptySegmentError",
    "ResultFolder",
    "Segment",
    "analytic_table",
    "analyze_saved_segments",
    "analyze_segment",
    "clean_sales",
    "forecast_from_models",
    "load_sales",
    "read_output",
    "sales_metrics",
    "sales_trends",
    "validate_sales",
]
