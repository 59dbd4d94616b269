"""Column names for the sales data model and argument validation shared by all entry points."""

from collections.abc import Iterable

# A series is one category in one store.
SERIES_KEYS = ("store_nbr", "family")
MEASURES = ("sales", "onpromotion")
SALES_COLUMNS = ("date", *SERIES_KEYS, *MEASURES)

STORE_ATTRIBUTES = ("city", "state", "type", "cluster")
HOLIDAY_ATTRIBUTES = (
    "holiday_type",
    "holiday_locale",
    "locale_name",
    "holiday_name",
    "transferred",
)
# Holiday attributes retained after aggregating to one row per day.
HOLIDAY_LABELS = ("holiday_type", "holiday_name")

# Optional columns that record file order. When present, they break ties within a date.
ROW_ORDER = ("row_id", "holiday_seq")


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str = "sales"
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks required column(s): {', '.join(missing)}")


def require_positive(**arguments: int) -> None:
    """Raise ``ValueError`` for the first argument that is less than 1."""
    for name, value in arguments.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
