"""Read input tables stored in a data directory as ``<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession

_SALES_COLUMNS_DDL = (
    "date date, store_nbr bigint, family string, sales double, onpromotion double"
)

TABLE_SCHEMAS = {
    "daily_sales": f"row_id bigint, {_SALES_COLUMNS_DDL}",
    "sales_text": (
        "row_id bigint, date string, store_nbr string, family string, sales string,"
        " onpromotion string, note string"
    ),
    "sales_feed": f"message_id bigint, sent_at timestamp_ntz, {_SALES_COLUMNS_DDL}",
    "stores": "store_nbr bigint, city string, state string, type string, cluster int",
    "holidays": (
        "holiday_seq bigint, date date, type string, locale string, locale_name string,"
        " description string, transferred boolean"
    ),
    "segment_filters": (
        "segment_id bigint, cities array<string>, states array<string>,"
        " store_types array<string>, families array<string>, date_from date, date_to date"
    ),
    "forecast_requests": (
        "request_id bigint, store_nbr bigint, family string, horizon int, both_methods boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
