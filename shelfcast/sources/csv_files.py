"""Read the sales, store and holiday CSV files.

Every field is read as a string and then cast, so a malformed value becomes null and its row is
kept. Columns are resolved by header name, so their order may vary between the files of an input.
Lines may end in LF, CRLF or CR. Quoted line breaks are preserved exactly, and an unclosed quote
affects only its own record.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_csv, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.parsing import PADDING_CHARS
from shelfcast.operators.coercion import SALES_TYPES, coerce_columns, trim_fields
from shelfcast.operators.joins import (
    analytic_table,
    rename_holiday_columns,
    union_by_name,
)
from shelfcast.schema import SALES_COLUMNS, require_columns
from shelfcast.session import run_concurrently, materialize_to_parquet
from shelfcast.sources.csv_lines import (
    BYTE_ORDER_MARK,
    file_layouts,
    read_ordered_records,
    read_records,
)
from shelfcast.sources.files import HadoopFileSystem, escape_glob

STORE_TYPES = {
    "store_nbr": "bigint",
    "city": "string",
    "state": "string",
    "type": "string",
    "cluster": "int",
}
HOLIDAY_TYPES = {
    "date": "date",
    "type": "string",
    "locale": "string",
    "locale_name": "string",
    "description": "string",
    "transferred": "boolean",
}

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
DIALECT = {"header": True, "quote": '"', "escape": '"'}


def load_sales(
    spark: SparkSession,
    sales_path: str,
    stores_path: str,
    holidays_path: str,
    *,
    holiday_match: str = "first",
    multiline: bool = True,
) -> DataFrame:
    """Read the three CSV inputs and join them into the typed analytic table.

    See ``join_holidays`` for ``holiday_match`` and ``read_sales_csv`` for ``multiline``.
    """
    require_paths(spark, sales=sales_path, stores=stores_path, holidays=holidays_path)
    tables = run_concurrently(
        spark,
        lambda: read_sales_csv(spark, sales_path, multiline=multiline),
        lambda: read_stores_csv(spark, stores_path),
        lambda: read_holidays_csv(spark, holidays_path),
    )
    return analytic_table(*tables, holiday_match=holiday_match)


def require_paths(spark: SparkSession, **paths: str) -> None:
    """Raise ``FileNotFoundError`` for the first input path that does not exist."""
    for name, path in paths.items():
        if not HadoopFileSystem(spark, path).matches(path):
            raise FileNotFoundError(f"{name} input not found: {path}")


def read_sales_csv(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read sales from a file, directory or glob. Extra columns are kept as strings.

    An initial pass detects each file's header and whether any field contains a line break.
    ``multiline=False`` skips that pass: every line is then a record, and all files must have the
    same header.
    """
    require_paths(spark, sales=path)
    return parse_sales_fields(_read_input(spark, path, SALES_COLUMNS, multiline))


def parse_sales_fields(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the string columns of a batch or streaming sales DataFrame."""
    return coerce_columns(trim_fields(raw_df), SALES_TYPES)


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the stores table."""
    require_paths(spark, stores=path)
    raw_df = _read_input(spark, path, STORE_TYPES).select(*STORE_TYPES)
    return coerce_columns(trim_fields(raw_df), STORE_TYPES)


def read_holidays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the holiday calendar, adding each record's 1-based position as ``holiday_seq``.

    File order determines which holiday labels a date, so the calendar must be a single file.
    """
    require_paths(spark, holidays=path)
    raw_df = _read_input(spark, path, HOLIDAY_TYPES, in_order=True).select(
        *HOLIDAY_TYPES
    )
    if len(raw_df.inputFiles()) > 1:
        raise ValueError(f"the holiday calendar must be a single file: {path}")
    holidays_df = rename_holiday_columns(
        coerce_columns(trim_fields(raw_df), HOLIDAY_TYPES)
    )
    holiday_seq = (monotonically_increasing_id() + 1).alias("holiday_seq")
    return materialize_to_parquet(
        holidays_df.coalesce(1).select(holiday_seq, "*"), "holidays"
    )


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    *,
    multiline: bool = True,
    in_order: bool = False,
) -> list[DataFrame]:
    """Read CSV files with headers as untrimmed strings, failing if a required column is missing.

    Spark binds CSV columns by position, so each distinct header needs a separate scan.
    ``in_order`` also preserves record order in multiline files and is intended for small inputs.
    """
    if not multiline:
        raw_df = spark.read.csv([*paths], **DIALECT, enforceSchema=False)
        header = [name.strip(PADDING_CHARS) for name in raw_df.columns]
        require_columns(header or required, required, source=paths[0])
        return [raw_df.toDF(*header)] if header else []

    scans = []
    layouts = file_layouts(spark.read.text([*paths]), required).collect()
    for layout in sorted(layouts, key=lambda layout: layout.files[0]):
        first_file = unquote(layout.files[0])
        files = _uris_to_paths(layout.files)
        header = _parse_header(
            layout.header
            or HadoopFileSystem(spark, first_file).first_line(first_file)
            or ""
        )
        require_columns(header, required, source=first_file)
        schema = text_schema(header)
        if layout.multiline:
            records_df = _read_multiline_records(spark, layout, len(header), in_order)
            fields = from_csv("value", schema.toDDL(), DIALECT)
            scans.append(records_df.select(fields.alias("fields")).select("fields.*"))
        else:
            reader = spark.read.options(**DIALECT).schema(schema)
            scans.append(reader.csv([*paths] if len(layouts) == 1 else files))
    return scans


def text_schema(header: Sequence[str]) -> StructType:
    """Build a schema with a string field for each column in ``header``."""
    return StructType([StructField(name, StringType()) for name in header])


def _read_input(
    spark: SparkSession,
    path: str,
    required: Iterable[str],
    multiline: bool = True,
    in_order: bool = False,
) -> DataFrame:
    scans = read_fields(
        spark, [path], [*required], multiline=multiline, in_order=in_order
    )
    if not scans:
        raise ValueError(f"no CSV file with a header in {path}")
    return union_by_name(*scans)


def _read_multiline_records(
    spark: SparkSession, layout: Row, width: int, in_order: bool
) -> DataFrame:
    """Read records from multiline files, sampling large files to detect their line separator."""
    if in_order:
        return read_ordered_records(spark, _uris_to_paths(layout.files), width)
    fs = HadoopFileSystem(spark, unquote(layout.files[0]))
    paths_by_sep = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        detected_seps = pool.map(fs.line_separator, map(unquote, layout.long_files))
    sep_by_uri = dict(zip(layout.long_files, detected_seps))
    for uri, path in zip(layout.files, _uris_to_paths(layout.files)):
        paths_by_sep[sep_by_uri.get(uri, "\n")].append(path)
    return union_by_name(
        *(read_records(spark, paths, width, sep) for sep, paths in paths_by_sep.items())
    )


def _uris_to_paths(uris: Iterable[str]) -> list[str]:
    return [escape_glob(unquote(uri)) for uri in uris]


def _parse_header(header_line: str) -> tuple[str, ...]:
    names = next(csv.reader([header_line.removeprefix(BYTE_ORDER_MARK)]))
    return tuple(
        name.strip(PADDING_CHARS) or f"_c{index}" for index, name in enumerate(names)
    )
