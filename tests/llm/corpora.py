"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.parquet import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !!!",
    "a",
    "Ärger\N{NO-BREAK SPACE}im  Büro\N{EM SPACE}und İstanbul ΣΟΦΟΣ",
    "nul\x00byte \x1c \x85 \U0002070e 😀",
    "x" * 70_000,
    "la " * 20_000,
]
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "word",
    "bits",
    "digest",
    "key",
    "size",
    "position",
    "_salt",
    "a.b",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame through Arrow so that its data is held in the JVM."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with ``doc_id`` numbered from 0."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a map column, which Spark cannot compare."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace into ASCII-lowercased words."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words, heavily skewed toward the start of the vocabulary."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
