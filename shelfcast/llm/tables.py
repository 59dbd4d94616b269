"""Corpus table schemas and reader, and the hash-based train/holdout split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfcast.sources.parquet import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_SCHEMAS`` tables, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds`` stable folds; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
