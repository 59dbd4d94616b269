"""Turn raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``. Every
stage accepts an empty DataFrame, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.grouping import with_file_row_number
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language_id import filter_by_language_confidence, train_language_id
from shelfcast.llm.queries import build_standard_mix, with_token_digests
from shelfcast.llm.rows import pack_row, unpack_rows
from shelfcast.llm.tables import read_corpus_table
from shelfcast.session import dropping_shuffle_files, materialize_to_parquet

POSITION_COLUMN = "mix_position"
TOKEN_COLUMNS = ("ids", "ids_sha256", "n_tokens", "decoded_sha256")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts that match no language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are classified by
    their text like any other. Duplicate rows each count in training, and are kept or dropped
    together. A text tied between two languages is kept; one tied between more is dropped.
    """
    return filter_by_language_confidence(docs, train_language_id(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked by the Jaccard similarity of their 5-word shingles, with a threshold of
    0.75. Texts without words and rows with a null id never match and are kept. Rows that share an
    id, including duplicate rows, are kept or dropped together.
    """
    return jaccard_join(docs).deduplicated()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mix in order, with sources interleaved in their target proportions.

    Each row is sampled at most twice; null texts and texts without words are excluded. Ties in
    finish time are broken by id and content, and duplicate rows are sampled together.
    """
    return build_standard_mix(docs).documents(in_order=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids``, token count and round-trip digests.

    Null text is treated as empty. ``mix_position`` numbers all rows, including duplicates, in
    storage order. It and the ``TOKEN_COLUMNS`` overwrite existing columns of the same name; all
    other columns except ``text`` are preserved.
    """
    encoded = with_token_digests(
        with_file_row_number(docs, POSITION_COLUMN).select(pack_row(), "text")
    )
    return unpack_rows(encoded, **{name: col(name) for name in TOKEN_COLUMNS}).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory.

    The returned rows are sorted by mix position.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with dropping_shuffle_files(spark):
            docs = materialize_to_parquet(result, name)
    return docs.orderBy(POSITION_COLUMN)
