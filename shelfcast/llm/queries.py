"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from shelfcast.llm.chat import rotate_perspectives
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.fill_in_middle import fill_in_middle, restore_texts
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language_id import identify_languages, train_language_id
from shelfcast.llm.language_model import score_documents, train_trigram_model
from shelfcast.llm.mixing import MixPlan, mix_sources
from shelfcast.llm.neighbours import build_vector_index, find_nearest_neighbours
from shelfcast.llm.secret_scan import LITERAL, SECRET_PATTERNS, find_secrets
from shelfcast.llm.sentence_pieces import load_piece_model, round_trip
from shelfcast.llm.tables import in_fold, read_corpus_table
from shelfcast.llm.token_alignment import align_tokens, with_link_support
from shelfcast.llm.tokenizer_pair import load_tokenizer_pair
from shelfcast.llm.toxicity import score_toxicity, train_toxicity
from shelfcast.llm.url_filter import ALLOW, BLOCK, compile_rules, classify_urls

# The standard crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = score_documents(docs, train_trigram_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, of each vector with an id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_vector_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask marking that speaker's turns."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).components()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != LITERAL)
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, and its source's target."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's size and the id of the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_language_id(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching ``URL_RULES`` entry and verdict."""
    rules = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"])
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, compile_rules(rules)).drop("url")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, with digests of the output and restored text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return restore_texts(
        fill_in_middle(docs, "line", percent=100, spm_percent=50, seed=7)
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *(sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's two default tokenizations and report link frequency statistics."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ("n_a", "n_b", "n_groups")
    aligned = align_tokens(
        docs, load_tokenizer_pair(), [*count_cols, "links", "groups"]
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    hashed = aligned.select(
        "doc_id", *count_cols, "links", digest.alias("groups_sha256")
    )
    return with_link_support(hashed).select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words and a two-epoch cap."""
    return mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode with the default model, adding a token count and verification digests."""
    return round_trip(docs, load_piece_model()).withColumns(
        {"n_tokens": size("ids").cast("bigint"), "decoded_sha256": sha2("decoded", 256)}
    )
