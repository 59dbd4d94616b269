"""Score documents with a trigram language model stored as sharded Elias-Fano tries.

Every bigram and trigram in the training texts is counted, with no pruning. The model grows with
the corpus, so it is neither collected nor broadcast: each token is shuffled to its context's shard.

The vocabulary is never truncated. Up to a million frequent words get a dedicated id, and a context
containing any other word is keyed by a hash of its words. N-grams that end in a rare word are
counted in Spark tables, and the tries store only their per-context totals, so that no context
becomes too large for a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from shelfcast.llm.arrays import (
    Columns,
    blocks,
    streaming_sum_by_key,
    hash_int64,
    sum_by_key,
)
from shelfcast.llm.batches import repartition_if_small, iter_text_slices
from shelfcast.llm.ngram_trie import (
    WILDCARD_ID,
    Trie,
    decode_paths,
    encode_path,
    write_trie,
)
from shelfcast.llm.packets import (
    BLOCK_RECORDS,
    PACKETS,
    BucketShuffle,
    plan_bucket_shuffle,
)
from shelfcast.llm.vocabulary import (
    END,
    MAX_DEDICATED_IDS,
    WINDOW,
    WINDOW_SCHEMA,
    Vocabulary,
    count_tokens,
    build_id_lookup,
    token_hashes,
    unigram_terms,
    build_context_windows,
)
from shelfcast.operators.joins import union_by_name
from shelfcast.session import (
    dropping_shuffle_files,
    new_scratch_dir,
    materialize_to_parquet,
)
from shelfcast.sources.files import HadoopFileSystem

# Log probabilities are summed in fixed point with this unit, so the sum is order-independent.
_LOG_UNIT = 2.0**-20
_SHARD_TOKENS = 2 * BLOCK_RECORDS
# Sentinel predicted-word ids: a word with no leaf, rare-word total count, rare-word distinct count.
_NO_LEAF = 0
_ALL_RARE = MAX_DEDICATED_IDS + 1
_DISTINCT_RARE = MAX_DEDICATED_IDS + 2


@dataclass(frozen=True)
class _ShardPartitioner:
    """Range-partitions word ids into equal shards, sizing each id's range by its frequency.

    To handle skew, the trigrams following a word are salted across its range by the word before it,
    so a very common word spans as many shards as it needs. Its bigrams go to the first of them.
    """

    folder: str
    buckets: BucketShuffle
    starts: Broadcast

    def file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.arrow"

    def of(self, previous: np.ndarray, earlier: np.ndarray | None = None) -> np.ndarray:
        starts = self.starts.value
        offsets = starts[previous]
        if earlier is not None:
            offsets += hash_int64(earlier) % np.maximum(
                starts[previous + 1] - offsets, 1
            )
        return offsets // (starts[-1] // self.buckets.count + 1)


@dataclass(frozen=True)
class _RareNgramCounts:
    """Counts of the n-grams that end in a rare word, keyed by word hashes."""

    bigrams: DataFrame
    trigrams: DataFrame


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``filled`` flags the non-empty shards, the only ones that have a file.

    ``rare`` is None if every training word has a dedicated id.
    """

    vocabulary: Vocabulary
    shards: _ShardPartitioner
    filled: np.ndarray
    rare: _RareNgramCounts | None
    discount: float


def train_trigram_model(
    docs: DataFrame, discount: float = 0.75, max_own_ids: int = MAX_DEDICATED_IDS
) -> TrigramModel:
    """Train on the full ``text`` of every row. Nulls count as empty, and duplicate rows all count.

    The tries are written under ``spark.checkpoint.dir``, which must also be accessible to Arrow:
    a mounted directory, HDFS, S3 or GCS.
    """
    if not 0 < discount < 1:
        raise ValueError(f"discount must lie between 0 and 1, not {discount}")
    spark = docs.sparkSession
    texts = repartition_if_small(docs.select("text"))
    with dropping_shuffle_files(spark):
        vocabulary = count_tokens(texts, max_own_ids)
    model_dir = new_scratch_dir(spark, "trigrams")
    frequent = vocabulary.frequent
    shards = _ShardPartitioner(
        HadoopFileSystem(spark, model_dir).uri(model_dir),
        plan_bucket_shuffle(spark, vocabulary.tokens, _SHARD_TOKENS),
        spark.sparkContext.broadcast(np.append(0, np.cumsum(vocabulary.mass.value))),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_ngram_chunks() -> Iterator[Columns]:
            for _, _, (previous, earlier, word, *keys) in _iter_trigram_windows(
                batches, frequent.value
            ):
                paths = encode_path(previous, WILDCARD_ID, word), encode_path(
                    previous, earlier, word
                )
                yield word != _NO_LEAF, *paths, *keys

        for has_leaf, *columns in blocks(iter_ngram_chunks(), _SHARD_TOKENS):
            for context_size, paths, keys in zip((1, 2), columns[:2], columns[2:]):
                unkeyed_paths, counts = np.unique(
                    paths[has_leaf & (keys == 0)], return_counts=True
                )
                rows = np.flatnonzero(has_leaf & (keys != 0))
                keyed_records = sum_by_key(paths[rows], keys[rows], np.ones_like(rows))
                for records in (
                    (unkeyed_paths, np.zeros_like(unkeyed_paths), counts),
                    keyed_records,
                ):
                    shard_ids = shards.of(*decode_paths(records[0])[:context_size])
                    yield shards.buckets.send(shard_ids, *records)

    def build_trie(shard: int, chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        paths, keys, counts = streaming_sum_by_key(chunks, _SHARD_TOKENS)
        word = decode_paths(paths)[2]
        n_words = np.ones_like(counts)
        # The total and distinct counts sort in the same context order, so they align by position.
        n_words[word == _ALL_RARE] = counts[word == _DISTINCT_RARE]
        is_leaf = word != _DISTINCT_RARE
        paths = paths[is_leaf]
        keys = keys[is_leaf]
        counts = counts[is_leaf]
        n_words = n_words[is_leaf]
        write_trie(shards.file(shard), paths, counts, discount, keys, n_words)
        yield pa.record_batch({"shard": [shard]})

    count_packets = texts.mapInArrow(count_ngrams, PACKETS)
    rare_counts = None
    if vocabulary.distinct > len(frequent.value):
        rare_counts = _count_rare_ngrams(texts, frequent)
        count_packets = count_packets.union(
            _build_rare_total_packets(rare_counts, shards, frequent)
        )
    built_shards = shards.buckets.receive(
        count_packets, build_trie, "shard bigint", summable=True
    )
    with dropping_shuffle_files(spark):
        written_shards = materialize_to_parquet(built_shards, "trigram-shards")
    has_ngrams = np.zeros(shards.buckets.count, bool)
    has_ngrams[written_shards.toArrow()["shard"].to_numpy()] = True
    return TrigramModel(vocabulary, shards, has_ngrams, rare_counts, discount)


def score_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``n_tokens, n_known, train_tokens, base_score, score, perplexity`` per ``doc_id``.

    ``score`` is the log10 probability of the full text including its end token, and ``base_score``
    is the same under an add-one smoothed unigram model. A null or empty text consists of the end
    token only. Rows that share an id are summed as parts of one document, and rows with a null id
    are dropped. A model trained on an empty corpus scores every text 0.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    texts = repartition_if_small(docs_with_id)
    text_terms, rare_words = unigram_terms(texts, model.vocabulary)
    (total_tokens,) = text_terms.agg(F.sum("n_tokens")).first()
    doc_shuffle = plan_bucket_shuffle(docs.sparkSession, total_tokens or 0)
    rare_terms = rare_words.select("doc_id", "n_known", "base_score")
    if model.rare:
        gains = _compute_context_gains(
            _build_rare_lookup_packets(rare_words, model), model, doc_shuffle
        )
        with dropping_shuffle_files(docs.sparkSession):
            rare_terms = materialize_to_parquet(
                union_by_name(rare_terms, gains), "rare-terms"
            )
    gains = _compute_context_gains(
        _build_lookup_packets(texts, model), model, doc_shuffle
    )
    terms = union_by_name(text_terms, rare_terms, gains)
    score = F.sum("base_score") + F.sum("gain") * _LOG_UNIT
    return terms.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        score.alias("score"),
        F.pow(lit(10.0), -score / F.sum("n_tokens")).alias("perplexity"),
    )


def _count_rare_ngrams(texts: DataFrame, frequent: Broadcast) -> _RareNgramCounts:
    def extract_rare_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_ids = build_id_lookup(frequent.value)
        for text_slice in iter_text_slices(batches):
            tokens, lengths = token_hashes(text_slice["text"])
            rows = np.flatnonzero(lookup_ids(tokens) > len(frequent.value))
            yield pa.record_batch(
                [column[rows] for column in build_context_windows(tokens, lengths)],
                WINDOW,
            )

    windows = texts.mapInArrow(extract_rare_windows, WINDOW_SCHEMA).groupBy(*WINDOW)
    with dropping_shuffle_files(texts.sparkSession):
        trigrams = materialize_to_parquet(
            windows.agg(count("*").alias("trigrams")), "rare-trigrams"
        )
        bigrams = trigrams.groupBy("previous", "word").agg(
            F.sum("trigrams").alias("bigrams")
        )
        return _RareNgramCounts(
            materialize_to_parquet(bigrams, "rare-bigrams"), trigrams
        )


def _build_rare_total_packets(
    rare_counts: _RareNgramCounts, shards: _ShardPartitioner, frequent: Broadcast
) -> DataFrame:
    """Build packets with the total and distinct counts of the rare words following each context."""

    def to_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_ids = build_id_lookup(frequent.value)
        for *hashes, total, distinct in blocks(
            map(_to_numpy_columns, batches), BLOCK_RECORDS
        ):
            ids = [lookup_ids(column) for column in hashes]
            shard_ids = shards.of(*ids)
            keys = _context_keys(hashes, ids, len(frequent.value))
            previous, earlier, *_ = *ids, WILDCARD_ID
            for word, counts in ((_ALL_RARE, total), (_DISTINCT_RARE, distinct)):
                yield shards.buckets.send(
                    shard_ids, encode_path(previous, earlier, word), keys, counts
                )

    bigram_totals = rare_counts.bigrams.groupBy("previous").agg(
        F.sum("bigrams"), count("*")
    )
    trigram_totals = rare_counts.trigrams.groupBy("previous", "earlier").agg(
        F.sum("trigrams"), count("*")
    )
    return bigram_totals.mapInArrow(to_packets, PACKETS).union(
        trigram_totals.mapInArrow(to_packets, PACKETS)
    )


def _build_lookup_packets(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Build packets that route every token to its context's shard."""
    shards = model.shards
    frequent = model.vocabulary.frequent

    def to_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (
                shards.of(*window[:2]),
                np.repeat(text_slice["doc_id"].to_numpy(), lengths),
                *window,
            )
            for text_slice, lengths, window in _iter_trigram_windows(
                batches, frequent.value
            )
        )
        for block in blocks(chunks, BLOCK_RECORDS):
            yield shards.buckets.send(*block)

    return texts.mapInArrow(to_packets, PACKETS)


def _build_rare_lookup_packets(rare_words: DataFrame, model: TrigramModel) -> DataFrame:
    """Build lookup packets for the rare words that end an n-gram seen in training.

    Like ``_build_lookup_packets``, but also includes the unigram, bigram and trigram counts.
    """
    shards = model.shards
    frequent = model.vocabulary.frequent

    def to_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_ids = build_id_lookup(frequent.value)
        for doc_ids, *columns in blocks(map(_to_numpy_columns, batches), BLOCK_RECORDS):
            hashes, counts = columns[:3], columns[3:]
            window = _to_trie_keys(
                hashes, [*map(lookup_ids, hashes)], len(frequent.value)
            )
            yield shards.buckets.send(shards.of(*window[:2]), doc_ids, *window, *counts)

    return (
        rare_words.join(model.rare.bigrams, ["previous", "word"])
        .join(model.rare.trigrams, [*WINDOW], "left")
        .select(
            "doc_id",
            *WINDOW,
            "count",
            "bigrams",
            zeroifnull("trigrams").alias("trigrams"),
        )
        .mapInArrow(to_packets, PACKETS)
    )


def _compute_context_gains(
    lookup_packets: DataFrame, model: TrigramModel, doc_shuffle: BucketShuffle
) -> DataFrame:
    """Compute each document's log-probability gain from context over the unigram baseline.

    A rare word looked up without counts is scored as unseen in its context. A second lookup with
    its counts contributes the remaining gain.
    """
    shards = model.shards
    buckets = model.shards.buckets
    has_ngrams = model.filled
    mass = model.vocabulary.mass
    total_mass = model.vocabulary.total_mass
    discount = model.discount

    def score_shard(shard: int, chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        trie_cache = {}

        def interpolate(
            shard_id: int, paths: np.ndarray, backoff_probs: np.ndarray, *args
        ) -> np.ndarray:
            if has_ngrams[shard_id] and shard_id not in trie_cache:
                trie_cache[shard_id] = Trie(shards.file(shard_id))
            return (
                trie_cache[shard_id].interpolate(paths, backoff_probs, *args)
                if has_ngrams[shard_id]
                else backoff_probs
            )

        def compute_gains(
            ids: Columns,
            unigram_probs: np.ndarray,
            bigram_args: Columns,
            trigram_args: Columns,
        ):
            previous, earlier, word = ids
            bigram_probs = np.empty_like(unigram_probs)
            bigram_shards = shards.of(previous)
            # Only the first word of a shard can have its bigrams in an earlier shard.
            for shard_id in {bigram_shards.min(), bigram_shards.max()}:
                rows = np.flatnonzero(bigram_shards == shard_id)
                paths = encode_path(previous[rows], WILDCARD_ID, word[rows])
                bigram_probs[rows] = interpolate(
                    shard_id,
                    paths,
                    unigram_probs[rows],
                    *(c[rows] for c in bigram_args),
                )
            trigram_probs = interpolate(
                shard, encode_path(previous, earlier, word), bigram_probs, *trigram_args
            )
            return np.rint(np.log10(trigram_probs / unigram_probs) / _LOG_UNIT).astype(
                np.int64
            )

        for doc_ids, *columns in blocks(chunks, BLOCK_RECORDS):
            ids, (bigram_keys, trigram_keys, *counts) = columns[:3], columns[3:]
            unigram_probs = (
                counts[0] + 1 if counts else np.maximum(mass.value[ids[2]], 1)
            ) / total_mass
            gains = compute_gains(ids, unigram_probs, [bigram_keys], [trigram_keys])
            if counts:
                bigram_counts = counts[1] - discount
                trigram_counts = counts[2] - discount
                gains = (
                    compute_gains(
                        ids,
                        unigram_probs,
                        [bigram_keys, bigram_counts],
                        [trigram_keys, trigram_counts],
                    )
                    - gains
                )
            doc_ids, gains = sum_by_key(doc_ids, gains)
            yield doc_shuffle.send(
                hash_int64(doc_ids) % doc_shuffle.count, doc_ids, gains
            )

    def sum_gains(_: int, chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            streaming_sum_by_key(chunks, BLOCK_RECORDS), ["doc_id", "gain"]
        )

    partial_gains = buckets.receive(
        lookup_packets, score_shard, PACKETS, divisible=True
    )
    return doc_shuffle.receive(
        partial_gains, sum_gains, "doc_id bigint, gain bigint", summable=True
    )


def _iter_trigram_windows(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Columns]]:
    """Yield row slices with their token counts and each token's window from ``_to_trie_keys``."""
    lookup_ids = build_id_lookup(frequent)
    for text_slice in iter_text_slices(batches):
        tokens, lengths = token_hashes(text_slice["text"])
        hashes = build_context_windows(tokens, lengths)
        ids = build_context_windows(lookup_ids(tokens), lengths)
        yield text_slice, lengths, _to_trie_keys(hashes, ids, len(frequent))


def _to_trie_keys(hashes: Columns, ids: Columns, n_dedicated_ids: int) -> Columns:
    """Return each window's previous, earlier and predicted word ids and its two context keys."""
    keys = (
        _context_keys(hashes[:size], ids[:size], n_dedicated_ids) for size in (1, 2)
    )
    return *ids[:2], np.where(ids[2] > n_dedicated_ids, _NO_LEAF, ids[2]), *keys


def _context_keys(hashes: Columns, ids: Columns, n_dedicated_ids: int) -> np.ndarray:
    """Return an odd-valued hash for each context that contains a rare word, and 0 otherwise."""
    rows = np.flatnonzero(np.any([column > n_dedicated_ids for column in ids], axis=0))
    keys = np.zeros(len(ids[0]), np.int64)
    for column in hashes:
        keys[rows] = hash_int64(keys[rows] ^ column[rows]) | 1
    return keys


def _to_numpy_columns(batch: pa.RecordBatch) -> Columns:
    return [column.to_numpy() for column in batch.columns]
