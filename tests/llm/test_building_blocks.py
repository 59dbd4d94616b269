"""Tests for word hashing, batch slicing and the bucket shuffle."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import streaming_sum_by_key, hash_int64
from shelfcast.llm.batches import slices_by_size
from shelfcast.llm.packets import PACKETS, BucketShuffle
from shelfcast.llm.words import word_hashes
from tests.llm.corpora import tokenize_words

TEXT_FRAGMENTS = st.sampled_from([*"aAéÉ\x00\x1c \t\x0b\r", "abcdefg", "x" * 15])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, lengths = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in tokenize_words(text)]

    assert lengths.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(hashes, words, strict=True))) == len(set(hashes)) == len(set(words))
    )


def test_slices_are_bounded_and_do_not_split_items():
    assert slices_by_size(np.array([3, 3, 50, 0, 1]), 5) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert slices_by_size(np.array([], int), 5) == []


@pytest.mark.parametrize(
    ("fan_out", "options"),
    [(64, {}), (3, {"summable": True}), (5, {"divisible": True})],
)
def test_shuffle_routes_records_to_their_buckets_for_any_fan_out(
    spark, fan_out, options
):
    shuffle = BucketShuffle(23, fan_out)

    def build_packets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shuffle.send(ids % 100 % 23, hash_int64(ids % 100), -ids)

    def aggregate_bucket(bucket, chunks):
        keys, totals = streaming_sum_by_key(chunks, 1000)
        yield pa.record_batch(
            {"bucket": [bucket] * len(keys), "key": keys, "total": totals}
        )

    packets_df = spark.range(60_000, numPartitions=4).mapInArrow(build_packets, PACKETS)
    sums_df = shuffle.receive(
        packets_df,
        aggregate_bucket,
        "bucket bigint, key bigint, total bigint",
        **options,
    )
    keys = hash_int64(np.arange(100)).tolist()
    assert sorted(map(tuple, sums_df.collect())) == sorted(
        (n % 23, key, -sum(range(n, 60_000, 100))) for n, key in enumerate(keys)
    )
