"""Shared fixtures for the corpus tests."""

import pickle

import pytest
from pyspark import SparkContext

from shelfcast.llm import packets


@pytest.fixture(scope="package", autouse=True)
def several_buckets():
    """Partition even tiny corpora into multiple buckets and shards, like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packets, "MIN_BUCKET_RECORDS", 1)
        yield


@pytest.fixture(scope="package", autouse=True)
def plain_broadcasts():
    """Fail on any broadcast that an executor could not unpickle without this package installed."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        # Spark itself broadcasts large task closures as bytes, which embed their class definitions.
        references_package = not isinstance(
            value, bytes
        ) and b"shelfcast" in pickle.dumps(value)
        assert not references_package
        return original_broadcast(sc, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", checked_broadcast)
        yield
