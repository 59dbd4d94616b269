"""Read and compact the output tables of any streaming job."""

from pyspark.sql import DataFrame

from shelfcast.sources.results import ResultFolder
from shelfcast.streaming import ingest, metrics, quality, totals, tracking

_TABLES = {
    table.name: table
    for module in (ingest, metrics, quality, totals, tracking)
    for table in module.APPENDED_TABLES
}


def read_output(results: ResultFolder, name: str) -> DataFrame:
    """Read the current state of a table, merging its micro-batches if a stream appends to it."""
    return (
        _TABLES[name].read(results.current()) if name in _TABLES else results.read(name)
    )


def compact_outputs(results: ResultFolder) -> None:
    """Compact every appended table so that plain Parquet readers see each key only once.

    The stream must be stopped first; it can be resumed afterwards.
    """
    with results.update() as txn:
        for name in _TABLES.keys() & txn.names:
            _TABLES[name].compact(txn)
