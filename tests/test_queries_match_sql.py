"""Check every query that has a SQL equivalent against the DuckDB result."""

import importlib
import inspect
import pkgutil
from functools import partial

import pytest

from shelfcast import queries
from shelfcast.session import run_concurrently
from tests.comparison import assert_same_table, run_sql


def collect_query_sql_pairs() -> list:
    """Pair each query with the same-named SQL constant in its sibling ``*_sql`` module."""
    pairs = []
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(module_info.name)
        statements = vars(importlib.import_module(f"{module_info.name}_sql"))
        pairs += [
            pytest.param(query, statements[name.upper()], id=name)
            for name, query in inspect.getmembers(module, inspect.isfunction)
            if query.__module__ == module_info.name and name.upper() in statements
        ]
    return pairs


@pytest.mark.parametrize(("query", "statement"), collect_query_sql_pairs())
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, statement
):
    def assert_matches_sql(data_dir):
        assert_same_table(query(spark, data_dir), run_sql(data_dir, statement))

    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark, *(partial(assert_matches_sql, directory) for directory in data_dirs)
    )
