"""Enrich sales with store and holiday attributes, plus general join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.operators.coercion import normalize_types
from shelfcast.schema import (
    HOLIDAY_ATTRIBUTES,
    SERIES_KEYS,
    STORE_ATTRIBUTES,
    require_columns,
)
from shelfcast.session import estimated_bytes, fits_broadcast, shuffle_partitions

# Holiday column names in the analytic table, where ``type`` already refers to the store type.
HOLIDAY_RENAMES = {
    "type": "holiday_type",
    "locale": "holiday_locale",
    "description": "holiday_name",
}

# Columns hashed into the salt, which spreads each join key over many tasks in a shuffle join.
_SALT_COLUMNS = ("row_id", "message_id", "date", "week", "store_nbr")
# Use several salt buckets per task to smooth out an uneven hash distribution.
_SALTS_PER_TASK = 8


def analytic_table(
    sales: DataFrame,
    stores: DataFrame | None,
    holidays: DataFrame,
    *,
    holiday_match: str = "first",
) -> DataFrame:
    """Normalize sales types, then join holiday attributes and, if given, store attributes.

    Extra sales columns are kept. Any that collide with an attribute name get a ``booked_`` prefix.
    """
    collision_renames = {
        name: f"booked_{name}" for name in (*STORE_ATTRIBUTES, *HOLIDAY_ATTRIBUTES)
    }
    typed_df = normalize_types(sales).withColumnsRenamed(collision_renames)
    enriched_df = typed_df if stores is None else join_stores(typed_df, stores)
    return join_holidays(enriched_df, holidays, match=holiday_match)


def join_stores(
    df: DataFrame, stores: DataFrame, attributes: Sequence[str] = STORE_ATTRIBUTES
) -> DataFrame:
    """Left join store attributes; they are null for an unknown or null store."""
    require_columns(stores.columns, ("store_nbr", *attributes), source="stores")
    lookup_df = stores.select("store_nbr", *attributes)
    return join_lookup(df.drop(*attributes), lookup_df, ["store_nbr"])


def rename_holiday_columns(holidays: DataFrame) -> DataFrame:
    """Rename holiday columns to their analytic table names; a no-op if already renamed."""
    return holidays.withColumnsRenamed(HOLIDAY_RENAMES)


def join_holidays(
    df: DataFrame,
    holidays: DataFrame,
    attributes: Sequence[str] = HOLIDAY_ATTRIBUTES,
    *,
    match: str = "first",
) -> DataFrame:
    """Left join holiday attributes on date only, ignoring locale. The join is null-safe.

    Several holidays can share a date. ``match="first"`` takes the first one listed and preserves
    the row count. ``match="all"`` emits one row per holiday and adds ``holiday_seq``. That fan-out
    inflates downstream sums, so use it only to reconcile with figures produced the same way.
    """
    if match not in ("first", "all"):
        raise ValueError(f"holiday match must be 'first' or 'all', not {match!r}")
    calendar_df = (_all_holidays if match == "all" else first_holidays)(
        holidays, attributes
    )
    return join_lookup(df.drop(*attributes), calendar_df, ["date"], nulls_match=True)


def first_holidays(holidays: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate holidays by date, keeping the ``attributes`` of the first one listed."""
    first_holiday = min_by(struct(*attributes), "holiday_seq").alias("holiday")
    by_date = _all_holidays(holidays, attributes).groupBy("date")
    return by_date.agg(first_holiday).select("date", "holiday.*")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *conditions: Column,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed table to a much smaller lookup table.

    The lookup is broadcast if it fits the session's broadcast threshold. The store table grows
    with the retail chain, so larger lookups fall back to a shuffle join on a salted key.
    """
    if fits_broadcast(lookup_df):
        return _equi_join(df, broadcast(lookup_df), keys, how, nulls_match, *conditions)
    salt_columns = [
        name for name in _SALT_COLUMNS if name in df.columns and name not in keys
    ]
    if not salt_columns:
        return _equi_join(df, lookup_df, keys, how, nulls_match, *conditions)
    # The lookup is replicated once per salt bucket and should not outgrow the large table.
    max_replicas = max(
        estimated_bytes(df) // (estimated_bytes(lookup_df) + 1), _SALTS_PER_TASK
    )
    num_buckets = min(max_salt_buckets(df.sparkSession), max_replicas)
    salted_df = df.withColumn("_salt", hash_salt(salt_columns, num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return _equi_join(
        salted_df, replicated_df, [*keys, "_salt"], how, nulls_match, *conditions
    ).drop("_salt")


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets that spreads one key evenly over all shuffle partitions."""
    return _SALTS_PER_TASK * shuffle_partitions(spark)


def hash_salt(columns: Sequence[Column | str], num_buckets: int) -> Column:
    """Hash ``columns`` to a salt bucket. Unlike a random salt, it is stable across task retries."""
    return pmod(xxhash64(*columns), num_buckets).cast("int")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    return _equi_join(left, right, keys, how, nulls_match=True)


def replace_series(
    existing_df: DataFrame, series_keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace all existing rows of the series in ``series_keys_df`` with ``updates_df``."""
    return join_null_safe(
        existing_df, series_keys_df, SERIES_KEYS, "left_anti"
    ).unionByName(updates_df)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _all_holidays(holidays: DataFrame, attributes: Sequence[str]) -> DataFrame:
    calendar_df = rename_holiday_columns(holidays)
    require_columns(
        calendar_df.columns, ("date", "holiday_seq", *attributes), source="holidays"
    )
    return calendar_df.select("date", *attributes, "holiday_seq")


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    *conditions: Column,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    key_conditions = [
        key.eqNullSafe(other) if nulls_match else key == other
        for key, other in key_pairs
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*aliases.values())
