"""Distributed stepwise search for each series' ARIMA order (Hyndman and Khandakar, 2008).

Each iteration explodes the untried orders of every active search into rows, fits each row, and uses
``min_by`` to select the lowest AICc per series. The next iteration tries the neighbours of the best
order, and a search finishes when none remain. Finished searches are filtered out, so each iteration
shuffles only the periodograms of series that are still improving. Every iteration is checkpointed,
so losing an executor recomputes only that iteration.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.forecasting import whittle
from shelfcast.forecasting.arima import MAX_ORDER, ORDER_PARTS, ROUNDING
from shelfcast.forecasting.histories import (
    MIN_HISTORY_DAYS,
    bucket_by_length,
    repartition_buckets,
    repartition_series,
)
from shelfcast.forecasting.stationarity import with_differencing
from shelfcast.functions.measures import is_finite
from shelfcast.operators.joins import union_by_name
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import checkpoint

NO_TERMS = [0, 0, 0, 0]
STARTING_ORDERS = [[2, 2, 1, 1], NO_TERMS, [1, 0, 1, 0], [0, 1, 0, 1]]
# Offsets added to or subtracted from an order to generate its neighbours.
MOVES = [
    [1, 0, 0, 0],
    [0, 1, 0, 0],
    [1, 1, 0, 0],
    [0, 0, 1, 0],
    [0, 0, 0, 1],
    [0, 0, 1, 1],
]
# Exceptions that fail a single fit without affecting the others.
NUMERICAL_TROUBLE = (ArithmeticError, MemoryError, ValueError)

# Caps the memory used by one batch of candidate fits, regardless of series length.
_DAYS_PER_STACK = 1 << 20

_RESULT_TYPES = {
    "choice": "struct<d int, seasonal_d int, terms array<array<double>>, converged boolean>",
    "candidates": """array<struct<step int, p int, q int, seasonal_p int, seasonal_q int,
        aicc double, converged boolean, chosen boolean>>""",
}
_FIT = pa.struct(
    {
        "aicc": pa.float64(),
        "converged": pa.bool_(),
        "terms": pa.list_(pa.list_(pa.float64())),
    }
)


def with_selected_orders(histories: DataFrame, condition: Column) -> DataFrame:
    """Eagerly search histories matching ``condition``, adding ``choice`` and ``candidates``.

    ``choice`` holds the differencing orders, the best model's four coefficient lists (``terms``),
    and whether every candidate ``converged``. A failed fit has a null AICc and cannot be selected.
    A series that is constant after differencing skips the search and has no coefficients. Histories
    that do not match or are too short get nulls.
    """
    initialized = checkpoint(_init_searches(histories, condition))
    searches = initialized.where(col("search").isNotNull()).select(
        *SERIES_KEYS, "search.*"
    )
    searches = bucket_by_length(searches, col("n"))
    finished = []
    is_active = F.size("untried") > 0
    run_step = _build_search_step()
    while True:
        finished.append(
            searches.where(~is_active).select(*SERIES_KEYS, "leader", "tried")
        )
        n_active = searches.where(is_active).count()
        if not n_active:
            break
        searches = checkpoint(run_step(searches.where(is_active), n_active))
    # Union and aggregate: AQE would coalesce a join's output, and the slow fits, into few tasks.
    unioned = repartition_series(
        union_by_name(initialized.drop("search"), reduce(DataFrame.union, finished))
    )
    first_non_nulls = (
        first(name, True).alias(name)
        for name in unioned.columns
        if name not in SERIES_KEYS
    )
    merged = unioned.groupBy(*SERIES_KEYS).agg(*first_non_nulls)
    return merged.select(*histories.columns, _choice_column(), _candidates_column())


def with_null_orders(histories: DataFrame) -> DataFrame:
    """Add the ``with_selected_orders`` columns as nulls, for when no history needs a search."""
    nulls = {
        name: lit(None).cast(data_type) for name, data_type in _RESULT_TYPES.items()
    }
    return histories.withColumns(nulls)


def _init_searches(histories: DataFrame, condition: Column) -> DataFrame:
    """Add ``d``, ``seasonal_d`` and the initial ``search`` state."""
    observed = col("observed")
    stationary = col("stationary")
    varies = col("varies")
    finite_sales = transform(
        array_compact("sales"), lambda x: when(is_finite(x), x).otherwise(0.0)
    )
    should_search = condition & (col("n_obs") >= MIN_HISTORY_DAYS)
    scale = greatest(array_max(observed), -array_min(observed))
    value_range = array_max(stationary) - array_min(stationary)
    constant_trial = _trial_struct(
        lit(0), lit(NO_TERMS), lit(None).cast("double"), lit(True)
    )
    search = struct(
        F.size(stationary).alias("n"),
        arrow_udf(_compute_periodograms, "array<float>")(
            when(varies, stationary)
        ).alias("power"),
        _candidate_struct(lit(float("inf")), lit(NO_TERMS), _initial_params()).alias(
            "leader"
        ),
        when(varies, array()).otherwise(array(constant_trial)).alias("tried"),
        when(varies, lit(STARTING_ORDERS)).otherwise(array()).alias("untried"),
    )
    return (
        with_differencing(
            histories.withColumn("observed", when(should_search, finite_sales)),
            observed,
        )
        .withColumn("varies", value_range > ROUNDING * scale)
        .select(
            *histories.columns,
            "d",
            "seasonal_d",
            when(should_search, search).alias("search")
        )
    )


def _initial_params() -> Column:
    """Return initial coefficients suited to sales: a slowly changing level and weekly pattern."""
    daily = when(col("d") > 0, lit([[0.0], [-0.8]])).otherwise(lit([[-0.5], [-0.4]]))
    weekly = when(col("seasonal_d") > 0, lit([[0.0], [-0.8]]))
    return concat(daily, weekly.otherwise(lit([[-0.97], [-0.85]])))


def _build_search_step() -> Callable[[DataFrame, int], DataFrame]:
    """Build a function that runs one iteration, given the active searches and their count.

    Its single shuffle also repartitions the searches for the next iteration.
    """
    order, aicc = col("order"), col("fit.aicc")
    # Round so that the next fits do not depend on floating-point noise in the best coefficients.
    start = transform(
        "leader.terms", lambda coeffs: transform(coeffs, lambda c: F.round(c, 2))
    )
    step = coalesce(array_max("tried.step") + 1, lit(0))
    fit = arrow_udf(_fit_orders, from_arrow_type(_FIT))("power", "n", order, "start")
    # Only the first candidate of each series carries the search state through the shuffle.
    state = when(col("place") == 0, struct("n", "power", "leader", "tried"))
    fit_columns = [
        "lane",
        *SERIES_KEYS,
        order,
        "step",
        fit.alias("fit"),
        state.alias("state"),
    ]

    sort_key = when(aicc.isNotNull(), struct(aicc, order))
    trial = _trial_struct(col("step"), order, aicc, col("fit.converged"))
    series_aggs = [
        first("state", ignorenulls=True).alias("state"),
        min_by(_candidate_struct(aicc, order, col("fit.terms")), sort_key).alias(
            "best"
        ),
        sort_array(collect_list(trial)).alias("outcomes"),
    ]
    best_candidate = least("state.leader", "best")
    tried = concat("state.tried", "outcomes")
    untried = array_except(_neighbour_orders(col("leader.order")), "tried.order")
    power_if_active = when(F.size("untried") > 0, col("state.power")).alias("power")

    def run_step(searches: DataFrame, n_active: int) -> DataFrame:
        # Series of equal length share their frequencies, so they fit fastest in the same batch.
        by_length = searches.sortWithinPartitions("n").withColumns(
            {"start": start, "step": step}
        )
        candidates = by_length.select(
            "*", posexplode("untried").alias("place", "order")
        )
        return (
            repartition_buckets(candidates.select(*fit_columns), n_active)
            .groupBy("lane", *SERIES_KEYS)
            .agg(*series_aggs)
            .withColumns({"leader": best_candidate, "tried": tried})
            .withColumn("untried", untried)
            .select(
                "lane",
                *SERIES_KEYS,
                "state.n",
                power_if_active,
                "leader",
                "tried",
                "untried"
            )
        )

    return run_step


def _neighbour_orders(order: Column) -> Column:
    offsets = lit(
        [[sign * delta for delta in offset] for sign in (1, -1) for offset in MOVES]
    )
    neighbours = transform(
        offsets, lambda offset: zip_with(order, offset, lambda a, b: a + b)
    )

    def is_within_bounds(neighbour: Column) -> Column:
        return array_min(
            zip_with(neighbour, lit([*MAX_ORDER]), lambda n, limit: n.between(0, limit))
        )

    return F.filter(neighbours, is_within_bounds)


def _candidate_struct(aicc: Column, order: Column, terms: Column) -> Column:
    """Build a candidate struct that sorts by AICc, breaking ties in favour of the lower order."""
    return struct(aicc.alias("aicc"), order.alias("order"), terms.alias("terms"))


def _trial_struct(
    step: Column, order: Column, aicc: Column, converged: Column
) -> Column:
    fields = {"step": step, "order": order, "aicc": aicc, "converged": converged}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _choice_column() -> Column:
    terms = zip_with(
        "leader.terms", "leader.order", lambda coeffs, size: F.slice(coeffs, 1, size)
    )
    converged = array_min("tried.converged").alias("converged")
    choice = struct("d", "seasonal_d", terms.alias("terms"), converged)
    return when(col("leader").isNotNull(), choice).alias("choice")


def _candidates_column() -> Column:
    def format_trial(trial: Column) -> Column:
        order_fields = (
            trial["order"][i].alias(name) for i, name in enumerate(ORDER_PARTS)
        )
        chosen = (trial["order"] == col("leader.order")).alias("chosen")
        return struct(
            trial["step"], *order_fields, trial["aicc"], trial["converged"], chosen
        )

    return transform("tried", format_trial).alias("candidates")


def _compute_periodograms(series: pa.Array) -> pa.Array:
    periodograms = (
        whittle.periodogram(row.values.to_numpy()) if row.is_valid else None
        for row in series
    )
    return pa.array(periodograms, pa.list_(pa.float64())).cast(pa.list_(pa.float32()))


def _fit_orders(
    powers: pa.Array, sizes: pa.Array, orders: pa.Array, starts: pa.Array
) -> pa.Array:
    """Fit the rows in batches, since NumPy call overhead dominates a single fit."""
    sizes, orders, start = (
        _to_nested_lists(sizes),
        _to_nested_lists(orders),
        _pad_start_params(starts),
    )
    n = np.array(sizes)
    order = np.array(orders, int).reshape(start.shape[:2])
    powers, get_cosines = powers.to_numpy(zero_copy_only=False), lru_cache(maxsize=256)(
        whittle.lag_waves
    )
    offsets = np.append(0, order.cumsum())
    row_starts = offsets[:: len(MAX_ORDER)]
    aicc = np.full(len(n), np.nan)
    converged = np.zeros(len(n), bool)
    terms = np.zeros(offsets[-1])

    def fit_batch(rows: list[int]) -> None:
        i, mid = rows[0], len(rows) // 2
        try:
            if mid:
                cosines = [get_cosines(sizes[row]) for row in rows]
                result = whittle.fit_order(
                    powers[rows], n[rows], cosines, order[rows], start[rows]
                )
            else:
                result = whittle.fit_order(
                    powers[i], sizes[i], get_cosines(sizes[i]), orders[i], start[i]
                )
        except NUMERICAL_TROUBLE:
            # Bisect the batch to isolate the failing candidate, so the others are still fitted.
            if mid:
                fit_batch(rows[:mid])
                fit_batch(rows[mid:])
        else:
            indices = (row_starts[rows, None] + np.arange(sum(orders[i]))).ravel()
            aicc[rows], converged[rows], terms[indices] = *result[:2], np.concatenate(
                result[2]
            )

    with np.errstate(all="ignore"):
        for rows in _iter_fit_batches(sizes, orders):
            fit_batch(rows)
    failed = ~np.isfinite(aicc)
    polynomials = pa.ListArray.from_arrays(offsets, terms)
    row_offsets = np.arange(len(n) + 1) * len(MAX_ORDER)
    nested_terms = pa.ListArray.from_arrays(
        row_offsets, polynomials, mask=pa.array(failed)
    )
    columns = [pa.array(aicc, mask=failed), pa.array(converged & ~failed), nested_terms]
    return pa.StructArray.from_arrays(columns, _FIT.names)


def _pad_start_params(starts: pa.Array) -> np.ndarray:
    """Zero-pad each row's four coefficient lists to the same length."""
    polynomials = starts.flatten()
    mask = (
        np.arange(whittle.MAX_TERMS) < polynomials.value_lengths().to_numpy()[:, None]
    )
    padded = np.zeros(mask.shape)
    padded[mask] = polynomials.flatten().to_numpy()
    return padded.reshape(len(starts), len(MAX_ORDER), whittle.MAX_TERMS)


def _to_nested_lists(column: pa.Array) -> list:
    """Convert nested numeric arrays to lists, avoiding ``to_pylist``'s per-value Arrow scalars."""
    if pa.types.is_primitive(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    inner = _to_nested_lists(column.flatten())
    ends = np.cumsum(column.value_lengths()).tolist()
    return [inner[start:end] for start, end in pairwise([0, *ends])]


def _iter_fit_batches(sizes: list[int], orders: list[list[int]]) -> Iterator[list[int]]:
    """Yield batches of row indices with the same number of coefficients, longest series first."""
    shapes = sorted(zip(map(sum, orders), sizes, range(len(sizes))), reverse=True)
    for _, group in groupby(shapes, lambda shape: shape[0]):
        for _, max_size, first_row in group:
            yield [
                first_row,
                *(row for *_, row in islice(group, _DAYS_PER_STACK // max_size)),
            ]
