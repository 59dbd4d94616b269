"""Tests for the stepwise ARIMA order search in Spark and for fitting individual orders."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx

from shelfcast.forecasting import fitting, order_search, stationarity, whittle
from shelfcast.forecasting.arima import MAX_ORDER, ORDER_PARTS, stable
from shelfcast.forecasting.histories import repartition_series
from shelfcast.forecasting.stationarity import with_differencing
from shelfcast.session import checkpoint
from tests.builders import collect_column, settings
from tests.simulation import (
    WEEKLY_PATTERN,
    fit_all,
    histories,
    gaussian_noise,
    simulate_arma,
)

SERIES = [
    simulate_arma({1: 0.9}, {1: -0.6}, 420, seed)[0]
    + seed / 8 * np.resize(WEEKLY_PATTERN, 420)
    for seed in range(8)
]


@pytest.fixture(scope="module")
def fits(spark):
    return fit_all(spark, SERIES)


def order_of(described: dict) -> tuple[int, ...]:
    return tuple(described[part] for part in ORDER_PARTS)


def fit_single_order(
    stationary: np.ndarray, order, start=([-0.5], [-0.4], [-0.5], [-0.4])
):
    power = whittle.periodogram(stationary).astype(np.float32).astype(float)
    n = len(stationary)
    return whittle.fit_order(power, n, whittle.lag_waves(n), order, start)


def reference_stepwise_search(
    sales: np.ndarray, d: int, seasonal_d: int
) -> dict[tuple, tuple]:
    """Run a sequential stepwise search and return the step and AICc of each evaluated order."""
    stationary = np.diff(sales[7:] - sales[:-7] if seasonal_d else sales, d)
    start = [[0.0], [-0.8]] if d else [[-0.5], [-0.4]]
    start += [[0.0], [-0.8]] if seasonal_d else [[-0.97], [-0.85]]
    evaluated, orders, step = {}, set(map(tuple, order_search.STARTING_ORDERS)), 0
    while orders:
        evaluated |= {
            order: (step, *fit_single_order(stationary, order, start))
            for order in orders
        }
        best = min(evaluated, key=lambda order: (evaluated[order][1], order))
        start, step = [part.round(2).tolist() for part in evaluated[best][-1]], step + 1
        neighbors = [
            np.add(best, sign * np.array(m))
            for m in order_search.MOVES
            for sign in (1, -1)
        ]
        orders = {
            tuple(o.tolist())
            for o in neighbors
            if o.min() >= 0 and (o <= MAX_ORDER).all()
        }
        orders -= evaluated.keys()
    return {order: result[:2] for order, result in evaluated.items()}


def test_search_matches_sequential_reference(fits):
    assert (
        max(candidate["step"] for fit in fits for candidate in fit["candidates"]) >= 3
    )
    for sales, fit in zip(SERIES, fits):
        expected = reference_stepwise_search(sales, fit["d"], fit["seasonal_d"])
        assert len(fit["candidates"]) == len(expected) > 4
        for candidate in fit["candidates"]:
            assert (candidate["step"], candidate["aicc"]) == approx(
                expected[order_of(candidate)], abs=1e-6
            )


def test_search_selects_lowest_aicc_without_duplicate_orders(fits):
    for fit in fits:
        candidates = fit["candidates"]
        (selected,) = [candidate for candidate in candidates if candidate["chosen"]]
        assert order_of(selected) == order_of(fit)
        assert selected["aicc"] == min(candidate["aicc"] for candidate in candidates)
        assert len(set(map(order_of, candidates))) == len(candidates)


def test_tighter_tolerance_preserves_aicc_and_selected_order(spark, monkeypatch, fits):
    monkeypatch.setattr(whittle, "TOLERANCE", whittle.TOLERANCE / 1000)
    monkeypatch.setattr(whittle, "MAX_ITERATIONS", 10 * whittle.MAX_ITERATIONS)
    for fit, refined_fit in zip(fits, fit_all(spark, SERIES)):
        assert all(candidate["converged"] for candidate in fit["candidates"])
        assert refined_fit["candidates"] == [
            approx(candidate, abs=0.01) for candidate in fit["candidates"]
        ]


def test_each_round_shuffles_only_active_searches_once(spark, monkeypatch, fits):
    plans, row_counts = [], []

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(order_search, "checkpoint", checkpoint_spy)
    with_ineligible_df = histories(spark, [*SERIES, np.ones(60), gaussian_noise(59)])
    order_search.with_selected_orders(with_ineligible_df, lit(True))

    last_steps = np.array([fit["candidates"][-1]["step"] for fit in fits])
    assert row_counts[1:] == [
        np.sum(last_steps >= step) for step in range(last_steps.max() + 1)
    ]
    for plan in plans[1:]:
        assert (
            len(re.findall("Exchange", plan))
            == len(re.findall("ArrowEvalPython", plan))
            == 1
        )
        assert "min_by" in plan


def test_final_fits_preserve_series_partitioning(spark):
    histories_df = histories(spark, [np.full(60, float(level)) for level in range(40)])
    fitted_df = fitting.fit_models(histories_df, fitting.METHODS, horizon=1)
    partition_assignments = [
        set(df.select("store_nbr", spark_partition_id()).collect())
        for df in (fitted_df, repartition_series(histories_df))
    ]
    assert partition_assignments[0] == partition_assignments[1]


@pytest.mark.parametrize(
    "order", [(0, 0, 0, 0), (1, 0, 0, 1), (2, 2, 1, 1), (5, 1, 2, 0)]
)
def test_fit_converges_to_local_minimum_of_whittle_objective(order):
    sales = simulate_arma({1: 0.7}, {7: 0.5}, 500, 1)[0]
    aicc, converged, coefficients = fit_single_order(sales, order)
    standardized = (sales - sales.mean()) / sales.std()
    unit_roots = np.exp(-2j * np.pi * np.arange(1, 251) / 500)
    power = np.abs(np.polyval(standardized[::-1], unit_roots)) ** 2 / 500

    def compute_aicc(params: np.ndarray) -> float:
        ar, ma, weekly_ar, weekly_ma = (
            np.abs(np.polyval([*part[::-1], 1], unit_roots**lag)) ** 2
            + 1e-4 * (1 + part @ part)
            for part, lag in zip(np.split(params, np.cumsum(order)), (1, 1, 7, 7))
        )
        density = ma * weekly_ma / (ar * weekly_ar)
        k = len(params) + 2
        deviance = (
            np.log(2 * np.pi * np.e * np.mean(power / density)) + np.log(density).mean()
        )
        return 500 * deviance + 2 * k * 500 / (500 - k - 1)

    best = np.hstack(coefficients)
    assert converged and aicc == approx(compute_aicc(best), abs=1e-3)
    assert all(
        compute_aicc(best + 0.01 * gaussian_noise(len(best), seed))
        >= compute_aicc(best)
        for seed in range(20)
    )


def test_stalled_fit_is_reported_as_not_converged(monkeypatch):
    baseline_aicc, _, _ = fit_single_order(SERIES[0], (1, 1, 0, 0))
    monkeypatch.setattr(whittle, "TOLERANCE", 0.0)
    monkeypatch.setattr(whittle, "MAX_ITERATIONS", 10**9)
    assert fit_single_order(SERIES[0], (1, 1, 0, 0))[:2] == (
        approx(baseline_aicc),
        False,
    )


def test_candidate_failure_does_not_abort_any_search(spark, monkeypatch, fits):
    fit_order = whittle.fit_order

    def failing_fit_order(power, n, waves, order, start):
        if n < 100 or n < 200 and order == [2, 2, 1, 1]:
            raise np.linalg.LinAlgError("Eigenvalues did not converge")
        return fit_order(power, n, waves, order, start)

    monkeypatch.setattr(whittle, "fit_order", failing_fit_order)
    unaffected, partly_failed, all_failed = fit_all(
        spark, [SERIES[0], SERIES[0][:150], gaussian_noise(80)]
    )

    assert unaffected == fits[0]
    failed = [
        candidate
        for candidate in partly_failed["candidates"]
        if candidate["aicc"] is None
    ]
    assert [(order_of(candidate), candidate["chosen"]) for candidate in failed] == [
        ((2, 2, 1, 1), False)
    ]
    assert (partly_failed["status"], all_failed["status"]) == (
        fitting.NOT_CONVERGED,
    ) * 2
    assert (
        order_of(all_failed) == (0, 0, 0, 0)
        and np.isfinite(all_failed["forecast"]).all()
    )


def test_applies_seasonal_then_regular_differencing_until_stationary(spark):
    weekly = 10 * np.resize(WEEKLY_PATTERN, 300)
    trend = np.arange(300.0)
    series = [
        gaussian_noise(300),
        weekly + gaussian_noise(300),
        trend + gaussian_noise(300),
        weekly + trend**2,
        trend**3,
    ]
    differenced_df = with_differencing(histories(spark, series), col("sales"))
    rows = differenced_df.orderBy("store_nbr").collect()

    assert [(row.d, row.seasonal_d) for row in rows] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    for row, sales in zip(rows, series):
        deseasonalized = sales[7:] - sales[:-7] if row.seasonal_d else sales
        assert row.stationary == np.diff(deseasonalized, row.d).tolist()


def make_candidate_rows() -> list[tuple]:
    """Build (periodogram, length, order, initial coefficients) rows for series of three lengths."""
    series = [
        np.diff(sales[: 420 - 101 * (seed % 3)]) for seed, sales in enumerate(SERIES)
    ]
    periodograms = [whittle.periodogram(values).astype(np.float32) for values in series]
    orders = [*order_search.STARTING_ORDERS, [1, 3, 0, 2]]
    start = [[0.0], [-1.0], [-0.97], [-1.0]]
    return [
        (p, len(values), order, start)
        for p, values in zip(periodograms, series)
        for order in orders
    ]


def fit_batch(rows: list[tuple]) -> list[dict]:
    return order_search._fit_orders(*map(pa.array, zip(*rows))).to_pylist()


def test_batching_vectorizes_newton_steps_with_identical_results(monkeypatch):
    eigh, calls = np.linalg.eigh, []
    monkeypatch.setattr(
        np.linalg, "eigh", lambda hessian: calls.append(1) or eigh(hessian)
    )
    batched_fits = fit_batch(make_candidate_rows())
    batched_call_count = len(calls)
    individual_fits = [fit_batch([row])[0] for row in make_candidate_rows()]

    assert batched_fits == individual_fits and all(
        fit["converged"] for fit in batched_fits
    )
    assert 3 * batched_call_count < len(calls) - batched_call_count


def test_nan_candidate_does_not_affect_rest_of_batch():
    rows = make_candidate_rows()
    power, *rest = rows[0]
    nan_fit, *other_fits = fit_batch([(power * np.nan, *rest), *rows])
    assert nan_fit == {"aicc": None, "converged": False, "terms": None}
    assert other_fits == fit_batch(rows)


def test_batches_cover_each_candidate_once_with_bounded_size():
    sizes = [60, 1000, 700_000] * 2000
    batches = list(
        order_search._iter_fit_batches(sizes, [[1, 1, 0, 0], [2, 2, 1, 1]] * 3000)
    )
    assert sorted(index for batch in batches for index in batch) == list(range(6000))
    assert (
        max(len(batch) * max(sizes[index] for index in batch) for batch in batches)
        < 2_000_000
    )


def test_root_finding_calls_do_not_grow_with_batch_size(monkeypatch):
    power, n, *_ = make_candidate_rows()[0]
    unstable_row = (
        power,
        n,
        [2, 3, 1, 1],
        [[4.0, 3.0], [-5.0, 2.0, 3.0], [-0.5], [-4.0]],
    )
    eigvals, calls = np.linalg.eigvals, []
    monkeypatch.setattr(
        np.linalg, "eigvals", lambda matrices: calls.append(1) or eigvals(matrices)
    )
    single_result = fit_batch([unstable_row])
    single_call_count = len(calls)

    assert (
        fit_batch([unstable_row] * 50) == single_result * 50
        and single_result[0]["converged"]
    )
    assert len(calls) == 2 * single_call_count > 0


@pytest.mark.parametrize("degree", range(1, max(MAX_ORDER) + 1))
def test_roots_are_reflected_independently_for_each_polynomial_in_batch(degree):
    batch = (
        gaussian_noise(40 * degree).reshape(40, degree)
        * np.linspace(0.01, 3, 40)[:, None]
    )
    for coefficients, reflected in zip(batch, stable(batch, limit=1.0), strict=True):
        roots = np.roots([1, *coefficients])
        assert reflected == approx(
            np.poly(np.where(abs(roots) > 1, 1 / roots.conj(), roots)).real
        )
        assert reflected.tolist() == stable(coefficients, limit=1.0).tolist()


def test_derivatives_are_not_computed_for_rejected_steps(monkeypatch):
    counts = dict.fromkeys(["_frequency_sums", "_slope_sums", "_principal_axes"], 0)

    def make_spy(name, function):
        def spy(*args):
            result = function(*args)
            counts[name] += len(result[0])
            return result

        return spy

    for name in counts:
        monkeypatch.setattr(whittle, name, make_spy(name, getattr(whittle, name)))
    assert all(fit["converged"] for fit in fit_batch(make_candidate_rows()))

    attempted_steps, derivative_evals, accepted_steps = counts.values()
    assert attempted_steps > derivative_evals == accepted_steps


def test_to_nested_lists_handles_sliced_arrow_array():
    starts = [[[9.0]], [[], [-0.8, 0.1], [], [0.5]], [], [[1.0], []]]
    assert order_search._to_nested_lists(pa.array(starts)[1:]) == starts[1:]


def test_equal_length_series_are_colocated_unless_skewed(spark, monkeypatch):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(order_search, "checkpoint", checkpoint_spy)
    monkeypatch.setattr("shelfcast.forecasting.histories._TASKS_PER_CORE", 0)
    lengths = [*range(60, 120)] * 4 + [150] * 240
    histories_df = histories(
        spark, [gaussian_noise(n, seed) for seed, n in enumerate(lengths)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        order_search.with_selected_orders(histories_df, lit(True))

    assignments = (
        checkpoints[1].select("n", spark_partition_id().alias("task")).toPandas()
    )
    tasks_per_length = assignments.groupby("n").task.nunique()
    assert tasks_per_length[150] == 4 and tasks_per_length.drop(150).mean() < 1.5
    assert assignments.task.value_counts().tolist() == approx([120] * 4, rel=0.1)


def test_search_differencing_matches_reports_without_higher_order_functions(spark):
    weekly = np.resize(WEEKLY_PATTERN, 200)
    series = [
        gaussian_noise(200, seed) + (0.28 + seed / 1000) * weekly for seed in range(80)
    ]
    series += [
        gaussian_noise(60 + n, n) + 0.06 * gaussian_noise(60 + n, n + 80).cumsum()
        for n in range(80)
    ]
    series += [
        scale * (weekly + gaussian_noise(200).cumsum())
        for scale in (1e-200, 1e200, 1e306)
    ]
    series += [
        np.full(70, 0.1),
        np.full(70, 1e308),
        np.arange(61) / 10,
        np.arange(90.0) ** 3,
        weekly,
    ]
    differenced_df = with_differencing(histories(spark, series), col("sales")).orderBy(
        "store_nbr"
    )

    seasonality_df = stationarity.compute_weekly_seasonality(histories(spark, series))
    seasonal = collect_column(seasonality_df, "seasonal", "store_nbr")
    deseasonalized = [
        sales[7:] - sales[:-7] if is_seasonal else sales
        for sales, is_seasonal in zip(series, seasonal)
    ]
    d = collect_column(
        stationarity.compute_differencing_order(histories(spark, deseasonalized)),
        "d",
        "store_nbr",
    )
    assert [(row.seasonal_d, row.d) for row in differenced_df.collect()] == list(
        zip(seasonal, d)
    )
    assert 10 < sum(seasonal[:80]) < 70 and 10 < sum(d[80:160]) < 70
    assert "lambda" not in differenced_df._jdf.queryExecution().analyzed().toString()


def test_batch_fit_uses_numpy_arrays_and_returns_per_row_coefficients(monkeypatch):
    rows = make_candidate_rows()
    fit_order = whittle.fit_order
    captured = []

    def fit_order_spy(power, n, waves, order, start):
        result = fit_order(power, n, waves, order, start)
        captured.extend([order, start, *result])
        return result

    monkeypatch.setattr(whittle, "fit_order", fit_order_spy)
    fits = order_search._fit_orders(
        *(pa.array(column)[3:] for column in zip(*rows))
    ).to_pylist()

    assert {type(value) for value in captured} == {np.ndarray}
    for (power, n, order, start), fit in zip(rows[3:], fits, strict=True):
        aicc, converged, coefficients = fit_order(
            power, n, whittle.lag_waves(n), order, start
        )
        assert list(fit.values()) == [
            aicc,
            converged,
            [part.tolist() for part in coefficients],
        ]
