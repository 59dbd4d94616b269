"""Piecewise-linear trend plus weekly and yearly seasonality for a single series.

Implements the Prophet model of Taylor and Letham (2018, "Forecasting at Scale") using maximum a
posteriori (MAP) estimation. For a fixed noise variance this is a regression with a ridge penalty on
the seasonal terms and a lasso penalty on the slope changes, so most changes are exactly 0.
"""

from collections.abc import Iterator, Mapping

import numpy as np

# Prophet's published defaults. Priors assume sales scaled to at most 1 and time scaled to [0, 1].
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
LINE_PRIOR = 5.0
WEEKLY_PRIOR = 10.0
WEEK_DAYS, WEEKLY_ORDER = 7.0, 3
YEAR_DAYS, YEARLY_ORDER = 365.25, 10

# With the published prior of 10, the yearly terms of a short history are confounded with the trend
# and destabilize the forecast. This tighter prior shrinks them until there is enough data. It is
# the scale of the first harmonic; the k-th uses 1/k of it, so smooth seasonality is learned first.
YEARLY_PRIOR = 0.04

# Position of each group of terms in the coefficient vector; intercept and slope come first.
_CHANGES = slice(2, 2 + N_CHANGEPOINTS)
_COMPONENTS = {
    "trend": slice(0, _CHANGES.stop),
    "weekly": slice(_CHANGES.stop, _CHANGES.stop + 2 * WEEKLY_ORDER),
    "yearly": slice(_CHANGES.stop + 2 * WEEKLY_ORDER, None),
}

_MIN_VARIANCE = 1e-8
# A fit that reaches either iteration limit is reported as not converged.
_MAX_VARIANCE_UPDATES = 200
_MAX_LASSO_STEPS = 500
_DAYS_AT_ONCE = 1 << 14


def fit_additive(sales: np.ndarray, yearly_prior: float = YEARLY_PRIOR) -> dict:
    """Fit the model to consecutive daily sales, with NaN for missing days.

    The same model is used for any history length. ``coefficients`` holds the intercept, slope and
    slope changes, then the weekly and yearly Fourier terms, in units sold, with the first day at
    time 0. ``state`` holds the indices of the last day and of the changepoints.
    """
    days = np.flatnonzero(~np.isnan(sales))
    scale = np.abs(sales[days]).max() or 1.0
    observed = sales[days] / scale
    span = len(sales) - 1
    positions = np.linspace(
        0, int(len(days) * CHANGEPOINT_RANGE) - 1, N_CHANGEPOINTS + 1
    )
    changepoints = days[positions[1:].round().astype(int)]

    # The fit only needs the cross-product matrix of the features and the sales.
    cross_products = 0
    for start in range(0, len(days), _DAYS_AT_ONCE):
        batch = slice(start, start + _DAYS_AT_ONCE)
        design = _build_design_matrix(days[batch], span, changepoints, observed[batch])
        cross_products += design.T @ design
    if np.ptp(observed) == 0:
        weights = np.eye(len(cross_products) - 1)[0] * observed[0]
        variance = 0.0
        converged = True
    else:
        weights, variance, converged = _fit_map_estimate(
            cross_products, observed, yearly_prior
        )

    weights = weights * scale
    slope_changes = weights[_CHANGES] / span
    slopes = weights[1] / span + slope_changes.cumsum()
    changepoint_rows = zip(
        (span - changepoints).tolist(), slopes - slope_changes, slopes, slope_changes
    )
    return {
        "coefficients": weights,
        "sigma2": variance * scale * scale,
        "state": np.append(float(span), changepoints),
        "converged": converged,
        "changepoints": [row for row in changepoint_rows if row[-1] != 0],
    }


def fitted_additive(model: Mapping, sales: np.ndarray) -> np.ndarray:
    """Return the fitted value (trend plus seasonality) for each day of the training history."""
    span, *changepoints = model["state"]
    batches = np.array_split(np.arange(len(sales)), len(sales) // _DAYS_AT_ONCE + 1)
    return np.hstack(
        [
            _build_design_matrix(days, span, changepoints) @ model["coefficients"]
            for days in batches
        ]
    )


def predict_additive(model: Mapping, horizon: int, chunk: int) -> Iterator[dict]:
    """Yield the ``forecast``, its components and its error ``variance``, ``chunk`` days at a time.

    The variance combines observation noise with trend uncertainty, assuming that future slope
    changes have the same frequency and magnitude as past ones.
    """
    weights, (span, *changepoints) = np.asarray(model["coefficients"]), model["state"]
    slope_variance_rate = N_CHANGEPOINTS * 2 * np.abs(weights[_CHANGES]).mean() ** 2
    for start in range(0, horizon, chunk):
        steps_ahead = np.arange(start, min(start + chunk, horizon)) + 1
        terms = _build_design_matrix(span + steps_ahead, span, changepoints) * weights
        components = {
            name: terms[:, cols].sum(axis=1) for name, cols in _COMPONENTS.items()
        }
        variance = model["sigma2"] + slope_variance_rate * (steps_ahead / span) ** 3 / 3
        yield {"forecast": sum(components.values()), "variance": variance, **components}


def _fourier_terms(period: float, order: int) -> np.ndarray:
    """Return daily sine and cosine terms until they repeat (four years for the yearly period)."""
    days = np.arange(period.as_integer_ratio()[0])
    fundamental = np.exp(2j * np.pi * (days % period) / period)
    harmonics = np.vander(fundamental, order + 1, increasing=True)[:, 1:]
    return np.hstack([harmonics.imag, harmonics.real])


# Precomputed because the seasonal terms for a given day index are the same in every series.
_SEASONS = {
    "weekly": _fourier_terms(WEEK_DAYS, WEEKLY_ORDER),
    "yearly": _fourier_terms(YEAR_DAYS, YEARLY_ORDER),
}


def _build_design_matrix(
    days: np.ndarray, span: int, changepoints: np.ndarray, *extra_cols: np.ndarray
) -> np.ndarray:
    """Build the design matrix with one row per day, appending any ``extra_cols``."""
    ramps = np.subtract.outer(days.astype(float), np.append(0.0, changepoints))
    np.divide(np.maximum(ramps, 0.0, out=ramps), span, out=ramps)
    seasonal_terms = (
        cycle.take(days.astype(int) % len(cycle), axis=0) for cycle in _SEASONS.values()
    )
    return np.column_stack([np.ones(len(days)), ramps, *seasonal_terms, *extra_cols])


def _fit_map_estimate(
    cross_products: np.ndarray, observed: np.ndarray, yearly_prior: float
) -> tuple[np.ndarray, float, bool]:
    """Compute the MAP estimate by alternately updating the weights and the noise variance."""
    gram = cross_products[:-1, :-1]
    target = cross_products[:-1, -1]
    ridge = np.full(len(gram), WEEKLY_PRIOR**-2)
    ridge[_COMPONENTS["trend"]] = LINE_PRIOR**-2
    ridge[_COMPONENTS["yearly"]] = (
        np.tile(np.arange(YEARLY_ORDER) + 1, 2) / yearly_prior
    ) ** 2
    lasso = np.zeros_like(ridge)
    ridge[_CHANGES], lasso[_CHANGES] = 0, 1 / CHANGEPOINT_PRIOR

    weights = np.zeros_like(ridge)
    variance = observed.var()
    for _ in range(_MAX_VARIANCE_UPDATES):
        prev_variance = max(variance, _MIN_VARIANCE)
        weights, converged = _solve_lasso(
            gram + np.diag(prev_variance * ridge),
            target,
            prev_variance * lasso,
            weights,
        )
        residual_coefs = np.append(-weights, 1)
        variance = max(
            residual_coefs @ cross_products @ residual_coefs / len(observed), 0
        )
        if abs(max(variance, _MIN_VARIANCE) - prev_variance) < 0.005 * prev_variance:
            return weights, variance, converged
    return weights, variance, False


def _solve_lasso(gram, target, penalty, weights) -> tuple[np.ndarray, bool]:
    """Minimize ``w'Gw / 2 - target'w + sum(penalty * |w|)`` with an active-set method.

    Return the weights and whether the solver converged.
    """
    signs = np.sign(weights) * (penalty > 0)
    for _ in range(_MAX_LASSO_STEPS):
        active = (penalty == 0) | (signs != 0)
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (target - penalty * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            # Step only until the first weight reaches 0, then remove it from the active set.
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights = weights + step_sizes.min() * (candidate - weights)
            signs[sign_flips[step_sizes.argmin()]] = 0
            continue
        weights = candidate
        neg_gradient = target - gram @ candidate
        kkt_violation = np.where(active, 0, np.abs(neg_gradient) - penalty * (1 + 1e-6))
        if kkt_violation.max() <= 0:
            return weights, True
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return weights, False
