"""State, fitted values and forecasts for a seasonal ARIMA with given orders and coefficients."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np

PERIOD = 7
# Names and upper bounds of the four order components.
ORDER_PARTS = ("p", "q", "seasonal_p", "seasonal_q")
MAX_ORDER = (5, 5, 2, 2)
# A differenced series is treated as constant if its range is within this fraction of peak sales.
ROUNDING = 1e-12
# Keeps every fitted polynomial strictly stable.
_MAX_INVERSE_ROOT = 0.999
_DAYS_AT_ONCE = 1 << 12


def build_arima_model(
    sales: np.ndarray, d: int, seasonal_d: int, terms: Sequence[Sequence]
) -> dict:
    """Build a full model of ``sales`` from estimated ``terms``, skipping missing (NaN) days.

    ``coefficients`` holds the AR, MA, seasonal AR and seasonal MA terms, followed by the mean of
    the differenced series. With one difference the mean is a drift term, included only if it lowers
    the AIC; with two it is 0, unless the differenced series is constant. ``state`` holds the most
    recent sales followed by the most recent residuals, as many as forecasting requires.
    """
    scale = np.nanmax(np.abs(sales)) or 1.0
    series = sales[~np.isnan(sales)] / scale
    stationary = np.convolve(series, _differencing_polynomial(d, seasonal_d), "valid")
    n_diffs = d + seasonal_d if np.ptp(stationary) > ROUNDING else 0
    include_mean = None if n_diffs == 1 else n_diffs == 0

    ar, ma, seasonal_ar, seasonal_ma = map(stable, terms)
    full_ar = _multiply_polynomials(ar, _to_seasonal_polynomial(seasonal_ar))
    full_ma = _multiply_polynomials(ma, _to_seasonal_polynomial(seasonal_ma))
    filtered = np.convolve(stationary, full_ar, "valid")
    constant, residuals, variance = _estimate_residuals(filtered, full_ma, include_mean)
    mean = scale * constant / full_ar.sum()
    state = series[len(filtered) :], residuals[len(residuals) - len(full_ma) + 1 :]
    return {
        **dict(zip(ORDER_PARTS, map(len, terms)), d=d, seasonal_d=seasonal_d),
        "coefficients": np.hstack(
            [-ar[1:], ma[1:], -seasonal_ar[1:], seasonal_ma[1:], mean]
        ),
        "sigma2": variance * scale * scale,
        "state": scale * np.hstack(state),
    }


def fitted_arima(model: Mapping, sales: np.ndarray) -> np.ndarray:
    """Return one-step-ahead predictions for observed days, or NaN where there are too few lags."""
    ar, ma, constant = _expand_polynomials(model)
    days = np.flatnonzero(~np.isnan(sales))
    innovations = _iter_innovations(
        np.convolve(sales[days], ar, "valid") - constant, ma
    )
    fitted = np.full(len(sales), np.nan)
    predicted_days = days[len(ar) - 1 :]
    fitted[predicted_days] = sales[predicted_days] - np.hstack(list(innovations))
    return fitted


def predict_arima(model: Mapping, horizon: int, chunk: int) -> Iterator[dict]:
    """Yield the ``forecast`` and error ``variance`` for ``horizon`` days, ``chunk`` at a time."""
    ar, ma, constant = _expand_polynomials(model)
    lags, weights = len(ar) - 1, -ar[:0:-1]
    sales, residuals = np.split(np.asarray(model["state"]), [lags])

    # The same recurrence computes two columns: the forecast, with future innovations set to 0, and
    # the impulse response (psi weights), whose cumulative sum of squares gives the variance.
    residual_effects = np.convolve(np.append(residuals, np.zeros(len(ma))), ma, "valid")
    ma_inputs = np.column_stack([residual_effects, ma])
    paths = np.column_stack([sales, np.zeros(lags)])
    psi_sum_sq = np.zeros(1)
    for start in range(0, horizon, chunk):
        n = min(chunk, horizon - start)
        paths = np.vstack([paths[len(paths) - lags :], np.tile([constant, 0], (n, 1))])
        paths[lags:][: len(ma_inputs[start:])] += ma_inputs[start : start + n]
        for step in range(n):
            paths[lags + step] += weights @ paths[step : step + lags]
        psi_sum_sq = psi_sum_sq[-1] + np.cumsum(paths[lags:, 1] ** 2)
        yield {
            "forecast": paths[lags:, 0].copy(),
            "variance": model["sigma2"] * psi_sum_sq,
        }


def stable(terms: Sequence, limit: float = _MAX_INVERSE_ROOT) -> np.ndarray:
    """Return the lag polynomial with its roots reflected outside the unit circle.

    Inverse roots are also clipped to ``limit`` in modulus. Reflecting a root does not change the
    likelihood, so estimation can be unconstrained. Given one row of terms per polynomial, this
    returns one row for each.
    """
    terms = np.asarray(terms, float)
    *batch_shape, degree = terms.shape
    polynomial = np.concatenate([np.ones((*batch_shape, 1)), terms], axis=-1)
    inverse_roots = -terms
    # By Rouché's theorem, coefficients this small keep every inverse root well within the limit.
    if (np.abs(terms).sum(axis=-1) < 0.99 * min(limit, 1) ** degree).all():
        return polynomial
    if degree > 1:
        companion = np.zeros((*batch_shape, 1, 1)) + np.eye(degree, k=-1)
        companion[..., 0, :] = -terms
        inverse_roots = np.linalg.eigvals(companion)
    moduli = np.abs(inverse_roots)
    is_stable = (moduli <= limit).all(axis=-1, keepdims=True)
    if is_stable.all():
        return polynomial
    target_moduli = np.minimum(moduli / np.maximum(moduli, 1) ** 2, limit)
    return np.where(
        is_stable,
        polynomial,
        _polynomial_from_roots(target_moduli * np.exp(1j * np.angle(inverse_roots))),
    )


def _polynomial_from_roots(inverse_roots: np.ndarray) -> np.ndarray:
    """Expand the product of ``1 - root B`` along the last axis, for real or conjugate roots."""
    *batch_shape, degree = inverse_roots.shape
    padded = np.zeros((*batch_shape, degree + 2), complex)
    factors = np.ones((*batch_shape, degree, 2), complex)
    padded[..., 1], factors[..., 0] = 1, -inverse_roots.conj()
    pair_indices = np.arange(degree + 1)[:, None] + [0, 1]
    for i in range(degree):
        padded[..., 1:] = np.vecdot(
            factors[..., i, None, :], padded.take(pair_indices, axis=-1)
        )
    return padded[..., 1:].real


def _expand_polynomials(model: Mapping) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the terms of ``ar(B) sales = ma(B) errors + constant``; ``ar`` includes differencing."""
    split_points = np.cumsum([model[part] for part in ORDER_PARTS])
    ar, ma, seasonal_ar, seasonal_ma, (mean,) = np.split(
        np.asarray(model["coefficients"]), split_points
    )
    full_ar = _multiply_polynomials(
        np.append(1, -ar), _to_seasonal_polynomial(np.append(1, -seasonal_ar))
    )
    full_ma = _multiply_polynomials(
        np.append(1, ma), _to_seasonal_polynomial(np.append(1, seasonal_ma))
    )
    integrated_ar = _multiply_polynomials(
        full_ar, _differencing_polynomial(model["d"], model["seasonal_d"])
    )
    return integrated_ar, full_ma, mean * full_ar.sum()


def _estimate_residuals(
    filtered: np.ndarray, ma: np.ndarray, include_constant: bool | None
) -> tuple[float, np.ndarray, float]:
    """Return the least-squares constant, residuals and residual variance of an MA process.

    Presample residuals are estimated too, since a series may be too short for their effect to
    decay. With ``include_constant=None``, the constant is included only if it lowers the AIC.
    """
    n, lags = len(filtered), len(ma) - 1
    augmented = np.vstack(
        [np.eye(lags, lags + 2), _build_residual_matrix(filtered, ma)]
    )
    design = augmented[:, :-1]
    target = augmented[:, -1]

    def fit_least_squares(regressors: np.ndarray) -> tuple[float, np.ndarray, float]:
        solution = np.linalg.solve(regressors.T @ regressors, regressors.T @ target)
        residuals = target - regressors @ solution
        return solution[lags:].sum(), residuals[lags:], residuals @ residuals / n

    if include_constant is not None:
        return fit_least_squares(design if include_constant else design[:, :lags])
    with_constant = fit_least_squares(design)
    without_constant = fit_least_squares(design[:, :lags])
    return (
        with_constant
        if with_constant[2] * np.exp(2 / n) < without_constant[2]
        else without_constant
    )


def _iter_innovations(filtered: np.ndarray, ma: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one-step-ahead errors in batches, estimating presample residuals from past days only."""
    residual_matrix = np.delete(_build_residual_matrix(filtered, ma), -2, axis=1)
    running_gram = np.eye(len(ma))
    for batch in np.array_split(
        residual_matrix, len(residual_matrix) // _DAYS_AT_ONCE + 1
    ):
        grams = np.vstack(
            [running_gram[None], batch[:, :, None] * batch[:, None, :]]
        ).cumsum(axis=0)
        presample = np.linalg.solve(grams[:-1, :-1, :-1], grams[:-1, :-1, -1:])
        running_gram = grams[-1]
        yield batch[:, -1] - (batch[:, :-1] * presample[:, :, 0]).sum(axis=1)


def _build_residual_matrix(filtered: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Build the regression matrix for estimating the presample residuals and the constant.

    The columns are the effect of each presample residual, the effect of a unit constant, and the
    raw residuals computed with all of those set to 0.
    """
    n, lags = len(filtered), len(ma) - 1
    impulse_response, raw_residuals = _deconvolve(
        np.vstack([np.eye(1, n), filtered]), ma
    )
    presample_effects = [
        np.convolve(impulse_response, ma[lags - i :])[:n] for i in range(lags)
    ]
    return np.column_stack(
        [*presample_effects, impulse_response.cumsum(), raw_residuals]
    )


def _deconvolve(signals: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Invert the ``ma`` filter on each row, using exponential damping to avoid FFT wraparound."""
    if len(ma) == 1:
        return signals
    n = signals.shape[1]
    fft_size = 1 << (4 * n).bit_length()
    damping = 1e-12 ** (np.arange(n) / fft_size)
    spectra = np.fft.rfft(signals * damping, fft_size) / np.fft.rfft(
        ma * damping[: len(ma)], fft_size
    )
    return np.fft.irfft(spectra)[:, :n] / damping


def _differencing_polynomial(d: int, seasonal_d: int) -> np.ndarray:
    difference = np.array([1.0, -1.0])
    return _multiply_polynomials(
        *[difference] * d, *[_to_seasonal_polynomial(difference)] * seasonal_d
    )


def _to_seasonal_polynomial(polynomial: np.ndarray) -> np.ndarray:
    seasonal = np.zeros((len(polynomial) - 1) * PERIOD + 1)
    seasonal[::PERIOD] = polynomial
    return seasonal


def _multiply_polynomials(*polynomials: np.ndarray) -> np.ndarray:
    return reduce(np.convolve, polynomials, np.ones(1))
