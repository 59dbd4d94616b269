"""Fit a seasonal ARMA model of a given order to a periodogram, using the Whittle likelihood.

An order gives the number of AR, MA, seasonal AR and seasonal MA terms. Each of these four parts is
a polynomial 1 + c1 B + c2 B^2 + ..., where B is the daily or weekly backshift operator.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from shelfcast.forecasting.arima import MAX_ORDER, PERIOD, stable

FitResult = tuple[float, bool, list[np.ndarray]]
BatchFitResult = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maximum number of coefficients per polynomial.
MAX_TERMS = max(MAX_ORDER)

# A fit has converged when a full Newton step is predicted to lower its AICc by less than this.
TOLERANCE = 1e-7
# A fit fails to converge if it runs out of iterations, or no step improves it at maximum damping.
MAX_ITERATIONS = 500
MAX_DAMPING = 1e9

_FIRST_DAMPING = 0.02
_DAMPING_AFTER_FAILURE = 1e-3
_LEAST_CURVATURE = 1e-6
# Minimum step along a direction of negative curvature, so that fits escape saddle points.
_OFF_SADDLE = 0.005
# A polynomial with a coefficient larger than this has its roots reflected. Otherwise the fit could
# diverge to infinity while approaching the reflection of its optimum.
_FAR_OUT = 2.0
# Fraction of a polynomial's mean power added at every frequency. Without it, a root exactly on one
# of the frequencies is a singularity that attracts the fit and prevents convergence.
_POWER_FLOOR = 1e-4

# All possible term lags, which are also the lag differences between terms of one polynomial.
_LAGS = np.union1d(
    range(max(MAX_ORDER[:2]) + 1), PERIOD * np.arange(max(MAX_ORDER[2:]) + 1)
)
# Sums over frequencies are computed in blocks of fits small enough to stay in the CPU cache.
_BINS_AT_ONCE = 1 << 13


def periodogram(stationary: np.ndarray) -> np.ndarray:
    """Return the power of the standardized series at each nonzero frequency."""
    scaled = stationary / np.abs(stationary).max()
    centred = scaled - scaled.mean()
    return np.abs(np.fft.rfft(centred)[1:]) ** 2 / (centred @ centred)


def lag_waves(n: int) -> np.ndarray:
    """Return each possible lag's cosine at the Fourier frequencies of a length-``n`` series."""
    waves = np.cos(2 * np.pi / n * np.outer(_LAGS, np.arange(1, n // 2 + 1)))
    waves[0] += _POWER_FLOOR
    return waves


def fit_order(
    power: Sequence,
    n: int | np.ndarray,
    waves: Sequence,
    order: Sequence,
    start: Sequence,
) -> FitResult | BatchFitResult:
    """Fit by damped Newton steps; return the AICc, a convergence flag and four coefficient lists.

    The lists in ``start`` are truncated or zero-padded to the order. Like NumPy's solvers, this
    also accepts a batch: arrays of ``n``, of orders with the same number of terms, and of starting
    values padded to ``MAX_TERMS``. It then returns three arrays, with one row of coefficients per
    fit. Results are identical to fitting individually. Batches are fastest with equal ``n`` adjacent.
    """
    if np.ndim(n):
        return _run_damped_newton(power, n, waves, order, start)
    padded = np.array([[[*coeffs, *[0.0] * MAX_TERMS][:MAX_TERMS] for coeffs in start]])
    aicc, converged, terms = _run_damped_newton(
        [power], np.array([n]), [waves], np.array([order]), padded
    )
    return aicc.item(), converged.item(), np.split(terms[0], np.cumsum(order)[:-1])


def _run_damped_newton(
    powers: Sequence,
    n: np.ndarray,
    waves: Sequence,
    orders: np.ndarray,
    starts: np.ndarray,
) -> BatchFitResult:
    """Optimize a batch of fits together, with independent damping and stopping for each fit."""
    term_mask = np.arange(MAX_TERMS) < orders[:, :, None]
    part = term_mask.nonzero()[1].reshape(len(n), -1)
    terms = starts[term_mask].reshape(len(n), -1)
    evaluate = _build_likelihood(powers, n, waves, part)
    _, deviance, gradient, hessian = evaluate(np.arange(len(n)), terms)
    axes, curvature, descent = _principal_axes(gradient, hessian)
    damping = np.full(len(n), _FIRST_DAMPING)
    for _ in range(MAX_ITERATIONS):
        converged = np.vecdot(descent, descent / curvature) * n / 2 < TOLERANCE
        (active,) = np.nonzero(~converged & (damping <= MAX_DAMPING))
        if not len(active):
            break
        step = descent[active] / (curvature[active] + damping[active, None])
        trial = terms[active] + (axes[active] @ step[:, :, None])[:, :, 0]
        _reflect_roots(trial, part[active])
        improved, new_deviance, gradient, hessian = evaluate(
            active, trial, deviance[active]
        )
        accepted = active[improved]
        rejected = active[~improved]
        terms[accepted], deviance[accepted] = trial[improved], new_deviance
        axes[accepted], curvature[accepted], descent[accepted] = _principal_axes(
            gradient, hessian
        )
        damping[accepted] /= 5
        damping[rejected] = np.maximum(8 * damping[rejected], _DAMPING_AFTER_FAILURE)
    n_params = part.shape[1] + 2
    return n * (deviance + 2 * n_params / (n - 1 - n_params)), converged, terms


def _reflect_roots(terms: np.ndarray, part: np.ndarray) -> None:
    """Reflect in place the roots of polynomials with a large coefficient, batched by degree."""
    fit_idx, term_idx = np.nonzero(np.abs(terms) > _FAR_OUT)
    same_part = part[fit_idx] == part[fit_idx, term_idx, None]
    degrees = same_part.sum(axis=1)
    for degree in set(degrees.tolist()):
        has_degree = degrees == degree
        index = fit_idx[has_degree, None], same_part[has_degree].argmax(axis=1)[
            :, None
        ] + np.arange(degree)
        terms[index] = stable(terms[index], limit=1.0)[:, 1:]


def _principal_axes(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each Hessian's eigenvectors, and the absolute curvature and descent along each."""
    curvature, axes = np.linalg.eigh(hessian)
    descent = (-gradient[:, None] @ axes)[:, 0]
    descent = np.copysign(
        np.maximum(np.abs(descent), -_OFF_SADDLE * curvature), descent
    )
    return axes, np.abs(curvature) + _LEAST_CURVATURE, descent


def _build_likelihood(
    powers: Sequence, n: np.ndarray, waves: Sequence, part: np.ndarray
) -> Callable:
    """Build the objective function of fit indices, coefficients and an optional ``best_deviance``.

    It returns a mask of the fits that improved, and the deviance, gradient and Hessian of those
    fits only. Deviances are per observation.
    """
    power = np.zeros((len(n), n.max() // 2))
    for row, spectrum in zip(power, powers):
        row[: len(spectrum)] = spectrum
    # Many fits share an order, so precompute order-dependent arrays once per distinct order.
    part, order_index = np.unique(part, axis=0, return_inverse=True)
    same_part = part[:, None] == part[:, :, None]
    lag = np.tril(same_part).sum(axis=2) * np.where(part < 2, 1, PERIOD)
    distance = np.searchsorted(_LAGS, np.abs(lag[:, None] - lag[:, :, None]))
    in_part = part[:, None] == np.arange(len(MAX_ORDER))[:, None]
    lag_one_hot = np.eye(len(_LAGS))
    term_lags = lag_one_hot[np.searchsorted(_LAGS, lag)]
    pair_lags = (lag_one_hot[distance] * same_part[..., None]).reshape(
        *part.shape, term_lags[0].size
    )
    pair_wave_index = part[:, None] * len(_LAGS) + distance
    # AR polynomials multiply the spectrum to whiten it, and MA polynomials divide it.
    weight = np.where(part % 2, -2.0, 2.0)
    cross_weight = weight[:, None] * weight[:, :, None]
    within_weight = weight[:, None] * same_part
    scratch = np.empty((7 + 2 * part.shape[1]) * (_BINS_AT_ONCE + power.shape[1]))

    def evaluate(
        fit_idx: np.ndarray, terms: np.ndarray, best_deviance: np.ndarray | None = None
    ) -> tuple:
        order = order_index[fit_idx]
        bins = n[fit_idx] // 2
        fit_lags, parts = term_lags[order], part[order]
        slope_by_lag = fit_lags + (terms[:, None] @ pair_lags[order]).reshape(
            fit_lags.shape
        )
        gain_by_lag = lag_one_hot[0] + (in_part[order] * terms[:, None]) @ (
            fit_lags + slope_by_lag
        )

        def sum_block(block: slice) -> tuple[np.ndarray, ...]:
            spectra = (
                power[fit_idx[block], : bins[block.start]],
                waves[fit_idx[block.start]],
            )
            by_lag = gain_by_lag[block], slope_by_lag[block]
            threshold = None if best_deviance is None else best_deviance[block]
            return _frequency_sums(*spectra, *by_lag, parts[block], threshold, scratch)

        block_sums = map(
            np.concatenate, zip(*map(sum_block, _iter_block_slices(n[fit_idx])))
        )
        improved, deviance, mean_slope, gradient, cross, within, by_wave = block_sums
        order = order[improved]
        offsets = np.arange(0, by_wave.size, gain_by_lag[0].size)[:, None, None]
        second_derivatives = by_wave.take(offsets + pair_wave_index[order])
        cross = cross - mean_slope * mean_slope.mT
        within = second_derivatives - 2 * within
        return (
            improved,
            deviance[improved],
            weight[order] * gradient[:, :, 0],
            cross_weight[order] * cross + within_weight[order] * within,
        )

    return evaluate


def _iter_block_slices(n: np.ndarray) -> Iterator[slice]:
    """Yield cache-sized slices of consecutive fits that share the same frequencies."""
    boundaries = np.flatnonzero(n[1:] != n[:-1]) + 1
    for first, end in pairwise([0, *boundaries.tolist(), len(n)]):
        block_size = 2 * _BINS_AT_ONCE // int(n[first]) + 1
        yield from (
            slice(start, min(start + block_size, end))
            for start in range(first, end, block_size)
        )


def _frequency_sums(
    power, waves, gain_by_lag, slope_by_lag, part, best_deviance, scratch
) -> tuple:
    """Return a block's mask of improved fits, all deviances, and ``_slope_sums`` of improved fits.

    All spectra are written to the ``scratch`` buffer, which stays in the CPU cache between blocks.
    """
    n_fits, bins = power.shape
    spectra = scratch[: 6 * power.size].reshape(6, n_fits, bins)
    whitening = spectra[0]
    residual_power = spectra[1]
    gains = spectra[2:]

    np.matmul(gain_by_lag, waves, out=gains.swapaxes(0, 1))
    np.multiply(gains[0], gains[2], out=whitening)
    whitening /= np.multiply(gains[1], gains[3], out=residual_power)
    total = np.vecdot(power, whitening)
    np.multiply(power, whitening, out=residual_power)
    log_sum = np.log(whitening, out=whitening).sum(axis=1)
    deviance = np.log(2 * np.pi * np.e / bins * total) - log_sum / bins

    improved = (
        np.ones(n_fits, bool) if best_deviance is None else deviance < best_deviance
    )
    (improved_idx,), by_fit = improved.nonzero(), (
        residual_power,
        total,
        slope_by_lag,
        part,
    )
    if len(improved_idx) < n_fits:
        gains, by_fit = gains.take(improved_idx, axis=1), [
            array.take(improved_idx, axis=0) for array in by_fit
        ]
    return (
        improved,
        deviance,
        *_slope_sums(waves, gains, *by_fit, scratch[spectra.size :]),
    )


def _slope_sums(
    waves, gains, residual_power, total, slope_by_lag, part, scratch
) -> tuple:
    """Compute the frequency sums for the gradient and Hessian, at twice the cost of a deviance."""
    n_fits, n_terms = part.shape
    spectra = scratch[: (1 + 2 * n_terms) * residual_power.size].reshape(
        1 + 2 * n_terms, *residual_power.shape
    )
    excess = spectra[0]
    slopes = spectra[1 : 1 + n_terms]
    buffer = spectra[1 + n_terms :]

    inverse = np.divide(1, gains, out=gains)
    residual_power /= total[:, None]
    np.subtract(residual_power, 1 / residual_power.shape[1], out=excess)

    slopes_by_fit = np.matmul(slope_by_lag, waves, out=slopes.swapaxes(0, 1))
    gain_index = part.T * n_fits + np.arange(n_fits)
    slopes *= inverse.reshape(-1, residual_power.shape[1]).take(
        gain_index, axis=0, out=buffer, mode="clip"
    )
    return (
        slopes_by_fit @ residual_power[:, :, None],
        slopes_by_fit @ excess[:, :, None],
        np.multiply(slopes, residual_power, out=buffer).swapaxes(0, 1)
        @ slopes_by_fit.mT,
        np.multiply(slopes, excess, out=buffer).swapaxes(0, 1) @ slopes_by_fit.mT,
        np.multiply(inverse, excess, out=inverse).swapaxes(0, 1) @ waves.T,
    )
