"""A piecewise linear trend plus yearly seasonality for one series, following Taylor and Letham (2018).

The fit is penalised least squares. Intercept and slope are unpenalised, so the training error never exceeds
that of a linear fit.
"""

import numpy as np

MAX_CHANGEPOINTS = 25

# Changepoints lie in this leading fraction of the history, so the last few points cannot dominate the forecast.
_CHANGEPOINT_RANGE = 0.8
_HARMONICS = np.arange(1, 11)
_CHANGEPOINT_PENALTY = 3.0
_SEASONALITY_PENALTY = 0.1 * _HARMONICS**3.0

# Residuals beyond this many robust standard deviations are downweighted (Huber, 1964).
_HUBER_THRESHOLD = 1.345
_MAD_TO_SIGMA = 1.4826
_REWEIGHTINGS = 4


def fit_model(days: np.ndarray, target: np.ndarray, n_changepoints: int) -> bytes:
    """Fit ``target`` and return the serialized model. ``days`` must be ascending days since the Unix epoch."""
    origin, span = days[0], max(days[-1] - days[0], 1)
    max_changepoint_idx = _CHANGEPOINT_RANGE * (len(days) - 1)
    changepoint_idx = np.unique(
        np.linspace(0, max_changepoint_idx, n_changepoints + 1).astype(int)
    )[1:]
    changepoints = (days[changepoint_idx] - origin) / span
    design = np.hstack(
        [_trend_terms(days, origin, span, changepoints), _fourier_terms(days)]
    )
    penalty = np.diag(
        np.concatenate(
            [
                [0, 0],
                np.full(len(changepoints), _CHANGEPOINT_PENALTY),
                np.tile(_SEASONALITY_PENALTY, 2),
            ]
        )
    )

    level = target[0]
    scale = np.abs(target - level).max() or 1.0
    y = (target - level) / scale
    ridge_coefs = robust_coefs = np.linalg.solve(
        design.T @ design + penalty, design.T @ y
    )
    for _ in range(_REWEIGHTINGS):
        abs_residuals = np.abs(y - design @ robust_coefs)
        threshold = max(
            _HUBER_THRESHOLD * _MAD_TO_SIGMA * np.median(abs_residuals), 1e-6
        )
        weighted_design_t = design.T * (
            threshold / np.maximum(abs_residuals, threshold)
        )
        robust_coefs = np.linalg.solve(
            weighted_design_t @ design + penalty, weighted_design_t @ y
        )

    # Downweighting outliers improves forecasts but can raise the training error, so interpolate back towards
    # the ridge solution until the error is no worse than that of a linear fit.
    linear_sse = np.sum((y - design[:, :2] @ np.linalg.lstsq(design[:, :2], y)[0]) ** 2)
    candidates = (
        robust_coefs + fraction * (ridge_coefs - robust_coefs)
        for fraction in np.arange(0, 1, 0.05)
    )
    coefs = (
        next(
            (w for w in candidates if np.sum((y - design @ w) ** 2) <= linear_sse),
            ridge_coefs,
        )
        * scale
    )
    coefs[0] += level
    return (
        np.concatenate([[origin, span, len(changepoints)], changepoints, coefs])
        .astype("<f8")
        .tobytes()
    )


def predict_components(model: bytes, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components at ``days``. The prediction is their sum."""
    values = np.frombuffer(model, "<f8")
    origin = values[0]
    span = values[1]
    n_changepoints = int(values[2])
    changepoints, trend_coefs, seasonal_coefs = np.split(
        values[3:], [n_changepoints, 2 * n_changepoints + 2]
    )
    return (_trend_terms(days, origin, span, changepoints) * trend_coefs).sum(axis=1), (
        _fourier_terms(days) * seasonal_coefs
    ).sum(axis=1)


def _trend_terms(
    days: np.ndarray, origin: float, span: float, changepoints: np.ndarray
) -> np.ndarray:
    scaled_time = ((days - origin) / span)[:, None]
    return np.hstack(
        [
            np.ones_like(scaled_time),
            scaled_time,
            np.maximum(scaled_time - changepoints, 0),
        ]
    )


def _fourier_terms(days: np.ndarray) -> np.ndarray:
    """Return yearly Fourier terms over twelve equal months, so that a month end has the same phase every year."""
    month = days.astype("datetime64[D]").astype("datetime64[M]")
    start, end = (
        bound.astype("datetime64[D]").astype(np.int64) for bound in (month, month + 1)
    )
    phase = (month.astype(np.int64) % 12 + (days - start + 1) / (end - start)) / 12
    angles = 2 * np.pi * phase[:, None] * _HARMONICS
    return np.hstack([np.sin(angles), np.cos(angles)])
