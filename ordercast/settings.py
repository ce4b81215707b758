"""Job settings and their defaults."""

import json
from dataclasses import asdict, dataclass

from ordercast.errors import SettingsError
from ordercast.functions.periods import PERIODS

CALENDAR_FEATURES = ("month", "year", "quarter", "is_holiday")


def _check(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for aggregating demand by period and deriving features from it.

    With ``include_current``, the rolling window includes the current row. This suits descriptive analysis
    but leaks the target to a model, so it is disabled for forecasting.
    """

    period: str = "month"
    lags: int = 2
    window: int = 3
    country: str = "PK"
    include_current: bool = True

    def __post_init__(self) -> None:
        _check(self.period in PERIODS, f"period must be one of {', '.join(PERIODS)}")
        _check(
            self.lags >= 0 and self.window >= 1,
            "lags must be at least 0 and window at least 1",
        )

    def to_json(self) -> str:
        """Serialize the settings to JSON for storage alongside features and models."""
        return json.dumps(asdict(self))

    @property
    def min_periods(self) -> int:
        """Minimum series length for at least one row to have an observed value for every lag."""
        return self.lags + 1

    @property
    def columns(self) -> tuple[str, ...]:
        """Feature column names in model input order."""
        lag_columns = (f"lag_{lag}" for lag in range(1, self.lags + 1))
        return (*CALENDAR_FEATURES, *lag_columns, "rolling_mean", "rolling_std")


@dataclass(frozen=True)
class FoldSettings:
    """Expanding-window backtest settings: fold count, test fraction per fold and minimum series length."""

    n_folds: int = 3
    test_share: float = 0.2
    min_rows: int = 3

    def __post_init__(self) -> None:
        _check(self.n_folds >= 1, "n_folds must be at least 1")
        _check(0 < self.test_share < 1, "test_share must lie between 0 and 1")

    @property
    def shortest_series(self) -> int:
        """Effective minimum series length. A series needs more rows than folds, even if ``min_rows`` is lower."""
        return max(self.min_rows, self.n_folds + 1)


@dataclass(frozen=True)
class TreeSettings:
    """Boosted tree hyperparameters. ``min_child_weight`` is the minimum number of rows per leaf."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_child_weight: int = 1


@dataclass(frozen=True)
class SearchSettings:
    """Tree hyperparameter search settings: the number of trials and the inclusive range of each parameter."""

    n_trials: int = 20
    n_estimators: tuple[int, int] = (50, 200)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    max_depth: tuple[int, int] = (3, 10)
    min_child_weight: tuple[int, int] = (1, 10)
    seed: int = 42

    def __post_init__(self) -> None:
        _check(self.n_trials >= 1, "n_trials must be at least 1")
        ranges = (
            self.n_estimators,
            self.learning_rate,
            self.max_depth,
            self.min_child_weight,
        )
        _check(
            all(0 < low <= high for low, high in ranges),
            "each range must be positive and ascending",
        )


@dataclass(frozen=True)
class BlendWeights:
    """The weight of each model in a blended forecast."""

    boosted: float = 0.7
    seasonal: float = 0.3


EQUAL_WEIGHTS = BlendWeights(0.5, 0.5)


@dataclass(frozen=True)
class WindowSettings:
    """Lookback window and forecast horizon of the global model, in days."""

    history: int = 30
    horizon: int = 14

    def __post_init__(self) -> None:
        _check(
            self.history >= 2 and self.horizon >= 1,
            "history must be at least 2 and horizon at least 1",
        )

    @property
    def min_history(self) -> int:
        """Minimum days of history required for a prediction."""
        return self.history // 2

    @property
    def min_span(self) -> int:
        """Minimum number of days required for one complete training sample."""
        return self.history + self.horizon


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training settings for the global model. ``heads`` applies to the attention family only.

    The learning rate is high because model replicas are averaged. A lower ``plateau_patience`` halves it
    before ``patience`` triggers early stopping, giving a slightly lower loss at the cost of many more epochs.
    """

    family: str = "dense"
    hidden_size: int = 32
    heads: int = 4
    dropout: float = 0.1
    learning_rate: float = 0.01
    gradient_clip: float = 0.1
    batch_size: int = 64
    max_epochs: int = 30
    patience: int = 5
    plateau_patience: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        _check(
            self.family in ("dense", "attention"), "family must be dense or attention"
        )
        _check(
            self.heads >= 1 and self.hidden_size % self.heads == 0,
            "heads must divide hidden_size",
        )
        _check(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        counts = self.max_epochs, self.patience, self.plateau_patience, self.batch_size
        _check(min(counts) >= 1, "counts must be at least 1")
