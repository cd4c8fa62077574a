"""Settings for feature engineering, model fitting and evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

WEEKS_PER_YEAR = 52
DEFAULT_RUN = "001"

# Default features for the model that predicts a market's weekly total.
TOTAL_FEATURES = (
    "weekly_subscribers",
    "fortnightly_subscribers",
    "weekly_subscribers_lag_1",
    "weekly_subscribers_lag_2",
    "is_marketing_week",
    "holiday_week",
    "is_event_week",
)

# Default features for the model that predicts a box type's share of the weekly total.
SHARE_FEATURES = (
    "week_sin",
    "week_cos",
    "is_marketing_week",
    "holiday_week",
    "box_orders_lag_1",
    "box_orders_lag_2",
    "weekly_subscribers_lag_1",
    "weekly_subscribers_lag_2",
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a squared-loss boosted-tree model. Fitting is deterministic, so no seed is needed."""

    trees: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        _require(self.trees >= 1, "trees must be at least 1")
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )
        _require(2 <= self.max_leaves <= 255, "max_leaves must be from 2 to 255")
        _require(self.min_leaf_rows >= 1, "min_leaf_rows must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Configuration for a forecasting run.

    Attributes:
        lags: Row offsets of the lagged orders and weekly subscribers.
        window: Window size, in rows, for the rolling statistics and the moving-average baseline.
        horizon: Number of weeks to hold out or forecast ahead.
        total_features: Feature columns for each market's total model.
        share_features: Feature columns for each series' share model.
        min_base_rows: Minimum number of non-event weeks required to estimate a series' event uplift.
        min_event_rows: Minimum number of event weeks required to estimate a series' event uplift.
        uplift_from_train: Learn uplifts from training weeks only. By default the holdout is included,
            and this leakage makes its adjusted errors optimistic.
        boosting: Hyperparameters of the total and share models.
    """

    lags: tuple[int, ...] = (1, 2)
    window: int = 3
    horizon: int = 4
    total_features: tuple[str, ...] = TOTAL_FEATURES
    share_features: tuple[str, ...] = SHARE_FEATURES
    min_base_rows: int = 5
    min_event_rows: int = 2
    uplift_from_train: bool = False
    boosting: Boosting = Boosting()

    def __post_init__(self) -> None:
        _require(
            bool(self.lags) and min(self.lags) >= 1,
            "lags must be offsets of at least 1",
        )
        _require(self.window >= 2, "window must be at least 2")
        _require(self.horizon >= 1, "horizon must be at least 1")
        _require(
            bool(self.total_features and self.share_features),
            "both models need a feature",
        )

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Settings:
        """Apply overrides parsed from JSON to the defaults, e.g. `{"horizon": 8, "boosting": {"trees": 50}}`."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
        return cls(**{**values, "boosting": Boosting(**values.get("boosting", {}))})


DEFAULT_SETTINGS = Settings()
