"""Brute-force reference implementations that fit one model and evaluate one split at a time."""

import numpy as np
import pandas as pd

from panelcast import Boosting, Settings


def _find_best_split(x, residuals, min_rows):
    best_gain = 1e-12 * (residuals**2).sum()
    best_split = None
    for feature in range(x.shape[1]):
        unique_values = np.unique(x[:, feature])
        thresholds = (unique_values[:-1] + unique_values[1:]) / 2
        left_mask = x[:, feature] <= thresholds[:, None]
        n_left = left_mask.sum(axis=1)
        n_right = (~left_mask).sum(axis=1)
        for index in np.flatnonzero((n_left >= min_rows) & (n_right >= min_rows)):
            mean_diff = (
                left_mask[index] @ residuals / n_left[index]
                - ~left_mask[index] @ residuals / n_right[index]
            )
            gain = n_left[index] * n_right[index] / len(x) * mean_diff**2
            is_tie = (
                best_split is not None and abs(gain - best_gain) <= 1e-9 * best_gain
            )
            if (n_left[index] < best_split[2]) if is_tie else (gain > best_gain):
                best_gain = gain
                best_split = (feature, thresholds[index], n_left[index])
    return best_split


def _fit_predict_tree(x, residuals, x_pred, min_rows):
    """Fit a regression tree with no limit on the number of leaves and return predictions for `x_pred`."""
    split = _find_best_split(x, residuals, min_rows)
    if split is None:
        return np.full(len(x_pred), residuals.mean())
    feature, threshold, _ = split
    predictions = np.empty(len(x_pred))
    for compare in (np.less_equal, np.greater):
        train_mask = compare(x[:, feature], threshold)
        pred_mask = compare(x_pred[:, feature], threshold)
        predictions[pred_mask] = _fit_predict_tree(
            x[train_mask], residuals[train_mask], x_pred[pred_mask], min_rows
        )
    return predictions


def fit_predict_boosted_trees(x, y, x_pred, params: Boosting) -> np.ndarray:
    """Fit boosted trees on `x` and `y` and return predictions for `x_pred`."""
    x, x_pred = (
        np.nan_to_num(np.asarray(rows, float), nan=-1e300) for rows in (x, x_pred)
    )
    y = np.asarray(y, float)
    x_all = np.vstack((x, x_pred))
    scores = np.full(len(x_all), y.mean())
    for _ in range(params.trees):
        scores += params.learning_rate * _fit_predict_tree(
            x, y - scores[: len(x)], x_all, params.min_leaf_rows
        )
    return scores[len(x) :]


def _apply_event_uplifts(series: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    series["uplift"] = np.nan
    fit_rows = series[series.split == "train"] if settings.uplift_from_train else series
    for flag in ("is_marketing_week", "holiday_week"):
        base, event = (fit_rows.box_orders[fit_rows[flag] == value] for value in (0, 1))
        if (
            len(base) >= settings.min_base_rows
            and len(event) >= settings.min_event_rows
            and base.mean() != 0
        ):
            series.loc[series[flag] == 1, "uplift"] = event.mean() / base.mean() - 1
    return series.assign(
        adjusted_prediction=series.predicted_box_orders * (1 + series.uplift.fillna(0))
    )


def build_weekly_table(complete_rows: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    """Build the total model's weekly input from feature rows with no missing values."""
    first_aggs = {name: (name, "first") for name in settings.total_features}
    by_week = complete_rows.sort_values("box_type").groupby(
        ["market_id", "week"], as_index=False
    )
    weekly_df = by_week.agg(total_orders=("box_orders", "sum"), **first_aggs)
    weeks_from_end = weekly_df.groupby("market_id").cumcount(ascending=False)
    return weekly_df.assign(
        split=np.where(weeks_from_end < settings.horizon, "test", "train")
    )


def compute_error_metrics(
    df: pd.DataFrame, group_cols: list[str], *forecast_cols: str
) -> list[tuple]:
    """Return the row count, mean orders and mean absolute error of each forecast, per group."""
    errors = df.assign(
        **{name: (df[name] - df.box_orders).abs() for name in forecast_cols}
    ).groupby(group_cols)
    metrics = errors.agg(
        n=("week", "size"),
        **{name: (name, "mean") for name in ("box_orders", *forecast_cols)}
    )
    return list(metrics.reset_index().itertuples(index=False))


def forecast_two_stage(
    features: pd.DataFrame,
    weekly_df: pd.DataFrame,
    listed_boxes: set,
    settings: Settings,
) -> pd.DataFrame:
    """Compute the two-stage forecast from a feature table and its weekly aggregate."""
    forecasts = []
    for market, totals in weekly_df.groupby("market_id"):
        train = totals[totals.split == "train"]
        feature_cols = list(settings.total_features)
        if train.empty:
            continue
        totals = totals.assign(
            total_pred=fit_predict_boosted_trees(
                train[feature_cols],
                train.total_orders,
                totals[feature_cols],
                settings.boosting,
            )
        )
        rows = features[features.market_id == market].merge(
            totals[["week", "split", "total_orders", "total_pred"]]
        )
        rows["box_share"] = rows.box_orders / rows.total_orders.replace(0, np.nan)
        feature_cols = list(settings.share_features)
        for code, series in (
            rows.dropna(subset=["box_orders", *feature_cols])
            .sort_values("week")
            .groupby("box_type")
        ):
            train = series[(series.split == "train") & series.box_share.notna()]
            if (market, code) in listed_boxes and not train.empty:
                shares = fit_predict_boosted_trees(
                    train[feature_cols],
                    train.box_share,
                    series[feature_cols],
                    settings.boosting,
                )
                baseline = (
                    sum(
                        series.box_orders.shift(lag + 1)
                        for lag in range(settings.window)
                    )
                    / settings.window
                )
                series = series.assign(
                    predicted_share=shares,
                    predicted_box_orders=shares * series.total_pred,
                    rolling_baseline=baseline,
                )
                forecasts.append(_apply_event_uplifts(series, settings))
    return pd.concat(forecasts)
