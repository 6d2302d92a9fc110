"""Rule-based predictors that need no training and serve as baselines for trained models."""

from collections.abc import Mapping

import numpy as np

from shelfcast.schema import HORIZON

BASE_DEMAND = 0.05
SALES_WEIGHTS = {
    "sold_shift_1": 0.2,
    "sold_shift_7": 0.2,
    "rmean_s1_w28": 0.35,
    "rmean_s7_w28": 0.2,
}
PRICE_SENSITIVITY = 0.05


def smoothed_demand(inputs: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return weighted recent sales, damped by recent price rises. Missing values count as 0."""
    features = {name: np.nan_to_num(values) for name, values in inputs.items()}
    level = sum(
        (weight * features[name] for name, weight in SALES_WEIGHTS.items()), BASE_DEMAND
    )
    return level * np.exp(
        -PRICE_SENSITIVITY * (features["price_diff_1"] + features["price_diff_7"])
    )


def blended_demand_expressions(horizon: int = HORIZON) -> tuple[str, ...]:
    """Build a SQL expression per horizon step, interpolating from 7-day to 182-day mean sales."""
    return tuple(
        f"({horizon - step} * sold_mean_7_0 + {step} * sold_mean_182_0) / {horizon}"
        for step in range(horizon)
    )
