"""Monthly forecasts by seasonal smoothing, one short series at a time."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares tried of: the newest month in the level, the growth, and the months' own pattern.
_SHARES = tuple(product((0.02, 0.1, 0.3), (0.0, 1.0), (0.0, 0.5, 1.0)))


def seasonal_forecast(units: np.ndarray, ahead: int, level_share: float, growth_share: float, pattern_share: float) -> np.ndarray:
    """The next ``ahead`` months after ``units``, oldest first.

    Growth is that from the first to the last whole year.  A month's pattern
    is how far it usually lies from its year's average beyond growth.  The
    level is smoothed over the months without both.
    """
    pattern, growth = np.zeros(12), 0.0
    start = len(units) % 12
    years = units[start:].reshape(-1, 12)
    if len(years) > 1:
        growth = (years[-1].mean() - years[0].mean()) / (12 * (len(years) - 1))
    if len(years):
        apart = (years - years.mean(axis=1, keepdims=True)).mean(axis=0) - growth * (np.arange(12) - 5.5)
        pattern = pattern_share * np.roll(apart, start)
    growth *= growth_share
    plain = units - pattern[np.arange(len(units)) % 12] - growth * np.arange(len(units))
    level = plain[:12].mean() if len(plain) else 0.0
    for value in plain:
        level += level_share * (value - level)
    coming = len(units) + np.arange(ahead)
    return np.maximum(level + growth * coming + pattern[coming % 12], 0.0)


def fitted_forecast(units: np.ndarray, ahead: int) -> np.ndarray:
    """Forecast with the shares that would have missed the least on the months already known."""

    def missed(shares: tuple[float, ...]) -> float:
        starts = range(min(24, max(len(units) - ahead, 0)), len(units) - ahead + 1)
        return sum(np.abs(seasonal_forecast(units[:at], ahead, *shares) - units[at : at + ahead]).sum() for at in starts)

    return seasonal_forecast(units, ahead, *min(_SHARES, key=missed))


def forecast_months(monthly: DataFrame, key: str, first_month: str, last_month: str, ahead: int = 6) -> DataFrame:
    """Forecast each key's units (``key``, month as yyyy-MM, units); months without a row count 0.

    For each key: the last ``ahead`` months up to
    ``last_month``, held back and forecast from those before, and as many
    months after it, for which units is NULL.
    """
    months = pd.period_range(first_month, last_month, freq="M")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # One row for each month.
        units = rows.set_index("month")["units"].reindex(months.astype(str), fill_value=0).to_numpy("f8")
        known = units[:-ahead]
        return pd.DataFrame(
            {
                key: [rows[key].iloc[0]] * (2 * ahead),
                "month": [str(months[-1] + k) for k in range(1 - ahead, ahead + 1)],
                "held_back": [True] * ahead + [False] * ahead,
                "units": pd.array([*units[-ahead:].astype("i8"), *[None] * ahead], dtype="Int64"),
                "forecast": np.concatenate([fitted_forecast(known, ahead), fitted_forecast(units, ahead)]),
            }
        )

    schema = f"{key} {monthly.schema[key].dataType.simpleString()}, month string, held_back boolean, units long, forecast double"
    return monthly.where(F.col("month").between(first_month, last_month)).groupBy(key).applyInPandas(run, schema)
