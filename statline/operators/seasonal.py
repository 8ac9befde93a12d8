"""A forecast with a weekly pattern, and a range that follows from how far past forecasts were off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from statline.operators.ranking import rate_means

#: How much of each new day's value enters the level; 0 keeps the plain mean of all days.
WEIGHTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.4])
#: Days before the first forecast, days that a series needs, days that rate the forecasts, and the share of errors within the range.
FIRST, LEAST, RATED, WITHIN = 14, 28, 14, 0.8
FORECAST = "hero string, h int, snapshot_date date, forecast double, low double, high double, past_error double"


def weekday_effects(values: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """After each day, how much each weekday differs from the mean, as far as the days so far prove it."""
    own = weekdays[:, None] == np.arange(7)
    n, sums, squares = (np.cumsum(own * part[:, None], axis=0) for part in (np.ones(len(values)), values, values ** 2))
    total, seen = n.sum(axis=1), (n > 0).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        means = np.where(n > 0, sums / n, 0.0)
        overall = (sums.sum(axis=1) / total)[:, None]
        within = np.maximum(0, (squares - n * means ** 2).sum(axis=1)) / (total - seen)
        between = ((n * (means - overall) ** 2).sum(axis=1) - (seen - 1) * within) / (total - (n ** 2).sum(axis=1) / total)
        share = between[:, None] / (between[:, None] + within[:, None] / n)
    return np.where((n > 0) & (between[:, None] > 0) & np.isfinite(share), share * (means - overall), 0.0)


def forecasts(values: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """After each day, the forecast for every weekday.

    A level follows the values without their weekday's effect. Of several weights for new values, each forecast
    uses the one that would have been best so far.
    """
    effects = weekday_effects(values, weekdays)
    level, shares = np.zeros(len(WEIGHTS)), np.zeros((len(WEIGHTS), 7))
    errors, out = np.zeros(len(WEIGHTS)), np.zeros((len(values), 7))
    every = None
    for i, (value, weekday) in enumerate(zip(values, weekdays)):
        if i >= FIRST:
            errors += (every[:, weekday] - value) ** 2
        weight = np.maximum(WEIGHTS, 1 / (i + 1))
        level += weight * (value - level)
        shares += weight[:, None] * ((np.arange(7) == weekday) - shares)
        every = (level - shares @ effects[i])[:, None] + effects[i]
        out[i] = every[errors.argmin()]
    return out


def forecast_week(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("snapshot_date")
    days = pd.to_datetime(series["snapshot_date"]).to_numpy().astype("datetime64[D]").astype(int)
    first = series["mean_win"].iloc[0]
    values, weekdays = series["mean_win"].to_numpy() - first, days % 7
    ahead = forecasts(values, weekdays)
    past = np.abs(values[1:] - ahead[np.arange(len(values) - 1), weekdays[1:]])
    rows = []
    for h in range(1, 8):
        # Errors of forecasts made h days before a day that has a value.
        at = np.minimum(np.searchsorted(days, days + h), len(days) - 1)
        made = np.flatnonzero((days[at] == days + h) & (np.arange(len(days)) >= FIRST - 1))
        errors = np.abs(values[at[made]] - ahead[made, weekdays[at[made]]])
        spread = np.quantile(errors if len(errors) else past[FIRST - 1:], WITHIN, method="inverted_cdf")
        value = first + ahead[-1, (days[-1] + h) % 7]
        rows.append((series["hero"].iloc[0], h, (np.datetime64(0, "D") + int(days[-1]) + h).astype(object), value, value - spread, value + spread, past[-RATED:].mean()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FORECAST.split(", ")])


def seasonal_forecast(wide: DataFrame) -> DataFrame:
    """Each hero's mean win rate for the seven days after its last one; heroes with fewer than 28 days are left out.

    The range holds 80% of the hero's past errors at the same distance (at any, if no day lies so far from another).
    Facts are first reduced to daily means, so a task gets one row per calendar day of a hero.
    """
    daily = rate_means(wide.where("hero is not null and snapshot_date is not null"), ["hero", "snapshot_date"]).where("win_n > 0").select("hero", "snapshot_date", "mean_win")
    enough = daily.groupBy("hero").count().where(f"count >= {LEAST}").select("hero")
    return daily.join(enough, "hero").groupBy("hero").applyInPandas(forecast_week, FORECAST)
