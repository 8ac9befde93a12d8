"""Days on which a hero's win level shifted, found without knowing the patch dates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.ranking import rate_means

PERIODS = "hero string, period int, first_day date, last_day date, days long, level double, change double"


def cut_series(values: np.ndarray, strictness: float) -> list[int]:
    """Where the periods of a series begin, so that spread within periods plus the price of cuts is smallest.

    A period costs the squared distances of its values from their mean. A cut costs ``strictness`` times the usual
    variance from day to day times the logarithm of the series' length. Every last period is tried for every
    prefix; prefix sums give its cost at once. Among equal sums the fewest cuts win, then the earliest ones.
    """
    n, values = len(values), values - values.mean()
    scale = np.abs(values).max()
    if scale < 1e-9:
        return [0]
    values = values / scale
    price = strictness * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    best, cuts = np.full(n + 1, -price), [()] * (n + 1)
    for end in range(1, n + 1):
        begin = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = best[:end] + price + within
        # Sums that differ in rounding errors only are equal.
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        choices = [cuts[b] + ((int(b),) if b else ()) for b in equal]
        cuts[end] = min(choices, key=lambda c: (len(c), c))
        best[end] = total[equal].min()
    return [0, *cuts[n]]


def change_points(wide: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Each hero's periods of steady mean win rate, and the change from the one before.

    Facts are first reduced to a hero's daily means, so a task gets at most one row per calendar day.
    Days without a value are skipped.
    """
    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("snapshot_date")
        values, days = series["mean_win"].to_numpy(), series["snapshot_date"].to_numpy()
        starts = cut_series(values, strictness)
        ends = [*starts[1:], len(values)]
        levels = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "hero": series["hero"].iloc[0], "period": range(1, len(starts) + 1), "first_day": days[starts], "last_day": days[np.array(ends) - 1],
            "days": np.diff([*starts, len(values)]), "level": levels, "change": np.append(np.nan, np.diff(levels))})

    daily = rate_means(wide.where("hero is not null and snapshot_date is not null"), ["hero", "snapshot_date"]).where("win_n > 0")
    found = daily.select("hero", "snapshot_date", "mean_win").groupBy("hero").applyInPandas(split, PERIODS)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
