"""Level shifts in the daily credits of warehouses."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.plans.cost import daily_credits_by_warehouse

#: Price of a cut, in units of the day-to-day variance times the logarithm of the number of dates.
CUT_PRICE = 3.0
#: Costs closer than this count as equal.
EQUAL = 1e-9


def cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that squared distances to the stretches' means plus the price of the cuts are least.

    Of equal costs the fewest cuts win, then the earliest ones. Exact: the best
    cuts of every beginning are found in turn, from those of shorter ones.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise == 0:
        return []
    x = (values - values.mean()) / math.sqrt(noise)
    total, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    price = CUT_PRICE * math.log(n)
    cost = np.full(n + 1, -price)  # the first stretch needs no cut
    best: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(1, n + 1):
        start = np.arange(end)
        inside = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start)
        costs = cost[:end] + price + np.maximum(inside, 0)
        cost[end] = costs.min()
        equal = np.flatnonzero(costs <= cost[end] + EQUAL)
        found = [(*best[s], s) if s else () for s in equal.tolist()]
        best[end] = min(found, key=lambda c: (len(c), c))
    return list(best[n])


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    """The stretches of one warehouse; dates without credits count as 0."""
    series = days.set_index(pd.to_datetime(days["usage_date"]))["credits"].sort_index().asfreq("D", fill_value=0.0)
    values = series.to_numpy()
    edges = [0, *cuts(values), len(values)]
    means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(
        {
            "warehouse_id": days["warehouse_id"].iloc[0],
            "level_from": [series.index[a].date() for a in edges[:-1]],
            "level_to": [series.index[b - 1].date() for b in edges[1:]],
            "mean_credits": means,
            "change": [None, *np.diff(means)],
        }
    )


def warehouse_credit_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of dates on which a warehouse's daily credits kept their level.

    Spark sums the credits up first, so a group holds one row per date.
    """
    days = daily_credits_by_warehouse(spark, source_dir)
    days = days.select("warehouse_id", "usage_date", F.coalesce(F.col("credits_used").cast("double"), F.lit(0.0)).alias("credits"))
    schema = "warehouse_id bigint, level_from date, level_to date, mean_credits double, change double"
    return days.groupBy("warehouse_id").applyInPandas(_levels, schema)
