"""Detect change points in each fuel's price level."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricefeed.models.daily_forecast import daily_medians
from pricefeed.operators.observations import quotes

# Minimum reduction in squared error (in squared euros) needed to justify an additional segment.
SEGMENT_PENALTY = 0.05


def segment_with_pelt(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return 1-based segment labels that minimize squared error plus `penalty` per segment.

    Implements the exact PELT algorithm of Killick, Fearnhead and Eckley (2012). Means and errors are
    updated incrementally (Welford's method), so an extreme outlier causes no precision loss for other values.
    """
    best_start = np.zeros(len(values), dtype=int)
    starts = np.empty(0, dtype=int)
    means = np.empty(0)
    costs = np.empty(0)
    best_cost = 0.0
    for end, value in enumerate(values):
        starts = np.append(starts, end)
        means = np.append(means, value)
        costs = np.append(costs, best_cost + penalty)
        deltas = value - means
        means += deltas / (end - starts + 1)
        costs += deltas * (value - means)
        best_start[end], best_cost = starts[costs.argmin()], costs.min()
        is_candidate = costs <= best_cost + penalty
        starts = starts[is_candidate]
        means = means[is_candidate]
        costs = costs[is_candidate]

    is_start = np.zeros(len(values), dtype=np.int32)
    end = len(values)
    while end:
        end = best_start[end - 1]
        is_start[end] = 1
    return is_start.cumsum(dtype=np.int32)


def detect_price_regimes(
    observations: DataFrame, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Return each fuel's daily median price labelled with its regime number.

    Spark aggregates the quotes to medians first, so PELT processes only one value per calendar day for each fuel.
    """

    def assign_regimes(medians_pdf: pd.DataFrame) -> pd.DataFrame:
        medians_pdf = medians_pdf.sort_values("date")
        return medians_pdf.assign(
            regime=segment_with_pelt(medians_pdf["median_price"].to_numpy(), penalty)
        )

    by_fuel = daily_medians(quotes(observations)).groupBy("fuel_type")
    return by_fuel.applyInPandas(
        assign_regimes, "fuel_type string, date date, median_price double, regime int"
    )
