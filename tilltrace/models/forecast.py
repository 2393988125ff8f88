"""Daily order volume forecasts per site, used to detect incomplete or missing loads."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode, zeroifnull

from tilltrace.functions.days import day_start
from tilltrace.sinks.folders import materialize

_DAYS_PER_WEEK = 7


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    sort_order = np.argsort(values)
    return values[sort_order][
        np.searchsorted(weights[sort_order].cumsum(), weights.sum() / 2)
    ]


def forecast_totals(
    history: np.ndarray, horizon_days: int, half_life_weeks: float = 8
) -> np.ndarray:
    """Forecast daily totals from full weeks of history using weekly seasonality and a linear trend.

    Both are estimated with medians for robustness to outliers such as sale days or missing loads.
    Every week with orders is used, with a weight that halves every `half_life_weeks`.
    """
    weeks = history.reshape(-1, _DAYS_PER_WEEK)
    active_weeks = np.flatnonzero(weeks.sum(axis=1))
    if not active_weeks.size:
        return np.zeros(horizon_days)
    weights = 0.5 ** ((active_weeks[-1] - active_weeks) / half_life_weeks)
    daily_ratios = weeks[active_weeks] / weeks[active_weeks].mean(axis=1, keepdims=True)
    seasonality = np.array(
        [_weighted_median(weekday, weights) for weekday in daily_ratios.T]
    )
    if not seasonality.any():
        seasonality = np.average(daily_ratios, axis=0, weights=weights)
    active_days = seasonality > 0
    levels = np.median(
        weeks[active_weeks][:, active_days] / seasonality[active_days], axis=1
    )
    earlier, later = np.triu_indices(len(active_weeks), 1)
    slopes = (levels[later] - levels[earlier]) / (
        active_weeks[later] - active_weeks[earlier]
    )
    slope = (
        _weighted_median(slopes, weights[earlier] * weights[later])
        if slopes.size
        else 0.0
    )
    intercept = _weighted_median(levels - slope * active_weeks, weights)
    steps = np.arange(len(history), len(history) + horizon_days)
    return (
        np.maximum(intercept + slope * (steps // _DAYS_PER_WEEK), 0.0)
        * seasonality[steps % _DAYS_PER_WEEK]
    )


def order_volume_forecast(
    orders: DataFrame,
    sites: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    half_life_weeks: float = 8,
    share_half_life_weeks: float = 2,
) -> DataFrame:
    """Return each site's daily `forecast` and actual `orders` for `horizon_days` from `cutoff`.

    Most sites have too few orders to estimate weekly seasonality, so seasonality and trend are
    fitted on the total across sites and the forecast is allocated by site share. Both the total
    and the shares use the full history, with recent days weighted most heavily.
    """
    daily_counts = materialize(
        orders.filter(col("date") < day_start(cutoff + timedelta(days=horizon_days)))
        .groupBy("site", datediff("order_day", lit(cutoff)).alias("offset"))
        .agg(F.count("*").alias("orders"))
    )
    past_counts = daily_counts.filter("offset < 0")
    totals = dict(past_counts.groupBy("offset").sum("orders").collect())
    history = np.zeros(-(min(totals, default=0) // _DAYS_PER_WEEK) * _DAYS_PER_WEEK)
    history[list(totals)] = list(totals.values())

    latest_offset = max(totals, default=0)
    decay = 0.5 ** (1 / (share_half_life_weeks * _DAYS_PER_WEEK))
    weighted_total = sum(
        count * decay ** (latest_offset - offset) for offset, count in totals.items()
    )
    weighted_site_total = F.sum(
        col("orders") * F.pow(decay, latest_offset - col("offset"))
    )
    shares = past_counts.groupBy("site").agg(
        (weighted_site_total / max(weighted_total, 1)).alias("share")
    )
    total_forecast = posexplode(lit(forecast_totals(history, horizon_days).tolist()))
    return (
        sites.select("site", total_forecast.alias("offset", "all_sites"))
        .join(shares, "site", "left")
        .join(daily_counts, ["site", "offset"], "left")
        .select(
            "site",
            date_add(lit(cutoff), "offset").alias("order_day"),
            zeroifnull("orders").alias("orders"),
            (zeroifnull("share") * col("all_sites")).alias("forecast"),
        )
    )
