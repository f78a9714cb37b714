"""Forecasting and level shift detection for each trip's daily fare time series.

Fares follow a similar upward trend as departure nears. The trend is estimated across all trips
and removed, leaving each trip's detrended `level`. A trip has one row per day, so window sizes
are bounded by the date range rather than by search volume.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faremart.functions import times
from faremart.operators.skew import join_many_to_one
from faremart.plans.analytics.entities import TRIP_KEY, with_trips
from faremart.plans.analytics.history import filter_valid_price_points
from faremart.sources.scratch import materialize

# Number of weekly lead time buckets. The last bucket also covers all longer lead times.
RISE_WEEKS = 18
# Pseudo-count that shrinks the growth rate towards zero for weeks with few observed daily changes.
_PRIOR_CHANGES = 10


def daily_fares(price_history: DataFrame, search_parameters: DataFrame) -> DataFrame:
    """Average the valid, positive price history points per trip and UTC day."""
    points = with_trips(
        filter_valid_price_points(price_history).where("price > 0"), search_parameters
    )
    return points.groupBy(*TRIP_KEY, "price_date").agg(F.avg("price").alias("fare"))


def _trip_day_window() -> WindowSpec:
    return Window.partitionBy(*TRIP_KEY).orderBy(F.unix_date("price_date"))


def _days_to_departure(date_col: str) -> Column:
    return F.datediff(times.parse_iso_date("outbound_date"), date_col)


@dataclass(frozen=True)
class UsualRise:
    """Shared fare trend: the average daily growth in log fare for each week before departure."""

    per_day: tuple[float, ...]

    @classmethod
    def learn(cls, fares: DataFrame) -> "UsualRise":
        """Fit the trend by averaging daily log fare changes across trips by weeks to departure."""
        is_consecutive = (
            F.datediff("price_date", F.lag("price_date").over(_trip_day_window())) == 1
        )
        log_change = F.log(F.col("fare") / F.lag("fare").over(_trip_day_window()))
        changes = fares.select(
            F.floor(_days_to_departure("price_date") / 7).alias("week"),
            F.when(is_consecutive, log_change).alias("step"),
        )
        by_week = (
            changes.dropna()
            .where("week >= 0")
            .groupBy(F.least("week", F.lit(RISE_WEEKS - 1)))
        )
        rates = dict(
            by_week.agg(F.sum("step") / (F.count("*") + _PRIOR_CHANGES)).collect()
        )
        return cls(tuple(rates.get(week, 0.0) for week in range(RISE_WEEKS)))

    def still_to_come(self, date_col: str) -> Column:
        """Return the expected log fare growth from `date_col` to departure.

        The result is zero if the departure date is past or unknown.
        """
        growth_by_lead = [
            0.0,
            *accumulate(rate for rate in self.per_day for _ in range(7)),
        ]
        lead = F.greatest(_days_to_departure(date_col), F.lit(0))
        capped_lead = F.least(lead, F.lit(len(growth_by_lead) - 1))
        return (
            F.get(F.lit(growth_by_lead), capped_lead)
            + (lead - capped_lead) * self.per_day[-1]
        )

    def with_level(self, fares: DataFrame) -> DataFrame:
        """Add `level`: each day's log fare, detrended by projecting it to the departure date."""
        return fares.withColumn(
            "level", F.log("fare") + self.still_to_come("price_date")
        )


def forecast_fares(fares: DataFrame, as_of_date: date, horizon: int = 14) -> DataFrame:
    """Forecast `horizon` days past `as_of_date` for each trip that has a fare on that date.

    The forecast combines the shared trend with partial reversion of the level to its rolling
    mean. Later fares are included as `actual_price` for comparison only.
    """
    fares = materialize(fares)
    history = fares.where(F.col("price_date") <= as_of_date)
    trend = UsualRise.learn(history)
    rolling_mean = F.avg("level").over(_trip_day_window().rangeBetween(-horizon, 0))
    history = trend.with_level(history).withColumn(
        "pull", rolling_mean - F.col("level")
    )
    reversion_rate = F.get(
        F.lit(_estimate_reversion_rates(history, horizon)), F.col("days_ahead") - 1
    )

    level = F.col("level") + reversion_rate * F.col("pull")
    forecasts = (
        history.where(F.col("price_date") == as_of_date)
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("forecast_date", F.date_add("price_date", "days_ahead"))
        .withColumn(
            "forecast_price", F.exp(level - trend.still_to_come("forecast_date"))
        )
    )
    actuals = fares.where(F.col("price_date") > as_of_date).selectExpr(
        *TRIP_KEY, "price_date AS forecast_date", "fare AS actual_price"
    )
    return join_many_to_one(
        forecasts, actuals, [*TRIP_KEY, "forecast_date"], "left"
    ).selectExpr(
        *TRIP_KEY,
        "forecast_date",
        "fare AS last_price",
        "actual_price",
        "forecast_price",
    )


def _estimate_reversion_rates(history: DataFrame, horizon: int) -> list[float]:
    """Estimate the mean reversion rate for 1 to `horizon` days ahead, clamped to [0, 1].

    Each rate is the least-squares slope of the level change on `pull`, the gap to the rolling mean.
    """
    future_levels = F.collect_list(F.struct("price_date", "level")).over(
        _trip_day_window().rangeBetween(1, horizon)
    )
    outcomes = history.withColumn("ahead", future_levels).withColumn(
        "later", F.explode("ahead")
    )
    gap_to_mean = F.col("pull")
    level_change = F.col("later.level") - F.col("level")
    slopes = outcomes.groupBy(F.datediff("later.price_date", "price_date")).agg(
        F.try_divide(
            F.sum(gap_to_mean * level_change), F.sum(gap_to_mean * gap_to_mean)
        )
    )
    rates = dict(slopes.collect())
    return [
        min(max(rates.get(days) or 0.0, 0.0), 1.0) for days in range(1, horizon + 1)
    ]


def detect_level_shifts(
    fares: DataFrame,
    window_days: int = 14,
    min_change: float = 0.08,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return one row per sustained level shift in a trip's fare.

    The `window_days` starting at each date are compared with those before it. Their median levels
    must differ by at least the fraction `min_change` and by `iqr_multiplier` times their mean
    interquartile range, which excludes short sales. A step function must also fit better than a
    linear trend, which excludes steady drift. Among nearby candidates, the best step fit is kept.
    `change` is the fractional fare change after detrending.
    """
    fares = materialize(fares)
    trend = UsualRise.learn(fares)

    def quartile(side: str, q: int) -> Column:
        return F.get(side, F.round((F.size(side) - 1) * q / 4).cast("int"))

    shift = quartile("after", 2) - quartile("before", 2)
    mean_iqr = (
        sum(quartile(side, 3) - quartile(side, 1) for side in ("before", "after")) / 2
    )
    has_enough_data = F.least(F.size("before"), F.size("after")) * 3 >= window_days * 2
    candidates = _with_window_stats(trend.with_level(fares), window_days).where(
        has_enough_data
        & (F.abs(shift) >= math.log1p(min_change))
        & (F.abs(shift) >= iqr_multiplier * mean_iqr)
        & (F.col("step_fit") > F.col("line_fit"))
    )

    rank_key = F.struct("step_fit", "price_date")
    local_max = F.max(rank_key).over(
        _trip_day_window().rangeBetween(1 - window_days, window_days - 1)
    )
    remaining_growth = trend.still_to_come("price_date")
    return (
        candidates.withColumn("is_sharpest", rank_key == local_max)
        .where("is_sharpest")
        .select(
            *TRIP_KEY,
            F.col("price_date").alias("shift_date"),
            F.when(shift > 0, "up").otherwise("down").alias("direction"),
            F.exp(quartile("before", 2) - remaining_growth).alias("fare_before"),
            F.exp(quartile("after", 2) - remaining_growth).alias("fare_after"),
            F.expm1(shift).alias("change"),
        )
    )


def _with_window_stats(levels: DataFrame, window_days: int) -> DataFrame:
    """Add the sorted levels for up to `window_days` `before` each date and `after` it (inclusive).

    `step_fit` and `line_fit` are the variance explained by a step function and a linear trend.
    """
    before = _trip_day_window().rangeBetween(-window_days, -1)
    after = _trip_day_window().rangeBetween(0, window_days - 1)
    full_window = _trip_day_window().rangeBetween(-window_days, window_days - 1)
    day = F.unix_date("price_date")
    mean_level = F.avg("level")
    covariance = F.covar_pop(day, "level").over(full_window)
    overall_mean = mean_level.over(full_window)
    return levels.withColumns(
        {
            "before": F.sort_array(F.collect_list("level").over(before)),
            "after": F.sort_array(F.collect_list("level").over(after)),
            "step_fit": (mean_level.over(after) - overall_mean)
            * (overall_mean - mean_level.over(before)),
            "line_fit": F.try_divide(covariance**2, F.var_pop(day).over(full_window)),
        }
    )
