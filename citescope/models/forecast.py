"""Forecast daily visibility with exponential smoothing, selecting the half-life by backtesting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from citescope.operators.records import SERIES_KEY

HORIZON = timedelta(days=7)

# Candidate half-lives in days. The first is used when there is too little history for a backtest.
_HALF_LIVES = (7, 2, 4, 14, 28)


def build_series(visibility: DataFrame) -> DataFrame:
    """Return one row per series, with its non-null observations (at most one per day) as date-sorted `points`."""
    points = F.sort_array(F.collect_list(F.struct("date", "visibility")))
    return (
        visibility.filter(F.isnotnull("visibility"))
        .groupBy(*SERIES_KEY)
        .agg(points.alias("points"))
    )


def _split_history_and_future(
    series: DataFrame, cutoff: date, min_history: int
) -> DataFrame:
    """Split each series into `history` (up to and including `cutoff`) and `future` (the forecast horizon).

    Series with fewer than `min_history` historical points are dropped.
    """
    horizon_end = F.lit(cutoff + HORIZON)
    history = F.filter("points", lambda point: point["date"] <= F.lit(cutoff))
    future = F.filter(
        "points",
        lambda point: (point["date"] > F.lit(cutoff)) & (point["date"] <= horizon_end),
    )
    return series.withColumns({"history": history, "future": future}).filter(
        F.size("history") >= min_history
    )


def _latest_point() -> Column:
    return F.element_at("history", -1)


def _exponential_weighted_mean(half_life: float) -> Column:
    """Return the weighted mean of `history`. Weights decay by day rather than by row because series have gaps."""

    def accumulate(acc: Column, point: Column) -> Column:
        weight = F.pow(
            F.lit(0.5), F.datediff(_latest_point()["date"], point["date"]) / half_life
        )
        return F.array(acc[0] + weight * point["visibility"], acc[1] + weight)

    level = F.aggregate(
        "history",
        F.lit([0.0, 0.0]).cast("array<double>"),
        accumulate,
        lambda acc: acc[0] / acc[1],
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), level))


def choose_half_life(series: DataFrame, cutoff: date, min_history: int = 7) -> float:
    """Return the half-life with the lowest backtest error over the week ending on `cutoff`."""

    def sum_absolute_errors(half_life: float) -> Column:
        level = F.col(f"level_{half_life}")
        return F.sum(
            F.aggregate(
                "future",
                F.lit(0.0),
                lambda acc, point: acc + F.abs(point["visibility"] - level),
            )
        )

    backtest = _split_history_and_future(series, cutoff - HORIZON, min_history)
    levels = backtest.withColumns(
        {
            f"level_{half_life}": _exponential_weighted_mean(half_life)
            for half_life in _HALF_LIVES
        }
    )
    errors = dict(
        zip(_HALF_LIVES, levels.agg(*map(sum_absolute_errors, _HALF_LIVES)).first())
    )
    return min(_HALF_LIVES, key=lambda half_life: errors[half_life] or 0.0)


def forecast(
    series: DataFrame, cutoff: date, half_life: float, min_history: int = 7
) -> DataFrame:
    """Forecast each series for every day of the week after `cutoff`.

    Each row has the `forecast`, the `actual` value if known, and the `last` value observed as of the cutoff.
    """
    levels = _split_history_and_future(series, cutoff, min_history).select(
        *SERIES_KEY,
        F.map_from_entries("future").alias("actuals"),
        _exponential_weighted_mean(half_life).alias("forecast"),
        _latest_point()["visibility"].alias("last"),
    )
    forecast_dates = F.sequence(F.date_add(F.lit(cutoff), 1), F.lit(cutoff + HORIZON))
    return levels.withColumn("date", F.explode(forecast_dates)).select(
        *SERIES_KEY,
        "date",
        F.try_element_at("actuals", "date").alias("actual"),
        "forecast",
        "last",
    )


def compute_mean_absolute_errors(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of the `forecast` and of the naive baseline that repeats the `last` value."""
    mae_columns = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "last")
    )
    return forecasts.agg(*mae_columns).first()
