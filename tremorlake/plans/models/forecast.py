"""Forecast daily event counts per region."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, explode, expr, lit

from tremorlake.plans.inputs import read_report_events, filter_region_tagged
from tremorlake.storage.scratch import materialize

FORECAST_START = date(2020, 9, 1)
HALF_LIVES_DAYS = (2, 4, 8, 16, 32)

_DAYS_PER_WEEK = 7
_BACKTEST_WEEKS = 8


def forecast_week(
    events: DataFrame,
    start_date: date,
    half_lives_days: Sequence[float] = HALF_LIVES_DAYS,
) -> DataFrame:
    """Forecast daily counts for the week beginning on ``start_date``, using only earlier events.

    Daily counts are noisy observations of a drifting rate, so the forecast is an exponentially
    weighted moving average, using the half-life with the lowest backtest error over the preceding
    weeks. ``actual_count`` and ``naive_count`` (the count a week earlier) are included for
    comparison.
    """
    daily_counts = materialize(
        filter_region_tagged(events)
        .groupBy("region", datediff("date_time", lit(start_date)).alias("day_no"))
        .count()
    )
    forecasts = _backtest_forecasts(daily_counts.filter("day_no < 0"), half_lives_days)
    # Weekly squared error, omitting the term that is constant across forecasts.
    error = expr(
        f"sum(expected_count * ({_DAYS_PER_WEEK} * expected_count - 2 * week_count)) AS error"
    )
    backtest_errors = forecasts.filter("origin < 0").groupBy("half_life").agg(error)
    best_half_life = backtest_errors.selectExpr(
        "min(struct(error, half_life)).half_life"
    ).scalar()
    return (
        forecasts.filter((col("origin") == 0) & (col("half_life") == best_half_life))
        .selectExpr(
            "region",
            "expected_count",
            f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS day_no",
        )
        .join(
            _lagged_counts(daily_counts, 0, "actual_count"),
            ["region", "day_no"],
            "left",
        )
        .join(
            _lagged_counts(daily_counts, _DAYS_PER_WEEK, "naive_count"),
            ["region", "day_no"],
            "left",
        )
        .withColumn("forecast_day", date_add(lit(start_date), "day_no"))
        .select(
            "region", "forecast_day", "expected_count", "actual_count", "naive_count"
        )
        .fillna(0)
    )


def _backtest_forecasts(
    daily_counts: DataFrame, half_lives_days: Sequence[float]
) -> DataFrame:
    """Return the daily forecast and actual weekly count per region, half-life and ``origin``."""
    decay_factor = "pow(0.5D, 1 / half_life)"
    weighted_count = (
        f"count * (1 - {decay_factor}) * pow({decay_factor}, origin - 1 - day_no)"
    )
    in_week = f"day_no BETWEEN origin AND origin + {_DAYS_PER_WEEK - 1}"
    return (
        daily_counts.withColumn("half_life", explode(lit(list(half_lives_days))))
        .selectExpr(
            "*",
            f"explode(sequence({-_DAYS_PER_WEEK * _BACKTEST_WEEKS}, 0, {_DAYS_PER_WEEK})) AS origin",
        )
        .groupBy("region", "half_life", "origin")
        .agg(
            expr(f"sum(if(day_no < origin, {weighted_count}, 0)) AS expected_count"),
            expr(f"sum(if({in_week}, count, 0)) AS week_count"),
        )
    )


def _lagged_counts(
    daily_counts: DataFrame, lag_days: int, output_col: str
) -> DataFrame:
    shifted_counts = daily_counts.selectExpr(
        "region", f"day_no + {lag_days} AS day_no", f"count AS {output_col}"
    )
    return shifted_counts.filter(col("day_no").between(0, _DAYS_PER_WEEK - 1))


def region_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts for the first week of September 2020."""
    return forecast_week(read_report_events(spark, data_dir), FORECAST_START)
