"""Forecasting models fitted independently to each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, first, lit, row_number

from quarterwatch.functions import periods, stats
from quarterwatch.models.paths import filter_plausible_quarters, collect_series_arrays


def apply_holt_smoothing(
    observations: DataFrame, level_gain: float = 0.5, trend_gain: float = 0.05
) -> DataFrame:
    """Apply Holt's linear smoothing, updating level and trend by their gain times each one-step forecast error."""
    error_sql = "(value - (state.level + state.trend))"
    final_state_sql = f"""aggregate(
        slice(values, 2, size(values)),
        struct(values[0] AS level, 0D AS trend, 0D AS total_error),
        (state, value) -> struct(state.level + state.trend + {level_gain!r}D * {error_sql} AS level,
                                 state.trend + {trend_gain!r}D * {error_sql} AS trend,
                                 state.total_error + abs({error_sql}) AS total_error))"""
    smoothed = collect_series_arrays(
        filter_plausible_quarters(observations)
    ).selectExpr(
        "series_id",
        "array_max(indexes) AS last_index",
        "size(values) - 1 AS steps",
        f"{final_state_sql} AS state",
    )
    return smoothed.select(
        "series_id",
        periods.year_from_index("last_index").alias("last_year"),
        periods.period_from_index("last_index").alias("last_period"),
        "state.level",
        "state.trend",
        expr("state.level + state.trend AS next_forecast"),
        stats.safe_divide("state.total_error", "steps").alias("mean_abs_error"),
    )


def forecast_seasonal_trend(
    observations: DataFrame, horizons: int = 4, decay: float = 0.9
) -> DataFrame:
    """Forecast with a linear trend and quarterly intercepts, for series that have each quarter at least twice.

    Each row's weight is ``decay`` times that of the next row. The weighted least squares fit has a closed
    form: the slope pools the covariances within the four quarters, and each quarter's line passes
    through that quarter's weighted mean.
    """
    latest_first = Window.partitionBy("series_id").orderBy(desc("index"))
    weighted = (
        filter_plausible_quarters(observations)
        .select("series_id", periods.quarter_index().alias("index"), "value")
        .withColumns(
            {
                "w": F.pow(lit(decay), row_number().over(latest_first) - 1),
                "last_index": first("index").over(latest_first),
                "last_value": first("value").over(latest_first),
            }
        )
        # Centre on the latest row, which has the highest weight, to avoid precision loss in the sums.
        .selectExpr("*", "double(index - last_index) AS t", "value - last_value AS y")
    )
    season_stats = weighted.groupBy(
        "series_id", "last_index", "last_value", expr("pmod(index, 4) AS season")
    ).agg(
        count("*").alias("years"),
        expr("sum(w * t) / sum(w) AS mean_t"),
        expr("sum(w * y) / sum(w) AS mean_y"),
        expr("sum(w * t * t) - sum(w * t) * sum(w * t) / sum(w) AS variation"),
        expr("sum(w * t * y) - sum(w * t) * sum(w * y) / sum(w) AS covariation"),
    )
    models = (
        season_stats.filter("years >= 2")
        .groupBy("series_id", "last_index", "last_value")
        .agg(
            expr("coalesce(try_divide(sum(covariation), sum(variation)), 0D) AS slope"),
            expr(
                "map_from_entries(collect_list(struct(season, struct(mean_t, mean_y)))) AS means"
            ),
        )
        .filter("size(means) = 4")
    )
    season_mean = "means[pmod(last_index + horizon, 4)]"
    return models.withColumn(
        "horizon", expr(f"explode(sequence(1, {horizons}))")
    ).select(
        "series_id",
        "horizon",
        periods.year_from_index("last_index + horizon").alias("year"),
        periods.period_from_index("last_index + horizon").alias("period"),
        expr(
            f"last_value + {season_mean}.mean_y + slope * (horizon - {season_mean}.mean_t) AS forecast"
        ),
        "slope",
    )
