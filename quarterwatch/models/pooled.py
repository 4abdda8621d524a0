"""A next-quarter forecasting model pooled across all series.

The target is the next change divided by the series' trailing standard deviation, which puts indexes,
rates and amounts on one scale. Each predictor is interacted with measures of recent roughness and
seasonality, so that one linear model can capture trend, mean reversion and seasonal patterns.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from quarterwatch.functions.cells import is_finite
from quarterwatch.functions.stats import SPREAD_EPSILON
from quarterwatch.models import features
from quarterwatch.operators import history
from quarterwatch.plans import gold
from quarterwatch.plans.silver import OBSERVATION_KEY
from quarterwatch.session import materialize

# Clip training targets to this many standard deviations so that spikes do not dominate the fit.
TARGET_LIMIT = 3.0


def forecast_next_quarters(
    observations: DataFrame, train_until: int = 2021, last_year: int = 2100
) -> DataFrame:
    """Train on the years up to ``train_until``, and forecast each later quarter from the twelve preceding rows.

    ``scale`` is the standard deviation of those rows. If it is effectively zero, or there is no
    training data, the forecast falls back to the previous value.
    """
    quarters = gold.build_quarterly_history(observations).filter(
        f"{history.trailing_count_sql(12)} = 12"
    )
    features_df, predictors = _build_features(quarters)
    weights = ("1", "rough", "unseasonal")
    interactions = {
        f"{name}_by_{weight}": expr(f"{name} * {weight}")
        for name in predictors
        for weight in weights
    }
    dataset = materialize(features_df).withColumns(interactions)

    train_df = dataset.filter(f"year <= {train_until} AND moves").withColumn(
        "label",
        expr(
            f"greatest(least((value - previous_value) / scale, {TARGET_LIMIT}D), -{TARGET_LIMIT}D)"
        ),
    )
    test_df = dataset.filter(col("year").between(train_until + 1, last_year))
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=list(interactions), outputCol="features")
        model = Pipeline(
            stages=[assembler, GeneralizedLinearRegression(regParam=1e-3)]
        ).fit(train_df)
        predictions = model.transform(test_df)
    forecast_sql = "previous_value + prediction * scale"
    forecast = when(
        col("moves") & is_finite(forecast_sql), expr(forecast_sql)
    ).otherwise(col("previous_value"))
    return predictions.select(
        *OBSERVATION_KEY, "value", "previous_value", forecast.alias("forecast"), "scale"
    )


def compute_backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MAE of the forecasts and of the previous-value baseline, in units of ``scale``."""
    return forecasts.filter(col("scale") > SPREAD_EPSILON).selectExpr(
        "count(*) AS forecast_count",
        "avg(abs(value - forecast) / scale) AS forecast_error",
        "avg(abs(value - previous_value) / scale) AS previous_value_error",
    )


def _build_features(quarters: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of scaled predictors and interaction weights, and the predictor column names."""
    predictors = {
        "last_change": features.lagged_change_sql(1),
        "change_a_year_ago": features.lagged_change_sql(4),
        "change_two_years_ago": features.lagged_change_sql(8),
        "typical_change": "median_change",
        "typical_seasonal_change": features.median_sql(
            [
                features.lagged_change_sql(4),
                features.lagged_change_sql(8),
                "median_change",
            ]
        ),
        "way_to_recent_level": f"{features.median_sql(history.lag_column_names(3))} - previous_value",
        "way_to_usual_level": f"{features.median_sql(history.lag_column_names(12))} - previous_value",
    }
    scaled = {name: f"({sql}) / scale" for name, sql in predictors.items()}
    weights = {
        "rough": "usual_change / scale",
        "unseasonal": f"{features.seasonal_mae_sql()} / usual_change",
    }
    stats_df = (
        history.with_scale_factors(quarters, 12)
        .withColumns(
            {
                "previous_value": col(history.lag_column_name(1)),
                "scale": history.trailing_stddev(12),
                "median_change": expr(features.median_sql(features.past_changes_sql())),
                "usual_change": expr(features.mean_abs_change_sql()),
            }
        )
        .withColumn("moves", (col("scale") > SPREAD_EPSILON) & is_finite("scale"))
    )
    feature_exprs = (
        f"float(IF(moves, {sql}, 0D)) AS {name}"
        for name, sql in (scaled | weights).items()
    )
    return stats_df.selectExpr(
        *OBSERVATION_KEY, "value", "previous_value", "scale", "moves", *feature_exprs
    ), list(predictors)
