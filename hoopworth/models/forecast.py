"""Forecast next season's box plus/minus (BPM).

Outliers are not dropped. The fit is made robust by an outlier threshold derived from the data (saved as
``reach``): rows are downweighted the further they exceed it, and differences from earlier seasons are
soft-clipped to it. Without usable training data, the model predicts the current season's value.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile_approx, tanh

from hoopworth.functions.numbers import finite_or_null
from hoopworth.models.linear import LinearModel, save_named_values
from hoopworth.plans.movement import read_bpm_seasons, season_offset_window
from hoopworth.scratch import materialize
from hoopworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "bpm_forecast_model"
EVALUATION_TABLE = "bpm_forecast_evaluation"
LOOKBACK_TABLE = "bpm_forecast_reach"
FEATURES = ("bpm", "above_last_season", "above_season_before")


def with_features(seasons: DataFrame, outlier_threshold: float) -> DataFrame:
    """Add the ``next_bpm`` label and features that use only the current and earlier seasons."""

    def clipped_bpm_diff(offset: int) -> Column:
        difference = coalesce(
            col("bpm") - F.max("bpm").over(season_offset_window(offset)), lit(0.0)
        )
        return tanh(difference / outlier_threshold) * outlier_threshold

    next_bpm = F.max("bpm").over(season_offset_window(1)).alias("next_bpm")
    lag_features = (
        clipped_bpm_diff(-lag).alias(name) for lag, name in enumerate(FEATURES[1:], 1)
    )
    return seasons.select("player_id", "season", "bpm", next_bpm, *lag_features)


def predict_bpm(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``predicted_bpm``, falling back to the current ``bpm`` if the prediction is null or not finite."""
    prediction = coalesce(finite_or_null(model.predict()), "bpm")
    return features_df.select(
        "player_id", "season", "bpm", "next_bpm", prediction.alias("predicted_bpm")
    )


def next_season_bpm_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    reach_factor: float = 15.0,
) -> DataFrame:
    """Forecast next-season BPM from each of the last two seasons. The latest season is held out for evaluation.

    The outlier threshold is ``reach_factor`` times the median absolute nonzero BPM.
    """
    seasons = materialize(
        read_bpm_seasons(spark, data_dir, warehouse_dir).select(
            "player_id", "season", "bpm"
        )
    )
    latest_season = seasons.agg(F.max("season")).first()[0] or 0
    median_abs_bpm = (
        seasons.filter(f"season < {latest_season} AND bpm != 0")
        .agg(percentile_approx(F.abs("bpm"), 0.5))
        .first()[0]
    )
    outlier_threshold = reach_factor * (median_abs_bpm or 1.0)
    features_df = materialize(with_features(seasons, outlier_threshold))

    train_df = features_df.filter(
        f"season < {latest_season - 1} AND next_bpm IS NOT NULL"
    )
    damping = F.pow(
        greatest(
            F.abs("bpm") / outlier_threshold,
            F.abs("next_bpm") / outlier_threshold,
            lit(1.0),
        ),
        -2,
    )
    model = LinearModel.damped_least_squares(
        train_df, FEATURES, "next_bpm", damping
    ) or LinearModel(0.0, {"bpm": 1.0})
    forecasts = predict_bpm(features_df.filter(f"season >= {latest_season - 1}"), model)

    metrics = forecasts.selectExpr(
        "double(count(next_bpm)) AS test_rows",
        "sqrt(avg(pow(predicted_bpm - next_bpm, 2))) AS model_rmse",
        "sqrt(avg(pow(bpm - next_bpm, 2))) AS repeat_rmse",
    ).first()
    log.info("box plus/minus forecast: %s", metrics.asDict())
    warehouse = Warehouse(spark, warehouse_dir)
    model.save(warehouse, MODEL_TABLE)
    save_named_values(warehouse, LOOKBACK_TABLE, {"reach": outlier_threshold})
    save_named_values(warehouse, EVALUATION_TABLE, metrics.asDict())
    return forecasts
