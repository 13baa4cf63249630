"""Regression model that estimates fair salary from minutes and production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, expr, ln, try_divide

from hoopworth.models.linear import LinearModel
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.plans.metrics import read_paid_players
from hoopworth.schemas import PLAYER_KEYS
from hoopworth.scratch import materialize
from hoopworth.sources.warehouse import Warehouse

MODEL_TABLE = "fair_salary_model"
FEATURES = ("min", "vorp", "ws")


def with_mean_log_salary(players: SkewAwareGroups) -> DataFrame:
    """Add ``pay_level``, the league-season's mean log salary, so one model fits leagues with different pay scales."""
    return players.with_totals(pay_level=avg(ln("salary"))).rows.select(
        *PLAYER_KEYS, "salary", *FEATURES, "pay_level"
    )


def score_salaries(players: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``fair_salary`` and ``pay_ratio`` (above 1 means overpaid). Requires a ``pay_level`` column."""
    fair_salary = exp(col("pay_level") + model.predict()).alias("fair_salary")
    return players.select(*PLAYER_KEYS, "salary", fair_salary).withColumn(
        "pay_ratio", try_divide("salary", "fair_salary")
    )


def fair_salary_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Regress relative log salary on minutes and production across all leagues, and estimate fair salaries."""
    players = materialize(
        with_mean_log_salary(read_paid_players(spark, data_dir, warehouse_dir))
    )
    model = LinearModel.least_squares(
        players.withColumn("premium", expr("ln(salary) - pay_level")),
        FEATURES,
        "premium",
    )
    model.save(Warehouse(spark, warehouse_dir), MODEL_TABLE)
    return score_salaries(players, model)
