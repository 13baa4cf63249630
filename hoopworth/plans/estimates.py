"""Approximate cross-league queries using mergeable sketches and blocked nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from hoopworth.functions.numbers import is_finite
from hoopworth.operators.neighbours import find_nearest_neighbours
from hoopworth.operators.profiles import (
    PROFILE_FEATURES,
    fit_scaling,
    build_style_profiles,
)
from hoopworth.operators.relational import broadcast_if_small, union_all
from hoopworth.plans.metrics import read_ranked_players
from hoopworth.schemas import PLAYER_KEYS
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.sources.inputs import has_input, read_input
from hoopworth.sources.stored import read_stored_table_with_ids, read_stored_table
from hoopworth.sources.tables import ADVANCED_STATS, BOX_STATS, SALARIES

SALARY_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The quantile sketch's rank error is at most 1 / QUANTILE_ACCURACY, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000
# Log2 of the HyperLogLog bucket count, giving a standard error of 0.4%.
SKETCH_LOG_BUCKETS = 16
# Binary search depth. Percentiles are resolved to 2 ** _SEARCH_DEPTH buckets.
_SEARCH_DEPTH = 8


def approx_salary_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate six quantiles of each season's positive salaries across all leagues."""
    salaries_df = read_stored_table(spark, data_dir, warehouse_dir, SALARIES)
    salaries_df = salaries_df.filter(is_finite(col("salary"))).filter("salary > 0")
    quantiles = percentile_approx(
        "salary", [percent / 100 for percent in SALARY_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        salaries_df.groupBy("season")
        .agg(
            count("*").alias("n_salaries"),
            quantiles.alias("salary"),
            lit(list(SALARY_PERCENTILES)).alias("percent"),
        )
        .selectExpr("season", "n_salaries", "inline(arrays_zip(percent, salary))")
        .select("season", "percent", "n_salaries", "salary")
    )


def approx_distinct_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct player count for each season and cumulatively through that season."""
    source_dfs = [read_stored_table(spark, data_dir, warehouse_dir, ADVANCED_STATS)]
    if has_input(spark, data_dir, "raw_advanced"):
        source_dfs.append(read_input(spark, data_dir, "raw_advanced"))
    player_ids_df = union_all(df.select("season", "player_id") for df in source_dfs)
    season_sketches_df = (
        player_ids_df.filter("player_id != ''")
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("player_id", SKETCH_LOG_BUCKETS).alias("sketch"),
        )
    )
    # This unpartitioned window runs in a single task, but only processes one fixed-size sketch per season.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("season"))
    return season_sketches_df.select(
        "season",
        "n_rows",
        hll_sketch_estimate("sketch").alias("players_in_season"),
        hll_sketch_estimate(cumulative_sketch).alias("players_so_far"),
    )


def approx_value_percentile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each player's season percentile for win shares per dollar across all leagues, within half a point."""
    n_buckets = 2**_SEARCH_DEPTH
    players_df = materialize(
        read_ranked_players(spark, data_dir, warehouse_dir).rows.select(
            *PLAYER_KEYS, "ws_per_dollar"
        )
    )
    probabilities_sql = ", ".join(
        f"{bucket / n_buckets}D" for bucket in range(1, n_buckets)
    )
    cut_points_df = players_df.groupBy("season").agg(
        expr(
            f"percentile_approx(ws_per_dollar, array({probabilities_sql}), {QUANTILE_ACCURACY}) AS cuts"
        )
    )

    # Binary search for the number of cut points at or below the player's ratio.
    bucketed_df = players_df.join(
        broadcast_if_small(
            *materialize_and_count(cut_points_df), row_bytes=16 * n_buckets
        ),
        "season",
    )
    bucketed_df = bucketed_df.withColumn("passed", lit(0))
    for depth in reversed(range(_SEARCH_DEPTH)):
        stride = 2**depth
        bucketed_df = bucketed_df.withColumn(
            "passed",
            expr(
                f"if(cuts[passed + {stride - 1}] <= ws_per_dollar, passed + {stride}, passed)"
            ),
        )
    return bucketed_df.selectExpr(
        *PLAYER_KEYS,
        "ws_per_dollar",
        f"(passed + 0.5D) * 100 / {n_buckets} AS percentile",
    )


def approx_similar_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Find each per-36 profile's approximate nearest neighbours among other players that season, in any league."""
    profiles_df = build_style_profiles(
        read_stored_table_with_ids(spark, data_dir, warehouse_dir, BOX_STATS)
    )
    scaled_df = profiles_df.select(
        "id", "season", "player", fit_scaling(profiles_df).vector().alias("vector")
    )
    return find_nearest_neighbours(scaled_df, ["season"], len(PROFILE_FEATURES), n)
