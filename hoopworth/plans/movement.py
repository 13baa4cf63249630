"""Graph computations over player movement between seasons and leagues: identity resolution and league strength."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from hoopworth.functions.numbers import nullify_non_finite, is_finite, snap_to_zero
from hoopworth.operators.components import connected_components
from hoopworth.operators.linkage import JOIN_KEY, with_name_key
from hoopworth.operators.relational import first_row_per_key, skew_aware_join
from hoopworth.scratch import materialize
from hoopworth.sources.stored import read_stored_table_with_ids, read_stored_table
from hoopworth.sources.tables import ADVANCED_STATS

STRENGTH_ITERATIONS = 20
_ITERATIONS_PER_CHECKPOINT = 5


def read_bpm_seasons(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read stored rows with a finite box plus/minus, keeping the lowest id per ``player_id`` and season."""
    stats = read_stored_table_with_ids(spark, data_dir, warehouse_dir, ADVANCED_STATS)
    stats = stats.filter(is_finite(col("bpm"))).filter("player_id != ''")
    return nullify_non_finite(first_row_per_key(stats, ["player_id", "season"], ["id"]))


def season_offset_window(offset: int) -> WindowSpec:
    """Return a window over :func:`read_bpm_seasons` containing only the same player's row ``offset`` seasons later."""
    return (
        Window.partitionBy("player_id")
        .orderBy(col("season").cast("bigint"))
        .rangeBetween(offset, offset)
    )


def player_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster player ids by person, connecting ids that share a name key in consecutive seasons of a league."""
    stats = read_stored_table(spark, data_dir, warehouse_dir, ADVANCED_STATS).filter(
        "player_id != ''"
    )
    keyed_ids = materialize(
        with_name_key(stats).filter("name_key != ''").select(*JOIN_KEY, "player_id")
    )
    # Joining each id only to the minimum id of the adjacent seasons yields the same components as joining all pairs.
    min_ids = keyed_ids.groupBy(*JOIN_KEY).agg(F.min("player_id").alias("other"))
    adjacent_min_ids = min_ids.withColumn(
        "season", explode(expr("array(try_add(season, -1), try_add(season, 1))"))
    )
    edges = skew_aware_join(keyed_ids, adjacent_min_ids, JOIN_KEY).selectExpr(
        "player_id AS node", "other"
    )

    components = connected_components(edges).toDF("player_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    player_ids = (
        stats.select("player_id").distinct().join(components, "player_id", "left")
    )
    clustered = player_ids.withColumn("cluster_id", coalesce("cluster_id", "player_id"))
    return skew_aware_join(clustered, cluster_sizes, ["cluster_id"], "left").fillna(
        1, ["cluster_size"]
    )


def league_strength(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    iterations: int = STRENGTH_ITERATIONS,
) -> DataFrame:
    """Estimate each league's strength from the drop in box plus/minus of players who move into it.

    A league's strength is the mean of the estimates implied by its moves, smoothed with one pseudo-observation
    of zero. Moves are pre-aggregated per league pair, so the iterations never process player-level rows.
    """
    next_season_window = season_offset_window(1)
    moves = read_bpm_seasons(spark, data_dir, warehouse_dir).select(
        col("league_id").alias("old"),
        F.max("league_id").over(next_season_window).alias("new"),
        (col("bpm") - F.max("bpm").over(next_season_window)).alias("drop"),
    )
    league_pairs = materialize(
        moves.filter("old != new")
        .selectExpr(
            "stack(2, new, old, drop, old, new, -drop) AS (league_id, other, edge)"
        )
        .groupBy("league_id", "other")
        .agg(count("*").alias("n_moves"), F.sum("edge").alias("edge"))
    )
    agg_exprs = (
        "sum(n_moves) AS n_moves",
        "sum(n_moves * other_strength + edge) / (sum(n_moves) + 1) AS strength",
    )

    def estimate_strengths(pairs_with_strength: DataFrame) -> DataFrame:
        return pairs_with_strength.groupBy("league_id").agg(*map(expr, agg_exprs))

    strengths = estimate_strengths(league_pairs.withColumn("other_strength", lit(0.0)))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            strengths = materialize(strengths)
        neighbor_strengths = strengths.selectExpr(
            "league_id AS other", "strength AS other_strength"
        )
        strengths = estimate_strengths(
            league_pairs.join(neighbor_strengths.hint("shuffle_hash"), "other")
        )

    leagues = (
        read_stored_table(spark, data_dir, warehouse_dir, ADVANCED_STATS)
        .select("league_id")
        .distinct()
    )
    league_strengths = leagues.join(strengths, "league_id", "left").fillna(0)
    return league_strengths.withColumn("strength", snap_to_zero(col("strength")))
