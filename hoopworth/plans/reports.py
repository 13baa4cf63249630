"""Reports on salary and production by season, league, team and career."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from hoopworth.functions.numbers import parse_number, total
from hoopworth.operators.cards import box_cards
from hoopworth.operators.cleaning import (
    is_total_row,
    has_player_name,
    parse_valid_contracts,
)
from hoopworth.operators.frontier import compute_pareto_layers
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import (
    asc_nulls_last,
    first_row_per_key,
    top_n_per_key,
    union_all,
)
from hoopworth.operators.roster import optimize_rosters
from hoopworth.plans.metrics import (
    read_paid_players,
    read_ranked_player_names,
    read_ranked_players,
    read_or_compute_ranking,
)
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS, SUMMARY_ROW_NAME
from hoopworth.scratch import materialize
from hoopworth.sources.inputs import read_input
from hoopworth.sources.stored import stored_box

LEADER_STATS = ("pts", "reb", "ast")
# Playing time tiers, based on minutes per game.
MINUTES_TIER_EXPR = (
    "CASE WHEN min < 20 THEN 'bench' WHEN min < 30 THEN 'rotation' ELSE 'starter' END"
)
# Dollars per win share is not meaningful at or below this many win shares.
MIN_PRICED_WS = 0.001


def season_best_and_worst_contracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 25
) -> DataFrame:
    """Return each season's ``n`` best and worst contracts by win shares per dollar, across all leagues."""
    candidates = read_paid_players(spark, data_dir, warehouse_dir).rows.withColumn(
        "side", explode(lit(["best", "worst"]))
    )
    order = [
        expr("if(side = 'best', -ws_per_dollar, ws_per_dollar)"),
        "league_id",
        "player",
    ]
    top_contracts = top_n_per_key(candidates, ["season", "side"], order, n)
    return top_contracts.select(
        "season",
        "side",
        "position",
        "league_id",
        "player",
        "salary",
        "ws",
        "ws_per_dollar",
    )


def box_stat_leaders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the ranked players who lead in points, rebounds and assists. Ties are included or excluded as a group."""
    cards = box_cards(
        read_ranked_player_names(spark, data_dir, warehouse_dir),
        stored_box(spark, data_dir, warehouse_dir),
    )
    stats = cards.unpivot(
        [*PLAYER_KEYS, "mode"], list(LEADER_STATS), "stat", "stat_value"
    ).filter("stat_value IS NOT NULL")
    keys = [*LEAGUE_SEASON_KEYS, "mode", "stat"]
    order = desc("stat_value")
    # A tie that extends past position 2n has an average rank above n, so later rows can be pruned.
    candidates = top_n_per_key(stats, keys, [order], 2 * n + 1)
    stat_rank = floor(
        avg("position").over(Window.partitionBy(*keys, "stat_value"))
    ).cast("int")
    return candidates.select(
        *keys, "player", "stat_value", stat_rank.alias("stat_rank")
    ).filter(f"stat_rank <= {n:d}")


def team_payroll_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payroll and production by team. Traded players count toward the teams they played for."""
    team_keys = [*LEAGUE_SEASON_KEYS, "team"]
    is_team_player_row = (
        has_player_name()
        & expr(f"player != '{SUMMARY_ROW_NAME}' AND team NOT IN ('', 'TOT')")
        & ~is_total_row()
    )
    contracts = parse_valid_contracts(
        read_input(spark, data_dir, "raw_contracts").filter(is_team_player_row)
    )
    stints = read_input(spark, data_dir, "raw_advanced").filter(is_team_player_row)
    combined = union_all(
        [
            contracts.select(*team_keys, "player", "salary").distinct(),
            stints.select(
                *team_keys,
                "row_id",
                *(parse_number(col(name)).alias(name) for name in ("ws", "vorp")),
            ),
        ]
    )
    return (
        combined.groupBy(*team_keys)
        .agg(
            count("salary").alias("n_contracts"),
            count("row_id").alias("n_stints"),
            total("salary").alias("payroll"),
            total("ws").alias("ws"),
            total("vorp").alias("vorp"),
        )
        .withColumn("ws_per_dollar", try_divide("ws", "payroll"))
    )


def payroll_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the cost per win share by season, league and playing time tier, with subtotals."""
    return (
        read_ranked_players(spark, data_dir, warehouse_dir)
        .rows.withColumn("tier", expr(MINUTES_TIER_EXPR))
        .groupBy("season", "league_id", "tier")
        .agg(
            count("*").alias("n_players"),
            *(F.sum(name).alias(name) for name in ("salary", "ws", "vorp")),
        )
        .rollup("season", "league_id", "tier")
        .agg(
            expr(
                "array('tier', 'league', 'season', 'total')[bit_count(grouping_id())] AS level"
            ),
            F.sum("n_players").alias("n_players"),
            total("salary").alias("payroll"),
            total("ws").alias("ws"),
            total("vorp").alias("vorp"),
        )
        .select(
            "level", "season", "league_id", "tier", "n_players", "payroll", "ws", "vorp"
        )
        .withColumn(
            "dollars_per_ws",
            when(col("ws") > MIN_PRICED_WS, try_divide("payroll", "ws")),
        )
    )


def _get_best_ranked_rows(ranking: SkewAwareGroups, *tie_breakers: str) -> DataFrame:
    """Return the best-ranked row for each ``player_id`` in each league-season."""
    keys = [*LEAGUE_SEASON_KEYS, "player_id"]
    order = asc_nulls_last("overall_value_rank", "salary", *tie_breakers)
    return first_row_per_key(ranking.rows.filter("player_id != ''"), keys, order)


def season_rank_moves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each player's value rank and salary with the previous season in the same league."""
    career_window = Window.partitionBy("player_id", "league_id").orderBy(
        col("season").cast("bigint")
    )
    previous_season_window = career_window.rangeBetween(-1, -1)
    return (
        _get_best_ranked_rows(
            read_or_compute_ranking(spark, data_dir, warehouse_dir), "player"
        )
        .select(
            *LEAGUE_SEASON_KEYS,
            "player_id",
            "player",
            "salary",
            "overall_value_rank",
            F.max("overall_value_rank")
            .over(previous_season_window)
            .alias("previous_rank"),
            F.max("salary").over(previous_season_window).alias("previous_salary"),
        )
        .withColumn("places_gained", expr("previous_rank - overall_value_rank"))
    )


def career_value(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate each player's salary and production over all qualified seasons and leagues."""
    return (
        _get_best_ranked_rows(
            read_or_compute_ranking(spark, data_dir, warehouse_dir), "vorp", "ws"
        )
        .groupBy("player_id")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count_distinct("season").alias("n_seasons"),
            count_distinct("league_id").alias("n_leagues"),
            total("salary").alias("total_salary"),
            total("vorp").alias("total_vorp"),
            total("ws").alias("total_ws"),
            try_divide(total("ws"), total("salary")).alias("ws_per_dollar"),
            F.min("overall_value_rank").alias("best_rank"),
        )
    )


def value_frontier_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_layers: int = 5,
) -> DataFrame:
    """Return the first ``n_layers`` Pareto layers of contracts, minimizing salary and maximizing win shares."""
    players = read_paid_players(spark, data_dir, warehouse_dir)
    return compute_pareto_layers(
        players.map(lambda df: materialize(df.select(*PLAYER_KEYS, "salary", "ws"))),
        n_layers,
    )


def best_roster_under_budget(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    roster_size: int = 10,
    tolerance: float = 0.08,
) -> DataFrame:
    """Select a roster for each league-season that approximately maximizes win shares within a budget.

    The budget is ``roster_size`` times the median salary of the players with positive win shares.
    """
    players = read_paid_players(spark, data_dir, warehouse_dir)
    candidates = players.map(
        lambda df: df.filter("ws > 0").select(*PLAYER_KEYS, "salary", "ws")
    )
    candidates_with_budget = candidates.with_median("median", "salary").with_columns(
        budget=roster_size * col("median")
    )
    return optimize_rosters(candidates_with_budget, roster_size, tolerance)
