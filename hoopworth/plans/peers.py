"""Compare players with peers who play similar minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hoopworth.functions.labels import money_label
from hoopworth.functions.numbers import snap_to_zero
from hoopworth.operators.bands import (
    DEFAULT_DELTA,
    DELTAS,
    with_band_stats,
    find_cheaper_alternatives,
)
from hoopworth.operators.cards import (
    ADVANCED_DIGITS,
    PEER_LABELS,
    group_percentile,
    league_percentile,
    rounded,
    selections_of,
    with_contract_value,
    with_peer_labels,
)
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.peers import build_peer_groups
from hoopworth.operators.ranking import RATIO_COLUMNS
from hoopworth.operators.relational import asc_nulls_last
from hoopworth.operators.standings import (
    LOCAL_RANK_COLUMNS,
    SELECTION_KEY,
    compute_peer_standings,
    with_selected_deltas,
)
from hoopworth.plans.metrics import (
    read_paid_players,
    read_ranked_players,
    read_or_compute_ranking,
)
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.sources.inputs import read_input
from hoopworth.sources.stored import build_equality_filter

_DISPLAY_STATS = ("vorp", "ws", "bpm", "per")


def _validate_deltas(*deltas: int) -> list[int]:
    if not deltas or not set(deltas) <= set(DELTAS):
        raise ValueError(
            f"a band's half-width must be from {DELTAS[0]} to {DELTAS[-1]} minutes, not {list(deltas)}"
        )
    return sorted(set(deltas))


def _with_deltas(ranking: SkewAwareGroups, deltas: Sequence[int]) -> SkewAwareGroups:
    return ranking.with_columns(deltas=lit(_validate_deltas(*deltas)))


def _build_player_selections(
    ranking: SkewAwareGroups, data_dir: str, player: str | None, delta: int
) -> DataFrame:
    if player is None:
        return selections_of(
            read_input(ranking.rows.sparkSession, data_dir, "card_requests")
        )
    return selections_of(
        ranking.rows.filter(col("player") == player).withColumn(
            "delta", lit(*_validate_deltas(delta))
        )
    )


def peer_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delta: int = DEFAULT_DELTA,
) -> DataFrame:
    """Rank each player among peers who play similar minutes, and add group and league percentiles."""
    ranking = read_or_compute_ranking(spark, data_dir, warehouse_dir).with_size(
        "league_size"
    )
    return compute_peer_standings(
        _with_deltas(ranking, [delta]), ["overall_value_rank", "league_size"]
    ).select(
        *PLAYER_KEYS,
        "min",
        "overall_value_rank",
        "group_size",
        *LOCAL_RANK_COLUMNS,
        group_percentile().alias("group_percentile"),
        league_percentile().alias("league_percentile"),
    )


def peer_band_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deltas: Sequence[int] = tuple(DELTAS),
) -> DataFrame:
    """Precompute each player's peer rank for each minutes band width, so a UI slider does not need to run a job."""
    standings = compute_peer_standings(
        _with_deltas(read_or_compute_ranking(spark, data_dir, warehouse_dir), deltas)
    )
    return standings.select(
        *SELECTION_KEY,
        "group_size",
        "local_value_rank",
        group_percentile().alias("group_percentile"),
    )


def peer_card(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    player: str | None = None,
    delta: int = DEFAULT_DELTA,
) -> DataFrame:
    """Return a formatted peer comparison row for each requested player and minutes band.

    If ``player`` is given, it and ``delta`` are used instead of the ``card_requests`` input. If ``league_id``
    or ``season`` is given, only the matching partitions of the ranking are read.
    """
    partition_filter = build_equality_filter(league_id=league_id, season=season)
    ranking = read_or_compute_ranking(
        spark, data_dir, warehouse_dir, partition_filter
    ).with_size("league_size")
    ranking = with_selected_deltas(
        ranking, _build_player_selections(ranking, data_dir, player, delta)
    )
    standings = compute_peer_standings(
        ranking, ["salary", *_DISPLAY_STATS, "overall_value_rank", "league_size"]
    )
    cards = with_peer_labels(
        with_contract_value(rounded(standings, ADVANCED_DIGITS, *_DISPLAY_STATS))
    )
    return cards.select(
        *SELECTION_KEY,
        "min",
        "salary_label",
        *_DISPLAY_STATS,
        *RATIO_COLUMNS,
        *PEER_LABELS,
    )


def peer_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    player: str | None = None,
    delta: int = DEFAULT_DELTA,
) -> DataFrame:
    """Return the full ranked peer group for each requested player and minutes band, flagging the selected player.

    If ``player`` is given, it and ``delta`` are used instead of the ``card_requests`` input. If ``league_id``
    or ``season`` is given, only the matching partitions of the ranking are read.
    """
    ranking = read_or_compute_ranking(
        spark,
        data_dir,
        warehouse_dir,
        build_equality_filter(league_id=league_id, season=season),
    )
    sort_order = asc_nulls_last(
        "local_value_rank", "player", "salary", "min", *_DISPLAY_STATS
    )
    peer_groups = build_peer_groups(
        ranking, _build_player_selections(ranking, data_dir, player, delta), sort_order
    )
    return (
        rounded(peer_groups, ADVANCED_DIGITS, "salary", "min", *_DISPLAY_STATS)
        .withColumn("salary_label", money_label(col("salary")))
        .selectExpr(
            *LEAGUE_SEASON_KEYS,
            "anchor",
            "delta",
            "int(position) AS position",
            "player",
            "player = anchor AS is_selected",
            "min",
            "salary_label",
            *_DISPLAY_STATS,
            *RATIO_COLUMNS,
            "local_value_rank",
        )
    )


def cheaper_better_peers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delta: int = DEFAULT_DELTA,
) -> DataFrame:
    """For each player, find up to three peers with at least as many win shares and a lower salary."""
    return find_cheaper_alternatives(
        read_paid_players(spark, data_dir, warehouse_dir), delta=delta
    )


def peer_salary_gap(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delta: int = DEFAULT_DELTA,
) -> DataFrame:
    """Compare each player's salary and win shares with the median salary and mean win shares of their minutes band."""
    salary_gap = snap_to_zero(expr("salary - median_salary")).alias("salary_gap")
    players = with_band_stats(
        read_ranked_players(spark, data_dir, warehouse_dir), delta
    )
    return players.select(
        *PLAYER_KEYS,
        "min",
        "salary",
        "ws",
        "band_size",
        "median_salary",
        "mean_ws",
        salary_gap,
    )
