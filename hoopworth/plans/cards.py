"""Batch jobs that compute the dashboard's data for all players or all requests at once.

Passing ``league_id`` or ``season`` limits the data a job reads. ``player`` must be an exact display name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopworth.functions.labels import HEADSHOT_TEMPLATE, headshot_url
from hoopworth.operators.cards import (
    ADVANCED_LINE,
    PEER_LABELS,
    RANK_LABELS,
    answer_requests,
    box_cards,
    check_requests,
    league_percentile,
    selections_of,
    with_advanced_line,
    with_contract_value,
    with_peer_labels,
    with_rank_labels,
)
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.ranking import LEAGUE_RANK_COLUMNS, RATIO_COLUMNS, lead_rows
from hoopworth.operators.relational import asc_nulls_last
from hoopworth.operators.standings import (
    SELECTION_KEY,
    compute_peer_standings,
    with_selected_deltas,
)
from hoopworth.plans.metrics import (
    read_ranked_player_names,
    read_ranked_players,
    read_or_compute_ranking,
)
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.sources.inputs import read_input
from hoopworth.sources.stored import build_equality_filter, stored_box
from hoopworth.sources.warehouse import TableSpec, Warehouse

_REQUEST_SCHEMA = """
    request_id bigint, requested_at timestamp, league_id bigint, season int, player string,
    mode string, delta int, status string"""
QUARANTINED_REQUESTS = TableSpec("quarantined_requests", _REQUEST_SCHEMA)
CARD_ANSWERS = TableSpec(
    "card_answers",
    f"""{_REQUEST_SCHEMA}, headshot_url string, has_stats boolean, pts double, reb double, ast double,
    salary_label string, overall_rank_label string, group_rank_label string, group_percentile_label string,
    league_percentile_label string""",
)


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
) -> DataFrame:
    """Return each league-season's contracts with their position by contract value and their league percentile."""
    order_by = asc_nulls_last(
        "overall_value_rank", "player", "salary", "min", "player_id"
    )
    ranking = read_or_compute_ranking(
        spark,
        data_dir,
        warehouse_dir,
        build_equality_filter(league_id=league_id, season=season),
    )
    ranked_df = (
        ranking.with_size("league_size").with_position("position", order_by).rows
    )
    return ranked_df.selectExpr(
        *LEAGUE_SEASON_KEYS,
        "int(position) AS position",
        "player",
        "player_id",
        "salary",
        "min",
        "overall_value_rank",
        "league_size",
    ).withColumn("league_percentile", league_percentile())


def player_directory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
) -> DataFrame:
    """List the selectable players in each league-season, numbered by name in code-point order."""
    scope_filter = build_equality_filter(league_id=league_id, season=season)
    player_names = SkewAwareGroups.of(
        read_ranked_player_names(spark, data_dir, warehouse_dir, scope_filter),
        LEAGUE_SEASON_KEYS,
    )
    return player_names.with_position("position", ["player"]).rows.selectExpr(
        *PLAYER_KEYS, "int(position) AS position"
    )


def box_card(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    player: str | None = None,
) -> DataFrame:
    """Return each ranked player's box score statistics in all three modes, flagging any that are missing."""
    scope_filter = build_equality_filter(league_id=league_id, season=season)
    player_filter = build_equality_filter(player=player)
    names_df = read_ranked_player_names(spark, data_dir, warehouse_dir, scope_filter)
    box_stats_df = stored_box(spark, data_dir, warehouse_dir, scope_filter)
    return box_cards(names_df.filter(player_filter), box_stats_df.filter(player_filter))


def advanced_card(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    player: str | None = None,
    headshot_template: str = HEADSHOT_TEMPLATE,
) -> DataFrame:
    """Return each ranked player's advanced statistics and headshot URL."""
    players_df = read_ranked_players(
        spark,
        data_dir,
        warehouse_dir,
        build_equality_filter(league_id=league_id, season=season),
    ).rows
    return with_advanced_line(
        players_df.filter(build_equality_filter(player=player)), headshot_template
    ).select(*PLAYER_KEYS, *ADVANCED_LINE)


def contract_card(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    league_id: int | None = None,
    season: int | None = None,
    player: str | None = None,
) -> DataFrame:
    """Return each ranked player's salary, production per dollar and three league ranks."""
    ranking = read_or_compute_ranking(
        spark,
        data_dir,
        warehouse_dir,
        build_equality_filter(league_id=league_id, season=season),
    )
    players_df = (
        ranking.with_size("league_size")
        .map(lambda df: lead_rows(df.filter(build_equality_filter(player=player))))
        .rows
    )
    return with_rank_labels(with_contract_value(players_df)).select(
        *PLAYER_KEYS, "salary_label", *RATIO_COLUMNS, *RANK_LABELS
    )


def answer_card_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    headshot_template: str = HEADSHOT_TEMPLATE,
) -> DataFrame:
    """Validate all dashboard requests, answer them with data from every card, and quarantine the rejected ones.

    Cards are built once per distinct selection, regardless of how often a player is requested.
    """
    requests_df = read_input(spark, data_dir, "card_requests")
    ranking = with_selected_deltas(
        read_or_compute_ranking(spark, data_dir, warehouse_dir).with_size(
            "league_size"
        ),
        selections_of(requests_df),
    )
    standings_df = compute_peer_standings(
        ranking, ["player_id", "salary", *LEAGUE_RANK_COLUMNS, "league_size"]
    )
    labelled_df = with_peer_labels(
        with_rank_labels(with_contract_value(standings_df))
    ).select(
        *SELECTION_KEY,
        headshot_url(col("player_id"), headshot_template).alias("headshot_url"),
        "salary_label",
        "overall_rank_label",
        *PEER_LABELS,
    )
    cards_df = box_cards(labelled_df, stored_box(spark, data_dir, warehouse_dir))

    warehouse = Warehouse(spark, warehouse_dir)
    warehouse[CARD_ANSWERS].overwrite(
        answer_requests(check_requests(requests_df.distinct()), cards_df)
    )
    answers_df = warehouse[CARD_ANSWERS].read()
    warehouse[QUARANTINED_REQUESTS].overwrite(answers_df.filter("status != 'ok'"))
    return answers_df.drop("requested_at", *PLAYER_KEYS, "updated_at")
