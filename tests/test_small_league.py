"""Tests against a small synthetic league with hand-computed expected results."""

import pytest

from hoopworth.catalog import JOBS
from hoopworth.plans.linkage import resolve_ambiguous_links
from hoopworth.plans.metrics import player_metrics
from hoopworth.plans.peers import peer_card, peer_summary, peer_table
from hoopworth.sources.tables import PLAYER_METRICS, UNMATCHED_NAMES
from hoopworth.sources.warehouse import Warehouse
from tests.support.by_hand import LEAGUE_SEASON_KEYS, group_rows
from tests.support.tables import add_file, assert_same_rows, collect_rows, write_tables

SEASON = {"league_id": 1, "season": 2026}
# Fields: name, VORP, win shares, name in the salaries table, salary, minutes.
PLAYERS = [
    ("Ana Petrić", 4.0, 8.0, "Ana Petric", 40e6, 34.0),
    ("Bo Carter Jr.", 2.0, 4.0, "Bo Carter", 20e6, 31.0),
    ("Cy Dunn", 1.0, 3.0, "CY DUNN", 2e6, 16.1),
    ("Di Evans III", -0.5, 0.5, "Di Evans", 5e6, 13.1),
    ("Ed Fox", 1.0, 6.0, "Ed Fox", 10e6, 10.0),
    ("Flo Gray", 0.1, 0.2, "Flo Gray", 1e6, 9.9),
    ("Gus Hale", 0.3, 1.0, None, None, 20.0),
    ("Hal Ives", 0.2, 0.9, "Hal Ives", 3e6, None),
    ("Søren Juhl", 0.7, 2.0, "Soren Juhl", 4e6, 22.0),
]


def write_league(data_dir, players):
    return write_tables(
        data_dir,
        stored_advanced=[
            {**SEASON, "player": name, "player_id": f"p{index}", "vorp": vorp, "ws": ws}
            for index, (name, vorp, ws, *_) in enumerate(players)
        ],
        stored_salaries=[
            {**SEASON, "player": name, "salary": salary}
            for *_, name, salary, _ in players
            if name
        ],
        stored_minutes=[
            {**SEASON, "player_name": name, "min": minutes}
            for name, *_, minutes in players
            if minutes
        ],
    )


@pytest.fixture
def league_dir(tmp_path):
    return write_league(tmp_path / "data", PLAYERS)


def index_by_first_column(df):
    return {key: tuple(values) for key, *values in df.collect()}


def test_ranks_players_and_reports_unmatched_names(spark, league_dir, tmp_path):
    metrics_df = player_metrics(spark, league_dir, str(tmp_path))
    assert index_by_first_column(
        metrics_df.select("player", *metrics_df.columns[-3:])
    ) == {
        "Cy Dunn": (1, 1, 1),
        "Ed Fox": (3, 2, 2),
        "Ana Petrić": (3, 3, 3),
        "Bo Carter Jr.": (3, 3, 3),
        "Di Evans III": (5, 5, 5),
    }
    unmatched_df = Warehouse(spark, str(tmp_path))[UNMATCHED_NAMES].read()
    assert index_by_first_column(
        unmatched_df.select("missing_from", "n_unmatched", "first_keys")
    ) == {
        "salaries": (2, ["gus hale", "sren juhl"]),
        "minutes": (1, ["hal ives"]),
    }


def test_peer_band_membership_is_asymmetric(spark, league_dir):
    summary_df = peer_summary(spark, league_dir)
    assert index_by_first_column(
        summary_df.select(
            "player",
            "league_percentile",
            "group_size",
            "local_value_rank",
            "group_percentile",
        )
    ) == {
        "Cy Dunn": (100.0, 1, 1, 100.0),
        "Ed Fox": (80.0, 1, 1, 100.0),
        "Ana Petrić": (60.0, 2, 1, 100.0),
        "Bo Carter Jr.": (60.0, 2, 1, 100.0),
        "Di Evans III": (20.0, 2, 2, 50.0),
    }


def test_peer_card_and_table_for_selected_player(spark, league_dir):
    (card,) = peer_card(spark, league_dir, player="Di Evans III", delta=4).collect()
    assert card.salary_label == "$5,000,000"
    assert (card.group_rank_label, card.group_percentile_label) == (
        "3 of 3",
        "Top 33.3%",
    )
    peers_df = peer_table(spark, league_dir, player="Di Evans III")
    assert index_by_first_column(
        peers_df.select("position", "player", "is_selected")
    ) == {
        1: ("Cy Dunn", False),
        2: ("Di Evans III", True),
    }


def test_strict_mode_fails_only_for_qualified_players_and_preserves_previous_ranking(
    spark, league_dir, tmp_path
):
    add_file(
        league_dir, "stored_salaries", [{**SEASON, "player": "Flo Gray", "salary": 0.0}]
    )
    assert player_metrics(spark, league_dir, str(tmp_path), strict=True).count() == 5
    add_file(
        league_dir, "stored_salaries", [{**SEASON, "player": "Gus Hale", "salary": 0.0}]
    )
    with pytest.raises(Exception, match="without a value ratio: Gus Hale"):
        player_metrics(spark, league_dir, str(tmp_path), strict=True)
    assert Warehouse(spark, str(tmp_path))[PLAYER_METRICS].read().count() == 5


def test_name_key_collisions_resolve_to_correct_salary_and_minutes(spark, tmp_path):
    colliding_players = [
        ("Bo Vex", 0.1, 0.5, "Bo Vex", 9e6, 12.0),
        ("Bo Vex Jr.", 2.0, 6.0, "BO VEX", 1e6, 30.0),
        ("Cy Dunn", 3.0, 9.0, "Cy Dunn", 30e6, 35.0),
        ("Cy Dunn", 0.2, 1.0, "Cy Dunn", 2e6, 11.0),
        ("Cy Dunn", 0.0, 0.1, "Cy Dunn", 1e6, 3.0),
        ("李明", 1.0, 2.0, "李明", 4e6, 20.0),
        ("王芳", 1.0, 3.0, "张伟", 5e6, 21.0),
    ]
    resolved_df = resolve_ambiguous_links(
        spark, write_league(tmp_path, colliding_players)
    )
    assert resolved_df.count() == 5
    assert index_by_first_column(
        resolved_df.select(
            "player_id", "salary", "min", "salary_match", "minutes_match"
        )
    ) == {
        "p0": (9e6, 12.0, "exact_name", "exact_name"),
        "p1": (1e6, 30.0, "name_key", "exact_name"),
        "p2": (30e6, 35.0, "by_order", "by_order"),
        "p3": (2e6, 11.0, "by_order", "by_order"),
        "p5": (4e6, 20.0, "exact_name", "exact_name"),
    }


def test_resolved_links_have_no_duplicate_players(spark, data_dir):
    resolved_rows = collect_rows(resolve_ambiguous_links(spark, data_dir))
    assert (
        len(group_rows(resolved_rows, *LEAGUE_SEASON_KEYS, "player", "player_id"))
        == len(resolved_rows)
        > 100
    )


def test_large_same_name_group_is_matched_by_order(spark, tmp_path, tiny_group_limit):
    players = [
        ("Bo Vex", 1.0, float(index), "Bo Vex", 1e6 + index, 10.0 + index)
        for index in range(70)
    ]
    resolved_df = resolve_ambiguous_links(
        spark, write_league(tmp_path, players)
    ).select("ws", "salary", "min")
    assert_same_rows(
        resolved_df,
        [
            {"ws": ws, "salary": salary, "min": minutes}
            for _, _, ws, _, salary, minutes in players
        ],
    )


def test_keeps_same_name_players_with_equal_salary_and_minutes_and_deduplicates_by_id(
    spark, tmp_path
):
    same_name_players = [
        ("Bo Vex", 1.0, 2.0, "Bo Vex", 1e6, 20.0),
        ("Bo Vex", 2.0, 3.0, "Bo Vex", 1e6, 20.0),
    ]
    data_dir = write_league(
        tmp_path, [*same_name_players, ("Ed Fox", 1.0, 6.0, "Ed Fox", 3e6, 30.0)]
    )
    add_file(
        data_dir,
        "stored_advanced",
        [{**SEASON, "player": "Ed Fox Jr.", "player_id": "p2", "vorp": 1, "ws": 5}],
    )
    for name in ("Ed Fox", "Ed Fox Jr."):
        add_file(
            data_dir, "stored_salaries", [{**SEASON, "player": name, "salary": 3e6}]
        )
        add_file(
            data_dir, "stored_minutes", [{**SEASON, "player_name": name, "min": 30.0}]
        )
    resolved_df = resolve_ambiguous_links(spark, data_dir).select(
        "player_id", "salary", "min", "salary_match"
    )
    assert sorted(resolved_df.collect()) == [
        ("p0", 1e6, 20.0, "by_order"),
        ("p1", 1e6, 20.0, "by_order"),
        ("p2", 3e6, 30.0, "exact_name"),
    ]


# Hand-computed from PLAYERS. Each case is (job name, job options, selected columns, all expected rows).
HAND_COMPUTED_CASES = [
    (
        "contract_card",
        {"league_id": 1, "season": 2026, "player": "Ed Fox"},
        "salary_label vorp_per_dollar ws_per_dollar vorp_rank_label ws_rank_label overall_rank_label",
        [("$10,000,000", 1e-7, 6e-7, "3 of 5", "2 of 5", "2 of 5")],
    ),
    ("contract_card", {"season": 2025}, "player", []),
    ("advanced_card", {"player": "Di Evans III"}, "vorp ws bpm", [(-0.5, 0.5, None)]),
    (
        "box_card",
        {"player": "Cy Dunn"},
        "mode has_stats",
        [("per_100", False), ("per_36", False), ("per_game", False)],
    ),
    (
        "leaderboard",
        {},
        "position player league_percentile",
        [
            (1, "Cy Dunn", 100),
            (2, "Ed Fox", 80),
            (3, "Ana Petrić", 60),
            (4, "Bo Carter Jr.", 60),
        ]
        + [(5, "Di Evans III", 20)],
    ),
    (
        "player_directory",
        {},
        "position player",
        [
            (1, "Ana Petrić"),
            (2, "Bo Carter Jr."),
            (3, "Cy Dunn"),
            (4, "Di Evans III"),
            (5, "Ed Fox"),
        ],
    ),
    ("linkage_funnel", {}, "with_salary with_minutes qualified ranked", [(7, 6, 5, 5)]),
    (
        "unlinked_payroll",
        {},
        "outcome n_contracts payroll",
        [
            ("no_minutes", 1, 3e6),
            ("no_stats", 1, 4e6),
            ("not_qualified", 1, 1e6),
            ("ranked", 5, 77e6),
        ],
    ),
    (
        "unmatched_name_suggestions",
        {},
        "name_key suggested_key distance",
        [("gus hale", None, None), ("sren juhl", "soren juhl", 1)],
    ),
    (
        "cheaper_better_peers",
        {},
        "player position alternative saving",
        [("Di Evans III", 1, "Cy Dunn", 3e6)],
    ),
    (
        "peer_salary_gap",
        {},
        "min band_size median_salary mean_ws salary_gap",
        [
            (10, 1, 10e6, 6, 0),
            (13.1, 2, 3.5e6, 1.75, 1.5e6),
            (16.1, 1, 2e6, 3, 0),
            (31, 2, 30e6, 6, -10e6),
        ]
        + [(34, 2, 30e6, 6, 10e6)],
    ),
]


@pytest.mark.parametrize(
    ("name", "options", "columns", "rows"),
    HAND_COMPUTED_CASES,
    ids=[case[0] for case in HAND_COMPUTED_CASES],
)
def test_job_matches_hand_computed_results(
    spark, league_dir, name, options, columns, rows
):
    assert (
        sorted(
            JOBS[name](spark, league_dir, **options).select(*columns.split()).collect()
        )
        == rows
    )
