"""Input table schemas, and the keys and constants shared by all jobs."""

from collections.abc import Sequence

# Players are cleaned, linked and ranked within one league and season.
LEAGUE_SEASON_KEYS = ("league_id", "season")
PLAYER_KEYS = (*LEAGUE_SEASON_KEYS, "player")
PAGE_KEYS = (*LEAGUE_SEASON_KEYS, "kind", "url")

BOX_MODES = ("per_game", "per_36", "per_100")
HEADER_KEYED_KINDS = ("contracts", *BOX_MODES)
PAGE_KINDS = ("advanced", *HEADER_KEYED_KINDS)
RANKING_KINDS = ("advanced", "contracts", "per_game")

ADVANCED_STAT_COLUMNS = ("bpm", "vorp", "per", "ws")
BOX_STAT_COLUMNS = ("min", "pts", "reb", "ast", "fg3_pct", "fg2_pct", "ft_pct")

# Maps each numeric column of a raw box row to its header on the source page.
BOX_HEADERS = {
    "mp": "MP",
    "fg": "FG",
    "fga": "FGA",
    "fg3": "3P",
    "fg3a": "3PA",
    "fg3_pct": "3P%",
    "ft_pct": "FT%",
    "trb": "TRB",
    "ast": "AST",
    "pts": "PTS",
}

# Player name values that identify repeated header rows and summary rows.
PLAYER_HEADER = "Player"
SUMMARY_ROW_NAME = "League Average"

INPUT_SCHEMAS = {
    "stat_pages": """
        page_id bigint, url string, html string, league_id bigint, season int, kind string,
        fetched_at timestamp""",
    "raw_advanced": """
        row_id bigint, league_id bigint, season int, player string, player_id string, team string,
        bpm string, vorp string, per string, ws string""",
    "raw_contracts": """
        row_id bigint, league_id bigint, season int, player string, team string, salary string""",
    "raw_box": """
        row_id bigint, league_id bigint, season int, mode string, player string, team string,
        mp string, fg string, fga string, fg3 string, fg3a string, fg3_pct string, ft_pct string,
        trb string, ast string, pts string""",
    "stored_advanced": """
        id bigint, league_id bigint, season int, player string, player_id string,
        bpm double, vorp double, per double, ws double, updated_at timestamp""",
    "stored_salaries": """
        id bigint, league_id bigint, season int, player string, salary double, updated_at timestamp""",
    "stored_minutes": """
        id bigint, league_id bigint, season int, player_name string, min double, updated_at timestamp""",
    "stored_box": """
        id bigint, league_id bigint, season int, mode string, player string, min double, pts double,
        reb double, ast double, fg3_pct double, fg2_pct double, ft_pct double, updated_at timestamp""",
    "card_requests": """
        request_id bigint, requested_at timestamp, league_id bigint, season int, player string,
        mode string, delta int""",
    "match_reviews": """
        review_id bigint, league_id bigint, season int, stats_name string, contract_name string,
        same_player boolean""",
}


def validate_modes(modes: Sequence[str]) -> list[str]:
    """Return the distinct box modes in ``modes``. Raise ``ValueError`` if it is empty or contains an unknown mode."""
    if not modes or not set(modes) <= set(BOX_MODES):
        raise ValueError(
            f"modes must be some of {', '.join(BOX_MODES)}, not {list(modes)}"
        )
    return [mode for mode in BOX_MODES if mode in modes]
