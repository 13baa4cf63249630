"""Specs for the warehouse tables shared by several jobs."""

from hoopworth.schemas import LEAGUE_SEASON_KEYS, PAGE_KEYS
from hoopworth.sources.pages import PARSED_PAGE_SCHEMA
from hoopworth.sources.warehouse import TableSpec

ADVANCED_STATS = TableSpec(
    "advanced_stats",
    "league_id bigint, season int, player string, player_id string, bpm double, vorp double, per double, ws double",
    slice_keys=LEAGUE_SEASON_KEYS,
    required="player",
    by_season=True,
    sorted_by=("player",),
)
SALARIES = TableSpec(
    "salaries",
    "league_id bigint, season int, player string, salary double",
    slice_keys=LEAGUE_SEASON_KEYS,
    required="player",
    by_season=True,
)
MINUTES = TableSpec(
    "minutes",
    "league_id bigint, season int, player_name string, min double",
    slice_keys=LEAGUE_SEASON_KEYS,
    required="player_name",
    by_season=True,
)
BOX_STATS = TableSpec(
    "box_stats",
    """league_id bigint, season int, mode string, player string, min double, pts double, reb double, ast double,
    fg3_pct double, fg2_pct double, ft_pct double""",
    slice_keys=(*LEAGUE_SEASON_KEYS, "mode"),
    required="player",
    by_season=True,
    sorted_by=("player",),
)
PLAYER_METRICS = TableSpec(
    "player_metrics",
    """league_id bigint, season int, player string, player_id string, salary double, min double, vorp double,
    bpm double, per double, ws double, vorp_per_dollar double, ws_per_dollar double,
    vorp_per_dollar_rank int, ws_per_dollar_rank int, overall_value_rank int""",
    slice_keys=LEAGUE_SEASON_KEYS,
    required="player",
    by_season=True,
    sorted_by=("player",),
)
UNMATCHED_NAMES = TableSpec(
    "unmatched_names",
    "league_id bigint, season int, missing_from string, n_unmatched bigint, first_keys array<string>",
    slice_keys=LEAGUE_SEASON_KEYS,
)
QUARANTINED_PAGES = TableSpec(
    "quarantined_pages",
    "page_id bigint, league_id bigint, season int, kind string, url string, fetched_at timestamp, status string",
    slice_keys=("page_id",),
)

# Source tables for the ranking.
SOURCE_TABLES = (ADVANCED_STATS, SALARIES, MINUTES)

# Maps each loaded table to the input table that provides its initial rows.
STORED_INPUT_NAMES = {
    ADVANCED_STATS: "stored_advanced",
    SALARIES: "stored_salaries",
    MINUTES: "stored_minutes",
    BOX_STATS: "stored_box",
}


def make_current_pages_spec(name: str) -> TableSpec:
    """Return the spec of a table that caches the latest parsed page per page key, to avoid reparsing HTML."""
    return TableSpec(name, PARSED_PAGE_SCHEMA, slice_keys=PAGE_KEYS, by_season=True)
