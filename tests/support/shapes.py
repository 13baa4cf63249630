"""Output contracts for jobs with a fixed result: the schema and the unique key, if any."""

_FULL_CARD_SCHEMA = (
    "league_id bigint, season int, player string, mode string, headshot_url string, per double, bpm double, "
    "vorp double, ws double, has_stats boolean, min double, pts double, reb double, ast double, fg3_pct double, "
    "fg2_pct double, ft_pct double, salary_label string, vorp_per_dollar double, ws_per_dollar double, "
    "vorp_rank_label string, ws_rank_label string, overall_rank_label string",
    "league_id, season, player, mode",
)
