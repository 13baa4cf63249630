"""Registry of jobs that can be run by name."""

from hoopworth.models import archetypes, fair_salary, forecast, name_matching
from hoopworth.plans import (
    cards,
    cleaning,
    database,
    estimates,
    history,
    ingest,
    linkage,
    metrics,
    movement,
    pages,
    peers,
    quality,
    refresh,
    reports,
    snapshots,
    visits,
)
from hoopworth.streaming import loads, monitoring, requests

JOBS = {
    job.__name__: job
    for job in (
        pages.extract_attribute_cells,
        pages.extract_header_cells,
        pages.page_status,
        pages.current_pages,
        pages.header_drift,
        pages.recover_drifted_pages,
        ingest.ingest_advanced_stats,
        ingest.ingest_salaries,
        ingest.ingest_minutes,
        ingest.ingest_box_stats,
        ingest.ingest_all_tables,
        cleaning.clean_advanced_rows,
        cleaning.clean_contract_rows,
        cleaning.clean_box_rows,
        cleaning.clean_minutes_rows,
        cleaning.quarantine_raw_rows,
        snapshots.replace_box_snapshot,
        snapshots.upsert_salaries,
        snapshots.advanced_snapshot_diff,
        quality.cell_coercion_profile,
        quality.stored_snapshot_audit,
        quality.traded_totals_check,
        quality.namesakes_lost_to_totals,
        quality.per_36_consistency,
        metrics.player_metrics,
        metrics.metrics_from_raw_rows,
        metrics.all_time_value_rank,
        metrics.qualification_sweep,
        refresh.daily_refresh,
        refresh.daily_refresh_restart,
        refresh.refresh_rank_moves,
        database.database_transform,
        database.database_refresh_cards,
        database.database_export,
        linkage.name_keys,
        linkage.unmatched_names_report,
        linkage.link_fanout_audit,
        linkage.linkage_funnel,
        linkage.unlinked_payroll,
        linkage.unmatched_name_suggestions,
        linkage.metrics_with_reviewed_matches,
        linkage.resolve_ambiguous_links,
        cards.leaderboard,
        cards.player_directory,
        cards.box_card,
        cards.advanced_card,
        cards.contract_card,
        cards.answer_card_requests,
        visits.selected_player_cards,
        peers.peer_summary,
        peers.peer_band_sweep,
        peers.peer_card,
        peers.peer_table,
        peers.cheaper_better_peers,
        peers.peer_salary_gap,
        reports.season_best_and_worst_contracts,
        reports.box_stat_leaders,
        reports.team_payroll_value,
        reports.payroll_rollup,
        reports.season_rank_moves,
        reports.career_value,
        reports.value_frontier_layers,
        reports.best_roster_under_budget,
        history.salary_history,
        history.daily_rank_backfill,
        history.contract_commitments,
        movement.player_identity_clusters,
        movement.league_strength,
        estimates.approx_salary_quantiles,
        estimates.approx_distinct_players,
        estimates.approx_value_percentile,
        estimates.approx_similar_players,
        archetypes.player_archetypes,
        fair_salary.fair_salary_model,
        forecast.next_season_bpm_forecast,
        name_matching.name_match_model,
        loads.stream_ingest_box_stats,
        loads.stream_refresh_metrics,
        monitoring.stream_unmatched_names,
        monitoring.stream_fetch_health,
        monitoring.stream_page_changes,
        requests.stream_card_requests,
        requests.stream_hourly_player_demand,
    )
}

# Lookups only read published job output, so they need no input directory.
LOOKUPS = {
    lookup.__name__: lookup for lookup in (visits.visit, database.database_cards)
}
