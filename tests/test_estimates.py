"""Tests that approximate jobs stay within their error bounds, measured against exact results."""

import math
import random
import statistics

import numpy as np
import pytest

from hoopworth.operators import neighbours
from hoopworth.operators.profiles import PROFILE_FEATURES
from hoopworth.plans import estimates
from hoopworth.plans.reports import best_roster_under_budget
from tests.support.by_hand import (
    LEAGUE_SEASON_KEYS,
    group_rows,
    compute_scaled_profiles,
)
from tests.support.tables import read_rows, collect_rows, run_sql, write_tables


def test_salary_quantiles(spark, data_dir):
    rows_by_season = group_rows(
        (
            row
            for row in read_rows(data_dir, "stored_salaries")
            if (row["salary"] or 0) > 0
        ),
        "season",
    )
    result = collect_rows(estimates.approx_salary_quantiles(spark, data_dir))
    assert (
        len(group_rows(result, "season", "percent"))
        == len(result)
        == 6 * len(rows_by_season)
    )
    for row in result:
        salaries = np.array(
            [stored_row["salary"] for stored_row in rows_by_season[row["season"],]]
        )
        assert row["n_salaries"] == len(salaries)
        pct_below = 100 * np.mean(salaries < row["salary"])
        pct_at_or_below = 100 * np.mean(salaries <= row["salary"])
        assert pct_below - 0.5 <= row["percent"] <= pct_at_or_below + 0.5


def test_distinct_players(spark, data_dir):
    rows = [
        row
        for name in ("raw_advanced", "stored_advanced")
        for row in read_rows(data_dir, name)
        if row["player_id"]
    ]
    result = group_rows(
        collect_rows(estimates.approx_distinct_players(spark, data_dir)), "season"
    )
    cumulative_ids = set()
    for season, season_rows in sorted(group_rows(rows, "season").items()):
        (actual,), season_ids = result.pop(season), {
            row["player_id"] for row in season_rows
        }
        cumulative_ids |= season_ids
        assert actual["n_rows"] == len(season_rows)
        assert abs(actual["players_in_season"] - len(season_ids)) <= 0.02 * len(
            season_ids
        )
        assert abs(actual["players_so_far"] - len(cumulative_ids)) <= 0.02 * len(
            cumulative_ids
        )
    assert not result


def test_value_percentile(spark, data_dir):
    result = collect_rows(estimates.approx_value_percentile(spark, data_dir))
    assert len(result) == run_sql("lead_rows", data_dir).num_rows
    for season_rows in group_rows(result, "season").values():
        ratios, percentiles = np.array(
            sorted((row["ws_per_dollar"], row["percentile"]) for row in season_rows)
        ).T
        assert (
            np.all(np.diff(percentiles) >= 0)
            and not np.diff(percentiles)[np.diff(ratios) == 0].any()
        )
        assert np.all(
            percentiles
            >= 100 * np.searchsorted(ratios, ratios, "left") / len(ratios) - 0.5
        )
        assert np.all(
            percentiles
            <= 100 * np.searchsorted(ratios, ratios, "right") / len(ratios) + 0.5
        )


def similar_players_recall(spark, data_dir):
    profiles, vectors = compute_scaled_profiles(data_dir)
    ids, seasons, players = (
        np.array([row[name] for row in profiles], object)
        for name in ("id", "season", "player")
    )
    seasons, players = (
        np.unique(column, return_inverse=True)[1] for column in (seasons, players)
    )
    index_by_id = {profile_id: idx for idx, profile_id in enumerate(ids)}
    result = group_rows(
        collect_rows(estimates.approx_similar_players(spark, data_dir)), "id"
    )
    hits = []
    for idx, profile_id in enumerate(ids):
        candidate_mask = (seasons == seasons[idx]) & (players != players[idx])
        nearest_distances = np.sort(
            np.linalg.norm(vectors[candidate_mask] - vectors[idx], axis=1)
        )[:5]
        neighbour_rows = sorted(
            result.pop((profile_id,), []),
            key=lambda row: (row["distance"], row["similar_id"]),
        )
        assert [row["position"] for row in neighbour_rows] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert len({row["similar_id"] for row in neighbour_rows}) == len(neighbour_rows)
        for row in neighbour_rows:
            neighbour_idx = index_by_id[row["similar_id"]]
            assert candidate_mask[neighbour_idx]
            assert math.isclose(
                row["distance"],
                math.dist(vectors[idx], vectors[neighbour_idx]),
                abs_tol=1e-9,
            )
            hits.append(row["distance"] <= nearest_distances[-1] + 1e-9)
    assert not result
    return np.mean(hits)


def test_similar_players(spark, data_dir):
    assert similar_players_recall(spark, data_dir) >= 0.95


def make_profile_row(row_id, season, player, features):
    return {
        "id": row_id,
        "league_id": 1,
        "season": season,
        "mode": "per_36",
        "player": player,
        **dict(zip(PROFILE_FEATURES, features)),
    }


def test_similar_players_recall_with_many_blocks_and_duplicates(spark, tmp_path):
    rng = random.Random(4)
    distinct_rows = [
        make_profile_row(row_id, 2026, f"Pat {row_id}", [rng.gauss() for _ in range(5)])
        for row_id in range(4000)
    ]
    duplicate_rows = [
        make_profile_row(row_id, 2026, "Copy", [0.1] * 5)
        for row_id in range(4000, 6000)
    ]
    assert (
        similar_players_recall(
            spark, write_tables(tmp_path, stored_box=distinct_rows + duplicate_rows)
        )
        >= 0.95
    )


def test_similar_players_recall_when_one_player_fills_entire_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = random.Random(5)
    other_rows = [
        make_profile_row(row_id, 2026, f"Pat {row_id}", [rng.gauss() for _ in range(5)])
        for row_id in range(600)
    ]
    skewed_rows = [
        make_profile_row(
            row_id, 2026, "Crowd", [rng.gauss(0.5, 0.001) for _ in range(5)]
        )
        for row_id in range(600, 1400)
    ]
    assert (
        similar_players_recall(
            spark, write_tables(tmp_path, stored_box=other_rows + skewed_rows)
        )
        >= 0.9
    )


@pytest.mark.parametrize("outlier", [[1e6] * 5, [1e6, 0, 0, 0, 0]])
def test_similar_players_recall_with_outlier(spark, tmp_path, outlier):
    rng = random.Random(6)
    rows = [
        make_profile_row(row_id, 2026, f"Pat {row_id}", [rng.gauss() for _ in range(5)])
        for row_id in range(6000)
    ]
    data_dir = write_tables(
        tmp_path, stored_box=[*rows, make_profile_row(6000, 2026, "Wild", outlier)]
    )
    assert similar_players_recall(spark, data_dir) >= 0.93


def test_similar_players_recall_when_every_player_fills_an_entire_block(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    rng = random.Random(7)
    rows = [
        make_profile_row(
            row_id,
            2026,
            f"Crowd {row_id % 3}",
            [rng.gauss(9 * (row_id % 3)) for _ in range(5)],
        )
        for row_id in range(900)
    ]
    assert (
        similar_players_recall(spark, write_tables(tmp_path, stored_box=rows)) >= 0.95
    )


def compute_max_win_shares(candidates, budget):
    """Compute the exact optimum from the Pareto frontier of (cost, win shares) for each roster size."""
    frontiers = [[(0.0, 0.0)]] + [[] for _ in range(10)]
    for row in candidates:
        if (
            sum(
                other["salary"] < row["salary"] and other["ws"] >= row["ws"]
                for other in candidates
            )
            >= 10
        ):
            continue
        for size in range(10, 0, -1):
            extended = [
                (cost + row["salary"], round(ws + row["ws"], 9))
                for cost, ws in frontiers[size - 1]
            ]
            options, frontiers[size] = sorted(frontiers[size] + extended), []
            for cost, ws in options:
                if cost <= budget and (
                    not frontiers[size] or ws > frontiers[size][-1][1]
                ):
                    frontiers[size].append((cost, ws))
    return max(frontier[-1][1] for frontier in frontiers if frontier)


def test_rosters_are_within_budget_and_near_optimal(spark, data_dir):
    lead_rows = run_sql("lead_rows", data_dir).to_pylist()
    candidates_by_league_season = group_rows(
        (row for row in lead_rows if row["salary"] > 0 and row["ws"] > 0),
        *LEAGUE_SEASON_KEYS,
    )
    rosters = collect_rows(best_roster_under_budget(spark, data_dir))
    assert len(rosters) == len(candidates_by_league_season)
    for roster in rosters:
        candidates = candidates_by_league_season[roster["league_id"], roster["season"]]
        selected = [row for row in candidates if row["player"] in roster["players"]]
        assert (
            roster["players"] == sorted(row["player"] for row in selected)
            and 1 <= len(selected) <= 10
        )
        assert roster["budget"] == 10 * statistics.median(
            row["salary"] for row in candidates
        )
        assert (
            roster["total_salary"]
            == math.fsum(row["salary"] for row in selected)
            <= roster["budget"]
        )
        assert (
            roster["total_ws"]
            == math.fsum(row["ws"] for row in selected)
            >= 0.92 * compute_max_win_shares(candidates, roster["budget"])
        )
