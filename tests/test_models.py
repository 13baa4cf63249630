"""Test models against held-out rows or an exact fit, and check that they can be reloaded for scoring."""

import random

import numpy as np
import pytest

from hoopworth.models import archetypes, fair_salary, forecast, name_matching
from hoopworth.models.linear import LinearModel, load_named_values
from hoopworth.operators.profiles import (
    PROFILE_FEATURES,
    fit_scaling,
    build_style_profiles,
)
from hoopworth.sources.inputs import read_input
from hoopworth.sources.warehouse import Warehouse
from tests.support import by_hand
from tests.support.by_hand import LEAGUE_SEASON_KEYS, group_rows, select_fields
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_fair_salaries_match_exact_least_squares_fit(spark, data_dir, warehouse):
    players = [
        row for row in run_sql("lead_rows", data_dir).to_pylist() if row["salary"] > 0
    ]
    mean_log_salaries = {
        key: np.mean([np.log(row["salary"]) for row in rows])
        for key, rows in group_rows(players, *LEAGUE_SEASON_KEYS).items()
    }
    offsets = np.array(
        [mean_log_salaries[row["league_id"], row["season"]] for row in players]
    )
    design = np.array([[1, row["min"], row["vorp"], row["ws"]] for row in players])
    scales = np.abs(design).max(axis=0)
    weights = (
        np.linalg.lstsq(
            design / scales, np.log([row["salary"] for row in players]) - offsets
        )[0]
        / scales
    )
    expected = [
        select_fields(row, *LEAGUE_SEASON_KEYS, "player", "salary")
        | {"fair_salary": predicted, "pay_ratio": row["salary"] / predicted}
        for row, predicted in zip(players, np.exp(offsets + design @ weights).tolist())
    ]
    assert_same_rows(
        fair_salary.fair_salary_model(spark, data_dir, warehouse.location), expected
    )
    saved_model = LinearModel.load(warehouse, fair_salary.MODEL_TABLE)
    assert [
        saved_model.intercept,
        *map(saved_model.weights.get, fair_salary.FEATURES),
    ] == pytest.approx(weights)


def test_least_squares_with_constant_and_duplicate_features(spark):
    df = spark.range(5).selectExpr(
        "double(id) AS a", "double(id) AS b", "0.1D AS constant", "1 + 4D * id AS y"
    )
    model = LinearModel.least_squares(df, ["a", "b", "constant"], "y")
    assert (model.intercept, model.weights) == (
        pytest.approx(1),
        pytest.approx({"a": 2, "b": 2, "constant": 0}),
    )


def squared_distances_to_centroids(vectors, labels):
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def test_archetype_cost_is_close_to_best_kmeans_restart(spark, data_dir, warehouse):
    profiles, vectors = by_hand.compute_scaled_profiles(data_dir)
    result = collect_rows(
        archetypes.player_archetypes(spark, data_dir, warehouse.location)
    )
    archetype_by_id = {row["id"]: row["archetype"] for row in result}
    labels = np.array([archetype_by_id[row["id"]] for row in profiles])
    assert len(result) == len(profiles) and set(labels) == set(range(5))
    squared_distances = squared_distances_to_centroids(vectors, labels)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.97

    costs = []
    for seed in range(8):
        trial_labels = np.random.default_rng(seed).integers(5, size=len(vectors))
        for _ in range(25):
            trial_labels = squared_distances_to_centroids(vectors, trial_labels).argmin(
                axis=1
            )
        costs.append(
            squared_distances_to_centroids(vectors, trial_labels).min(axis=1).sum()
        )
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(costs)

    rescored_df = archetypes.ArchetypeModel.load(warehouse).assign(
        build_style_profiles(read_input(spark, data_dir, "stored_box"))
    )
    assert dict(rescored_df.select("id", "archetype").collect()) == archetype_by_id


def test_five_distinct_profiles_produce_five_archetypes(spark, tmp_path):
    points = [1.0] * 300 + [2.0, 3.0, 3.5, 50.0]
    rows = [
        {
            "id": row_id,
            "mode": "per_36",
            "player": "Pat",
            **dict.fromkeys(PROFILE_FEATURES, 0.5),
            "pts": pts,
        }
        for row_id, pts in enumerate(points)
    ]
    result_df = archetypes.player_archetypes(
        spark, write_tables(tmp_path, stored_box=rows)
    )
    assert sorted(
        map(len, group_rows(collect_rows(result_df), "archetype").values())
    ) == [1, 1, 1, 1, 300]


def test_archetypes_converge_with_an_outlier(spark, tmp_path):
    feature_vectors = [
        *np.random.default_rng(0).normal(size=(6000, 5)).tolist(),
        [1e6] * 5,
    ]
    rows = [
        {
            "id": row_id,
            "mode": "per_36",
            "player": "Pat",
            **dict(zip(PROFILE_FEATURES, vector)),
        }
        for row_id, vector in enumerate(feature_vectors)
    ]
    data_dir = write_tables(tmp_path, stored_box=rows)
    labels = np.array(
        [
            row.archetype
            for row in sorted(archetypes.player_archetypes(spark, data_dir).collect())
        ]
    )
    squared_distances = squared_distances_to_centroids(
        by_hand.compute_scaled_profiles(data_dir)[1], labels
    )
    assert (
        set(labels) == set(range(5))
        and np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    )


def test_scaling_handles_values_that_overflow_when_squared(spark):
    profiles_df = spark.range(2).selectExpr(
        *(f"(2 * id - 1) * 1e308 AS {name}" for name in PROFILE_FEATURES)
    )
    assert fit_scaling(profiles_df).spreads == pytest.approx([1e308] * 5)


def generate_careers(last_season_shift=0.0):
    """Generate synthetic player seasons where box plus/minus is a fixed per-player talent plus noise."""
    rng = random.Random(6)
    talents = [rng.gauss(0, 2) for _ in range(400)]
    return [
        {
            "id": 0,
            "league_id": 1,
            "season": season,
            "player": "Pat",
            "player_id": f"p{index}",
        }
        | {"bpm": talent + rng.gauss(0, 1.5) + last_season_shift * (season == 2026)}
        for index, talent in enumerate(talents)
        for season in range(2021, 2027)
    ]


def test_forecast_beats_naive_baseline_without_leaking_latest_season(
    spark, tmp_path, warehouse
):
    result_df = forecast.next_season_bpm_forecast(
        spark,
        write_tables(tmp_path / "a", stored_advanced=generate_careers()),
        warehouse.location,
    )
    test_rows = [row for row in collect_rows(result_df) if row["next_bpm"] is not None]
    model_rmse, repeat_rmse = (
        np.sqrt(np.mean([(row[name] - row["next_bpm"]) ** 2 for row in test_rows]))
        for name in ("predicted_bpm", "bpm")
    )
    assert result_df.count() == 800 and model_rmse < 0.9 * repeat_rmse
    metrics = load_named_values(warehouse, forecast.EVALUATION_TABLE)
    assert metrics == pytest.approx(
        {"test_rows": 400, "model_rmse": model_rmse, "repeat_rmse": repeat_rmse}
    )

    shifted_df = forecast.next_season_bpm_forecast(
        spark, write_tables(tmp_path / "b", stored_advanced=generate_careers(5.0))
    )
    assert_same_rows(
        shifted_df.filter("season = 2025").select("player_id", "predicted_bpm"),
        [select_fields(row, "player_id", "predicted_bpm") for row in test_rows],
    )


def test_forecast_is_robust_to_scale_and_outliers(spark, tmp_path, warehouse):
    rows = [row | {"bpm": 1000 * row["bpm"]} for row in generate_careers()]
    for row, outlier in zip(rows[1:40:6] + rows[3:40:6], [1e9, -1e308, 1e308] * 4):
        row["bpm"] = outlier
    forecast.next_season_bpm_forecast(
        spark, write_tables(tmp_path / "data", stored_advanced=rows), warehouse.location
    )
    metrics = load_named_values(warehouse, forecast.EVALUATION_TABLE)
    assert metrics["model_rmse"] < 0.95 * metrics["repeat_rmse"]


def test_forecast_falls_back_to_naive_baseline_without_training_data(spark, tmp_path):
    two_seasons_dir = write_tables(
        tmp_path,
        stored_advanced=[row for row in generate_careers() if row["season"] >= 2025],
    )
    assert all(
        row["predicted_bpm"] == row["bpm"]
        for row in collect_rows(
            forecast.next_season_bpm_forecast(spark, two_seasons_dir)
        )
    )


def test_forecast_is_finite_on_edge_case_data(spark, odd_dir):
    result = collect_rows(forecast.next_season_bpm_forecast(spark, odd_dir))
    assert len(group_rows(result, "player_id", "season")) == len(result)
    assert np.isfinite([row["predicted_bpm"] for row in result]).all()


def test_forecast_beats_naive_baseline_on_sample_data(
    spark, medium_sample_dir, warehouse
):
    forecast.next_season_bpm_forecast(spark, medium_sample_dir, warehouse.location)
    metrics = load_named_values(warehouse, forecast.EVALUATION_TABLE)
    assert metrics["model_rmse"] <= 0.97 * metrics["repeat_rmse"]


def test_name_matching_beats_exact_key_baseline(spark, medium_sample_dir, warehouse):
    reviews_by_id = {
        row["review_id"]: row for row in read_rows(medium_sample_dir, "match_reviews")
    }
    result = [
        row | reviews_by_id[row["review_id"]]
        for row in collect_rows(
            name_matching.name_match_model(spark, medium_sample_dir, warehouse.location)
        )
    ]
    test_rows = [row for row in result if row["split"] == "test"]
    accuracy = np.mean(
        [row["predicted_same"] == row["same_player"] for row in test_rows]
    )
    baseline_accuracy = np.mean(
        [
            (
                by_hand.name_key(row["stats_name"])
                == by_hand.name_key(row["contract_name"])
            )
            == row["same_player"]
            for row in test_rows
        ]
    )
    assert len(result) == len(reviews_by_id) and accuracy >= baseline_accuracy + 0.05
    metrics = load_named_values(warehouse, name_matching.EVALUATION_TABLE)
    assert metrics == pytest.approx(
        {
            "test_rows": len(test_rows),
            "model_accuracy": accuracy,
            "equal_key_accuracy": baseline_accuracy,
        }
    )


def test_name_matching_ignores_test_labels_and_handles_edge_case_names(
    spark, odd_dir, tmp_path
):
    reviews = read_rows(odd_dir, "match_reviews")
    flipped_reviews = [
        row | {"same_player": not row["same_player"]} if row["season"] == 2026 else row
        for row in reviews
    ]
    scores, flipped_scores = (
        dict(
            name_matching.name_match_model(spark, input_dir)
            .select("review_id", "score")
            .collect()
        )
        for input_dir in (
            odd_dir,
            write_tables(tmp_path, match_reviews=flipped_reviews),
        )
    )
    assert scores == pytest.approx(flipped_scores) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        len({scores[row["review_id"]] for row in rows}) == 1
        for rows in group_rows(reviews, "stats_name", "contract_name").values()
    )
