"""Test the general-purpose operators against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr

from hoopworth.operators import band_ranks, standings
from hoopworth.operators.components import connected_components
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.multiway import multiway_join
from hoopworth.operators.ranges import range_top_n, range_order_statistics, range_sums
from hoopworth.operators.ranking import (
    PRIMARY_ROW_ORDER,
    LEAGUE_RANK_COLUMNS,
    RATIO_COLUMNS,
    with_value_ranks,
)
from hoopworth.operators.roster import solve_roster_knapsack
from hoopworth.operators.similar_names import fuzzy_match_name_keys
from hoopworth.plans.peers import peer_band_sweep
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.session import GROUP_ROW_LIMIT_KEY
from tests.support.by_hand import group_rows, average_ranks
from tests.support.tables import assert_same_rows, collect_rows, run_sql, write_tables


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_window_operations_on_small_and_large_groups(spark, tiny_group_limit):
    rng = random.Random(1)
    rows = [
        {
            "key": key,
            "id": row_id,
            "value": rng.choice([0.0, -0.0, rng.randint(-20, 20) / 4]),
        }
        for key, size in {"hot": 400, "warm": 61, "full": 60, "single": 1}.items()
        for row_id in range(size)
    ]
    groups = SkewAwareGroups.of(make_df(spark, rows), ["key"])
    assert {row["key"] for row in collect_rows(groups.large)} == {"hot", "warm"}

    result = (
        groups.with_tie_ranks(rank=col("value"))
        .with_position("position", [desc("value"), "id"])
        .with_preceding("record", "max", expr("nullif(value, 0)"), ["id"])
        .with_size("size")
    )
    for group in group_rows(rows, "key").values():
        sorted_rows = sorted(group, key=lambda row: -row["value"])
        for row, rank in zip(group, average_ranks(row["value"] for row in group)):
            preceding_max = max(
                (
                    earlier["value"]
                    for earlier in group[: row["id"]]
                    if earlier["value"]
                ),
                default=None,
            )
            row.update(
                rank=rank,
                position=sorted_rows.index(row) + 1,
                record=preceding_max,
                size=len(group),
            )
    assert_same_rows(result.rows, rows)


def test_duplicate_rows_in_large_group_get_distinct_positions(spark, tiny_group_limit):
    groups = SkewAwareGroups.of(
        spark.range(500).selectExpr("1 AS key", "'same' AS value"), ["key"]
    )
    positions = [
        row["position"]
        for row in collect_rows(groups.with_position("position", ["value"]).rows)
    ]
    assert sorted(positions) == list(range(1, 501))


def test_positions_are_stable_after_shuffle_output_loss(spark, tiny_group_limit):
    groups = SkewAwareGroups.of(
        spark.range(500).selectExpr("1 AS key", "id div 200 AS value", "id"), ["key"]
    )
    numbered_df = groups.with_position("position", ["value"]).rows.repartition(4, "id")
    expected = sorted(numbered_df.collect())

    # Simulate executor loss by unregistering the first map output of each shuffle, as Spark would.
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    tracker = spark_env.mapOutputTracker()
    latest_shuffle_ids = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    )[-4:]
    for shuffle_id in latest_shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
    assert not tracker.findMissingPartitions(latest_shuffle_ids[-1]).get().isEmpty()
    assert sorted(numbered_df.collect()) == expected


def generate_random_leagues(n_leagues):
    """Generate small leagues with many out-of-band rows and varying tie rates. A player's first row is the primary row."""
    rng, rows = random.Random(4), []
    for league_id in range(n_leagues):
        deltas_by_player = {
            name: rng.choice([None, [3], [1, 3, 10]])
            for name in ["", *"abcdefghijk"][: rng.randint(1, 12)]
        }
        spreads = rng.choices([0, 1, 4, 50], k=2)
        for index, name in enumerate(
            rng.choices(list(deltas_by_player), k=rng.randint(1, 45))
        ):
            rows.append(
                dict.fromkeys(PRIMARY_ROW_ORDER, index)
                | {
                    "league_id": league_id,
                    "season": 2026,
                    "player": name,
                    "deltas": deltas_by_player[name],
                }
                | {"min": rng.choice([10.0, 11.5, 13.1, 16.1, 19.1, 30.0])}
                | {
                    ratio: float(rng.randint(-spread, spread))
                    for ratio, spread in zip(RATIO_COLUMNS, spreads)
                }
            )
    return rows


@pytest.fixture
def short_batches(spark, monkeypatch):
    """Lower batch sizes so that blocks span Arrow batches and each block's groups are processed in several chunks."""
    monkeypatch.setattr(band_ranks, "_PAIRS_AT_ONCE", 70)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset(GROUP_ROW_LIMIT_KEY)


@pytest.mark.parametrize(
    ("row_limit", "listed_rows"), [(500_000, 256), (21, 256), (9, 3)]
)
def test_standings_match_brute_force_peer_group_ranks(
    spark, monkeypatch, short_batches, row_limit, listed_rows
):
    rows, expected = generate_random_leagues(200), []
    rows_by_league = group_rows(rows, "league_id")
    for row, *_ in group_rows(rows, *PLAYER_KEYS).values():
        for delta in row["deltas"] or []:
            peer_group = [
                peer
                for peer in rows_by_league[row["league_id"],]
                if peer["player"] == row["player"]
                or row["min"] - delta <= peer["min"] <= row["min"] + delta
            ]
            vorp_ranks, ws_ranks = (
                average_ranks(-peer[ratio] for peer in peer_group)
                for ratio in RATIO_COLUMNS
            )
            player_ranks = [
                ranks[peer_group.index(row)]
                for ranks in (
                    vorp_ranks,
                    ws_ranks,
                    average_ranks(np.add(vorp_ranks, ws_ranks)),
                )
            ]
            standing = {
                name: row[name] for name in (*PLAYER_KEYS, "min", *RATIO_COLUMNS)
            } | dict(zip(standings.LOCAL_RANK_COLUMNS, player_ranks))
            expected.append(standing | {"delta": delta, "group_size": len(peer_group)})
    ranking = with_value_ranks(
        SkewAwareGroups.of(make_df(spark, rows), LEAGUE_SEASON_KEYS),
        [*LEAGUE_RANK_COLUMNS[:2], "unused"],
    )
    monkeypatch.setattr(standings, "_LISTED_ROWS", listed_rows)
    monkeypatch.setattr(standings, "task_count", lambda *_: 8)
    spark.conf.set(GROUP_ROW_LIMIT_KEY, row_limit)
    assert_same_rows(standings.compute_peer_standings(ranking), expected)


def test_splitting_large_league_across_tasks_preserves_ranks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(standings, "_CELLS_PER_TILE", 10_000)
    assert_same_rows(
        peer_band_sweep(spark, odd_dir), run_sql("peer_band_sweep", odd_dir).to_pylist()
    )


def test_peer_groups_are_not_shuffled_when_league_fits_in_one_task(
    spark, odd_dir, capsys
):
    peer_band_sweep(spark, odd_dir).explain()
    plan_after_explode, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode(deltas"
    )
    assert explode_node and "Exchange" not in plan_after_explode


def make_league_tables(names):
    """Build the stored tables for a synthetic league with one row per name."""
    rows = [
        {"id": row_id, "league_id": 1, "season": 2026, "player": name}
        for row_id, name in enumerate(names)
    ]
    return {
        "stored_advanced": [
            row | {"vorp": row["id"] % 3, "ws": row["id"] % 4} for row in rows
        ],
        "stored_salaries": [row | {"salary": 1e6} for row in rows],
        "stored_minutes": [
            row | {"player_name": row["player"], "min": 10 + 2.5 * row["id"]}
            for row in rows
        ],
    }


def test_single_row_player_is_sent_to_python_once_for_all_band_widths(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_on_blocks = standings._on_blocks
    monkeypatch.setattr(
        standings,
        "_on_blocks",
        lambda df, *args: captured_dfs.append(df) or original_on_blocks(df, *args),
    )
    assert (
        peer_band_sweep(
            spark, write_tables(tmp_path, **make_league_tables("abcdefg"))
        ).count()
        == 70
    )
    assert captured_dfs[0].filter("role = 'probe'").count() == 7


def test_sweep_handles_nulls_duplicates_empty_name_and_empty_input(
    spark, tmp_path, empty_dir
):
    tables = make_league_tables(["", *"abcdefg"])
    advanced, salaries, minutes = tables.values()
    advanced[1]["vorp"] = salaries[2]["player"] = minutes[3]["min"] = None
    advanced.append(advanced[4])
    minutes.append(minutes[5] | {"min": minutes[5]["min"] + 4.5})
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        peer_band_sweep(spark, data_dir),
        run_sql("peer_band_sweep", data_dir).to_pylist(),
    )
    assert not peer_band_sweep(spark, empty_dir).collect()


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5))))
def test_run_length_ranks_match_binary_search_ranks(members):
    keys = np.sort(np.array([band_ranks._key(*member) for member in members], np.int64))
    assert (
        band_ranks._compute_doubled_ranks(keys).tolist()
        == band_ranks._doubled(keys, keys).tolist()
    )


@pytest.mark.parametrize("n_columns", [3, 5])
def test_compressed_payloads_round_trip_and_use_under_five_bytes_per_member(n_columns):
    rng, size = np.random.default_rng(5), 10_000
    sort_keys = rng.integers(3_000_000_000, 3_000_160_000, (2, size))
    ranks = [2 * np.sort(keys).searchsorted(keys) + 2 for keys in sort_keys]
    columns = [*sort_keys, *ranks, rng.integers(1, 3, size)][:n_columns]
    offsets = np.array([0, 0, 1, 20, size])
    payloads = band_ranks._pack_payloads(
        columns, offsets[:-1], offsets[1:], compressed=True
    )
    assert payloads.nbytes < 5 * size

    unpacked = band_ranks._unpack_payloads(
        pa.table({"parcel": payloads}), np.arange(4), n_columns, compressed=True
    )
    assert sorted(zip(*unpacked)) == sorted(
        zip(np.repeat(range(4), np.diff(offsets)), *columns)
    )


@pytest.mark.parametrize("hot", ["", "bo vex"])
def test_multiway_join_distributes_skewed_key_across_tasks(spark, hot):
    def make_table(column, *sizes):
        keys = [
            key
            for key, size in zip([hot, "plain", None, "lonely"], sizes)
            for _ in range(size)
        ]
        return make_df(
            spark, [{"key": key, column: index % 2} for index, key in enumerate(keys)]
        )

    joined_df = multiway_join(
        [
            make_table("a", 200, 1, 2, 0),
            make_table("b", 200, 3, 1, 900),
            make_table("c", 100, 2, 1, 900),
        ],
        ["key"],
    )
    # Each task writes its own file, so the file name identifies the task.
    output_df = (
        spark.read.schema(joined_df.schema)
        .parquet(*joined_df.inputFiles())
        .filter("a IS NOT NULL")
    )
    counts = (
        output_df.groupBy(
            "key", "a", "b", "c", col("_metadata.file_name").alias("task")
        )
        .count()
        .collect()
    )
    assert joined_df.count() == 4_000_008
    totals = {
        key: sum(row["count"] for row in rows)
        for (key,), rows in group_rows(counts, "key").items()
    }
    assert totals == {hot: 4_000_000, "plain": 6, None: 2}
    hot_key_counts = group_rows(counts, "key")[hot,]
    assert {
        sum(row["count"] for row in rows)
        for rows in group_rows(hot_key_counts, "a", "b", "c").values()
    } == {500_000}
    assert (
        max(
            sum(row["count"] for row in rows)
            for rows in group_rows(hot_key_counts, "task").values()
        )
        < 1_000_000
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=20), st.randoms())
def test_range_queries_match_brute_force(scores, rng):
    ranges = list(combinations(range(len(scores) + 1), 2))
    starts, stops = np.array(ranges).T
    values = np.array(scores, float)
    costs = rng.sample(range(99), len(scores))
    ranks = np.array([rng.randrange(stop - start) for start, stop in ranges])
    assert range_sums(values, starts, stops).tolist() == [
        sum(scores[start:stop]) for start, stop in ranges
    ]
    expected_order_stats = [
        sorted(scores[start:stop])[rank] for (start, stop), rank in zip(ranges, ranks)
    ]
    assert (
        range_order_statistics(values, starts, stops, ranks).tolist()
        == expected_order_stats
    )

    query_indices, row_indices = range_top_n(
        np.array(costs), values, starts, stops, ranks - 3.0, 3
    )
    for query_index, (start, stop) in enumerate(ranges):
        eligible_rows = [
            row for row in range(start, stop) if scores[row] >= ranks[query_index] - 3
        ]
        assert (
            row_indices[query_indices == query_index].tolist()
            == sorted(eligible_rows, key=costs.__getitem__)[:3]
        )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(2)

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "x"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    candidates = {
        "".join(rng.choices("abc ", k=length))
        for length in (*range(1, 26), 40)
        for _ in range(3)
    }
    probes = {apply_random_edits(text) for text in sorted(candidates) for _ in range(6)}
    expected = [
        {
            "league_id": 1,
            "name_key": probe,
            "candidate": candidate,
            "distance": distance,
        }
        for probe in probes
        for candidate in candidates
        if abs(len(probe) - len(candidate)) <= 2
        and (distance := edit_distance(probe, candidate)) <= 2
    ]
    matches_df = fuzzy_match_name_keys(
        make_df(spark, [{"league_id": 1, "name_key": text} for text in probes]),
        make_df(
            spark,
            [
                {"league_id": league_id, "candidate": text}
                for text in candidates
                for league_id in (1, 2)
            ],
        ),
        ["league_id"],
    )
    assert_same_rows(matches_df, expected)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 700),
    ]
    expected = [{"node": node, "root": 0} for node in range(1, 100)] + [
        {"node": node, "root": 200} for node in (*range(201, 300), 500)
    ]
    assert_same_rows(
        connected_components(
            make_df(spark, [{"node": node, "other": other} for node, other in edges])
        ),
        expected,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(0, 9)), min_size=1, max_size=9
    ).map(sorted),
    st.integers(20, 45),
)
def test_roster_knapsack_maximizes_total_grade_within_budget(players, budget):
    salaries = np.array(players, float)[:, 0]
    grades = np.array(players)[:, 1]
    rosters = (
        list(roster)
        for size in (1, 2, 3)
        for roster in combinations(range(len(players)), size)
    )
    best_total = max(
        grades[roster].sum() for roster in rosters if salaries[roster].sum() <= budget
    )
    selected = solve_roster_knapsack(grades, salaries, budget, 3)
    assert 1 <= len(set(selected)) == len(selected) <= 3
    assert salaries[selected].sum() <= budget and grades[selected].sum() == best_total
