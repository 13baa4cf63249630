"""Test that warehouse loads are atomic, in Parquet directories and in a SQL database."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hoopworth.plans.ingest import ingest_advanced_stats
from hoopworth.plans.snapshots import upsert_salaries
from hoopworth.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from hoopworth.sources import warehouse as warehouse_module
from hoopworth.sources.tables import SALARIES
from hoopworth.sources.warehouse import Warehouse
from tests.support.odd_data import START
from tests.support.tables import collect_rows, write_tables


@pytest.fixture
def salaries(spark):
    def build_salaries_df(*rows):
        values = ", ".join(
            f"({league_id}L, 2026, string({player}), 1D)" for league_id, player in rows
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS t(league_id, season, player, salary)"
        )

    return build_salaries_df


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))[SALARIES]


def collect_player_names(df):
    return sorted(row["player"] for row in collect_rows(df))


def test_slices_are_replaced_not_merged(table, salaries):
    assert not table.exists() and collect_player_names(table.read()) == []
    assert (
        table.overwrite(salaries((1, "'a'"), (1, "'b'"), (2, "'x'"), (3, "'z'"))) == 4
    )
    first_snapshot_df = table.read()
    assert (
        table.replace(salaries((1, "''"), (2, "''")), salaries((1, "'b'"), (1, "'c'")))
        == 2
    )
    assert collect_player_names(table.read()) == ["b", "c", "z"]
    table.append(salaries((1, "'d'")))
    table.upsert(salaries((3, "'y'")))
    assert collect_player_names(table.read()) == ["b", "c", "d", "y"]
    assert table.overwrite(salaries((1, "''")).limit(0)) == 0
    assert collect_player_names(table.read()) == []
    assert collect_player_names(first_snapshot_df) == ["a", "b", "x", "z"]


def test_schema_violation_leaves_existing_rows_unchanged(table, salaries):
    table.overwrite(salaries((1, "'a'")))
    with pytest.raises(Exception, match="salaries.player must not be null"):
        table.upsert(salaries((1, "'b'"), (1, "NULL")).repartition(2))
    with pytest.raises(TypeError, match="salaries.salary must be double, not string"):
        table.upsert(
            salaries((1, "'b'")).selectExpr(
                "league_id", "season", "player", "'$1' AS salary"
            )
        )
    assert collect_player_names(table.read()) == ["a"]


def test_append_is_idempotent_per_run_id(table, salaries):
    for run_id in ("monday", "monday", "tuesday"):
        assert table.append(salaries((1, "'a'")), run_id) == 1
    assert collect_player_names(table.read()) == ["a", "a"]


def test_concurrent_write_conflict_fails_slower_writer(
    spark, tmp_path, table, salaries
):
    slow_writer = Warehouse(
        spark,
        str(tmp_path),
        before_publish=lambda *_: table.append(salaries((1, "'quick'"))),
    )
    with pytest.raises(FileExistsError):
        slow_writer[SALARIES].append(salaries((1, "'slow'")))
    assert collect_player_names(table.read()) == ["quick"]


def test_compaction_merges_small_loads_and_skips_large_load(
    table, salaries, monkeypatch
):
    def get_load_dirs():
        return {
            file.split("/rows/")[0].split("/slices/")[0]
            for file in table.read().inputFiles()
        }

    monkeypatch.setattr(warehouse_module, "MAX_LOADS", 2)
    table.overwrite(salaries((1, "'a'"), (2, "'b'"), (3, "'c'")))
    large_load_dirs = get_load_dirs()
    table.replace(salaries((1, "''"), (2, "''")), salaries((1, "'d'")))
    table.upsert(salaries((1, "'e'")))
    assert collect_player_names(table.read()) == ["c", "e"]
    assert len(get_load_dirs()) == 2 and large_load_dirs < get_load_dirs()
    table.append(salaries((4, "'f'"), (4, "'g'")))
    assert collect_player_names(table.read()) == ["c", "e", "f", "g"]
    assert len(get_load_dirs()) == 1


def test_advanced_stats_are_partitioned_by_season_and_sorted_by_league_and_player(
    spark, odd_dir, tmp_path
):
    ingest_advanced_stats(spark, odd_dir, str(tmp_path))
    files = list(tmp_path.glob("advanced_stats/loads/*/rows/season=*/*.parquet"))
    assert files
    for rows in (pq.ParquetFile(file).read().to_pylist() for file in files):
        sort_keys = [(row["league_id"], row["player"]) for row in rows]
        assert sort_keys == sorted(sort_keys) and all(row["updated_at"] for row in rows)


def test_read_falls_back_to_stored_rows_for_unreplaced_slices(
    table, salaries, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_LOADS", 1)
    stored_df = salaries((1, "'a'"), (2, "'b'"), (3, "'c'"), (4, "'d'")).selectExpr(
        "*", "now() AS updated_at"
    )
    table.replace(salaries((1, "''"), (2, "''")), salaries((1, "'x'")))
    table.upsert(salaries((3, "'y'")))
    assert not table.is_whole() and collect_player_names(table.read()) == ["x", "y"]
    assert collect_player_names(table.read(over=stored_df)) == ["d", "x", "y"]
    assert collect_player_names(
        table.read_slices(salaries((3, "''")).select("league_id", "season"))
    ) == ["y"]


def test_upsert_salaries_sets_updated_at_only_on_changed_rows(spark, tmp_path):
    season = {"league_id": 1, "season": 2026}
    data_dir = write_tables(
        tmp_path / "data",
        stored_salaries=[
            {**season, "player": name, "salary": 1.0, "updated_at": START}
            for name in ("kept", "confirmed", "updated")
        ],
        raw_contracts=[
            {**season, "player": name, "salary": salary}
            for name, salary in {
                "confirmed": "$1",
                "updated": "$2",
                "inserted": "$3",
            }.items()
        ],
    )
    assert all(
        row.player == row.action
        for row in upsert_salaries(spark, data_dir, str(tmp_path)).collect()
    )
    table = Warehouse(spark, str(tmp_path))[SALARIES]
    merged_rows = sorted(collect_rows(table.read()), key=lambda row: row["player"])
    assert [row["player"] for row in merged_rows if row["updated_at"] == START] == [
        "confirmed",
        "kept",
    ]
    upsert_salaries(spark, data_dir, str(tmp_path))
    assert (
        sorted(collect_rows(table.read()), key=lambda row: row["player"]) == merged_rows
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3))
        assert all(
            spark.conf.get(CHECKPOINT_DIR_KEY) in file
            for file in scoped_df.inputFiles()
        )
    assert len(unscoped_df.collect()) == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
