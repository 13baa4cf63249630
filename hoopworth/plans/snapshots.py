"""Apply an incoming batch of extracted rows to the stored tables, or preview its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from hoopworth.functions.numbers import nullify_non_finite
from hoopworth.operators.relational import (
    broadcast_if_small,
    skew_aware_join,
    union_all,
)
from hoopworth.plans.cleaning import (
    clean_advanced_rows,
    clean_box_rows,
    clean_contract_rows,
)
from hoopworth.plans.ingest import seed_tables
from hoopworth.schemas import ADVANCED_STAT_COLUMNS, LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.sources.inputs import read_input
from hoopworth.sources.tables import BOX_STATS, SALARIES
from hoopworth.sources.warehouse import SLICE_BYTES, Warehouse


def replace_box_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``box_stats`` slices present in the incoming batch, including those with only header rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    seed_tables(warehouse, data_dir, [BOX_STATS])
    raw = read_input(spark, data_dir, "raw_box")
    incoming_slices, n_slices = materialize_and_count(
        raw.select(*BOX_STATS.slice_keys).distinct()
    )
    warehouse[BOX_STATS].replace(incoming_slices, clean_box_rows(spark, data_dir))

    refreshed_slices = broadcast_if_small(
        incoming_slices.withColumn("refreshed", lit(True)), n_slices, SLICE_BYTES
    )
    box_stats = warehouse[BOX_STATS].read().drop("updated_at")
    return skew_aware_join(
        box_stats, refreshed_slices, BOX_STATS.slice_keys, "left"
    ).fillna(False, ["refreshed"])


def upsert_salaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming contracts into ``salaries`` by player, keeping players that are absent from the batch.

    Only the league-seasons present in the batch are rewritten. A player whose salaries are
    unchanged keeps the existing ``updated_at``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seed_tables(warehouse, data_dir, [SALARIES])
    salaries = warehouse[SALARIES]
    incoming = materialize(clean_contract_rows(spark, data_dir))
    stored = skew_aware_join(
        salaries.read(),
        incoming.select(*LEAGUE_SEASON_KEYS).distinct(),
        LEAGUE_SEASON_KEYS,
        "left_semi",
    )
    actions = materialize(_compute_merge_actions(stored, incoming))

    updated_at = expr("if(action = 'confirmed', updated_at, current_timestamp())")
    upserts = incoming.join(actions, list(PLAYER_KEYS)).withColumn(
        "updated_at", updated_at
    )
    salaries.replace(
        incoming,
        union_all([upserts, stored.join(actions, list(PLAYER_KEYS), "left_anti")]),
    )
    result = salaries.read().join(actions, list(PLAYER_KEYS), "left")
    return result.selectExpr(
        *PLAYER_KEYS, "salary", "coalesce(action, 'kept') AS action"
    )


def _compute_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Determine each incoming player's merge action by comparing the two salary sets without collecting them."""
    action_expr = """
        CASE WHEN NOT any(is_stored) THEN 'inserted'
             WHEN every(is_stored AND is_delivered) THEN 'confirmed'
             WHEN any(is_delivered) THEN 'updated' END AS action"""
    max_updated_at = F.max("updated_at").alias("updated_at")
    return (
        union_all(
            [
                stored.withColumn("delivered", lit(False)),
                incoming.withColumn("delivered", lit(True)),
            ]
        )
        .groupBy(*PLAYER_KEYS, "salary")
        .agg(
            expr("any(NOT delivered) AS is_stored"),
            expr("any(delivered) AS is_delivered"),
            max_updated_at,
        )
        .groupBy(*PLAYER_KEYS)
        .agg(expr(action_expr), max_updated_at)
        .filter("action IS NOT NULL")
    )


def advanced_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players that a batch of advanced statistics would add, remove or change in stored league-seasons."""
    stored, raw = (
        read_input(spark, data_dir, name)
        for name in ("stored_advanced", "raw_advanced")
    )
    common_slices = (
        stored.select(*LEAGUE_SEASON_KEYS)
        .distinct()
        .join(raw.select(*LEAGUE_SEASON_KEYS).distinct(), list(LEAGUE_SEASON_KEYS))
    )
    compare_columns = [*PLAYER_KEYS, "player_id", *ADVANCED_STAT_COLUMNS]
    combined = union_all(
        [
            nullify_non_finite(stored).selectExpr(*compare_columns, "true AS old"),
            clean_advanced_rows(spark, data_dir).selectExpr(
                *compare_columns, "true AS new"
            ),
        ]
    )
    agg_exprs = (
        "any(n_old != n_new) AS differs",
        "sum(n_old) AS old_rows",
        "sum(n_new) AS new_rows",
        "max(ws) FILTER (WHERE n_old > 0) AS old_ws",
        "max(ws) FILTER (WHERE n_new > 0) AS new_ws",
    )
    change_expr = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    return (
        skew_aware_join(combined, common_slices, LEAGUE_SEASON_KEYS, "left_semi")
        .groupBy(*compare_columns)
        .agg(count("old").alias("n_old"), count("new").alias("n_new"))
        .groupBy(*PLAYER_KEYS)
        .agg(*map(expr, agg_exprs))
        .filter("differs")
        .selectExpr(
            *PLAYER_KEYS, change_expr, "old_rows", "new_rows", "old_ws", "new_ws"
        )
    )
