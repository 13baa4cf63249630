"""Nightly refresh job, from fetched pages to the published ranking, and a failure recovery simulation."""

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, expr, lit

from hoopworth.operators.linkage import RankingSources, link_contracts
from hoopworth.operators.ranking import rank_contracts
from hoopworth.operators.relational import skew_aware_join, union_all
from hoopworth.plans.ingest import (
    PAGE_KINDS_BY_TABLE,
    load_tables,
    seed_tables_and_parse_pages,
    read_published_load_rows,
    rows_from_pages,
    seed_tables,
    sift_pages,
)
from hoopworth.plans.ledger import IngestState
from hoopworth.plans.metrics import publish_metrics
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS, RANKING_KINDS
from hoopworth.scratch import materialize, scratch_scope
from hoopworth.session import run_in_parallel
from hoopworth.sources.inputs import read_input
from hoopworth.sources.pages import filter_valid_pages
from hoopworth.sources.stored import read_stored_table
from hoopworth.sources.tables import (
    MINUTES,
    PLAYER_METRICS,
    QUARANTINED_PAGES,
    SOURCE_TABLES,
    UNMATCHED_NAMES,
)
from hoopworth.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

REFRESHED_TABLES = (*PAGE_KINDS_BY_TABLE, UNMATCHED_NAMES, PLAYER_METRICS)


class SimulatedFailure(Exception):
    """Raised to abort the first run of the restart simulation."""


def refresh(
    warehouse: Warehouse,
    data_dir: str,
    strict: bool = False,
    recover_drift: bool = False,
) -> dict[str, int]:
    """Run the six loads, then the linkage audit and the ranking. Return the number of rows written per table.

    The refresh is incremental: only new pages are parsed, and only their league-seasons are loaded and ranked.
    If another job has written to the tables or a run was interrupted, all league-seasons are reprocessed; a
    restart skips the parsing and the loads that were already published. ``recover_drift`` compares fetches,
    so it parses all pages.
    """
    with scratch_scope(warehouse.spark):
        if recover_drift:
            row_counts = load_tables(
                warehouse,
                seed_tables_and_parse_pages(warehouse, data_dir, recover_drift),
            )
            row_counts |= _refresh_metrics(warehouse, strict, None)
        else:
            row_counts = _refresh_incrementally(warehouse, data_dir, strict)
    log.info("refreshed %s: %s", warehouse.location, row_counts)
    return row_counts


def _refresh_incrementally(
    warehouse: Warehouse, data_dir: str, strict: bool
) -> dict[str, int]:
    spark = warehouse.spark
    state = IngestState(warehouse, REFRESHED_TABLES, strict=strict)
    fetched_pages = read_input(spark, data_dir, "stat_pages")
    new_pages, n_new_pages = state.unseen(fetched_pages)
    if not n_new_pages and state.is_in_step():
        return {table.name: 0 for table in (*REFRESHED_TABLES, QUARANTINED_PAGES)}

    run_id = state.run_id(new_pages)
    parsed_pages, _ = run_in_parallel(
        spark,
        partial(state.parse, fetched_pages, new_pages, n_new_pages, run_id),
        partial(seed_tables, warehouse, data_dir),
    )
    affected_slices = (
        filter_valid_pages(parsed_pages).select(*LEAGUE_SEASON_KEYS)
        if state.is_in_step()
        else None
    )
    pages = state.current(parsed_pages, affected_slices)
    load_counts = load_tables(warehouse, pages, run_id=run_id)
    metric_counts, _ = run_in_parallel(
        spark,
        partial(_refresh_metrics, warehouse, strict, affected_slices),
        partial(state.keep, pages, new_pages),
    )
    state.close_run()
    return load_counts | metric_counts


def _refresh_metrics(
    warehouse: Warehouse, strict: bool, slices: DataFrame | None
) -> dict[str, int]:
    tables = (warehouse[table] for table in SOURCE_TABLES)
    sources = RankingSources(
        *(
            table.read() if slices is None else table.read_slices(slices)
            for table in tables
        )
    )
    return publish_metrics(warehouse, sources, strict, slices)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
    recover_drift: bool = False,
) -> DataFrame:
    """Load new pages and publish the ranking. This is the entry point for the nightly scheduled job."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(warehouse, data_dir, strict, recover_drift)
    return warehouse[PLAYER_METRICS].read().drop("updated_at")


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fail the nightly job between writing and publishing the minutes table, then restart it.

    Return the row counts visible to readers before the run, at the failure and after the restart.
    """

    def fail_on_minutes_table(table_name: str, _: DataFrame) -> None:
        if table_name == MINUTES.name:
            raise SimulatedFailure

    warehouse = Warehouse(spark, warehouse_dir)
    snapshots: dict[tuple[str, int], DataFrame] = {}

    def capture_snapshots(phase: str) -> None:
        # Published versions are immutable, so one scan covers every phase in which a version was visible.
        for table in (*PAGE_KINDS_BY_TABLE, PLAYER_METRICS):
            snapshot_key = (table.name, warehouse[table].version())
            if snapshot_key in snapshots:
                snapshots[snapshot_key] = snapshots[snapshot_key].withColumn(
                    phase, lit(True)
                )
            else:
                snapshots[snapshot_key] = read_published_load_rows(
                    warehouse, [table], phase
                )

    seed_tables(warehouse, data_dir)
    capture_snapshots("before")
    with suppress(SimulatedFailure):
        refresh(
            Warehouse(spark, warehouse.location, before_publish=fail_on_minutes_table),
            data_dir,
        )
    capture_snapshots("at_stop")
    daily_refresh(spark, data_dir, warehouse.location)
    capture_snapshots("after")

    counts = (
        count(phase).alias(f"rows_{phase}") for phase in ("before", "at_stop", "after")
    )
    return (
        union_all(snapshots.values())
        .groupBy("load_name", *LEAGUE_SEASON_KEYS)
        .agg(*counts)
    )


def refresh_rank_moves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview which players would enter, leave, rise or fall in the ranking after a refresh, without publishing."""
    pages = filter_valid_pages(sift_pages(spark, data_dir, RANKING_KINDS))
    fetched_kinds = materialize(
        pages.groupBy(*LEAGUE_SEASON_KEYS).agg(collect_set("kind").alias("kinds"))
    )

    def build_before_after_rows(table: TableSpec) -> DataFrame:
        (kind,) = PAGE_KINDS_BY_TABLE[table]
        stored = skew_aware_join(
            read_stored_table(spark, data_dir, warehouse_dir, table),
            fetched_kinds,
            LEAGUE_SEASON_KEYS,
        )
        sides_expr = f"if(array_contains(kinds, '{kind}'), array('before'), array('before', 'after'))"
        incoming = rows_from_pages(table, pages).withColumn("side", lit("after"))
        return union_all(
            [stored.selectExpr("*", f"explode({sides_expr}) AS side"), incoming]
        )

    # Compute the before and after rankings together by adding `side` to the grouping keys.
    keys = [*LEAGUE_SEASON_KEYS, "side"]
    ranked = rank_contracts(
        link_contracts(
            RankingSources(*map(build_before_after_rows, SOURCE_TABLES)), keys
        ),
        keys,
    ).rows
    rank_aggs = (
        expr(f"min(overall_value_rank) FILTER (WHERE side = '{side}') AS rank_{side}")
        for side in ("before", "after")
    )
    movement_expr = """
        CASE WHEN rank_before IS NULL THEN 'entered'
             WHEN rank_after IS NULL THEN 'left'
             WHEN rank_after < rank_before THEN 'up'
             WHEN rank_after > rank_before THEN 'down'
             ELSE 'same' END"""
    return (
        ranked.groupBy(*PLAYER_KEYS)
        .agg(*rank_aggs)
        .withColumn("movement", expr(movement_expr))
    )
