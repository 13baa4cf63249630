"""Update box statistics and the ranking incrementally as pages arrive, instead of in a nightly batch."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from hoopworth.operators.ranking import compute_metrics
from hoopworth.operators.relational import first_row_per_key, skew_aware_join
from hoopworth.plans.ingest import rows_from_pages, sources_from_pages
from hoopworth.schemas import BOX_MODES, LEAGUE_SEASON_KEYS, PAGE_KEYS, RANKING_KINDS
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import run_in_parallel
from hoopworth.sources.pages import (
    FETCH_ORDER,
    parse_pages,
    filter_invalid_pages,
    filter_valid_pages,
)
from hoopworth.sources.tables import (
    BOX_STATS,
    PLAYER_METRICS,
    QUARANTINED_PAGES,
    make_current_pages_spec,
)
from hoopworth.sources.warehouse import TableSpec, Warehouse
from hoopworth.streaming.runner import TriggerConfig, run_stream, stream_pages


def stream_ingest_box_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update ``box_stats`` incrementally as fetched pages arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _stream_pages_to_table(
        warehouse,
        data_dir,
        pace,
        BOX_MODES,
        BOX_STATS,
        partial(rows_from_pages, BOX_STATS),
    )


def stream_refresh_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Recompute a league-season's ranking whenever one of its pages arrives."""

    def rank_players(pages_df: DataFrame) -> DataFrame:
        return compute_metrics(sources_from_pages(pages_df))

    return _stream_pages_to_table(
        Warehouse(spark, warehouse_dir),
        data_dir,
        pace,
        RANKING_KINDS,
        PLAYER_METRICS,
        rank_players,
    )


def _stream_pages_to_table(
    warehouse: Warehouse,
    data_dir: str,
    pace: TriggerConfig,
    kinds: Sequence[str],
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the slices of the target table in which a page key receives a newer valid page.

    The latest parsed page per key is cached in a table to avoid reparsing HTML. The cache and quarantine tables
    are specific to this stream, so that several streams can share a warehouse.
    """
    mode_column = {"mode": col("kind")}
    parsed_df = parse_pages(
        stream_pages(warehouse.spark, data_dir, pace, kinds)
    ).withColumns(mode_column)
    cache_table = warehouse[make_current_pages_spec(f"{spec.name}_pages")]
    quarantine_table = warehouse[
        replace(QUARANTINED_PAGES, name=f"{spec.name}_{QUARANTINED_PAGES.name}")
    ]

    def filter_to_slices(pages_df: DataFrame, slices_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            pages_df,
            slices_df.select(*spec.slice_keys).distinct(),
            spec.slice_keys,
            "left_semi",
        )

    def merge_pages(incoming_df: DataFrame, run_id: str) -> None:
        cached_df = cache_table.read_slices(
            incoming_df.select(*LEAGUE_SEASON_KEYS)
        ).drop("updated_at")
        cached_df = cached_df.withColumns(mode_column | {"is_new": lit(False)})
        newest_first = [*map(desc, FETCH_ORDER), "is_new"]
        latest_df = materialize(
            first_row_per_key(
                cached_df.unionByName(incoming_df.withColumn("is_new", lit(True))),
                PAGE_KEYS,
                newest_first,
            )
        )
        changed_slices_df, n_changed = materialize_and_count(
            latest_df.filter("is_new").select(*spec.slice_keys).distinct()
        )
        if n_changed:
            # Update the cache last, so that a batch retried after a failure still treats its pages as new.
            warehouse[spec].replace(
                changed_slices_df,
                transform(filter_to_slices(latest_df, changed_slices_df)),
                run_id,
            )
            cache_table.upsert(latest_df.filter("is_new"), run_id)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: merge_pages(filter_valid_pages(batch_df), run_id),
            lambda: quarantine_table.upsert(filter_invalid_pages(batch_df), run_id),
        )

    run_stream(spec.name, parsed_df, warehouse, pace, process_batch)
    return warehouse[spec].read().drop("updated_at")
