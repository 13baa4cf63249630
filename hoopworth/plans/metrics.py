"""Compute the value ranking and its variants for different inputs and player populations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.linkage import (
    RankingSources,
    link_contracts,
    get_linked_names,
    unmatched_names,
)
from hoopworth.operators.ranking import (
    RATIO_COLUMNS,
    get_best_ranks,
    compute_metrics,
    lead_rows,
    rank_contracts,
    with_value_ranks,
)
from hoopworth.plans.cleaning import (
    clean_advanced_rows,
    clean_contract_rows,
    clean_minutes_rows,
)
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.session import run_in_parallel
from hoopworth.sources.stored import read_published_table, read_stored_sources
from hoopworth.sources.tables import PLAYER_METRICS, UNMATCHED_NAMES
from hoopworth.sources.warehouse import TableSpec, Warehouse

SWEEP_THRESHOLDS = (0, 5, 10, 15, 20, 25)
ALL_TIME_RANK_COLUMNS = (
    "all_time_vorp_rank",
    "all_time_ws_rank",
    "all_time_value_rank",
)


def read_or_compute_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    partition_filter: Column | None = None,
) -> SkewAwareGroups:
    """Read the published ranking grouped by league-season, or compute it from the stored tables if there is none.

    This is the input to cards and reports. Only league-seasons that match ``partition_filter`` are read.
    """
    if (
        metrics := read_published_table(
            spark, warehouse_dir, PLAYER_METRICS, partition_filter
        )
    ) is not None:
        return SkewAwareGroups.of_stored(
            metrics.drop("updated_at"), metrics.count(), LEAGUE_SEASON_KEYS
        )
    return rank_contracts(
        link_contracts(
            read_stored_sources(spark, data_dir, warehouse_dir, partition_filter)
        )
    )


def read_ranked_player_names(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Return the distinct players in :func:`read_or_compute_ranking` without computing any ranks."""
    if (
        metrics := read_published_table(
            spark, warehouse_dir, PLAYER_METRICS, partition_filter
        )
    ) is not None:
        return metrics.select(*PLAYER_KEYS).distinct()
    return get_linked_names(
        read_stored_sources(spark, data_dir, warehouse_dir, partition_filter)
    )


def read_ranked_players(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    partition_filter: Column | None = None,
) -> SkewAwareGroups:
    """Return the ranking deduplicated to one row per player by :func:`lead_rows`."""
    return read_or_compute_ranking(
        spark, data_dir, warehouse_dir, partition_filter
    ).map(lead_rows)


def read_paid_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> SkewAwareGroups:
    """Return the rows of :func:`read_ranked_players` that have a positive salary."""
    return read_ranked_players(spark, data_dir, warehouse_dir).map(
        lambda df: df.filter("salary > 0")
    )


def publish_metrics(
    warehouse: Warehouse,
    sources: RankingSources,
    strict: bool = False,
    partitions: DataFrame | None = None,
) -> dict[str, int]:
    """Overwrite the unmatched names report and the ranking, fully or in ``partitions``. Return rows written per table."""

    def write_table(table: TableSpec, df: DataFrame) -> int:
        return (
            warehouse[table].overwrite(df)
            if partitions is None
            else warehouse[table].replace(partitions, df)
        )

    row_counts = run_in_parallel(
        warehouse.spark,
        lambda: write_table(UNMATCHED_NAMES, unmatched_names(sources)),
        lambda: write_table(PLAYER_METRICS, compute_metrics(sources, strict)),
    )
    return dict(zip([UNMATCHED_NAMES.name, PLAYER_METRICS.name], row_counts))


def player_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join statistics, salaries and minutes by name, rank by production per dollar, and publish the result.

    With ``strict``, a qualified player without a ratio fails the job instead of being dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    publish_metrics(
        warehouse, read_stored_sources(spark, data_dir, warehouse_dir), strict
    )
    return warehouse[PLAYER_METRICS].read().drop("updated_at")


def metrics_from_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, join and rank extracted rows in one job, without using any stored table."""
    cleaned_dfs = (
        clean_fn(spark, data_dir)
        for clean_fn in (clean_advanced_rows, clean_contract_rows, clean_minutes_rows)
    )
    return compute_metrics(RankingSources(*cleaned_dfs))


def all_time_value_rank(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the qualified contracts of all leagues and seasons as one population."""
    columns = [*PLAYER_KEYS, "salary", "min", *RATIO_COLUMNS]
    all_contracts = SkewAwareGroups.whole(
        link_contracts(read_stored_sources(spark, data_dir, warehouse_dir)).select(
            *columns
        )
    )
    ranked = with_value_ranks(all_contracts, ALL_TIME_RANK_COLUMNS, "bigint")
    return ranked.rows.selectExpr(
        *columns, *ALL_TIME_RANK_COLUMNS, f"{all_contracts.n_rows}L AS population"
    )


def qualification_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute each player's best rank at each minimum-minutes threshold. The tables are joined only once."""
    linked = link_contracts(
        read_stored_sources(spark, data_dir, warehouse_dir), min_minutes=min(thresholds)
    )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn("threshold", explode(lit(sorted(set(thresholds))))).filter(
            "min >= threshold"
        )

    league_seasons = SkewAwareGroups.of(
        linked.select(*PLAYER_KEYS, "min", *RATIO_COLUMNS), LEAGUE_SEASON_KEYS
    )
    best_ranks = get_best_ranks(
        with_value_ranks(league_seasons.map(explode_thresholds).within("threshold"))
    )
    return best_ranks.select("threshold", *PLAYER_KEYS, "best_rank", "league_size")
