"""Streaming jobs that monitor fetch health and name linkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hoopworth.functions.calendar import to_utc_date
from hoopworth.operators.cleaning import parse_valid_contracts
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.linkage import JOIN_KEY, with_name_key
from hoopworth.schemas import PAGE_KEYS, PLAYER_KEYS, SUMMARY_ROW_NAME
from hoopworth.sources.inputs import stream_input
from hoopworth.sources.pages import (
    FETCH_ORDER,
    PAGE_METADATA_COLUMNS,
    PAGE_STATUSES,
    parse_pages,
)
from hoopworth.sources.warehouse import TableSpec, Warehouse
from hoopworth.streaming.runner import TriggerConfig, run_stream, stream_pages

UNRESOLVED_NAMES = TableSpec(
    "open_names",
    "league_id bigint, season int, name_key string, n_rows bigint, first_row_id bigint",
    slice_keys=JOIN_KEY,
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    "fetch_day date, kind string, n_pages bigint, "
    + ", ".join(f"n_{status} bigint" for status in PAGE_STATUSES),
    slice_keys=("fetch_day", "kind"),
)
PAGE_DIGESTS = TableSpec(
    "page_digests",
    "page_id bigint, league_id bigint, season int, kind string, url string, fetched_at timestamp, digest binary",
    slice_keys=PAGE_KEYS,
    by_season=True,
)
PAGE_CHANGES = TableSpec(
    "page_changes",
    """league_id bigint, season int, kind string, url string, n_fetches bigint, n_changes bigint,
    last_fetched_at timestamp, last_changed_at timestamp""",
    slice_keys=PAGE_KEYS,
)


def stream_unmatched_names(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track players with no matching salary as statistics and contracts arrive independently.

    The two streams are unioned into one aggregation, whose state is three values per name key.
    """
    advanced_df, contracts_df = (
        stream_input(spark, data_dir, name, pace.files_per_batch)
        for name in ("raw_advanced", "raw_contracts")
    )
    stat_names_df = advanced_df.filter(col("player") != SUMMARY_ROW_NAME).select(
        *PLAYER_KEYS, "row_id"
    )
    contract_names_df = parse_valid_contracts(contracts_df).selectExpr(
        *PLAYER_KEYS, "bigint(NULL) AS row_id"
    )
    agg_exprs = (
        "count(row_id) AS n_rows",
        "min(row_id) AS first_row_id",
        "any(row_id IS NULL) AS closed",
    )
    match_status_df = (
        with_name_key(stat_names_df.unionByName(contract_names_df))
        .groupBy(*JOIN_KEY)
        .agg(*map(expr, agg_exprs))
    )
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        warehouse[UNRESOLVED_NAMES].replace(
            batch_df, batch_df.filter("NOT closed"), run_id
        )

    run_stream(UNRESOLVED_NAMES.name, match_status_df, warehouse, pace, process_batch)
    return warehouse[UNRESOLVED_NAMES].read().drop("updated_at")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain fetch counts by status for each UTC day and page kind."""
    parsed_df = parse_pages(stream_pages(spark, data_dir, pace), with_rows=False)
    fetches_df = parsed_df.select(
        "page_id", to_utc_date(col("fetched_at")).alias("fetch_day"), "kind", "status"
    )
    agg_exprs = [
        "count(*) AS n_pages",
        *(f"count_if(status = '{status}') AS n_{status}" for status in PAGE_STATUSES),
    ]
    counts_df = (
        fetches_df.dropDuplicates(["page_id"])
        .groupBy("fetch_day", "kind")
        .agg(*map(expr, agg_exprs))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    run_stream(
        FETCH_HEALTH.name, counts_df, warehouse, pace, warehouse[FETCH_HEALTH].upsert
    )
    return warehouse[FETCH_HEALTH].read().drop("updated_at")


def stream_page_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track content changes per page key, to detect stale sources and redundant reloads.

    Pages can arrive out of order, so a SHA-256 digest of every fetch is stored, and
    the page keys in each batch are re-aggregated over their full history.
    """
    fetches_df = (
        stream_input(spark, data_dir, "stat_pages", pace.files_per_batch)
        .filter("html IS NOT NULL")
        .selectExpr(*PAGE_METADATA_COLUMNS, "unhex(sha2(html, 256)) AS digest")
    )
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        warehouse[PAGE_DIGESTS].append(batch_df, run_id)
        history_df = warehouse[PAGE_DIGESTS].read_slices(batch_df.select(*PAGE_KEYS))
        warehouse[PAGE_CHANGES].upsert(_aggregate_content_changes(history_df), run_id)

    run_stream(
        PAGE_CHANGES.name,
        fetches_df.dropDuplicates(["page_id"]),
        warehouse,
        pace,
        process_batch,
    )
    return warehouse[PAGE_CHANGES].read().drop("updated_at")


def _aggregate_content_changes(digests_df: DataFrame) -> DataFrame:
    fetch_groups = SkewAwareGroups.of(digests_df, PAGE_KEYS).with_previous(
        FETCH_ORDER, "digest"
    )
    agg_exprs = (
        "count(*) AS n_fetches",
        "count(changed_at) AS n_changes",
        "max(fetched_at) AS last_fetched_at",
        "max(changed_at) AS last_changed_at",
    )
    changed_at = expr("if(digest <=> previous.digest, NULL, fetched_at)")
    return (
        fetch_groups.rows.withColumn("changed_at", changed_at)
        .groupBy(*PAGE_KEYS)
        .agg(*map(expr, agg_exprs))
    )
