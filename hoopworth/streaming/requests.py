"""Streaming jobs that process dashboard requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hoopworth.functions.calendar import truncate_to_utc_hour
from hoopworth.operators.cards import answer_requests, box_cards, check_requests
from hoopworth.operators.relational import skew_aware_join, top_n_per_key
from hoopworth.plans.cards import contract_card
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.sources.inputs import stream_input
from hoopworth.sources.stored import stored_box
from hoopworth.sources.warehouse import TableSpec, Warehouse
from hoopworth.streaming.runner import TriggerConfig, run_stream

LIVE_CARDS = TableSpec(
    "live_cards",
    """league_id bigint, season int, player string, mode string, salary_label string, overall_rank_label string,
    has_stats boolean, pts double, reb double, ast double""",
    slice_keys=LEAGUE_SEASON_KEYS,
    by_season=True,
)
LIVE_ANSWERS = TableSpec(
    "live_answers",
    """request_id bigint, requested_at timestamp, status string, salary_label string, overall_rank_label string,
    has_stats boolean, pts double, reb double, ast double""",
)
HOURLY_DEMAND = TableSpec(
    "hourly_demand",
    "hour_start timestamp, position int, league_id bigint, season int, player string, n_requests bigint",
    slice_keys=("hour_start",),
)
PLAYERS_PER_HOUR = 5


def _stream_distinct_requests(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_input(
        spark, data_dir, "card_requests", pace.files_per_batch
    ).dropDuplicates(["request_id"])


def stream_card_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Answer each request exactly once, using a snapshot of the ranking taken when the stream starts."""
    contracts_df = contract_card(spark, data_dir, warehouse_dir).select(
        *PLAYER_KEYS, "salary_label", "overall_rank_label"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse[LIVE_CARDS].overwrite(
        box_cards(
            contracts_df, stored_box(spark, data_dir, warehouse_dir), last_figure="ast"
        )
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        cards_df = (
            warehouse[LIVE_CARDS]
            .read_slices(batch_df.select(*LEAGUE_SEASON_KEYS), exact=False)
            .drop("updated_at")
        )
        warehouse[LIVE_ANSWERS].append(
            answer_requests(check_requests(batch_df), cards_df), run_id
        )

    run_stream(
        LIVE_ANSWERS.name,
        _stream_distinct_requests(spark, data_dir, pace),
        warehouse,
        pace,
        process_batch,
    )
    return warehouse[LIVE_ANSWERS].read().drop("updated_at")


def stream_hourly_player_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the five most requested players per UTC hour, to decide which cards to cache."""
    group_keys = ["hour_start", *PLAYER_KEYS]
    counts_df = (
        _stream_distinct_requests(spark, data_dir, pace)
        .dropna(subset=list(PLAYER_KEYS))
        .withColumn("hour_start", truncate_to_utc_hour(col("requested_at")))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_requests"))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    demand_table = warehouse[HOURLY_DEMAND]

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        # Counts only increase, so an hour's new top N must come from its previous top N or this batch's updates.
        previous_top_df = skew_aware_join(
            demand_table.read(),
            batch_df.select("hour_start").distinct(),
            ["hour_start"],
            "left_semi",
        )
        candidates_df = (
            previous_top_df.select(*batch_df.columns)
            .union(batch_df)
            .groupBy(*group_keys)
            .agg(F.max("n_requests").alias("n_requests"))
        )
        demand_table.upsert(
            top_n_per_key(
                candidates_df,
                ["hour_start"],
                [desc("n_requests"), *PLAYER_KEYS],
                PLAYERS_PER_HOUR,
            ),
            run_id,
        )

    run_stream(HOURLY_DEMAND.name, counts_df, warehouse, pace, process_batch)
    return demand_table.read().drop("updated_at")
