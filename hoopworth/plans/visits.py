"""Dashboard queries that look up a selected player's cards in precomputed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, lit

from hoopworth.functions.labels import HEADSHOT_TEMPLATE
from hoopworth.operators.cards import whole_cards
from hoopworth.operators.ranking import compute_metrics
from hoopworth.operators.relational import first_row_per_key, union_all
from hoopworth.plans.ingest import seed_tables
from hoopworth.schemas import BOX_MODES, PLAYER_KEYS, validate_modes
from hoopworth.session import run_in_parallel
from hoopworth.sources.inputs import read_input
from hoopworth.sources.stored import build_equality_filter, read_stored_sources
from hoopworth.sources.tables import BOX_STATS, PLAYER_METRICS
from hoopworth.sources.warehouse import Warehouse

CARD_TABLES = (PLAYER_METRICS, BOX_STATS)


def publish_card_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Publish the ranking and box statistics for all league-seasons, unless the warehouse already has them."""

    def publish_ranking() -> None:
        if not warehouse[PLAYER_METRICS].is_whole():
            sources = read_stored_sources(warehouse.spark, data_dir, warehouse.location)
            warehouse[PLAYER_METRICS].overwrite(compute_metrics(sources))

    run_in_parallel(
        warehouse.spark,
        publish_ranking,
        partial(seed_tables, warehouse, data_dir, [BOX_STATS]),
    )


def visit(
    spark: SparkSession,
    warehouse_dir: str,
    league_id: int,
    season: int,
    player: str,
    modes: Sequence[str] = BOX_MODES,
    headshot_template: str = HEADSHOT_TEMPLATE,
) -> DataFrame:
    """Return a player's advanced, box and contract cards from the published tables, one row per mode.

    ``player`` is an exact display name; an unranked player yields no rows. The ranking is not recomputed. Scans
    are pruned to the season's partition, fetch the player's rows, and count the league's rows for the rank labels.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if missing := [
        table.name for table in CARD_TABLES if not warehouse[table].exists()
    ]:
        raise ValueError(f"{warehouse_dir} has not published {' and '.join(missing)}")
    metrics, box_stats = (
        warehouse[table].read(build_equality_filter(league_id=league_id, season=season))
        for table in CARD_TABLES
    )
    return whole_cards(
        metrics, box_stats, col("player") == player, modes, headshot_template
    )


def get_most_requested_players(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each season's ranked player with the most distinct requests, breaking ties by lowest league ID, then name."""
    request_counts = requests.groupBy(*PLAYER_KEYS).agg(
        count_distinct("request_id").alias("n_requests")
    )
    ranked_players = request_counts.join(
        metrics.select(*PLAYER_KEYS).distinct(), list(PLAYER_KEYS), "left_semi"
    )
    return first_row_per_key(
        ranked_players, ["season"], [desc("n_requests"), "league_id", "player"]
    ).select(*PLAYER_KEYS)


def selected_player_cards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    modes: Sequence[str] = BOX_MODES,
) -> DataFrame:
    """Publish the card tables once, then look up the cards for each season's most requested player."""
    modes, warehouse = validate_modes(modes), Warehouse(spark, warehouse_dir)
    publish_card_tables(warehouse, data_dir)
    metrics, box_stats = (warehouse[table].read() for table in CARD_TABLES)
    # Safe to collect: one row per season, regardless of the number of leagues and requests.
    selections = get_most_requested_players(
        read_input(spark, data_dir, "card_requests"), metrics
    ).collect()
    if not selections:
        return whole_cards(metrics, box_stats, lit(False), modes)
    lookups = (
        partial(visit, spark, warehouse.location, *selection, modes)
        for selection in selections
    )
    return union_all(run_in_parallel(spark, *lookups))
