"""Rank contracts by production per dollar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.linkage import RankingSources, link_contracts
from hoopworth.operators.relational import asc_nulls_last, first_row_per_key
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS

RATIO_COLUMNS = ("vorp_per_dollar", "ws_per_dollar")
LEAGUE_RANK_COLUMNS = (
    "vorp_per_dollar_rank",
    "ws_per_dollar_rank",
    "overall_value_rank",
)
METRIC_COLUMNS = (
    *PLAYER_KEYS,
    "player_id",
    "salary",
    "min",
    "vorp",
    "bpm",
    "per",
    "ws",
    *RATIO_COLUMNS,
    *LEAGUE_RANK_COLUMNS,
)

# When a player has several ranked rows, the first in this sort order is the primary row.
PRIMARY_ROW_ORDER = (
    "overall_value_rank",
    "salary",
    "min",
    "player_id",
    "vorp",
    "ws",
    "bpm",
    "per",
)


def with_value_ranks(
    contracts: SkewAwareGroups,
    rank_columns: Sequence[str] = LEAGUE_RANK_COLUMNS,
    rank_type: str = "int",
) -> SkewAwareGroups:
    """Rank each group by VORP per dollar, by win shares per dollar, and by the sum of both ranks."""
    vorp_rank_col, ws_rank_col, overall_rank_col = rank_columns
    return (
        contracts.with_tie_ranks(
            **{
                vorp_rank_col: -col("vorp_per_dollar"),
                ws_rank_col: -col("ws_per_dollar"),
            }
        )
        .with_tie_ranks(**{overall_rank_col: col(vorp_rank_col) + col(ws_rank_col)})
        .with_columns(**{name: col(name).cast(rank_type) for name in rank_columns})
    )


def rank_contracts(
    linked_df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> SkewAwareGroups:
    """Rank linked contracts within each group. The input is scanned twice, which is cheap once it is materialized."""
    return with_value_ranks(
        SkewAwareGroups.of_stored(linked_df, linked_df.count(), keys)
    )


def compute_metrics(sources: RankingSources, strict: bool = False) -> DataFrame:
    """Build the ``player_metrics`` rows by linking contracts, filtering to qualified players and ranking them."""
    return rank_contracts(link_contracts(sources, strict=strict)).rows.select(
        *METRIC_COLUMNS
    )


def lead_rows(metrics: DataFrame) -> DataFrame:
    """Deduplicate to the primary row for each league-season and display name."""
    return first_row_per_key(metrics, PLAYER_KEYS, asc_nulls_last(*PRIMARY_ROW_ORDER))


def get_best_ranks(ranking: SkewAwareGroups) -> DataFrame:
    """Return each player's best overall rank per group, along with the group's row count."""
    agg_exprs = (
        F.min("overall_value_rank").alias("best_rank"),
        count("*").alias("n_rows"),
    )
    players = ranking.map(
        lambda df: df.groupBy(*ranking.keys, "player").agg(*agg_exprs)
    )
    players_with_size = players.with_totals(league_size=F.sum("n_rows"))
    return players_with_size.rows.select(
        *ranking.keys, "player", "best_rank", "league_size"
    )
