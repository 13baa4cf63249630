"""Clean and parse raw text rows into typed rows.

The same rules apply to rows parsed from pages and rows delivered already extracted.
``keys`` define the scope within which a traded player's total rows supersede the per-team rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hoopworth.functions.numbers import parse_money, parse_numbers, two_point_pct
from hoopworth.operators.relational import skew_aware_join
from hoopworth.schemas import (
    ADVANCED_STAT_COLUMNS,
    BOX_STAT_COLUMNS,
    BOX_HEADERS,
    PLAYER_HEADER,
    LEAGUE_SEASON_KEYS,
    SUMMARY_ROW_NAME,
)

# Matches the team value of a traded player's season total row: 2TM, 3TM and so on.
TOTAL_TEAM_PATTERN = r"(\d)TM"


def is_total_row() -> Column:
    """Return whether ``team`` marks a season total row."""
    return coalesce(col("team").rlike(TOTAL_TEAM_PATTERN), lit(False))


def has_player_name() -> Column:
    """Return whether ``player`` is non-empty and is not the text of a repeated header row."""
    return ~col("player").isin("", PLAYER_HEADER)


def flag_superseded_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``displaced``, which is true for per-team rows of a player name that also has a total row.

    Uses a join rather than a window to tolerate skew when one name has very many rows.
    """
    join_keys = [*keys, "player"]
    traded_players = (
        df.filter(is_total_row()).groupBy(*join_keys).agg(lit(True).alias("displaced"))
    )
    joined = skew_aware_join(df, traded_players, join_keys, "left")
    return joined.withColumn(
        "displaced", col("displaced").isNotNull() & ~is_total_row()
    )


def prefer_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the total rows for player names that have any, and all rows for other names."""
    return (
        flag_superseded_rows(df, keys).filter("NOT displaced").drop("displaced", "team")
    )


def clean_advanced(
    df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Parse advanced statistics, dropping summary and superseded rows. Rows with unparseable values are kept."""
    player_rows = prefer_totals(df.filter(col("player") != SUMMARY_ROW_NAME), keys)
    return parse_numbers(player_rows, ADVANCED_STAT_COLUMNS)


def parse_valid_contracts(df: DataFrame) -> DataFrame:
    """Parse ``salary`` as a number, keeping only contract rows with a player name and a valid amount."""
    player_rows = df.filter(has_player_name())
    return player_rows.withColumn("salary", parse_money(col("salary"))).filter(
        "salary IS NOT NULL"
    )


def clean_contracts(
    df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Deduplicate valid contracts on ``keys``, player and salary. A player with two different salaries keeps both."""
    return parse_valid_contracts(df).select(*keys, "player", "salary").distinct()


def clean_box(
    df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS, grouped: bool = False
) -> DataFrame:
    """Clean box statistics for any number of modes and derive the two-point percentage.

    ``grouped`` allows thousands separators, which appear in the season totals on source pages.
    """
    # Parse before the join, because numbers are smaller than their text in the shuffle.
    typed_df = (
        parse_numbers(df.filter(has_player_name()), BOX_HEADERS, grouped)
        .withColumn(
            "fg2_pct", two_point_pct(col("fg"), col("fga"), col("fg3"), col("fg3a"))
        )
        .withColumnsRenamed({"mp": "min", "trb": "reb"})
        .select(
            *(name for name in df.columns if name not in BOX_HEADERS), *BOX_STAT_COLUMNS
        )
    )
    return prefer_totals(typed_df, [*keys, "mode"])


def select_minutes_per_game(box_stats: DataFrame) -> DataFrame:
    """Select per-game minutes from cleaned box rows. A total with null minutes does not fall back to per-team rows."""
    per_game_df = box_stats.filter("mode = 'per_game' AND min IS NOT NULL")
    unused_columns = [name for name in BOX_STAT_COLUMNS if name != "min"]
    return per_game_df.drop("mode", *unused_columns).withColumnRenamed(
        "player", "player_name"
    )
