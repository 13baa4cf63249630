"""Join statistics, salaries and minutes on normalized name, and audit unmatched records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)

from hoopworth.functions.names import name_key
from hoopworth.functions.numbers import finite_or_null, is_finite
from hoopworth.operators.multiway import multiway_join
from hoopworth.operators.relational import skew_aware_join, top_n_per_key, union_all
from hoopworth.schemas import ADVANCED_STAT_COLUMNS, LEAGUE_SEASON_KEYS

# Minimum minutes per game for a player to be ranked.
QUALIFYING_MINUTES = 10
# Maximum number of unmatched names that the audit lists per source.
MAX_LISTED_NAMES = 20

JOIN_KEY = (*LEAGUE_SEASON_KEYS, "name_key")


class RankingSources(NamedTuple):
    """The three cleaned input tables for a ranking."""

    advanced: DataFrame
    salaries: DataFrame
    minutes: DataFrame


def with_name_key(df: DataFrame, name_col: str = "player") -> DataFrame:
    """Add the ``name_key`` join column by normalizing ``name_col``, unless it already exists."""
    return (
        df
        if "name_key" in df.columns
        else df.withColumn("name_key", name_key(col(name_col)))
    )


def has_value_metrics() -> Column:
    """Return whether an advanced stats row has finite ``vorp`` and ``ws`` values."""
    return is_finite(col("vorp")) & is_finite(col("ws"))


def has_valid_salary() -> Column:
    """Return whether ``salary`` is finite and non-zero, and so safe to divide by."""
    return is_finite(col("salary")) & (col("salary") != 0)


def is_qualified(min_minutes: float = QUALIFYING_MINUTES) -> Column:
    """Return whether a minutes row meets the ``min_minutes`` threshold."""
    return is_finite(col("min")) & (col("min") >= min_minutes)


def link_contracts(
    sources: RankingSources,
    keys: Sequence[str] = LEAGUE_SEASON_KEYS,
    min_minutes: float = QUALIFYING_MINUTES,
    strict: bool = False,
    salary_columns: Sequence[str] = (),
) -> DataFrame:
    """Join the sources on ``keys`` and name key, keeping qualified players and adding production per dollar.

    Duplicate names fan out to one row per combination. Rows with an undefined ratio (a missing value or
    a zero salary) are dropped, or fail the job if ``strict``. ``salary_columns`` are passed through.
    """
    advanced, salaries, minutes = sources
    if not strict:
        advanced = advanced.filter(has_value_metrics())
        salaries = salaries.filter(has_valid_salary())
    join_keys = [*keys, "name_key"]
    advanced = with_name_key(advanced).select(
        *join_keys, "player", "player_id", *ADVANCED_STAT_COLUMNS
    )
    salaries = with_name_key(salaries).select(*join_keys, "salary", *salary_columns)
    minutes = with_name_key(
        minutes.filter(is_qualified(min_minutes)), "player_name"
    ).select(*join_keys, "min")

    linked = multiway_join([advanced, salaries, minutes], join_keys).drop("name_key")
    if strict:
        error_message = concat(
            lit("qualified player without a value ratio: "), col("player")
        )
        linked = linked.withColumn(
            "salary",
            when(has_value_metrics() & has_valid_salary(), col("salary")).otherwise(
                raise_error(error_message)
            ),
        )
    return with_value_ratios(linked)


def with_value_ratios(linked: DataFrame) -> DataFrame:
    """Add unrounded production-per-dollar ratios to rows that have value metrics and a valid salary."""
    return linked.withColumns(
        {
            "bpm": finite_or_null(col("bpm")),
            "per": finite_or_null(col("per")),
            "vorp_per_dollar": expr("try_divide(vorp, salary) + 0"),
            "ws_per_dollar": expr("try_divide(ws, salary) + 0"),
        }
    )


def get_linked_names(sources: RankingSources) -> DataFrame:
    """Return the distinct players that :func:`link_contracts` would produce, using a semi join to avoid fan-out."""
    valid_salaries = sources.salaries.filter(has_valid_salary()).selectExpr(
        *LEAGUE_SEASON_KEYS, "player", "true AS paid"
    )
    qualified_minutes = sources.minutes.filter(is_qualified()).selectExpr(
        *LEAGUE_SEASON_KEYS, "player_name", "false"
    )
    eligible_keys = (
        with_name_key(valid_salaries.union(qualified_minutes))
        .groupBy(*JOIN_KEY)
        .agg(expr("any(paid) AND any(NOT paid) AS has_both"))
        .filter("has_both")
    )
    valid_stats = with_name_key(sources.advanced.filter(has_value_metrics()))
    return (
        skew_aware_join(valid_stats, eligible_keys, JOIN_KEY, "left_semi")
        .select(*LEAGUE_SEASON_KEYS, "player")
        .distinct()
    )


def count_rows_by_name_key(sources: RankingSources) -> DataFrame:
    """Return each source's row counts per league-season and name key.

    The audits multiply these counts instead of joining rows, so hot keys add no cost.
    Spark computes only the counts that a caller selects.
    """
    advanced = with_name_key(sources.advanced).select(
        *JOIN_KEY,
        "player",
        "player_id",
        coalesce(has_value_metrics(), lit(False)).alias("rated")
    )
    salaries = with_name_key(sources.salaries).select(
        *JOIN_KEY,
        "player",
        "salary",
        coalesce(has_valid_salary(), lit(False)).alias("paid")
    )
    minutes = with_name_key(
        sources.minutes.withColumnRenamed("player_name", "player")
    ).select(
        *JOIN_KEY, "player", coalesce(is_qualified(), lit(False)).alias("qualified")
    )
    agg_exprs = (
        "count(rated) AS advanced_rows",
        "count(paid) AS salary_rows",
        "count(qualified) AS minutes_rows",
        "count_if(rated) AS rated_rows",
        "count_if(paid) AS paid_rows",
        "count_if(qualified) AS qualified_rows",
        "sum(if(paid, salary, 0)) AS payroll",
        "count(DISTINCT player) AS n_spellings",
        "count(DISTINCT nullif(player_id, '')) AS n_player_ids",
        "count(DISTINCT if(rated, player, NULL)) AS rated_players",
    )
    return (
        union_all([advanced, salaries, minutes])
        .groupBy(*JOIN_KEY)
        .agg(*map(expr, agg_exprs))
    )


def unmatched_names(
    sources: RankingSources, max_names: int = MAX_LISTED_NAMES
) -> DataFrame:
    """Count the name keys missing from salaries or minutes per league-season, and list the first ``max_names``."""
    group_keys = [*LEAGUE_SEASON_KEYS, "missing_from"]
    match_status = (
        count_rows_by_name_key(sources)
        .filter("advanced_rows > 0")
        .selectExpr(
            *JOIN_KEY, "salary_rows = 0 AS salaries", "minutes_rows = 0 AS minutes"
        )
        .unpivot(list(JOIN_KEY), ["salaries", "minutes"], "missing_from", "unmatched")
    )
    first_unmatched = top_n_per_key(
        match_status.filter("unmatched"), group_keys, ["name_key"], max_names
    )
    return (
        union_all(
            [
                match_status.select(*group_keys, "unmatched"),
                first_unmatched.select(*group_keys, "name_key"),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            count_if("unmatched").alias("n_unmatched"),
            expr("sort_array(collect_list(name_key)) AS first_keys"),
        )
    )
