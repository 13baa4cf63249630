"""Audit name-based record linkage and resolve missing or ambiguous matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from hoopworth.functions.names import name_key
from hoopworth.operators.linkage import (
    JOIN_KEY,
    count_rows_by_name_key,
    link_contracts,
    unmatched_names,
    with_name_key,
)
from hoopworth.operators.namesakes import link_one_to_one
from hoopworth.operators.ranking import METRIC_COLUMNS, rank_contracts
from hoopworth.operators.relational import skew_aware_join, union_all
from hoopworth.operators.similar_names import fuzzy_match_name_keys
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize
from hoopworth.sources.inputs import STORED_SOURCES, read_input
from hoopworth.sources.stored import read_stored_sources, read_stored_table
from hoopworth.sources.tables import ADVANCED_STATS, SALARIES


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored player name with the normalized key used to join the three sources."""
    source_dfs = (
        read_input(spark, data_dir, source)
        .withColumnRenamed("player_name", "player")
        .selectExpr(f"'{source}' AS source", "id", "player")
        for source in STORED_SOURCES
    )
    return with_name_key(union_all(source_dfs))


def unmatched_names_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count players with no salary match or no minutes match per league-season, and list the first twenty of each."""
    return unmatched_names(read_stored_sources(spark, data_dir, warehouse_dir))


def link_fanout_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find name keys that fan out in the join, causing duplicate ranking rows or misattributed salaries."""
    return (
        count_rows_by_name_key(read_stored_sources(spark, data_dir, warehouse_dir))
        .selectExpr(
            *JOIN_KEY,
            "advanced_rows",
            "salary_rows",
            "minutes_rows",
            "advanced_rows * salary_rows * minutes_rows AS linked_rows",
            "n_spellings",
            "n_player_ids",
        )
        .filter("linked_rows > 1")
    )


def linkage_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each league-season's rows after each join and filter between the stored statistics and the ranking."""
    agg_exprs = (
        "sum(advanced_rows) AS advanced_rows",
        "sum(advanced_rows * salary_rows) AS with_salary",
        "sum(advanced_rows * salary_rows * minutes_rows) AS with_minutes",
        "sum(advanced_rows * salary_rows * qualified_rows) AS qualified",
        "sum(rated_rows * paid_rows * qualified_rows) AS ranked",
        "sum(if(paid_rows > 0 AND qualified_rows > 0, rated_players, 0)) AS ranked_players",
    )
    key_counts = count_rows_by_name_key(
        read_stored_sources(spark, data_dir, warehouse_dir)
    )
    return (
        key_counts.filter("advanced_rows > 0")
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(*map(expr, agg_exprs))
    )


def unlinked_payroll(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate contracts and payroll by linkage outcome, showing how much is excluded from the ranking and why."""
    outcome_expr = """
        CASE WHEN advanced_rows = 0 THEN 'no_stats'
             WHEN minutes_rows = 0 THEN 'no_minutes'
             WHEN qualified_rows = 0 THEN 'not_qualified'
             WHEN rated_rows = 0 THEN 'no_ratio'
             ELSE 'ranked' END"""
    stack_expr = f"""
        stack(2, {outcome_expr}, paid_rows, payroll, 'no_salary', salary_rows - paid_rows, 0D)
        AS (outcome, n_contracts, amount)"""
    return (
        count_rows_by_name_key(read_stored_sources(spark, data_dir, warehouse_dir))
        .selectExpr(*LEAGUE_SEASON_KEYS, stack_expr)
        .filter("n_contracts > 0")
        .groupBy(*LEAGUE_SEASON_KEYS, "outcome")
        .agg(
            F.sum("n_contracts").alias("n_contracts"), F.sum("amount").alias("payroll")
        )
    )


def unmatched_name_suggestions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each player without a salary, suggest the closest unmatched contract name within an edit distance of two."""
    advanced, salaries = (
        read_stored_table(spark, data_dir, warehouse_dir, table).select(
            *PLAYER_KEYS, lit(table == SALARIES).alias("is_salary")
        )
        for table in (ADVANCED_STATS, SALARIES)
    )
    unmatched_keys = materialize(
        with_name_key(advanced.union(salaries))
        .filter("name_key != ''")
        .groupBy(*JOIN_KEY)
        .agg(
            expr("any(NOT is_salary) AS has_stats"),
            expr("any(is_salary) AS has_salary"),
        )
        .filter("has_stats != has_salary")
    )
    unmatched_players = unmatched_keys.filter("has_stats")
    suggestions = (
        fuzzy_match_name_keys(
            unmatched_players,
            unmatched_keys.filter("has_salary").withColumnRenamed(
                "name_key", "candidate"
            ),
            LEAGUE_SEASON_KEYS,
        )
        .groupBy(*JOIN_KEY)
        .agg(
            F.min(struct("distance", "candidate")).alias("nearest"),
            count("*").alias("n_candidates"),
        )
    )
    return unmatched_players.join(suggestions, list(JOIN_KEY), "left").selectExpr(
        *JOIN_KEY,
        "nearest.candidate AS suggested_key",
        "nearest.distance",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def metrics_with_reviewed_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the ranking after applying manually confirmed contract matches to players without a salary."""
    sources = read_stored_sources(spark, data_dir, warehouse_dir)
    salaries = materialize(with_name_key(sources.salaries).select(*JOIN_KEY, "salary"))
    confirmed_matches = (
        read_input(spark, data_dir, "match_reviews")
        .filter("same_player IS NOT NULL")
        .withColumns(
            {
                "name_key": name_key(col("stats_name")),
                "contract_key": name_key(col("contract_name")),
            }
        )
        .groupBy(*JOIN_KEY, "contract_key")
        .agg(max_by("same_player", "review_id").alias("latest_verdict"))
        .filter("latest_verdict")
    )
    # Duplicate each confirmed contract under the player's name key so that the regular join matches it.
    reviewed_salaries = (
        skew_aware_join(
            confirmed_matches,
            salaries.select(*JOIN_KEY).distinct(),
            JOIN_KEY,
            "left_anti",
        )
        .join(
            salaries.withColumnRenamed("name_key", "contract_key"),
            [*LEAGUE_SEASON_KEYS, "contract_key"],
        )
        .selectExpr(*JOIN_KEY, "salary", "true AS by_review")
    )
    extended_sources = sources._replace(
        salaries=salaries.withColumn("by_review", lit(False)).unionByName(
            reviewed_salaries
        )
    )
    linked = link_contracts(extended_sources, salary_columns=["by_review"])
    return rank_contracts(linked).rows.select(*METRIC_COLUMNS, "by_review")


def resolve_ambiguous_links(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the ranking from one-to-one matches, so that no player, salary row or minutes row is used twice.

    ``salary_match`` and ``minutes_match`` record how each row was matched; see :mod:`hoopworth.operators.namesakes`.
    """
    ranked = rank_contracts(
        link_one_to_one(read_stored_sources(spark, data_dir, warehouse_dir))
    )
    return ranked.rows.select(*METRIC_COLUMNS, "salary_match", "minutes_match")
