"""Data quality checks on raw rows and stored snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    when,
)

from hoopworth.functions.calendar import to_utc_date
from hoopworth.functions.numbers import finite_or_null, parse_money, parse_number, total
from hoopworth.operators.cleaning import TOTAL_TEAM_PATTERN, is_total_row
from hoopworth.operators.relational import skew_aware_join, union_all
from hoopworth.plans.cleaning import clean_box_rows
from hoopworth.plans.ingest import with_load_name
from hoopworth.schemas import (
    ADVANCED_STAT_COLUMNS,
    BOX_HEADERS,
    BOX_MODES,
    LEAGUE_SEASON_KEYS,
    PLAYER_KEYS,
    SUMMARY_ROW_NAME,
)
from hoopworth.sources.inputs import read_input
from hoopworth.sources.stored import stored_box, read_stored_table
from hoopworth.sources.tables import SOURCE_TABLES

NUMERIC_COLUMNS_BY_TABLE = {
    "raw_advanced": ADVANCED_STAT_COLUMNS,
    "raw_contracts": ("salary",),
    "raw_box": tuple(BOX_HEADERS),
}
LOAD_NAMES = (*(table.name for table in SOURCE_TABLES), *BOX_MODES)

# Published values are rounded, so they may differ from derived values by up to these tolerances.
WS_TOLERANCE = 0.25
PER_36_TOLERANCE = 0.5
# Below this many minutes per game, rounding error makes a per-36 rate meaningless.
PER_36_MIN_MINUTES = 10


def cell_coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column and season, count the raw cells silently coerced to null and report the range of the rest."""

    def count_cell_values(source: str) -> DataFrame:
        raw_df = read_input(spark, data_dir, source)
        cells = raw_df.unpivot(
            "season", list(NUMERIC_COLUMNS_BY_TABLE[source]), "column_name", "cell"
        )
        return cells.groupBy(
            lit(source).alias("source"), "column_name", "season", "cell"
        ).count()

    # Cell values are highly repetitive, so aggregate first and parse each distinct value once.
    cell = col("cell")
    cells = union_all(map(count_cell_values, NUMERIC_COLUMNS_BY_TABLE)).withColumns(
        {
            "number": when(expr("column_name = 'salary'"), parse_money(cell)).otherwise(
                parse_number(cell)
            ),
            "blank": cell.isNull() | ~cell.rlike(r"\S"),
        }
    )
    agg_exprs = (
        "sum(if(blank, count, 0)) AS n_blank",
        "sum(if(number IS NOT NULL, count, 0)) AS n_number",
        "sum(if(number IS NULL AND NOT blank, count, 0)) AS n_unreadable",
        "min(number) AS lowest",
        "max(number) AS highest",
    )
    return cells.groupBy("source", "column_name", "season").agg(*map(expr, agg_exprs))


def stored_snapshot_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each league-season's six loads for missing data, stale load dates and duplicate names."""
    box_stats = stored_box(spark, data_dir, warehouse_dir)
    # Rows with an unknown mode belong to no load, but are kept so that their league-season is still audited.
    known_mode = when(col("mode").isin(*BOX_MODES), col("mode"))
    load_dfs = [
        box_stats.select(known_mode.alias("load_name"), *PLAYER_KEYS, "updated_at")
    ]
    for table in SOURCE_TABLES:
        stored_df = read_stored_table(spark, data_dir, warehouse_dir, table)
        load_dfs.append(
            with_load_name(
                table, stored_df, f"{table.required} AS player", "updated_at"
            )
        )

    load_stats_expr = """
        struct(sum(n_rows) AS n_rows, count_if(n_rows > 1) AS n_repeated_names, max(loaded_at) AS loaded_at) AS load"""
    league_seasons = (
        union_all(load_dfs)
        .groupBy(*PLAYER_KEYS, "load_name")
        .agg(count("*").alias("n_rows"), F.max("updated_at").alias("loaded_at"))
        .groupBy(*LEAGUE_SEASON_KEYS, "load_name")
        .agg(expr(load_stats_expr))
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(load_name, load)) FILTER (WHERE load_name IS NOT NULL)) AS loads"
            )
        )
    )
    loads = league_seasons.withColumn(
        "load_name", explode(lit(list(LOAD_NAMES)))
    ).selectExpr(
        *LEAGUE_SEASON_KEYS,
        "load_name",
        "coalesce(loads[load_name].n_rows, 0) AS n_rows",
        "coalesce(loads[load_name].n_repeated_names, 0) AS n_repeated_names",
        "loads[load_name].loaded_at AS loaded_at",
    )
    load_date = to_utc_date(col("loaded_at"))
    return loads.withColumn(
        "status",
        when(expr("n_rows = 0"), "empty")
        .when(load_date.isNull(), "undated")
        .when(
            load_date < F.max(load_date).over(Window.partitionBy(*LEAGUE_SEASON_KEYS)),
            "stale",
        )
        .otherwise("ok"),
    )


def traded_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each traded player's season total row with the per-club rows that it replaces."""
    stats = (
        read_input(spark, data_dir, "raw_advanced")
        .filter("player != ''")
        .withColumn("ws", parse_number(col("ws")))
    )
    club_aggregates = (
        stats.filter(~is_total_row())
        .groupBy(*PLAYER_KEYS)
        .agg(
            count("*").alias("club_rows"),
            count("ws").alias("readable_rows"),
            total("ws").alias("clubs_ws"),
        )
    )
    total_rows = stats.filter(is_total_row()).withColumn(
        "stated_clubs", regexp_extract("team", TOTAL_TEAM_PATTERN, 1).try_cast("int")
    )
    status_expr = f"""
        CASE WHEN club_rows != stated_clubs THEN 'count_differs'
             WHEN ws IS NULL OR readable_rows < club_rows THEN 'unreadable'
             WHEN abs(ws - clubs_ws) > {WS_TOLERANCE} THEN 'sum_differs'
             ELSE 'ok' END AS status"""
    return (
        skew_aware_join(total_rows, club_aggregates, PLAYER_KEYS, "left")
        .fillna(0, ["club_rows"])
        .selectExpr(
            "row_id",
            *PLAYER_KEYS,
            "stated_clubs",
            "club_rows",
            "ws AS total_ws",
            "clubs_ws",
            status_expr,
        )
    )


def namesakes_lost_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who are dropped during cleaning only because they share a name with a traded player."""
    stats = read_input(spark, data_dir, "raw_advanced").filter(
        "player != '' AND player_id != ''"
    )
    traded_players = (
        stats.filter(is_total_row())
        .groupBy(*PLAYER_KEYS)
        .agg(F.min("player_id").alias("kept_player_id"))
    )
    return (
        skew_aware_join(stats, traded_players, PLAYER_KEYS)
        .groupBy(*PLAYER_KEYS, "player_id", "kept_player_id")
        .agg(count("*").alias("rows_lost"), bool_or(is_total_row()).alias("has_total"))
        .filter("NOT has_total")
        .select(*PLAYER_KEYS, "player_id", "rows_lost", "kept_player_id")
    )


def per_36_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three box modes into columns and check per-36 points against the per-game statistics."""
    box_stats = clean_box_rows(spark, data_dir).filter(
        col("mode").isin(*BOX_MODES) & (col("player") != SUMMARY_ROW_NAME)
    )
    pivot_columns = {
        "min": ("min", "per_game"),
        **{f"pts_{mode}": ("pts", mode) for mode in BOX_MODES},
    }
    pivoted = box_stats.groupBy(*PLAYER_KEYS).agg(
        *(
            expr(f"min_by({stat}, if(mode = '{mode}', row_id, NULL)) AS {alias}")
            for alias, (stat, mode) in pivot_columns.items()
        )
    )
    implied_pts_per_36 = expr(
        f"if(min >= {PER_36_MIN_MINUTES}, try_divide(pts_per_game * 36, min), NULL)"
    )
    return pivoted.withColumn(
        "implied_pts_per_36", finite_or_null(implied_pts_per_36)
    ).withColumn(
        "consistent",
        expr(f"abs(implied_pts_per_36 - pts_per_36) <= {PER_36_TOLERANCE}"),
    )
