"""Jobs that clean pre-extracted raw rows and quarantine the rows that cleaning drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hoopworth.functions.numbers import parse_money
from hoopworth.operators.cleaning import (
    clean_advanced,
    clean_box,
    clean_contracts,
    flag_superseded_rows,
    select_minutes_per_game,
    parse_valid_contracts,
)
from hoopworth.operators.relational import skew_aware_join, union_all
from hoopworth.schemas import (
    PLAYER_HEADER,
    LEAGUE_SEASON_KEYS,
    PLAYER_KEYS,
    SUMMARY_ROW_NAME,
)
from hoopworth.sources.inputs import read_input
from hoopworth.sources.warehouse import TableSpec, Warehouse

QUARANTINED_ROWS = TableSpec(
    "quarantined_rows",
    """source string, row_id bigint, league_id bigint, season int, player string, reason string,
    cells map<string,string>""",
)

_INVALID_PLAYER_CASES = f"WHEN player IS NULL OR player = '' THEN 'no_name' WHEN player = '{PLAYER_HEADER}' THEN 'header_row'"
_DROP_REASONS = {
    "raw_advanced": f"""
        CASE WHEN player IS NULL THEN 'no_name'
             WHEN player = '{SUMMARY_ROW_NAME}' THEN 'summary_row'
             WHEN displaced THEN 'covered_by_total' END""",
    "raw_contracts": f"""
        CASE {_INVALID_PLAYER_CASES}
             WHEN amount IS NULL THEN 'no_salary'
             WHEN row_id > first_row_id THEN 'repeat' END""",
    "raw_box": f"CASE {_INVALID_PLAYER_CASES} WHEN displaced THEN 'covered_by_total' END",
}


def clean_advanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw advanced stats: prefer traded players' totals, drop summary rows and parse numeric columns."""
    return clean_advanced(read_input(spark, data_dir, "raw_advanced"))


def clean_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw contracts: parse salaries and drop header, blank and duplicate rows."""
    return clean_contracts(read_input(spark, data_dir, "raw_contracts"))


def clean_box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw box score rows for all modes and derive the two-point percentage."""
    return clean_box(read_input(spark, data_dir, "raw_box"))


def clean_minutes_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per game from the raw per-game box score rows."""
    return select_minutes_per_game(
        clean_box(read_input(spark, data_dir, "raw_box").filter("mode = 'per_game'"))
    )


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with its cell values and drop reason for auditing."""

    def get_dropped_rows(source: str) -> DataFrame:
        raw_df = read_input(spark, data_dir, source)
        if source == "raw_contracts":
            flagged_df = _with_first_row_id(raw_df)
        else:
            flagged_df = flag_superseded_rows(
                raw_df,
                (
                    [*LEAGUE_SEASON_KEYS, "mode"]
                    if source == "raw_box"
                    else LEAGUE_SEASON_KEYS
                ),
            )
        cells_sql = ", ".join(
            f"'{name}', {name}"
            for name in raw_df.columns
            if name not in ("row_id", *PLAYER_KEYS)
        )
        return flagged_df.selectExpr(
            f"'{source}' AS source",
            "row_id",
            *PLAYER_KEYS,
            f"{_DROP_REASONS[source]} AS reason",
            f"map({cells_sql}) AS cells",
        ).filter("reason IS NOT NULL")

    quarantine_table = Warehouse(spark, warehouse_dir)[QUARANTINED_ROWS]
    quarantine_table.overwrite(union_all(map(get_dropped_rows, _DROP_REASONS)))
    return quarantine_table.read().drop("cells", "updated_at")


def _with_first_row_id(contracts_df: DataFrame) -> DataFrame:
    """Add the parsed ``amount`` and, for duplicates of the same player and amount, the ``first_row_id``."""
    duplicates_df = (
        parse_valid_contracts(contracts_df)
        .groupBy(*PLAYER_KEYS, col("salary").alias("amount"))
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_listings"))
        .filter("n_listings > 1")
    )
    return skew_aware_join(
        contracts_df.withColumn("amount", parse_money(col("salary"))),
        duplicates_df,
        [*PLAYER_KEYS, "amount"],
        "left",
    )
