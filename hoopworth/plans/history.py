"""Salary and rank history from archived page snapshots, and future salary commitments from contract pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, lit, max_by

from hoopworth.functions.calendar import parse_season_label, to_utc_date
from hoopworth.operators.cleaning import clean_contracts
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.linkage import link_contracts
from hoopworth.operators.ranking import RATIO_COLUMNS, get_best_ranks, rank_contracts
from hoopworth.operators.relational import skew_aware_join
from hoopworth.plans.ingest import sources_from_pages
from hoopworth.plans.pages import read_parsed_pages
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PAGE_KEYS, RANKING_KINDS
from hoopworth.scratch import materialize
from hoopworth.sources.pages import (
    extract_contract_rows,
    explode_header_cells,
    filter_valid_pages,
    drop_superseded_pages,
)
from hoopworth.sources.warehouse import TableSpec, Warehouse

SALARY_HISTORY = TableSpec(
    "salary_history",
    """league_id bigint, season int, url string, player string, salary double,
    valid_from timestamp, valid_to timestamp, n_versions bigint""",
    required="player",
)
RANK_HISTORY = TableSpec(
    "rank_history",
    "league_id bigint, season int, as_of date, player string, best_rank int, league_size bigint",
    slice_keys=(*LEAGUE_SEASON_KEYS, "as_of"),
    required="player",
)


def salary_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each listed salary's validity periods (SCD Type 2); ``valid_to`` is null while it is still listed."""
    url_keys = [*LEAGUE_SEASON_KEYS, "url"]
    pages_df = materialize(
        drop_superseded_pages(
            filter_valid_pages(read_parsed_pages(spark, data_dir, ["contracts"])),
            "fetched_at",
        )
    )
    versions = (
        SkewAwareGroups.of(
            pages_df.select(*url_keys, "page_id", "fetched_at"), url_keys
        )
        .with_position("version", ["fetched_at"])
        .with_preceding(
            "next_fetched_at", "min", col("fetched_at"), [desc("fetched_at")]
        )
    )
    contracts_df = clean_contracts(
        extract_contract_rows(pages_df, ["page_id"]), ["page_id"]
    )
    # Gaps and islands: version - listing is constant while a salary appears in consecutive page versions.
    listings = versions.map(lambda df: df.join(contracts_df, "page_id")).within(
        "player", "salary"
    )
    periods_df = (
        listings.with_position("listing", ["version"])
        .rows.groupBy(*listings.keys, expr("version - listing AS run"))
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_fetched_at", "version").alias("valid_to"),
            count("*").alias("n_versions"),
        )
    )
    history_table = Warehouse(spark, warehouse_dir)[SALARY_HISTORY]
    history_table.overwrite(periods_df)
    return history_table.read().drop("updated_at")


def daily_rank_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Recompute the ranking as of the end of each fetch day, and overwrite those days in ``rank_history``.

    If ``since`` (an ISO date) is given, earlier days are left unchanged. All days are computed together,
    with the date as an additional grouping key, so each page is parsed only once.
    """
    parsed_df = filter_valid_pages(
        read_parsed_pages(spark, data_dir, RANKING_KINDS)
    ).withColumn("day", to_utc_date(col("fetched_at")))
    pages_df = materialize(drop_superseded_pages(parsed_df, "day"))
    days_df = pages_df.selectExpr(*LEAGUE_SEASON_KEYS, "day AS as_of").distinct()
    if since:
        days_df = days_df.filter(col("as_of") >= lit(since).cast("date"))

    # Each page key has at most one row per day here, so the number of days bounds the window partition size.
    next_day = lead("day").over(Window.partitionBy(*PAGE_KEYS).orderBy("day"))
    validity_df = pages_df.select(
        "page_id", *LEAGUE_SEASON_KEYS, "day", next_day.alias("next_day")
    )
    active_versions_df = skew_aware_join(
        validity_df, days_df, LEAGUE_SEASON_KEYS
    ).filter("as_of >= day AND (as_of < next_day OR next_day IS NULL)")
    daily_snapshots_df = pages_df.join(
        materialize(active_versions_df.select("page_id", "as_of")), "page_id"
    )

    keys = RANK_HISTORY.slice_keys
    linked_df = link_contracts(
        sources_from_pages(daily_snapshots_df, keys), keys
    ).select(*keys, "player", *RATIO_COLUMNS)
    history_table = Warehouse(spark, warehouse_dir)[RANK_HISTORY]
    history_table.replace(days_df, get_best_ranks(rank_contracts(linked_df, keys)))
    return history_table.read().drop("updated_at")


def contract_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each league's committed salaries for the current and future seasons."""
    pages_df = drop_superseded_pages(
        filter_valid_pages(read_parsed_pages(spark, data_dir, ["contracts"]))
    )
    salaries_df = (
        explode_header_cells(pages_df, LEAGUE_SEASON_KEYS)
        .withColumns(
            {
                "pay_season": parse_season_label(col("header")),
                "salary": col("cell_text"),
            }
        )
        .filter("is_first AND pay_season IS NOT NULL")
    )
    keys = [*LEAGUE_SEASON_KEYS, "pay_season"]
    agg_exprs = (
        "count(DISTINCT player) AS n_players",
        "sum(salary) AS committed",
        "max(salary) AS largest",
    )
    return clean_contracts(salaries_df, keys).groupBy(*keys).agg(*map(expr, agg_exprs))
