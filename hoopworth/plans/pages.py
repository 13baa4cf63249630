"""Parse and validate fetched pages, select the latest valid fetches, and detect schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import skew_aware_join
from hoopworth.operators.renamed_columns import find_renamed_columns
from hoopworth.schemas import HEADER_KEYED_KINDS, LEAGUE_SEASON_KEYS, PAGE_KEYS
from hoopworth.scratch import materialize
from hoopworth.sources.inputs import read_input
from hoopworth.sources.pages import (
    FETCH_ORDER,
    explode_attribute_cells,
    explode_header_cells,
    parse_pages,
    repartition_pages,
    filter_invalid_pages,
)
from hoopworth.sources.tables import QUARANTINED_PAGES
from hoopworth.sources.warehouse import Warehouse


def read_parsed_pages(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] | None = None,
    with_rows: bool = True,
) -> DataFrame:
    """Read and parse fetched pages of the given kinds (all by default), including duplicate deliveries."""
    pages = read_input(spark, data_dir, "stat_pages")
    if kinds is not None:
        pages = pages.filter(col("kind").isin(*kinds))
    return parse_pages(repartition_pages(pages), with_rows)


def _read_distinct_pages(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] | None = None,
    with_rows: bool = True,
) -> DataFrame:
    # Deduplicate after parsing, because a page's parsed table is much smaller than its HTML.
    return read_parsed_pages(spark, data_dir, kinds, with_rows).dropDuplicates(
        ["page_id"]
    )


def extract_attribute_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of every fetched advanced page, keyed by their ``data-stat`` attribute."""
    return explode_attribute_cells(_read_distinct_pages(spark, data_dir, ["advanced"]))


def extract_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of every fetched contract or box page, keyed by the text of the last header row."""
    cells = explode_header_cells(
        _read_distinct_pages(spark, data_dir, HEADER_KEYED_KINDS)
    )
    return cells.select("page_id", "row_no", "col_no", "header", "cell_text")


def page_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every fetched page, quarantining error pages and pages with changed layouts instead of failing."""
    pages = materialize(
        _read_distinct_pages(spark, data_dir, with_rows=False).drop("headers")
    )
    Warehouse(spark, warehouse_dir)[QUARANTINED_PAGES].upsert(
        filter_invalid_pages(pages)
    )
    return pages.select("page_id", *LEAGUE_SEASON_KEYS, "kind", "status", "n_rows")


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid fetch of each URL and the number of failed fetches since."""
    pages = materialize(
        _read_distinct_pages(spark, data_dir, with_rows=False).drop("headers")
    )
    fetch_sort_key = struct(*FETCH_ORDER)
    latest_valid = (
        pages.filter("status = 'ok'")
        .groupBy(*PAGE_KEYS)
        .agg(F.max(fetch_sort_key).alias("chosen"))
    )
    return (
        skew_aware_join(pages, latest_valid, PAGE_KEYS)
        .groupBy(*PAGE_KEYS, "chosen")
        .agg(
            count("*").alias("n_fetches"),
            count_if(fetch_sort_key > col("chosen")).alias("n_failed_since"),
        )
        .select(
            *PAGE_KEYS,
            "chosen.page_id",
            "chosen.fetched_at",
            "n_fetches",
            "n_failed_since",
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers added or removed between consecutive fetches of a page."""
    pages = _read_distinct_pages(
        spark, data_dir, HEADER_KEYED_KINDS, with_rows=False
    ).filter("headers IS NOT NULL")
    fetches = SkewAwareGroups.of(pages, PAGE_KEYS).with_previous(FETCH_ORDER, "headers")
    header_diff_expr = """
        map('added', array_except(headers, previous.headers), 'removed', array_except(previous.headers, headers))"""
    return (
        fetches.rows.selectExpr(
            "*", f"explode({header_diff_expr}) AS (change, changed)"
        )
        .selectExpr(
            "page_id",
            "previous.page_id AS previous_page_id",
            "url",
            "fetched_at",
            "explode(changed) AS header",
            "change",
        )
        .filter("header IS NOT NULL")
    )


def recover_drifted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each required header missing from a page to the renamed column that holds its values, if any.

    ``rescued`` indicates whether all of the page's missing columns were found. Loads use these pages
    when run with ``recover_drift``.
    """
    return find_renamed_columns(
        materialize(_read_distinct_pages(spark, data_dir, HEADER_KEYED_KINDS))
    )
