"""Ingest fetched pages into the four cleaned warehouse tables.

A load overwrites every league-season (and mode) partition that has a valid page, even if that page
has no rows, and leaves other partitions unchanged. Only the latest valid fetch of each URL is used.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hoopworth.functions.numbers import nullify_non_finite
from hoopworth.operators.cleaning import (
    clean_advanced,
    clean_box,
    clean_contracts,
    select_minutes_per_game,
)
from hoopworth.operators.linkage import RankingSources
from hoopworth.operators.relational import union_all
from hoopworth.operators.renamed_columns import find_renamed_columns, restore_headers
from hoopworth.plans.pages import read_parsed_pages
from hoopworth.schemas import BOX_MODES, LEAGUE_SEASON_KEYS, validate_modes
from hoopworth.scratch import materialize, scratch_scope
from hoopworth.session import run_in_parallel
from hoopworth.sources.inputs import has_input, read_input
from hoopworth.sources.pages import (
    extract_advanced_rows,
    extract_box_rows,
    extract_contract_rows,
    filter_invalid_pages,
    filter_valid_pages,
    drop_superseded_pages,
)
from hoopworth.sources.tables import (
    ADVANCED_STATS,
    BOX_STATS,
    MINUTES,
    QUARANTINED_PAGES,
    SALARIES,
    SOURCE_TABLES,
    STORED_INPUT_NAMES,
)
from hoopworth.sources.warehouse import TableSpec, Warehouse

# The page kinds that each table is loaded from.
PAGE_KINDS_BY_TABLE = {
    ADVANCED_STATS: ("advanced",),
    SALARIES: ("contracts",),
    MINUTES: ("per_game",),
    BOX_STATS: BOX_MODES,
}


def rows_from_pages(
    table: TableSpec, pages: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Extract and clean the rows for one of the four tables from valid parsed pages."""
    if table == ADVANCED_STATS:
        return clean_advanced(extract_advanced_rows(pages, keys), keys)
    if table == SALARIES:
        return clean_contracts(extract_contract_rows(pages, keys), keys)
    box_stats = clean_box(
        extract_box_rows(pages, keys, PAGE_KINDS_BY_TABLE[table]), keys, grouped=True
    )
    return select_minutes_per_game(box_stats) if table == MINUTES else box_stats


def sources_from_pages(
    pages: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> RankingSources:
    """Build the ranking sources from valid parsed pages."""
    return RankingSources(
        *(rows_from_pages(table, pages, keys) for table in SOURCE_TABLES)
    )


def get_replaced_partitions(table: TableSpec, pages: DataFrame) -> DataFrame:
    """Return the keys of the table partitions that valid parsed pages overwrite, one row per page."""
    table_pages = pages.filter(col("kind").isin(*PAGE_KINDS_BY_TABLE[table]))
    return table_pages.withColumnRenamed("kind", "mode").select(*table.slice_keys)


def sift_pages(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] | None = None,
    recover_drift: bool = False,
) -> DataFrame:
    """Parse the archive once and return the latest valid page per URL, plus all invalid pages.

    With ``recover_drift``, a page whose missing columns were only renamed is treated as valid.
    """
    pages = read_parsed_pages(spark, data_dir, kinds)
    if recover_drift:
        pages = materialize(pages.dropDuplicates(["page_id"]))
        pages = restore_headers(pages, find_renamed_columns(pages))
    return materialize(drop_superseded_pages(pages))


def seed_tables(
    warehouse: Warehouse,
    data_dir: str,
    tables: Sequence[TableSpec] = tuple(STORED_INPUT_NAMES),
) -> None:
    """Seed each table that was never fully written from its stored input, if any. Loaded partitions take precedence."""

    def seed_table(table: TableSpec) -> None:
        input_name = STORED_INPUT_NAMES[table]
        target = warehouse[table]
        if not target.is_whole() and has_input(warehouse.spark, data_dir, input_name):
            target.overwrite(
                target.read(
                    over=nullify_non_finite(
                        read_input(warehouse.spark, data_dir, input_name)
                    )
                )
            )

    run_in_parallel(warehouse.spark, *(partial(seed_table, table) for table in tables))


def seed_tables_and_parse_pages(
    warehouse: Warehouse, data_dir: str, recover_drift: bool
) -> DataFrame:
    """Seed all four tables while running :func:`sift_pages` on all page kinds, and return the parsed pages."""
    parse_task = partial(
        sift_pages, warehouse.spark, data_dir, recover_drift=recover_drift
    )
    return run_in_parallel(
        warehouse.spark, parse_task, partial(seed_tables, warehouse, data_dir)
    )[0]


def load_tables(
    warehouse: Warehouse,
    pages: DataFrame,
    tables: Sequence[TableSpec] = tuple(PAGE_KINDS_BY_TABLE),
    run_id: str | None = None,
) -> dict[str, int]:
    """Load tables from the output of :func:`sift_pages` and quarantine invalid pages. Return rows written per table."""
    valid_pages = filter_valid_pages(pages)

    def load_table(table: TableSpec) -> int:
        return warehouse[table].replace(
            get_replaced_partitions(table, valid_pages),
            rows_from_pages(table, valid_pages),
            run_id,
        )

    quarantine_task = partial(
        warehouse[QUARANTINED_PAGES].upsert, filter_invalid_pages(pages), run_id
    )
    row_counts = run_in_parallel(
        warehouse.spark,
        *(partial(load_table, table) for table in tables),
        quarantine_task,
    )
    return {
        table.name: count
        for table, count in zip([*tables, QUARANTINED_PAGES], row_counts)
    }


def with_load_name(table: TableSpec, rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``load_name``, the league-season keys and ``columns`` from a table's rows. Each box mode is a separate load."""
    if table == BOX_STATS:
        return rows.filter(col("mode").isin(*BOX_MODES)).selectExpr(
            "mode AS load_name", *LEAGUE_SEASON_KEYS, *columns
        )
    return rows.selectExpr(
        f"'{table.name}' AS load_name", *LEAGUE_SEASON_KEYS, *columns
    )


def read_published_load_rows(
    warehouse: Warehouse, tables: Sequence[TableSpec], flag_column: str
) -> DataFrame:
    """Apply :func:`with_load_name` to the currently published rows, adding ``flag_column`` for counting them."""
    return union_all(
        with_load_name(table, warehouse[table].read(), f"true AS {flag_column}")
        for table in tables
    )


def _run_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: TableSpec,
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        load_tables(
            warehouse,
            sift_pages(spark, data_dir, kinds or PAGE_KINDS_BY_TABLE[table]),
            [table],
        )
    return warehouse[table].read().drop("updated_at")


def ingest_advanced_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load ``advanced_stats`` from fetched pages, keeping the season totals of traded players."""
    return _run_ingest(spark, data_dir, warehouse_dir, ADVANCED_STATS)


def ingest_salaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load ``salaries`` from fetched contract pages, using the salary column for each page's season."""
    return _run_ingest(spark, data_dir, warehouse_dir, SALARIES)


def ingest_minutes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load ``minutes``, which determines who qualifies for the ranking, from fetched per-game pages."""
    return _run_ingest(spark, data_dir, warehouse_dir, MINUTES)


def ingest_box_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    modes: Sequence[str] = BOX_MODES,
) -> DataFrame:
    """Load the given modes of ``box_stats`` from fetched pages, in one pass."""
    return _run_ingest(spark, data_dir, warehouse_dir, BOX_STATS, validate_modes(modes))


def ingest_all_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    recover_drift: bool = False,
) -> DataFrame:
    """Run all six loads and return the before and after row counts per load and league-season."""
    warehouse = Warehouse(spark, warehouse_dir)
    pages = seed_tables_and_parse_pages(warehouse, data_dir, recover_drift)
    rows_before = read_published_load_rows(
        warehouse, list(PAGE_KINDS_BY_TABLE), "before"
    )
    load_tables(warehouse, pages)
    rows_after = read_published_load_rows(warehouse, list(PAGE_KINDS_BY_TABLE), "after")
    replaced_partitions = [
        with_load_name(
            table,
            get_replaced_partitions(table, filter_valid_pages(pages)),
            "true AS page",
        )
        for table in PAGE_KINDS_BY_TABLE
    ]
    agg_exprs = (
        "count(page) > 0 AS replaced",
        "count(before) AS rows_before",
        "count(after) AS rows_after",
    )
    return (
        union_all([rows_before, rows_after, *replaced_partitions])
        .groupBy("load_name", *LEAGUE_SEASON_KEYS)
        .agg(*map(expr, agg_exprs))
    )
