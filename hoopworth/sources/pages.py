"""Parse fetched HTML pages once, validate them, and extract table cells by column name.

A *parsed page* is one row with the page's metadata, its ``status`` and its table. Contract and
box pages have ``headers`` and ``header_rows``; advanced pages have ``attribute_rows``.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    desc,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hoopworth.functions.calendar import format_season_label
from hoopworth.operators.relational import first_row_per_key
from hoopworth.schemas import (
    ADVANCED_STAT_COLUMNS,
    BOX_HEADERS,
    BOX_MODES,
    HEADER_KEYED_KINDS,
    LEAGUE_SEASON_KEYS,
    PAGE_KEYS,
    PAGE_KINDS,
)
from hoopworth.sources.html_tables import (
    OversizedTableError,
    parse_attribute_table,
    header_rows,
)

ADVANCED_TABLE_ID = "advanced"
# Required headers for a box page. Minutes are optional, and Tm is accepted as an alias for Team.
REQUIRED_BOX_HEADERS = (
    "Player",
    "Team",
    *(header for header in BOX_HEADERS.values() if header != "MP"),
)

PAGE_STATUSES = ("ok", "no_html", "no_table", "missing_column", "unknown_kind")

FETCH_ORDER = ("fetched_at", "page_id")
PAGE_METADATA_COLUMNS = ("page_id", *PAGE_KEYS, "fetched_at")

_MAX_CELLS_PER_BATCH = 100_000
# An Arrow batch holds thousands of rows, so HTML is sent to Python in chunks of at most this many characters.
_HTML_CHUNK_CHARS = 512
_CELL_TYPE = pa.struct(
    {
        "stat": pa.string(),
        "cell_text": pa.string(),
        "append_id": pa.string(),
        "has_link": pa.bool_(),
    }
)
_SUMMARY_FIELDS = {"n_rows": pa.int64(), "headers": pa.list_(pa.string())}
_CONTENT_FIELDS = {
    "header_rows": pa.list_(pa.list_(pa.string())),
    "attribute_rows": pa.list_(
        pa.struct({"is_header_row": pa.bool_(), "cells": pa.list_(_CELL_TYPE)})
    ),
}
PARSED_PAGE_SCHEMA = ", ".join(
    [
        "page_id bigint, league_id bigint, season int, kind string, url string, fetched_at timestamp, has_html boolean",
        *(
            f"{field.name} {field.dataType.simpleString()}"
            for field in from_arrow_schema(pa.schema(_SUMMARY_FIELDS | _CONTENT_FIELDS))
        ),
        "status string",
    ]
)


def repartition_pages(pages_df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition pages if there are fewer partitions than cores. Large inputs are not shuffled.

    For a streaming DataFrame, pass a batch scan of the same files as ``like``.
    """
    n_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (pages_df if like is None else like).rdd.getNumPartitions()
    return pages_df.repartition(n_cores) if n_partitions < n_cores else pages_df


def parse_pages(pages_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Replace ``html`` with the parsed table and a status. Malformed pages never raise.

    A table whose spans expand to millions of cells is marked ``no_table``, so that its page is quarantined.
    If ``with_rows`` is false, the Python worker returns only ``headers`` and ``n_rows`` for each table.
    """
    table_schema = pa.schema(
        {**_SUMMARY_FIELDS, **_CONTENT_FIELDS} if with_rows else _SUMMARY_FIELDS
    )

    def parse_table(kind: str, html: str) -> dict:
        if (
            html
            and kind == "advanced"
            and (rows := parse_attribute_table(html, ADVANCED_TABLE_ID)) is not None
        ):
            return {"n_rows": len(rows), "attribute_rows": rows}
        with suppress(OversizedTableError):
            if html and kind in HEADER_KEYED_KINDS and (table := header_rows(html)):
                return {
                    "n_rows": len(table[1]),
                    "headers": table[0],
                    "header_rows": table[1],
                }
        return {}

    def build_output_batch(
        end_markers: pa.RecordBatch, tables: list[dict]
    ) -> pa.RecordBatch:
        metadata = end_markers.drop_columns("piece")
        parsed = pa.RecordBatch.from_pylist(tables, table_schema)
        return pa.RecordBatch.from_arrays(
            metadata.columns + parsed.columns,
            metadata.schema.names + table_schema.names,
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            tables, end_indices, n_cells = [], [], 0
            for index, chunk in enumerate(
                batch["piece"].to_numpy(zero_copy_only=False)
            ):
                if chunk is not None:
                    chunks.append(chunk)
                    continue
                tables.append(
                    table := parse_table(batch["kind"][index].as_py(), "".join(chunks))
                )
                end_indices.append(index)
                chunks.clear()
                n_cells += (table.get("n_rows", 0) + 1) * len(
                    table.get("headers", ADVANCED_STAT_COLUMNS)
                )
                # Flush every few pages to bound memory, since their cells are many small Python objects.
                if n_cells > _MAX_CELLS_PER_BATCH:
                    yield build_output_batch(batch.take(end_indices), tables)
                    tables, end_indices, n_cells = [], [], 0
            if tables:
                yield build_output_batch(batch.take(end_indices), tables)

    pages_df = _split_html_into_chunks(pages_df)
    output_schema = StructType(
        [*pages_df.drop("piece").schema, *from_arrow_schema(table_schema)]
    )
    return with_status(pages_df.mapInArrow(parse_batches, output_schema))


def _split_html_into_chunks(pages_df: DataFrame) -> DataFrame:
    """Explode each page into consecutive rows with an HTML chunk in ``piece``, followed by a null end marker."""
    chunks_expr = (
        f"regexp_extract_all(coalesce(html, ''), '(?s).{{1,{_HTML_CHUNK_CHARS}}}', 0)"
    )
    flagged_df = pages_df.withColumn("has_html", col("html").isNotNull())
    return flagged_df.selectExpr(
        *PAGE_METADATA_COLUMNS,
        "has_html",
        f"explode(concat({chunks_expr}, array(string(NULL)))) AS piece",
    )


def missing_headers() -> Column:
    """Return the required headers missing from a parsed page, or null if it has no headers."""
    contract_headers = array(lit("Player"), format_season_label(col("season")))
    required = when(expr("kind = 'contracts'"), contract_headers).otherwise(
        lit(list(REQUIRED_BOX_HEADERS))
    )
    return array_except(
        required,
        expr(
            "if(array_contains(headers, 'Tm'), array_append(headers, 'Team'), headers)"
        ),
    )


def with_status(parsed_df: DataFrame) -> DataFrame:
    """Add a ``status`` column holding ``ok`` or the reason the page cannot be loaded."""
    return parsed_df.withColumn(
        "status",
        when(~col("kind").isin(*PAGE_KINDS), "unknown_kind")
        .when(expr("NOT has_html"), "no_html")
        .when(expr("n_rows IS NULL"), "no_table")
        .when(array_size(missing_headers()) > 0, "missing_column")
        .otherwise("ok"),
    )


def drop_superseded_pages(parsed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest valid page per page key, and deduplicate invalid pages by ``page_id``.

    Any ``extra_keys`` columns are added to the deduplication key.
    """
    invalid_page_id = expr("if(status = 'ok', NULL, page_id)")
    return first_row_per_key(
        parsed_df,
        [*PAGE_KEYS, *extra_keys, invalid_page_id],
        [desc(name) for name in FETCH_ORDER],
    )


def filter_valid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that passed validation."""
    return parsed_df.where("status = 'ok'")


def filter_invalid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated metadata and status of the pages that failed validation."""
    return (
        parsed_df.where("status != 'ok'")
        .select(*PAGE_METADATA_COLUMNS, "status")
        .distinct()
    )


def explode_attribute_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode advanced pages into one row per cell."""
    rows_df = parsed_df.selectExpr(
        "page_id", "posexplode(attribute_rows) AS (row_index, row)"
    )
    return rows_df.selectExpr(
        "page_id", "row_index + 1 AS row_no", "inline(row.cells)", "row.is_header_row"
    )


def explode_header_cells(
    parsed_df: DataFrame, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Explode contract and box pages into one row per data cell, including the row's ``player``.

    ``is_first`` is false for a column whose header duplicates an earlier one.
    """
    return (
        parsed_df.selectExpr(
            *keys, "headers", "posexplode(header_rows) AS (row_index, row)"
        )
        .withColumn(
            "player", expr("get(row, int(array_position(headers, 'Player')) - 1)")
        )
        .selectExpr("*", "posexplode(headers) AS (col_index, header)")
        .selectExpr(
            *keys,
            "row_index + 1 AS row_no",
            "col_index + 1 AS col_no",
            "header",
            "get(row, col_index) AS cell_text",
            "player",
            "array_position(headers, header) = col_index + 1 AS is_first",
        )
    )


def extract_advanced_rows(
    parsed_df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Extract player rows from advanced pages as raw strings. A player row has a link in its name cell."""
    return (
        parsed_df.where("kind = 'advanced'")
        .selectExpr(*keys, "inline(attribute_rows)")
        .withColumn(
            "cell",
            expr("map_from_entries(transform(cells, cell -> (cell.stat, cell)))"),
        )
        .where("NOT is_header_row AND cell['name_display'].has_link")
        .selectExpr(
            *keys,
            "cell['name_display'].cell_text AS player",
            "coalesce(cell['name_display'].append_id, '') AS player_id",
            "cell['team_name_abbr'].cell_text AS team",
            *(f"cell['{stat}'].cell_text AS {stat}" for stat in ADVANCED_STAT_COLUMNS),
        )
    )


def extract_contract_rows(
    parsed_df: DataFrame, keys: Sequence[str] = LEAGUE_SEASON_KEYS
) -> DataFrame:
    """Extract rows from contract pages as raw strings, taking the salary for each page's season."""
    headers = {"player": "Player", "salary": format_season_label(col("season"))}
    return _select_columns_by_header(
        parsed_df.where("kind = 'contracts'"), keys, headers
    )


def extract_box_rows(
    parsed_df: DataFrame,
    keys: Sequence[str] = LEAGUE_SEASON_KEYS,
    modes: Sequence[str] = BOX_MODES,
) -> DataFrame:
    """Extract rows from box pages as raw strings, with the page kind as ``mode``."""
    team_header = expr("if(array_contains(headers, 'Tm'), 'Tm', 'Team')")
    pages_df = parsed_df.where(col("kind").isin(*modes)).withColumn("mode", col("kind"))
    return _select_columns_by_header(
        pages_df,
        [*keys, "mode"],
        {"player": "Player", "team": team_header, **BOX_HEADERS},
    )


def _select_columns_by_header(
    pages_df: DataFrame, keys: Sequence[str], headers: Mapping[str, Column | str]
) -> DataFrame:
    """Resolve header positions once per page, then index into every row. Missing columns are null."""
    positions = (
        array_position("headers", header).alias(f"{name}_at")
        for name, header in headers.items()
    )
    return (
        pages_df.select(*keys, "header_rows", *positions)
        .withColumn("row", explode("header_rows"))
        .selectExpr(
            *keys, *(f"get(row, int({name}_at) - 1) AS {name}" for name in headers)
        )
    )
