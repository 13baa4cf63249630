"""Read the current state of the loaded tables: published warehouse data overlaid on the stored input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, lit, sequence, xxhash64

from hoopworth.operators.linkage import RankingSources
from hoopworth.sources.inputs import has_input, read_input
from hoopworth.sources.tables import BOX_STATS, SOURCE_TABLES, STORED_INPUT_NAMES
from hoopworth.sources.warehouse import TableSpec, Warehouse


def build_equality_filter(**values: int | str | None) -> Column:
    """Build a predicate that each named column equals its value. None values are ignored."""
    condition = lit(True)
    for name, value in values.items():
        if value is not None:
            condition &= col(name) == value
    return condition


def read_published_table(
    spark: SparkSession,
    warehouse_dir: str | None,
    spec: TableSpec,
    predicate: Column | None = None,
) -> DataFrame | None:
    """Read a warehouse table, or return None if there is no warehouse or the table does not exist.

    Throughout this module, ``predicate`` is a filter on league and season that is pushed down to every scan.
    """
    if warehouse_dir is None:
        return None
    table = Warehouse(spark, warehouse_dir)[spec]
    return table.read(predicate) if table.exists() else None


def read_stored_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    spec: TableSpec,
    predicate: Column | None = None,
) -> DataFrame:
    """Read one of the four loaded tables. If the warehouse has only incremental loads, overlay them on the input."""
    input_name = STORED_INPUT_NAMES[spec]
    table = warehouse_dir and Warehouse(spark, warehouse_dir)[spec]
    if not table or not table.exists():
        return read_input(spark, data_dir, input_name).filter(
            build_equality_filter() if predicate is None else predicate
        )
    warehouse_only = table.is_whole() or not has_input(spark, data_dir, input_name)
    return table.read(
        predicate,
        over=None if warehouse_only else read_input(spark, data_dir, input_name),
    )


def read_stored_table_with_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Like :func:`read_stored_table`, with an ``id`` per row. Warehouse tables store no IDs, so a row hash is used."""
    df = read_stored_table(spark, data_dir, warehouse_dir, spec).drop("updated_at")
    if "id" in df.columns:
        return df
    numbered_df = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    null_mask = array(*map(isnull, df.columns))
    return numbered_df.select(
        xxhash64(*df.columns, null_mask, "copy").alias("id"), *df.columns
    )


def read_stored_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    predicate: Column | None = None,
) -> RankingSources:
    """Read the advanced statistics, salaries and minutes tables."""
    return RankingSources(
        *(
            read_stored_table(spark, data_dir, warehouse_dir, spec, predicate)
            for spec in SOURCE_TABLES
        )
    )


def stored_box(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read the box statistics table."""
    return read_stored_table(spark, data_dir, warehouse_dir, BOX_STATS, predicate)
