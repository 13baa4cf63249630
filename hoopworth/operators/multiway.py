"""Multiway inner join on shared keys, load-balanced by output size.

Adaptive query execution detects skew by input size, but a few hundred rows per table can fan out to millions.
A first shuffle therefore joins the keys with few rows and only flags the hot keys. The rows of each hot key are
then counted and salted into buckets (``lane`` columns) per table, and every combination of buckets, a *cell*, is
cross-joined independently. A key that is missing from any table has no cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from hoopworth.operators.relational import (
    broadcast_if_small,
    skew_aware_join,
    union_all,
)
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import task_count

# Approximate number of rows from each table per cell.
ROWS_PER_CHUNK = 32


def multiway_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join ``tables`` on ``keys`` with null-safe equality. The result is materialized to files."""
    side_cols = [f"_side_{index}" for index in range(len(tables))]
    unioned = union_all(
        table.select(*keys, struct(*table.drop(*keys).columns).alias(side))
        for side, table in zip(side_cols, tables)
    )
    # Each task shuffles only enough rows per key to detect a hot key. The hash speeds up the sort.
    hot_key_threshold = 2 * ROWS_PER_CHUNK
    hashed_keys = ["_hash", *keys]
    observation = Observation()
    collected = (
        unioned.withColumn("_hash", xxhash64(*keys))
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*hashed_keys).orderBy("_hash")),
        )
        .filter(f"_place <= {hot_key_threshold + 1}")
        .groupBy(*hashed_keys)
        .agg(
            expr(f"count(*) > {hot_key_threshold} AS _crowded"),
            *_collect_side_lists(side_cols),
        )
        .withColumns(
            {side: expr(f"if(_crowded, array(NULL), {side})") for side in side_cols}
        )
    )
    first_pass = _explode_cross_product(
        collected, [*keys, "_crowded"], side_cols
    ).observe(observation, count_if("_crowded").alias("n"))
    first_pass = materialize(first_pass)
    joined = first_pass.filter("NOT _crowded").drop("_crowded")
    if n_hot_keys := observation.get["n"]:
        hot_keys = broadcast_if_small(
            first_pass.filter("_crowded").select(*keys), n_hot_keys
        )
        joined = joined.unionByName(
            materialize(
                _cross_product_by_cell(
                    skew_aware_join(unioned, hot_keys, keys), keys, side_cols
                )
            )
        )
    return joined


def _cross_product_by_cell(
    df: DataFrame, keys: Sequence[str], side_cols: Sequence[str]
) -> DataFrame:
    # Salting by row ID spreads even identical rows. Materialize the IDs first so that a retried task sees the same ones.
    df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    n_cells = expr(" * ".join(f"{side}_lanes" for side in side_cols))
    bucket_counts = df.groupBy(*keys).agg(
        *(
            ceil(count(side) / ROWS_PER_CHUNK).alias(f"{side}_lanes")
            for side in side_cols
        )
    )
    bucket_counts, n_keys = materialize_and_count(bucket_counts.filter(n_cells > 0))
    n_output_rows = (
        bucket_counts.agg(F.sum(n_cells)).first()[0] or 0
    ) * ROWS_PER_CHUNK ** len(side_cols)

    df = skew_aware_join(df, broadcast_if_small(bucket_counts, n_keys), keys)
    bucket_cols = [f"{side}_lane" for side in side_cols]
    for side, bucket_col in zip(side_cols, bucket_cols):
        buckets_sql = f"if({side} IS NULL, sequence(0, {side}_lanes - 1), array(pmod(xxhash64(_row), {side}_lanes)))"
        df = df.withColumn(bucket_col, explode(expr(buckets_sql)))
    cells = df.repartition(
        task_count(df.sparkSession, n_output_rows), *keys, *bucket_cols
    ).groupBy(*keys, *bucket_cols)
    return _explode_cross_product(
        cells.agg(*_collect_side_lists(side_cols)), keys, side_cols
    )


def _collect_side_lists(side_cols: Sequence[str]) -> list[Column]:
    return [collect_list(side).alias(side) for side in side_cols]


def _explode_cross_product(
    df: DataFrame, passthrough_cols: Sequence[str], side_cols: Sequence[str]
) -> DataFrame:
    for side in side_cols:
        df = df.withColumn(side, explode(side))
    return df.select(*passthrough_cols, *(f"{side}.*" for side in side_cols))
