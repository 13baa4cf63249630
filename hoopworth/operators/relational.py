"""Join and top-N helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number, xxhash64

BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    key_hash_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    If ``key_hash_col`` names a column holding a hash of the keys, a later join on it and the keys reuses that shuffle.
    """
    # Lead with a hash: Spark sorts fast only if the first column has high cardinality, which a league ID rarely does.
    position = row_number().over(
        Window.partitionBy(key_hash_col or xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(f"position <= {n:d}")


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    key_hash_col: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order."""
    return top_n_per_key(df, keys, order_by, 1, key_hash_col).drop("position")


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated or joined on the same keys skips its shuffle, so all rows for a hot key
    end up in one task. Packing the join keys into a struct forces a shuffle on each side,
    and the struct's hash gives the sort a high-cardinality leading column.
    """
    join_key = f"struct({', '.join(keys)})"
    right_df = right_df.selectExpr(
        f"{join_key} AS _key", *(name for name in right_df.columns if name not in keys)
    )
    join_condition = expr(
        f"xxhash64({join_key}) = xxhash64(_key) AND {join_key} = _key"
    )
    return left_df.join(right_df, join_condition, how).drop("_key")


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int = 256) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the threshold; otherwise leave the join to shuffle."""
    return broadcast(df) if n_rows * row_bytes <= BROADCAST_THRESHOLD_BYTES else df
