"""Skew-aware ranks, row numbers and running aggregates within groups.

A window function sends a whole group to one task. That is the cheapest plan for a typical
league-season of a few hundred rows, but does not scale to one that holds a third of the table.
:class:`SkewAwareGroups` therefore checks group sizes first. Groups within the row limit use plain
windows, which share one shuffle. Larger groups are range-partitioned into sorted blocks that are
processed in parallel, and each block is combined with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    spark_partition_id,
    struct,
)

from hoopworth.operators.relational import broadcast_if_small, union_all
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import get_group_row_limit, task_count

DataFrameTransform = Callable[[DataFrame], DataFrame]
SortOrder = Sequence[Column | str]
Aggregate = Literal["sum", "min", "max"]

# Aggregate name -> (aggregate function, function to merge two partial results). A null partial result means no rows.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def average_rank(*span_cols: str) -> Column:
    """Return the average rank of tied rows, rounded down: 9, 7, 7, 7, 7, 1 rank as 1, 3, 3, 3, 3, 6.

    ``span_cols`` are columns created by :meth:`SkewAwareGroups.with_spans`. Given the spans of one
    value in several disjoint populations, the result is its rank in their union.
    """
    bounds_sum_sql = " + ".join(
        f"{span_col}.before + {span_col}.through" for span_col in span_cols
    )
    return expr(f"({bounds_sum_sql} + 1) div 2")


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by non-null ``keys``, split into ``small`` groups that fit in one task and ``large`` ones that do not.

    ``n_rows`` is the row count at the time the group sizes were computed. ``is_stored`` is true if
    ``large`` has not been transformed since, and so is cheap to read twice.
    """

    keys: tuple[str, ...]
    small: DataFrame | None
    large: DataFrame | None
    n_rows: int
    is_stored: bool = True

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize ``df`` and split its groups by size."""
        return cls.of_stored(*materialize_and_count(df), keys)

    @classmethod
    def of_stored(cls, df: DataFrame, n_rows: int, keys: Sequence[str]) -> Self:
        """Split groups by size, given a DataFrame that is already counted and cheap to re-read."""
        row_limit = get_group_row_limit(df.sparkSession)
        if n_rows > row_limit:
            group_sizes = df.groupBy(*keys).count()
            large_keys, n_large_keys = materialize_and_count(
                group_sizes.filter(col("count") > row_limit).select(*keys)
            )
            if n_large_keys:
                large_keys = broadcast_if_small(large_keys, n_large_keys)
                small, large = (
                    df.join(large_keys, list(keys), how)
                    for how in ("left_anti", "left_semi")
                )
                return cls(tuple(keys), small, large, n_rows)
        return cls(tuple(keys), df, None, n_rows)

    @classmethod
    def whole(cls, df: DataFrame) -> Self:
        """Treat the whole DataFrame as one large group, so that it is never sent to a single task."""
        return cls((), None, *materialize_and_count(df))

    @property
    def rows(self) -> DataFrame:
        """The union of the small and large groups."""
        return union_all(df for df in (self.small, self.large) if df is not None)

    def map(
        self,
        transform: DataFrameTransform,
        large_transform: DataFrameTransform | None = None,
    ) -> Self:
        """Apply ``transform`` to all groups, using ``large_transform`` for the large ones if given.

        The transform must not mix groups or grow a group past the row limit.
        """
        return replace(
            self,
            small=None if self.small is None else transform(self.small),
            large=(
                None
                if self.large is None
                else (large_transform or transform)(self.large)
            ),
            is_stored=False,
        )

    def only_large(self) -> Self:
        """Keep only the groups that are too large for one task."""
        return replace(self, small=None)

    def within(self, *columns: str) -> Self:
        """Add ``columns`` to the grouping keys. Subgroups of a small group do not need to be recounted."""
        # The finer keys go first, because Spark sorts fastest when the leading column has high cardinality.
        return replace(self, keys=(*columns, *self.keys))

    def remeasured(self) -> Self:
        """Recount and reclassify the large groups. Useful after they have been filtered or subdivided."""
        if self.large is None:
            return self
        recounted = self.of(self.large, self.keys)
        small = (
            recounted.small
            if self.small is None
            else self.small.unionByName(recounted.small)
        )
        return replace(self, small=small, large=recounted.large, is_stored=True)

    def regrouped(self, keys: Sequence[str]) -> Self:
        """Group by new ``keys``, which must include the keys used to compute the group sizes."""
        return replace(self, keys=tuple(keys))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns using row-level expressions."""
        return self.map(lambda df: df.withColumns(columns))

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to every row."""

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
            )

        def aggregate_with_join(df: DataFrame) -> DataFrame:
            df = self._reusable(df)
            totals = df.groupBy(*self.keys).agg(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            )
            return df.join(
                broadcast_if_small(*materialize_and_count(totals)), list(self.keys)
            )

        return self.map(aggregate_with_window, aggregate_with_join)

    def with_size(self, output_col: str) -> Self:
        """Add the group's row count to every row."""
        return self.with_totals(**{output_col: count("*")})

    def with_preceding(
        self, output_col: str, aggregate: Aggregate, value: Column, order_by: SortOrder
    ) -> Self:
        """Add a running aggregate of ``value`` over the preceding rows in the group; null for the first row."""

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            return df.withColumn(
                output_col,
                _AGGREGATES[aggregate][0](value).over(
                    _preceding_rows_window(self.keys, order_by)
                ),
            )

        def aggregate_in_blocks(df: DataFrame) -> DataFrame:
            # Row IDs break ties, so a run of equal rows can span blocks. They are non-deterministic,
            # so materialize them first to ensure a retried task sees the same IDs.
            df, n_rows = materialize_and_count(
                df.withColumn("_row", monotonically_increasing_id())
            )
            return _running_aggregate_in_blocks(
                df, n_rows, self.keys, output_col, aggregate, value, [*order_by, "_row"]
            ).drop("_row")

        return self.map(aggregate_with_window, aggregate_in_blocks)

    def with_previous(self, order_by: Sequence[str], *columns: str) -> Self:
        """Add ``previous``, a struct of the previous row's ``order_by`` and ``columns`` values, sorting ascending."""
        return self.with_preceding(
            "previous", "max", struct(*order_by, *columns), order_by
        )

    def with_position(self, output_col: str, order_by: SortOrder) -> Self:
        """Add a 1-based row number within each group."""
        counted = self.with_preceding(output_col, "sum", lit(1), order_by)
        return counted.with_columns(
            **{output_col: expr(f"coalesce({output_col}, 0) + 1")}
        )

    def with_spans(self, weight_col: str | None = None, /, **values: Column) -> Self:
        """Add the ascending rank span within the group for each of the non-null numeric ``values``.

        Each new column is a struct: ``before`` counts the rows with a lower value and ``through``
        those with a lower or equal value. If ``weight_col`` is given, the counts are weighted by it.
        """
        row_weight = col(weight_col) if weight_col else lit(1)

        def build_rank_span(value: Column) -> Column:
            window = Window.partitionBy(*self.keys).orderBy(value)
            through = F.sum(row_weight).over(window)
            if weight_col:
                before = through - F.sum(row_weight).over(window.rangeBetween(0, 0))
            else:
                before = rank().over(window).cast("bigint") - 1
            return struct(before.alias("before"), through.alias("through"))

        return self.map(
            lambda df: df.withColumns(
                {name: build_rank_span(value) for name, value in values.items()}
            ),
            lambda df: _rank_spans_in_blocks(
                self._reusable(df), self.keys, row_weight, values
            ),
        )

    def with_tie_ranks(self, **values: Column) -> Self:
        """Rank each of ``values`` in ascending order, averaging ties; see :func:`average_rank`."""
        return self.with_spans(**values).with_columns(
            **{name: average_rank(name) for name in values}
        )

    def with_median(self, output_col: str, value_col: str) -> Self:
        """Add the group's exact median of ``value_col`` (the mean of the one or two middle values) to every row."""
        middle_value = expr(
            f"if(2 * _place BETWEEN _size AND _size + 2, {value_col}, NULL)"
        )
        numbered = self.with_position("_place", [value_col]).with_size("_size")
        return numbered.with_totals(**{output_col: avg(middle_value)}).map(
            lambda df: df.drop("_place", "_size")
        )

    def _reusable(self, df: DataFrame) -> DataFrame:
        return df if self.is_stored else materialize(df)


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregate_in_blocks(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    output_col: str,
    aggregate: Aggregate,
    value: Column,
    order_by: SortOrder,
) -> DataFrame:
    """Compute a running aggregate over at most ``n_rows`` rows, which must be unique on ``keys`` plus ``order_by``."""
    agg_func, merge_func = _AGGREGATES[aggregate]
    n_blocks = task_count(df.sparkSession, n_rows)
    # Range boundaries come from a random sample, so materialize the blocks before reading them twice.
    blocks = materialize(
        df.repartitionByRange(n_blocks, *keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )

    # Only a block's first group can continue from an earlier block, so there is at most one carry-over per block.
    carry_overs = (
        blocks.groupBy("_block", *keys)
        .agg(agg_func(value).alias("_carry"))
        .withColumn(
            "_carry", agg_func("_carry").over(_preceding_rows_window(keys, ["_block"]))
        )
        .filter("_carry IS NOT NULL")
    )
    return (
        blocks.withColumn(
            output_col,
            agg_func(value).over(_preceding_rows_window(["_block", *keys], order_by)),
        )
        .join(
            broadcast_if_small(carry_overs, n_blocks, row_bytes=1024),
            ["_block", *keys],
            "left",
        )
        .withColumn(output_col, merge_func(col("_carry"), col(output_col)))
        .drop("_block", "_carry")
    )


def _rank_spans_in_blocks(
    df: DataFrame, keys: Sequence[str], weight: Column, values: dict[str, Column]
) -> DataFrame:
    """Compute rank spans for large groups, pre-aggregating by value so that tied rows are sorted as a single row."""
    n_values = df.count() * len(values)
    df = df.withColumns({name: value.cast("double") for name, value in values.items()})
    value_counts = (
        df.select(
            *keys,
            weight.alias("_tied"),
            posexplode(array(*values)).alias("_which", "_value"),
        )
        .groupBy(*keys, "_which", "_value")
        .agg(F.sum("_tied").alias("_tied"))
    )
    spans = _running_aggregate_in_blocks(
        value_counts,
        n_values,
        [*keys, "_which"],
        "_before",
        "sum",
        col("_tied"),
        ["_value"],
    )
    span_sql = "named_struct('before', coalesce(_before, 0), 'through', coalesce(_before, 0) + _tied) AS _found"
    for index, name in enumerate(values):
        span_lookup = spans.filter(f"_which = {index}").selectExpr(
            *keys, f"_value AS {name}", span_sql
        )
        df = (
            df.join(span_lookup, [name, *keys])
            .drop(name)
            .withColumnRenamed("_found", name)
        )
    return df
