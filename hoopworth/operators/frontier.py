"""Pareto layers of salary versus production."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import skew_aware_join, top_n_per_key


def compute_pareto_layers(players: SkewAwareGroups, n_layers: int) -> DataFrame:
    """Return the players in each group's first ``n_layers`` Pareto layers, with a ``layer`` column.

    A row dominates another if its ``salary`` is no higher, its ``ws`` is no lower, and at least one
    differs. Layer 1 holds the non-dominated rows, layer 2 those dominated only by layer 1, and so on.
    Sorted by ascending salary, a point is dominated if and only if an earlier point has at least as
    many win shares, so each layer takes one running maximum.
    """
    point_key = [*players.keys, "salary", "ws"]

    def select_candidates(df: DataFrame) -> DataFrame:
        # For equal win shares, each higher salary is at least one layer deeper, so keep only the lowest n_layers.
        return top_n_per_key(
            df.select(*point_key).distinct(),
            [*players.keys, "ws"],
            ["salary"],
            n_layers,
        )

    points = (
        players.map(select_candidates)
        .remeasured()
        .with_columns(layer=lit(None).cast("int"))
    )
    for layer in range(1, n_layers + 1):
        points = points.with_preceding(
            "best_so_far",
            "max",
            expr("if(layer IS NULL, ws, NULL)"),
            ["salary", desc("ws")],
        ).with_columns(
            layer=expr(f"coalesce(layer, if(best_so_far >= ws, NULL, {layer}))")
        )
    return skew_aware_join(
        players.rows,
        points.rows.filter("layer IS NOT NULL").select(*point_key, "layer"),
        point_key,
    )
