"""Near-optimal rosters under a salary budget, solved as a cardinality-constrained knapsack problem."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import top_n_per_key
from hoopworth.session import task_count

_ROSTER_SCHEMA = "players array<string>, total_salary double, total_ws double"


def optimize_rosters(
    candidates: SkewAwareGroups, roster_size: int, tolerance: float
) -> DataFrame:
    """Return one roster per group that fits its ``budget``, with total ``ws`` within relative ``tolerance`` of optimal.

    Salaries and win shares must be positive. Win shares are quantized down to integer grades, finely enough
    that a full roster's rounding error is below ``tolerance`` times the best affordable player's win shares.
    Only the ``roster_size`` cheapest players in each grade need to be considered, so the task that solves
    a group receives at most about ``roster_size ** 2 / tolerance`` rows.
    """
    keys = list(candidates.keys)
    max_grade = math.ceil(roster_size / tolerance)
    affordable_df = (
        candidates.map(lambda df: df.filter("salary <= budget"))
        .with_totals(best_ws=F.max("ws"))
        .rows
    )
    graded_df = affordable_df.selectExpr(
        *keys,
        "budget",
        "player",
        "salary",
        "ws",
        f"int(ws / best_ws * {max_grade}) AS grade",
    )
    shortlist_df = top_n_per_key(
        graded_df, [*keys, "grade"], ["salary", desc("ws"), "player"], roster_size
    )

    def solve_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("salary", "ascending"), ("ws", "descending"), ("player", "ascending")]
        )
        selected_indices = solve_roster_knapsack(
            group["grade"].to_numpy(),
            group["salary"].to_numpy(),
            group["budget"][0].as_py(),
            roster_size,
        )
        roster = group.take(selected_indices).to_pydict()
        return (
            group.select([*keys, "budget"])
            .slice(0, 1)
            .append_column("players", [[sorted(roster["player"])]])
            .append_column("total_salary", [[math.fsum(roster["salary"])]])
            .append_column("total_ws", [[math.fsum(roster["ws"])]])
        )

    schema = StructType(
        [*graded_df.select(*keys, "budget").schema, *StructType.fromDDL(_ROSTER_SCHEMA)]
    )
    n_tasks = task_count(graded_df.sparkSession, candidates.n_rows)
    return (
        shortlist_df.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(solve_group, schema)
    )


def solve_roster_knapsack(
    grades: np.ndarray, salaries: np.ndarray, budget: float, roster_size: int
) -> Sequence[int]:
    """Return the row indices that maximize total grade within the budget, using dynamic programming.

    Rows must be sorted by ascending salary.
    """
    n_totals = int(np.sort(grades)[-roster_size:].sum()) + 1
    # min_cost[size, total] is the lowest cost of a roster with that player count and total grade.
    min_cost = np.full((roster_size + 1, n_totals), np.inf)
    min_cost[0, 0] = 0.0
    improved = {}
    for row, (grade, salary) in enumerate(zip(grades, salaries)):
        if np.count_nonzero(grades[:row] >= grade) < roster_size:
            cost_with_row = min_cost[:-1, : n_totals - grade] + salary
            improved[row] = cost_with_row < min_cost[1:, grade:]
            np.minimum(min_cost[1:, grade:], cost_with_row, out=min_cost[1:, grade:])

    # Allow for floating-point error in the DP table here, then check the exact sum after backtracking.
    for total, size in np.argwhere(min_cost.T <= budget * (1 + 1e-12))[::-1].tolist():
        selected_indices = []
        for row in reversed(improved):
            if (
                size
                and total >= grades[row]
                and improved[row][size - 1, total - grades[row]]
            ):
                selected_indices.append(row)
                size, total = size - 1, total - grades[row]
        if math.fsum(salaries[selected_indices]) <= budget:
            break
    return selected_indices
