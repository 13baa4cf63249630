"""Compute each selected player's three peer-group ranks, using one algorithm for league-seasons of any size.

A player's peer group contains all of the player's own rows, plus every other row in the minutes band around the
player's primary row (``lead``). The player's own rows outside that band are *out-of-band rows* (``strays``).
Ranking each player's group separately would be quadratic in league size, so each distinct band is ranked once.
A player's ``k`` out-of-band rows then raise a member's rank sum by at most ``2k``, so only members within that
margin of the player are re-evaluated. A player with too many rows to collect into an array gets a dedicated
group instead, with the out-of-band rows added as extra members.

No task holds more of a league's rows than the group row limit. Rows are range-partitioned into bounded *blocks*,
and three stages shuffle each group's blocks: by VORP, by win shares, and by the sum of both ranks. Between stages,
members are packed into binary payloads (``parcel``), each with a rank offset (``shift``) that counts the sender's
members in earlier blocks. Primary rows and collected out-of-band rows are shuffled with them as *probes*, which
are ranked but do not affect the ranks of other rows.

A row can belong to up to a thousand groups, so the payloads are far larger than the ranking. A league-season within
the limit is a single block whose payloads stay in one task. Payloads of larger ones are compressed for the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hoopworth.operators.band_ranks import (
    GROUP_KEY,
    GROUP_BLOCK_KEY,
    SELECTION_KEY,
    TILE_KEY,
    rank_among_own,
    rank_by_sum,
    rank_by_vorp,
    rank_by_ws,
    rank_in_place,
    rebatch_by_key,
)
from hoopworth.operators.bands import band_join, is_in_band
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.ranking import PRIMARY_ROW_ORDER, RATIO_COLUMNS
from hoopworth.operators.relational import (
    asc_nulls_last,
    broadcast_if_small,
    skew_aware_join,
    union_all,
)
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import get_group_row_limit, task_count

LOCAL_RANK_COLUMNS = ("local_vorp_rank", "local_ws_rank", "local_value_rank")

# Maximum number of rows per player to collect into an array.
_LISTED_ROWS = 256
# Target tile size (rows x groups). A block's groups are split into parts of about this size.
_CELLS_PER_TILE = 25_000_000
_RATIO_NAMES = ("vorp", "ws")
_POINT_COLUMNS = ("min", "vorp_order", "ws_order", "block", "ws_place")
_POINT_STRUCT_SQL = f"struct(position, {', '.join(_POINT_COLUMNS)})"
_SHUFFLE_COLUMNS = (
    *GROUP_BLOCK_KEY,
    *(
        "league_rows",
        "role",
        "player",
        "lead",
        "strays",
        "vorp_order",
        "ws_order",
        "vorp_doubled",
        "ws_doubled",
    ),
    *(f"bigint(NULL) AS {name}" for name in ("shift", "n_members", "sum_doubled")),
    "binary(NULL) AS parcel",
)
_RANKED_COLUMNS = (
    *SELECTION_KEY,
    "lead",
    "vorp_doubled",
    "ws_doubled",
    "0L AS sum_doubled",
    "0L AS group_size",
)


def with_selected_deltas(
    ranking: SkewAwareGroups, selections_df: DataFrame
) -> SkewAwareGroups:
    """Add a ``deltas`` array with the distinct deltas requested for each player."""
    deltas_df = selections_df.groupBy(*PLAYER_KEYS).agg(
        collect_set("delta").alias("deltas")
    )
    return ranking.map(lambda df: skew_aware_join(df, deltas_df, PLAYER_KEYS, "left"))


def compute_peer_standings(
    ranking: SkewAwareGroups, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Rank each primary row within its peer group, once for each of the player's ``deltas``.

    ``ranking`` must contain complete ranked league-seasons with a ``deltas`` array that is the same on all of a
    player's rows, and null for a player who is only a peer. The result has the primary row's ``min``, both ratios
    and ``passthrough_columns``, followed by ``delta``, ``group_size`` and the three local ranks.
    """
    spark = ranking.rows.sparkSession
    row_limit = get_group_row_limit(spark)
    output_columns = ["min", *RATIO_COLUMNS, *passthrough_columns]
    block_rows = max(row_limit // 3, 1)
    metric_exprs = (
        "sum(n_bands)",
        "max(league_rows)",
        f"count_if(position = {_LISTED_ROWS + 1} AND deltas IS NOT NULL)",
    )
    rows, n_cells, max_league_rows, n_oversized_players = _materialize_with_metrics(
        _with_row_positions(ranking, block_rows, output_columns), *metric_exprs
    )
    shuffle = partial(
        _repartition_and_sort,
        n_tasks=task_count(spark, ranking.n_rows) + n_cells // _CELLS_PER_TILE,
    )

    single_block_df = _assign_blocks(
        rows.where(f"league_rows <= {row_limit}"), None, row_limit + 1
    )
    primary_df = _select_primary_rows(single_block_df, output_columns)
    # With a single block, all of a player's probes are in one tile, so they can be built after the shuffle.
    tiles_df = _build_probes(
        shuffle(
            _build_tiles(
                single_block_df,
                primary_df,
                (
                    _select_extra_members(single_block_df, primary_df)
                    if n_oversized_players
                    else None
                ),
            ),
            TILE_KEY,
        )
    )
    ranked_df = _on_blocks(
        tiles_df,
        TILE_KEY,
        partial(rank_in_place, block_rows=row_limit + 1),
        _RANKED_COLUMNS,
    )

    if max_league_rows > row_limit:
        multi_block_df = rows.where(f"league_rows > {row_limit}")
        multi_block_df = _assign_blocks(
            multi_block_df,
            _find_multi_block_ties(multi_block_df, block_rows),
            block_rows,
        )
        primary_df = _select_primary_rows(multi_block_df, output_columns)
        extra_members_df = (
            _select_extra_members(multi_block_df, primary_df)
            if n_oversized_players
            else None
        )
        stage_df = union_all(
            [
                _build_probes(
                    _build_tiles(multi_block_df, primary_df, extra_members_df)
                ),
                _compute_vorp_rank_offsets(
                    multi_block_df, primary_df, extra_members_df
                ),
            ]
        )
        for keys, step, columns in (
            (TILE_KEY, partial(rank_by_vorp, block_rows=block_rows), _SHUFFLE_COLUMNS),
            (
                GROUP_BLOCK_KEY,
                partial(rank_by_ws, block_rows=block_rows, margin=2 * _LISTED_ROWS),
                _SHUFFLE_COLUMNS,
            ),
            (GROUP_BLOCK_KEY, rank_by_sum, _SHUFFLE_COLUMNS),
            (SELECTION_KEY, rank_among_own, _RANKED_COLUMNS),
        ):
            stage_df = _on_blocks(shuffle(stage_df, keys), keys, step, columns)
        ranked_df = ranked_df.unionByName(stage_df)

    rank_exprs = (
        f"int({prefix}_doubled div 2) AS {name}"
        for prefix, name in zip((*_RATIO_NAMES, "sum"), LOCAL_RANK_COLUMNS)
    )
    return ranked_df.selectExpr(
        *PLAYER_KEYS, "lead.*", "delta", "group_size", *rank_exprs
    )


def _with_row_positions(
    ranking: SkewAwareGroups, block_rows: int, output_columns: Sequence[str]
) -> DataFrame:
    """Filter to league-seasons with a selection, adding a per-player row number (``position``) and the league size."""
    n_centres = F.expr(
        "approx_count_distinct(if(deltas IS NULL, NULL, xxhash64(min, deltas)), 0.2)"
    )
    ranking_with_totals = ranking.with_totals(
        league_rows=count("*"),
        n_centres=n_centres,
        n_deltas=F.max(array_size("deltas")),
    )
    players = ranking_with_totals.map(lambda df: df.where("n_deltas > 0")).within(
        "player"
    )
    return players.with_position(
        "position", asc_nulls_last(*PRIMARY_ROW_ORDER)
    ).rows.selectExpr(
        *(*PLAYER_KEYS, *output_columns, "deltas", "league_rows", "position"),
        *(
            f"bigint({ratio}_per_dollar_rank - 1) AS {ratio}_order"
            for ratio in _RATIO_NAMES
        ),
        "n_centres * n_deltas AS n_bands",
        f"n_centres * n_deltas * least(league_rows, {block_rows}) div {_CELLS_PER_TILE} + 1 AS n_parts",
        "monotonically_increasing_id() AS row_id",
    )


def _find_multi_block_ties(rows: DataFrame, block_rows: int) -> DataFrame:
    """Find ties in either ratio that span whole blocks, with the ``first`` and ``last`` fully covered block."""
    ties_df = (
        rows.unpivot(
            list(LEAGUE_SEASON_KEYS),
            [f"{ratio}_order" for ratio in _RATIO_NAMES],
            "ratio",
            "tied_order",
        )
        .groupBy(*LEAGUE_SEASON_KEYS, "ratio", "tied_order")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("tied_order + 1 - (count(*) + 1) div 2 AS before"),
        )
        .withColumn("first", F.expr(f"(before + {block_rows - 1}) div {block_rows}"))
        .withColumn("last", F.expr(f"(before + n) div {block_rows} - 1"))
    )
    return broadcast_if_small(*materialize_and_count(ties_df.where("first <= last")))


def _assign_blocks(
    rows: DataFrame, multi_block_ties_df: DataFrame | None, block_rows: int
) -> DataFrame:
    """Assign each row a ``place`` for each ratio, which determines its block.

    The place is the row's order in the league, except that large ties are salted across the blocks they span.
    This caps each block at about three times ``block_rows`` rows.
    """
    for ratio in _RATIO_NAMES:
        order_col = f"{ratio}_order"
        default_block = f"{ratio}_order div {block_rows}"
        column_exprs = {
            "place": order_col,
            "first": default_block,
            "last": default_block,
        }
        if multi_block_ties_df is not None:
            ties_df = multi_block_ties_df.where(
                col("ratio") == order_col
            ).withColumnRenamed("tied_order", order_col)
            rows = rows.join(
                ties_df.select(*LEAGUE_SEASON_KEYS, order_col, "first", "last"),
                [*LEAGUE_SEASON_KEYS, order_col],
                "left",
            )
            salted_exprs = {
                "place": f"(first + pmod(xxhash64(row_id), last - first + 1)) * {block_rows}"
            }
            column_exprs = {
                name: f"coalesce({salted_exprs.get(name, name)}, {default})"
                for name, default in column_exprs.items()
            }
        rows = rows.selectExpr(
            "*", *(f"{expr} AS {ratio}_{name}" for name, expr in column_exprs.items())
        )
        rows = rows.drop("first", "last")
    return rows.withColumn("block", F.expr(f"vorp_place div {block_rows}"))


def _select_primary_rows(rows: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Return each selected player's primary row (``lead`` and ``point``), with other rows collected in ``further``."""
    selected_df = rows.where("deltas IS NOT NULL")
    secondary_df = selected_df.where(f"position BETWEEN 2 AND {_LISTED_ROWS + 1}")
    collected_df = secondary_df.groupBy(*PLAYER_KEYS).agg(
        F.expr(f"collect_list({_POINT_STRUCT_SQL}) AS further")
    )
    return (
        selected_df.where("position = 1")
        .join(collected_df, list(PLAYER_KEYS), "left")
        .selectExpr(
            *(
                *PLAYER_KEYS,
                "deltas",
                "league_rows",
                "n_parts",
                "block",
                "min AS centre",
                f"{_POINT_STRUCT_SQL} AS point",
            ),
            f"struct({', '.join(output_columns)}) AS lead",
            f"if(array_size(further) = {_LISTED_ROWS}, concat('of ', player), '') AS owner",
            f"if(array_size(further) < {_LISTED_ROWS}, further, NULL) AS further",
        )
    )


def _select_extra_members(rows: DataFrame, primary_df: DataFrame) -> DataFrame:
    """Return the out-of-band rows of players with dedicated groups, once for each group they are added to."""
    owners_df = primary_df.where("owner != ''").selectExpr(
        *PLAYER_KEYS, "centre", "owner", "explode(deltas) AS delta"
    )
    return skew_aware_join(
        rows, broadcast_if_small(*materialize_and_count(owners_df)), PLAYER_KEYS
    ).where(~is_in_band())


def _with_part(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "part", F.expr("pmod(xxhash64(centre, owner), n_parts)")
    ).drop("n_parts")


def _build_tiles(
    rows: DataFrame, primary_df: DataFrame, extra_members_df: DataFrame | None
) -> DataFrame:
    """Replicate member rows to every ``part`` of their block, and union each part's primary rows and extra members."""
    member_columns = (
        *LEAGUE_SEASON_KEYS,
        "block",
        "ws_first",
        "ws_last",
        f"{_POINT_STRUCT_SQL} AS point",
    )
    members_df = rows.selectExpr(
        *member_columns, "'member' AS role", "explode(sequence(0, n_parts - 1)) AS part"
    )
    group_dfs = [primary_df.withColumn("role", lit("probe"))]
    if extra_members_df is not None:
        group_columns = (
            "centre",
            "array(delta) AS deltas",
            "owner",
            "league_rows",
            "n_parts",
        )
        group_dfs.append(
            extra_members_df.selectExpr(
                *member_columns, "'joiner' AS role", *group_columns
            )
        )
    return union_all([members_df, *map(_with_part, group_dfs)])


def _build_probes(tiles_df: DataFrame) -> DataFrame:
    """Build a probe for each primary row and collected out-of-band row.

    Each probe has its ``deltas`` and the amount that the selection's out-of-band rows add to its doubled ranks.
    Which rows are out of band depends on the delta, so players with secondary rows are exploded by delta. All other
    rows stay unexploded, because serializing a row to Python costs far more than replicating it there.
    """
    out_of_band_sql = "filter(further, other -> other.min < centre - delta OR other.min > centre + delta)"
    rank_adjustment_sql = "aggregate(strays, 0L, (n, s) -> n + bigint(sign(probe.{0}_order - s.{0}_order)) + 1) AS {0}_doubled"
    return (
        tiles_df.withColumn("deltas_apart", F.expr("if(further IS NULL, NULL, deltas)"))
        .withColumn("delta", explode_outer("deltas_apart"))
        .withColumn("strays", F.expr(f"coalesce({out_of_band_sql}, array())"))
        .selectExpr("*", "explode(array_prepend(strays, point)) AS probe")
        .selectExpr(
            *(
                *GROUP_KEY,
                "part",
                "player",
                "league_rows",
                "role",
                "ws_first",
                "ws_last",
                "0L AS shift",
            ),
            "if(delta IS NULL, deltas, array(delta)) AS deltas",
            *(f"probe.{name}" for name in _POINT_COLUMNS),
            *map(rank_adjustment_sql.format, _RATIO_NAMES),
            "if(probe.position = 1, lead, NULL) AS lead",
            "transform(if(probe.position = 1, strays, array()), s -> struct(s.vorp_order, s.ws_order)) AS strays",
        )
    )


def _compute_vorp_rank_offsets(
    rows: DataFrame, primary_df: DataFrame, extra_members_df: DataFrame | None
) -> DataFrame:
    """Compute, per group and VORP block, the doubled-rank offset contributed by the group's members in other blocks.

    Rows are pre-aggregated to counts per block and minutes value before the band join.
    """
    block_columns = ["block", "vorp_first"]
    selections_df = primary_df.withColumn("delta", explode("deltas"))
    groups = materialize(
        selections_df.select(*GROUP_KEY, "league_rows", "n_parts").distinct()
    )
    counts_df = rows.groupBy(*LEAGUE_SEASON_KEYS, *block_columns, "min").agg(
        count("*").alias("n")
    )
    # Include every block, because an out-of-band row may fall in one where its group has no members.
    all_blocks_df = skew_aware_join(
        groups,
        counts_df.select(*LEAGUE_SEASON_KEYS, *block_columns).distinct(),
        LEAGUE_SEASON_KEYS,
    )
    count_dfs = [band_join(groups, counts_df), all_blocks_df.withColumn("n", lit(0))]
    if extra_members_df is not None:
        count_dfs.append(extra_members_df.withColumn("n", lit(1)))
    block_sizes_df = (
        union_all(count_dfs)
        .groupBy(*groups.columns, *block_columns)
        .agg(F.sum("n").alias("n"))
    )
    spans_df = (
        SkewAwareGroups(GROUP_KEY, block_sizes_df, None, 0)
        .with_spans("n", span=col("vorp_first"))
        .rows
    )
    offset_sql = "span.before + span.through - n AS shift"
    return _with_part(
        spans_df.selectExpr(
            *groups.columns, "array(delta) AS deltas", "block", offset_sql
        )
    )


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    # Set the partition count explicitly, because a tile's small byte size is a poor proxy for its compute cost.
    partitioned_df = rows.repartition(n_tasks, *keys).withColumn(
        "_hash", xxhash64(*keys)
    )
    return partitioned_df.sortWithinPartitions("_hash", *keys)


def _on_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], Iterator[pa.Table]],
    returned: Sequence[str],
) -> DataFrame:
    """Apply ``step`` to rows partitioned and sorted by ``keys``, batching small blocks to amortize per-call overhead."""
    schema = rows.selectExpr(*returned).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in rebatch_by_key(batches, keys):
            for result in filter(len, step(blocks)):
                columns_by_name = dict(zip(result.column_names, result.columns))
                columns = [
                    columns_by_name.get(field.name, pa.nulls(len(result))).cast(
                        field.type
                    )
                    for field in arrow_schema
                ]
                yield from pa.table(columns, schema=arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def _materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize ``rows`` so that task retries see the same data, and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(F.expr(metric).alias(metric) for metric in metric_exprs)
        )
    )
    return materialized_df, *(observation.get[metric] or 0 for metric in metric_exprs)
