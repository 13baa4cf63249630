"""Minutes-per-game bands and comparisons between the players within them.

A band is defined by a ``centre`` and a half-width ``delta`` within one league-season. With players sorted
by minutes, a band is a contiguous range, so range queries replace a pairwise self-join. Identical queries are
deduplicated. A league-season too large for one task is split into *tiles*, each pairing one block of its
players with one part of its queries, both of bounded size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from hoopworth.functions.numbers import snap_to_zero
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.ranges import range_top_n, range_order_statistics, range_sums
from hoopworth.operators.relational import skew_aware_join, top_n_per_key, union_all
from hoopworth.schemas import LEAGUE_SEASON_KEYS, PLAYER_KEYS
from hoopworth.scratch import materialize
from hoopworth.session import get_group_row_limit, task_count

# Supported band half-widths in minutes, and the default.
DELTAS = range(1, 11)
DEFAULT_DELTA = 3

_BUCKET_WIDTH_MINUTES = 2
_MAX_BUCKET = 1e9
_TILE_KEY = (*LEAGUE_SEASON_KEYS, "block", "part")

# Takes a tile's players sorted by minutes, its queries, and the start and stop index of each query's band.
TileQueryFn = Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], pa.Table]


def is_in_band() -> Column:
    """Return whether ``min`` is within the band. Comparing ``abs(min - centre)`` would round differently."""
    return expr("min >= centre - delta AND min <= centre + delta")


def minute_bucket(minutes: Column) -> Column:
    """Map minutes to a monotonically non-decreasing integer bucket."""
    clamped = greatest(least(minutes, lit(_MAX_BUCKET)), lit(-_MAX_BUCKET))
    return floor(clamped / _BUCKET_WIDTH_MINUTES)


def band_join(bands: DataFrame, df: DataFrame, n_salts: int = 1) -> DataFrame:
    """Range-join each band to the rows in its league-season whose ``min`` is within the band.

    Spark would run the range condition alone as a nested loop. Exploding each band into the
    buckets it overlaps turns it into an equi-join. For large leagues, ``n_salts`` salts the
    join key to spread each bucket's rows over that many keys.
    """
    bucket_bounds = (
        minute_bucket(expr(bound)) for bound in ("centre - delta", "centre + delta")
    )
    bands = bands.withColumn("_bucket", explode(sequence(*bucket_bounds)))
    df = df.withColumn("_bucket", minute_bucket(col("min")))
    join_keys = [*LEAGUE_SEASON_KEYS, "_bucket"]
    if n_salts > 1:
        bands = bands.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS _salt")
        df = df.selectExpr("*", f"pmod(hash(*), {n_salts}) AS _salt")
        join_keys.insert(0, "_salt")
    # Force a sort-merge join: size estimates ignore the explode, so an automatic broadcast could be far too large.
    return (
        bands.join(df.hint("merge"), join_keys)
        .filter(is_in_band())
        .drop("_bucket", "_salt")
    )


def build_minute_bands(players: DataFrame, delta: int) -> DataFrame:
    """Build one band per league-season and distinct ``min``."""
    return players.selectExpr(
        *LEAGUE_SEASON_KEYS, "min AS centre", f"{delta:d} AS delta"
    ).distinct()


def with_band_stats(players: SkewAwareGroups, delta: int = DEFAULT_DELTA) -> DataFrame:
    """Add the ``band_size``, exact ``median_salary`` and ``mean_ws`` of each player's band.

    Blocks are ordered by salary. Per-block counts locate a band's median, so only the blocks holding it are searched.
    """

    def aggregate_bands(
        members: pa.Table, bands: pa.Table, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Table:
        aggregates = {
            "n": stops - starts,
            "band_ws": range_sums(members["ws"].to_numpy(), starts, stops),
        }
        return pa.table(
            {name: bands[name] for name in (*_TILE_KEY, "min")} | aggregates
        )

    def select_middle_salaries(
        members: pa.Table, bands: pa.Table, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Table:
        middle_salaries = range_order_statistics(
            members["salary"].to_numpy(), starts, stops, bands["place"].to_numpy()
        )
        return bands.select([*band_keys, "band_size", "band_ws"]).append_column(
            "middle", [middle_salaries]
        )

    band_keys = [*LEAGUE_SEASON_KEYS, "min"]
    players_df = materialize(players.rows.select(*PLAYER_KEYS, "min", "salary", "ws"))
    tiles = _build_tiles(
        players_df.drop("player"), players_df.select(*band_keys).distinct(), "salary"
    )
    band_window = Window.partitionBy(*band_keys)
    median_queries = (
        _query_tiles(
            tiles,
            players.n_rows,
            delta,
            aggregate_bands,
            "block long, part long, min double, n long, band_ws double",
        )
        .withColumn(
            "n_before", F.sum("n").over(band_window.orderBy("block")) - col("n")
        )
        .withColumns(
            {
                "band_size": F.sum("n").over(band_window),
                "band_ws": F.sum("band_ws").over(band_window),
            }
        )
        .withColumn(
            "place",
            expr(
                "explode(array((band_size - 1) div 2 - n_before, band_size div 2 - n_before))"
            ),
        )
        .filter("place BETWEEN 0 AND n - 1")
        .selectExpr(*_TILE_KEY, "min", "place", "band_size", "band_ws", "true AS asks")
    )
    tiles = union_all([tiles.filter("NOT asks").drop("ws"), median_queries])
    band_stats = (
        _query_tiles(
            tiles,
            players.n_rows,
            delta,
            select_middle_salaries,
            "min double, band_size long, band_ws double, middle double",
        )
        .groupBy(*band_keys, "band_size")
        .agg(
            expr("sum(middle / 2) AS median_salary"),
            expr("max(band_ws) / band_size AS mean_ws"),
        )
    )
    return skew_aware_join(players_df, band_stats, band_keys).withColumn(
        "mean_ws", snap_to_zero(col("mean_ws"))
    )


def find_cheaper_alternatives(
    players: SkewAwareGroups, n: int = 3, delta: int = DEFAULT_DELTA
) -> DataFrame:
    """Find the ``n`` cheapest players in each player's band with a lower salary and at least as many win shares."""
    alternative_columns = {
        "alternative": "player",
        "alternative_salary": "salary",
        "alternative_ws": "ws",
    }
    query_keys = [*LEAGUE_SEASON_KEYS, "min", "ws"]

    def find_cheapest(
        members: pa.Table, queries: pa.Table, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Table:
        salary_ranks = members["position"].to_numpy()
        win_shares = members["ws"].to_numpy()
        query_indices, member_indices = range_top_n(
            salary_ranks, win_shares, starts, stops, queries["ws"].to_numpy(), n
        )
        alternatives = {
            name: members[source].take(member_indices)
            for name, source in alternative_columns.items()
        }
        return pa.table(
            {name: queries[name].take(query_indices) for name in query_keys}
            | alternatives
        )

    players_df = materialize(players.rows.select(*PLAYER_KEYS, "min", "salary", "ws"))
    candidates = top_n_per_key(players_df, query_keys, ["salary", "player"], n).drop(
        "position"
    )
    tiles = _build_tiles(
        candidates,
        players_df.select(*query_keys).distinct(),
        "salary",
        desc("ws"),
        "player",
    )
    result_schema = "min double, ws double, alternative string, alternative_salary double, alternative_ws double"
    tile_results = _query_tiles(
        tiles, players.n_rows, delta, find_cheapest, result_schema
    )
    top_alternatives = top_n_per_key(
        tile_results,
        query_keys,
        ["alternative_salary", desc("alternative_ws"), "alternative"],
        n,
    )
    return (
        skew_aware_join(players_df, top_alternatives, query_keys)
        .filter("alternative_salary < salary")
        .selectExpr(
            *PLAYER_KEYS,
            "position",
            *alternative_columns,
            "salary - alternative_salary AS saving",
        )
    )


def _build_tiles(
    members: DataFrame, queries: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Split members into blocks by ``position`` in ``order_by`` and queries into parts, then pair every block and part."""
    chunk_size = max(get_group_row_limit(members.sparkSession) // 2, 1)
    combined = union_all(
        [members.withColumn("asks", lit(False)), queries.withColumn("asks", lit(True))]
    )
    counted = SkewAwareGroups.of(combined, LEAGUE_SEASON_KEYS).with_totals(
        n_rows=count("*"), n_asking=count_if("asks")
    )
    numbered = counted.within("asks").with_position("position", [*order_by, "min"]).rows
    own_chunk_sql = f"(position - 1) div {chunk_size}"
    last_other_chunk_sql = (
        f"(if(asks, n_rows - n_asking, n_asking) - 1) div {chunk_size}"
    )
    return numbered.selectExpr(
        "*",
        f"{own_chunk_sql} AS own",
        f"explode(sequence(0, {last_other_chunk_sql})) AS other",
    ).selectExpr(
        *combined.columns,
        "position",
        "if(asks, other, own) AS block",
        "if(asks, own, other) AS part",
    )


def _query_tiles(
    tiles: DataFrame, n_rows: int, delta: int, query_fn: TileQueryFn, result_schema: str
) -> DataFrame:
    """Apply ``query_fn`` to every tile. It must return the league-season keys and the ``result_schema`` columns."""

    def process_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        members = tile.filter(~is_query).sort_by("min")
        queries = tile.filter(is_query)
        minutes = members["min"].to_numpy()
        centres = queries["min"].to_numpy()
        starts = minutes.searchsorted(centres - delta, "left")
        stops = minutes.searchsorted(centres + delta, "right")
        return query_fn(members, queries, starts, stops)

    # Set the partition count explicitly, because a tile's small size in bytes understates its compute cost.
    repartitioned = tiles.repartition(
        task_count(tiles.sparkSession, 2 * n_rows), *_TILE_KEY
    )
    return repartitioned.groupBy(*_TILE_KEY).applyInArrow(
        process_tile, f"league_id bigint, season int, {result_schema}"
    )
