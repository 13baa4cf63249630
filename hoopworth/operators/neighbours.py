"""Approximate nearest neighbour search using space-filling curves.

Points that are close on a Z-order curve are close in space, though the converse does not always hold.
Points are therefore sorted along several randomly rotated and shifted curves, each ordering is split
into blocks of bounded size, and neighbours are searched within blocks only. The grids are based on
quantiles, so outliers cannot compress the remaining points into one cell. The cost is linear in the
number of points regardless of skew. See Zhang, Li and Jestes, "Efficient Parallel kNN Joins for
Large Data in MapReduce", EDBT 2012.

The ``asks`` column marks query points, and ``answers`` marks candidate neighbours.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    percentile_approx,
    sort_array,
)

from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import skew_aware_join, top_n_per_key
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.session import task_count

# These settings give about 97% recall in five dimensions.
N_CURVES = 4
BLOCK_ROWS = 768
# Number of quantiles per axis. The grid is linearly interpolated between them.
GRID_KNOTS = 129

_NEIGHBOURS_SCHEMA = (
    "point bigint, found array<struct<distance double, similar_id bigint>>"
)


def find_nearest_neighbours(
    rows: DataFrame, keys: Sequence[str], n_dimensions: int, k: int, seed: int = 0
) -> DataFrame:
    """For each ``id``, find the approximate ``k`` nearest rows with the same ``keys`` and a different ``player``.

    The result has ``position``, ``similar_id`` and the exact ``distance`` between the two ``vector``
    values. A row gets fewer than ``k`` neighbours only if there are fewer than ``k`` candidates.
    """
    if not 0 < k <= BLOCK_ROWS // 4:
        raise ValueError(
            f"from 1 to {BLOCK_ROWS // 4} neighbours can be found, not {k}"
        )
    player_key = [*keys, "player"]
    point_key = [*keys, "player", "vector"]
    # Deduplicate points so each is searched once. At most k duplicates can appear in any neighbour list.
    points = materialize(
        top_n_per_key(rows, point_key, ["id"], k)
        .groupBy(*point_key)
        .agg(F.min("id").alias("point"), sort_array(collect_list("id")).alias("ids"))
    )
    curves = _project_onto_curves(
        points.selectExpr("*", "true AS asks", "true AS answers"),
        keys,
        n_dimensions,
        seed,
    )
    matches = _search_blocks(
        _split_into_blocks(curves), [*curves.keys, "block"], curves.n_rows, k
    )

    # A hot player (one with very many points) can fill entire blocks, leaving no valid candidates in them.
    # Query those points again, in blocks sized by the number of points from other players.
    hot_players, n_hot_players = materialize_and_count(
        points.groupBy(*player_key).count().filter(f"count > {BLOCK_ROWS // 8}")
    )
    if n_hot_players:
        hot_player_ids = (
            SkewAwareGroups.of_stored(hot_players.drop("count"), n_hot_players, keys)
            .with_position("crowd", ["player"])
            .rows
        )
        assignments = skew_aware_join(
            points, hot_player_ids, player_key, "left"
        ).selectExpr("*", _search_assignments_sql(n_hot_players))
        # Run search 0 separately, because hot players' quantiles would make a poor grid for the other points.
        for subset in map(
            assignments.where,
            ["contest = 0", "contest > 0"] if n_hot_players > 1 else ["contest = 0"],
        ):
            curves = _project_onto_curves(
                subset.withColumn("answers", ~col("asks")),
                [*keys, "contest"],
                n_dimensions,
                seed,
            )
            block_key = [*curves.keys, "block"]
            matches = matches.union(
                _search_blocks(
                    _salt_blocks(_split_into_blocks(curves), block_key),
                    [*block_key, "part"],
                    curves.n_rows,
                    k,
                )
            )

    top_k_expr = expr(
        f"slice(sort_array(array_distinct(flatten(collect_list(found)))), 1, {k:d}) AS found"
    )
    neighbours = (
        matches.groupBy("point")
        .agg(top_k_expr)
        .join(points, "point")
        .select(*point_key, "found")
    )
    return (
        skew_aware_join(rows, neighbours, point_key)
        .selectExpr("id", "posexplode(found) AS (place, neighbour)")
        .selectExpr(
            "id", "place + 1 AS position", "neighbour.similar_id", "neighbour.distance"
        )
    )


def _search_assignments_sql(n_hot_players: int) -> str:
    """Build the SQL that assigns each point to searches (``contest``), as either a query or a candidate.

    Each hot player (``crowd``) is searched against all points except its own. In search 0, all hot players
    query the remaining players. The other searches are the nodes of a binary tree over the hot players:
    each is a candidate in the nodes on its path to the root, and a query in their siblings.
    """
    depth = n_hot_players.bit_length()
    path_nodes = [f"shiftright({2**depth} + crowd, {level})" for level in range(depth)]
    map_entries = ", ".join(
        ["0L, true", *(f"{node}, false, {node} ^ 1, true" for node in path_nodes)]
    )
    return f"explode(if(crowd IS NULL, map(0L, false), map({map_entries}))) AS (contest, asks)"


def _project_onto_curves(
    points: DataFrame, keys: Sequence[str], n_dimensions: int, seed: int
) -> SkewAwareGroups:
    """Replicate each point per ``curve`` and add its Z-order value ``z``. Grids are fitted to the candidate points."""
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(rng.normal(size=(N_CURVES, n_dimensions, n_dimensions))).Q
    shifts = rng.uniform(0, 0.5, size=(N_CURVES, n_dimensions))
    probabilities = np.linspace(0, 1, GRID_KNOTS)
    projection_exprs = (
        " + ".join(
            f"vector[{index}] * {weight!r}D" for index, weight in enumerate(axis)
        )
        for axis in rotations.transpose(0, 2, 1).reshape(-1, n_dimensions).tolist()
    )
    quantiles = (
        points.filter("answers")
        .selectExpr(
            f"posexplode(array({', '.join(projection_exprs)})) AS (axis, value)"
        )
        .groupBy("axis")
        .agg(percentile_approx("value", probabilities.tolist(), 8 * GRID_KNOTS))
    )
    grids = np.reshape(
        [knots for _, knots in sorted(quantiles.collect())],
        (-1, n_dimensions, GRID_KNOTS),
    )

    def add_z_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, n_dimensions)
            for curve, (rotation, shift, grid) in enumerate(
                zip(rotations, shifts, grids)
            ):
                normalized = np.transpose(
                    [
                        np.interp(coords, knots, probabilities)
                        for coords, knots in zip((vectors @ rotation).T, grid)
                    ]
                )
                curve_batch = batch.append_column(
                    "curve", pa.array(np.full(len(batch), curve, np.int32))
                )
                yield curve_batch.append_column(
                    "z", pa.array(_z_order(normalized / 2 + shift))
                )

    schema = points.selectExpr("*", "0 AS curve", "0L AS z").schema
    return SkewAwareGroups.of(points.mapInArrow(add_z_values, schema), [*keys, "curve"])


def _split_into_blocks(curves: SkewAwareGroups) -> DataFrame:
    """Split each curve into blocks with evenly balanced candidate counts, so that no block is undersized."""
    counted = curves.with_preceding(
        "place", "sum", expr("int(answers)"), ["z", "point"]
    )
    block_sql = (
        f"floor(least(coalesce(place, 0), size - 1) / size * ceil(size / {BLOCK_ROWS}))"
    )
    return (
        counted.with_totals(size=count_if("answers"))
        .rows.filter("size > 0")
        .withColumn("block", expr(block_sql))
    )


def _salt_blocks(blocks: DataFrame, block_key: Sequence[str]) -> DataFrame:
    """Salt each block's query points into parts of bounded size, and replicate its candidates to every part."""
    blocks = materialize(blocks)
    part_counts = (
        blocks.filter("asks")
        .groupBy(*block_key)
        .agg(expr(f"ceil(count(*) / {BLOCK_ROWS}) AS n_parts"))
    )
    salt_sql = "explode(if(asks, array(pmod(xxhash64(point), n_parts)), sequence(0, n_parts - 1))) AS part"
    return skew_aware_join(blocks, part_counts, block_key).selectExpr("*", salt_sql)


def _search_blocks(
    blocks: DataFrame, block_key: Sequence[str], n_rows: int, k: int
) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        # Sort so that tie-breaking between equidistant points does not depend on shuffle order.
        block = block.sort_by("point")
        return _find_nearest_in_block(
            block.filter(block["asks"]), block.filter(block["answers"]), k
        )

    # Set the partition count explicitly, because a block's small size in bytes understates its compute cost.
    repartitioned = blocks.repartition(
        task_count(blocks.sparkSession, n_rows), *block_key
    )
    return repartitioned.groupBy(*block_key).applyInArrow(
        search_block, _NEIGHBOURS_SCHEMA
    )


def _z_order(vectors: np.ndarray) -> np.ndarray:
    """Compute Z-order values by interleaving the bits of coordinates between 0 and 1."""
    n_bits = 63 // vectors.shape[1]
    cells = (vectors * 2.0**n_bits).astype(np.int64)
    z = np.zeros(len(vectors), np.int64)
    for bit in reversed(range(n_bits)):
        for coordinate in cells.T:
            z = z << 1 | coordinate >> bit & 1
    return z


def _find_nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query point's ``k`` nearest candidate IDs, excluding candidates from the same player."""
    combined = pa.concat_tables([queries, candidates])
    n_queries = len(queries)
    vectors = (
        combined["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(combined), -1)
    )
    player_codes = (
        combined["player"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    id_lists = candidates["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    point_indices = id_lists.value_parent_indices().to_numpy() + n_queries

    # Rank the candidates with one matrix product, then compute exact distances for the top k.
    centred = vectors - np.median(vectors, axis=0)
    distance_scores = centred[:n_queries] @ (-2 * centred[point_indices].T)
    distance_scores += np.square(centred[point_indices]).sum(axis=1)
    distance_scores[player_codes[:n_queries, None] == player_codes[point_indices]] = (
        np.inf
    )
    k = min(k, len(ids))
    nearest = np.argpartition(distance_scores, k - 1, axis=1)[:, :k]
    distances = np.linalg.norm(
        vectors[:n_queries, None] - vectors[point_indices[nearest]], axis=2
    )
    is_valid = player_codes[:n_queries, None] != player_codes[point_indices[nearest]]
    entries = pa.StructArray.from_arrays(
        [distances[is_valid], ids[nearest[is_valid]]], ["distance", "similar_id"]
    )
    offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.table(
        {"point": queries["point"], "found": pa.ListArray.from_arrays(offsets, entries)}
    )
