"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", PODC 2004. A score is the
sum of ``m`` partial scores, one from each *list*: here, a slice of the dimensions. Queries and vectors
are hash-partitioned into blocks of bounded size. A *tile* pairs one query block with one vector block.

1. Each list of each tile selects its top ``k`` entries. The ``k``-th highest total among them is a safe
   cutoff, because at least ``k`` candidates reach it.
2. Each query's cutoff is sent to all its tiles. A candidate that reaches it scores at least ``cutoff / m``
   in some list, so only entries that meet this uniform threshold need to be considered.
3. The remaining partial scores of those entries are looked up, and the exact totals are ranked.

A tile holds all lists for its query-candidate pairs, so the lookups need no shuffle, and no tile emits
more than ``k`` rows per query, regardless of ties.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from hoopworth.llm.documents import materialize, materialize_with_count
from hoopworth.operators.relational import top_n_per_key

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_KEY = ["query_tag", "query_id"]
_PAIRS_AT_ONCE = 2**18


class _PartialScores(NamedTuple):
    """Partial ``scores`` indexed by list, query and candidate. ``allowed`` is false for self-matches (same id)."""

    queries: pa.Table
    scores: np.ndarray
    allowed: np.ndarray


def quantize_vector(vector_col: str, scale: int = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``; null for a null vector or any null or non-finite component."""
    values = col(vector_col).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    n_lists: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` ``vectors`` for each query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers; rows where either is null are
    ignored. Ties go to the smaller id, and a query never matches its own id. Shorter vectors are
    zero-padded. Duplicate queries are deduplicated, while each copy of a duplicate candidate is ranked.
    Scores are exact, but clamped to the 64-bit integer range.
    """
    if min(k, n_lists, block_rows) < 1:
        raise ValueError("k, n_lists and block_rows must be positive")
    candidates, n_candidates = _deduplicate_vectors(vectors)
    queries, n_queries = _deduplicate_vectors(queries)
    queries = queries.selectExpr("tag AS query_tag", "vec_id AS query_id", "vector")
    n_query_blocks = n_queries // block_rows + 1
    n_candidate_blocks = n_candidates // block_rows + 1
    n_partitions = max(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_query_blocks * n_candidate_blocks // 256,
    )

    def group_by_tile(
        df: DataFrame,
        hash_col: str,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        block_id = pmod(hash_col, lit(n_blocks)).cast("int")
        replicated = df.withColumn(block_col, block_id).withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(
            min(n_partitions, 4 * n_blocks * n_replicas), "row", "column"
        ).groupBy("row", "column")

    def search_top_k(
        query_df: DataFrame, select_pairs: Callable[[_PartialScores, int], np.ndarray]
    ) -> DataFrame:
        tile_results = (
            group_by_tile(
                query_df,
                "query_tag",
                "row",
                n_query_blocks,
                "column",
                n_candidate_blocks,
            )
            .cogroup(
                group_by_tile(
                    candidates,
                    "tag",
                    "column",
                    n_candidate_blocks,
                    "row",
                    n_query_blocks,
                )
            )
            .applyInArrow(
                lambda query_block, candidate_block: _search_tile(
                    query_block, candidate_block, select_pairs, k, n_lists
                ),
                "query_tag long, query_id long, vec_id long, score long",
            )
        )
        return top_n_per_key(tile_results, _QUERY_KEY, [desc("score"), "vec_id"], k)

    initial_top_k = search_top_k(
        queries.withColumn("cutoff", lit(_LOWEST)), _select_top_per_list
    )
    cutoffs = initial_top_k.filter(col("position") == k).selectExpr(
        *_QUERY_KEY, "score AS cutoff"
    )
    with_cutoffs = queries.join(cutoffs, _QUERY_KEY, "left").withColumn(
        "cutoff", coalesce("cutoff", lit(_LOWEST))
    )
    return search_top_k(materialize(with_cutoffs), _select_above_threshold).selectExpr(
        "query_id", "position AS rank", "vec_id", "score"
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    valid_vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    distinct_vectors = valid_vectors.groupBy("vec_id", "vector").agg(
        count("*").alias("copies")
    )
    return materialize_with_count(
        distinct_vectors.withColumn("tag", xxhash64("vec_id", "vector"))
    )


def _select_top_per_list(lists: _PartialScores, k: int) -> np.ndarray:
    """Phase 1: select the pairs in the top ``k + 1`` of any list; the extra one allows for a self-match."""
    kth = max(lists.scores.shape[-1] - k - 1, 0)
    return (
        lists.scores >= np.partition(lists.scores, kth, axis=-1)[..., kth, None]
    ).any(axis=0)


def _select_above_threshold(lists: _PartialScores, _: int) -> np.ndarray:
    """Phase 2: select the pairs that meet the uniform threshold (cutoff / number of lists) in any list."""
    cutoffs = lists.queries["cutoff"].to_numpy()[:, None]
    return (lists.scores >= cutoffs // len(lists.scores)).any(axis=0) | (
        cutoffs == _LOWEST
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    select_pairs: Callable[[_PartialScores, int], np.ndarray],
    k: int,
    n_lists: int,
) -> pa.Table:
    """Phase 3: compute total scores for the selected pairs and return each query's top ``k`` that meet its cutoff."""
    ids = candidates["vec_id"].to_numpy()
    copies = np.minimum(candidates["copies"].to_numpy(), k)
    results = [
        pa.table(dict.fromkeys([*_QUERY_KEY, "vec_id", "score"], np.empty(0, np.int64)))
    ]
    for lists in _compute_partial_scores(queries, candidates, n_lists):
        query_idx, candidate_idx = np.nonzero(select_pairs(lists, k) & lists.allowed)
        totals = np.clip(
            lists.scores[:, query_idx, candidate_idx].sum(axis=0), _LOWEST, _HIGHEST
        ).astype(np.int64)
        hits = np.flatnonzero(totals >= lists.queries["cutoff"].to_numpy()[query_idx])
        hits = hits[
            np.lexsort((ids[candidate_idx[hits]], ~totals[hits], query_idx[hits]))
        ]
        hits = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits]) < k
        ]
        hits = np.repeat(hits, copies[candidate_idx[hits]])
        hits = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits]) < k
        ]
        keys = {name: lists.queries[name].take(query_idx[hits]) for name in _QUERY_KEY}
        results.append(
            pa.table(keys | {"vec_id": ids[candidate_idx[hits]], "score": totals[hits]})
        )
    return pa.concat_tables(results).combine_chunks()


def _compute_partial_scores(
    queries: pa.Table, candidates: pa.Table, n_lists: int
) -> Iterator[_PartialScores]:
    if not queries.num_rows or not candidates.num_rows:
        return
    left, right = _to_matrix(queries["vector"]), _to_matrix(candidates["vector"])
    n_dims = min(left.shape[1], right.shape[1])
    # Use the fastest dtype in which no sum can lose precision or overflow.
    score_bound = (
        n_dims
        * np.abs(left.astype(float)).max(initial=0)
        * np.abs(right.astype(float)).max(initial=0)
    )
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    left, right = (
        np.array_split(matrix[:, :n_dims].astype(dtype), n_lists, axis=1)
        for matrix in (left, right)
    )
    ids = candidates["vec_id"].to_numpy()
    batch_size = _PAIRS_AT_ONCE // candidates.num_rows + 1
    for start in range(0, queries.num_rows, batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = np.stack(
            [
                left_slice[start : start + batch_size] @ right_slice.T
                for left_slice, right_slice in zip(left, right)
            ]
        )
        yield _PartialScores(
            query_batch, scores, query_batch["query_id"].to_numpy()[:, None] != ids
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
