"""Group documents into training batches, minimizing padding for a given number of length buckets.

Spark computes a histogram of sequence lengths. It has at most ``max_length`` rows, and dynamic
programming over it finds the optimal bucket boundaries. Each bucket's sequences are then numbered in a
deterministic pseudorandom order, in sorted blocks rather than a single task, and split into batches.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from hoopworth.llm.documents import (
    ROW_KEY,
    with_row_key,
    select_keyed_texts,
    materialize_with_count,
)
from hoopworth.llm.tokens import Tokenizer
from hoopworth.operators.groups import SkewAwareGroups
from hoopworth.operators.relational import skew_aware_join


def plan_batches(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Return one row per sequence with its source token range and batch assignment.

    Documents are split into chunks of ``max_length`` tokens plus a remainder, so no tokens are dropped.
    Columns: ``doc_id``, ``piece``, ``token_offset`` and ``n_tokens``; ``bucket``, its ``padded_length`` and
    the resulting ``n_padding``; ``batch_id`` and ``slot``, both zero-based and contiguous; and
    ``document_hash``, which distinguishes texts that share an id.

    Each batch holds as many padded sequences from one bucket as fit in ``token_budget``; only a bucket's
    last batch may hold fewer. Duplicate rows are packed separately. A null or empty text produces one row
    with zero tokens and no bucket or batch.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and n_buckets positive"
        )
    sequences, n_sequences = materialize_with_count(
        with_row_key(documents)
        .select(
            "tag", "document.doc_id", tokenizer.count("document.text").alias("total")
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0, greatest(total - 1, 0), {max_length:d})) AS (piece, token_offset)",
        )
        .withColumn(
            "n_tokens", expr(f"int(least(total - token_offset, {max_length:d}))")
        )
        .drop("total")
    )
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    buckets = documents.sparkSession.createDataFrame(
        _build_bucket_table(histogram, n_buckets, token_budget)
    )

    bucketed = non_empty.join(broadcast(buckets), "n_tokens")
    sort_keys = [xxhash64("tag", "piece"), "tag", "piece"]
    numbered = (
        SkewAwareGroups(("bucket",), None, bucketed, n_sequences)
        .with_position("position", sort_keys)
        .rows
    )
    return (
        numbered.selectExpr(
            "*",
            "padded_length - n_tokens AS n_padding",
            "first_batch + (position - 1) div batch_rows AS batch_id",
            "int((position - 1) % batch_rows) AS slot",
        )
        .unionByName(sequences.filter("n_tokens = 0"), allowMissingColumns=True)
        .selectExpr(
            *(
                "doc_id",
                "piece",
                "token_offset",
                "n_tokens",
                "bucket",
                "padded_length",
                "n_padding",
            ),
            *("batch_id", "slot", "tag AS document_hash"),
        )
    )


def fill_batches(
    plan: DataFrame, documents: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build each ``batch_id`` in a plan, returning its padded ``input_ids`` matrix and unpadded row ``lengths``."""
    # Infer the chunk size from the plan: any document that was split was split at multiples of the longest sequence.
    chunk_size = plan.agg(F.max("n_tokens")).first()[0] or 1
    split_expr = f"transform(sequence(0, greatest(size(ids) - 1, 0), {chunk_size:d}), at -> slice(ids, at + 1, {chunk_size:d}))"
    chunks = (
        select_keyed_texts(documents)
        .dropDuplicates(ROW_KEY)
        .select(*ROW_KEY, tokenizer.ids("text").alias("ids"))
        .selectExpr(*ROW_KEY, f"posexplode_outer({split_expr}) AS (piece, ids)")
    )
    planned_sequences = plan.filter("n_tokens > 0").selectExpr(
        "*", "document_hash AS tag", "coalesce(bigint(doc_id), 0) AS id"
    )
    padded_row = struct(
        "slot",
        "n_tokens",
        concat("ids", array_repeat(lit(pad_id), "n_padding")).alias("ids"),
    )
    return (
        skew_aware_join(planned_sequences, chunks, [*ROW_KEY, "piece"])
        .groupBy("batch_id")
        .agg(sort_array(collect_list(padded_row)).alias("rows"))
        .selectExpr("batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths")
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket upper bounds that minimize total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= n_buckets:
        return lengths.tolist()
    cumulative_counts = np.cumsum([histogram[length] for length in lengths.tolist()])

    # cost[i] is the minimum padded size of all sequences up to lengths[i], given that a bucket ends there.
    cost = lengths * cumulative_counts
    backpointers = []
    for n_prev_buckets in range(1, n_buckets):
        next_cost = cost.copy()
        prev_end = np.zeros(len(lengths), np.intp)
        # Divide and conquer: the optimal previous boundary is non-decreasing in the current one,
        # so each result narrows the search range for the rest.
        stack = [
            (n_prev_buckets, len(lengths) - 1, n_prev_buckets - 1, len(lengths) - 2)
        ]
        while stack:
            low, high, search_low, search_high = stack.pop()
            if low <= high:
                mid = (low + high) // 2
                candidates = slice(search_low, min(search_high, mid - 1) + 1)
                candidate_costs = cost[candidates] + lengths[mid] * (
                    cumulative_counts[mid] - cumulative_counts[candidates]
                )
                best = search_low + int(candidate_costs.argmin())
                next_cost[mid], prev_end[mid] = candidate_costs[best - search_low], best
                stack += [
                    (low, mid - 1, search_low, best),
                    (mid + 1, high, best, search_high),
                ]
        cost = next_cost
        backpointers.append(prev_end)

    boundary_indices = [len(lengths) - 1]
    for prev_end in reversed(backpointers):
        boundary_indices.append(prev_end[boundary_indices[-1]])
    return lengths[boundary_indices[::-1]].tolist()


def _build_bucket_table(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> pa.Table:
    """Map each observed length to its bucket and that bucket's padded length, batch size and first batch id."""
    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets), np.int32)
    lengths = np.array(list(histogram), np.int32)
    bucket_ids = np.searchsorted(boundaries, lengths).astype(np.int32)
    batch_sizes = token_budget // boundaries.astype(np.int64)
    n_rows = np.bincount(bucket_ids, list(histogram.values())).astype(np.int64)
    n_batches = -(-n_rows // batch_sizes)
    bucket_columns = {
        "padded_length": boundaries,
        "batch_rows": batch_sizes,
        "first_batch": n_batches.cumsum() - n_batches,
    }
    return pa.table(
        {"n_tokens": lengths, "bucket": bucket_ids}
        | {name: values[bucket_ids] for name, values in bucket_columns.items()}
    )
