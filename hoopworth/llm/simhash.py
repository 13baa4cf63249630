"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

See Pagh, "Locality-sensitive Hashing without False Negatives", SODA 2016. For radius ``r``, each bit
position is assigned a nonzero vector of ``r + 1`` bits, and each such vector defines a mask of the positions
not orthogonal to it. For any ``r`` positions, some vector is orthogonal to all of them, so two fingerprints
within the radius match under at least one mask and there are no false negatives.

Only distinct fingerprints are searched, so exact duplicates add no search cost. A bucket too large for one
task is split with new covering masks over the bits in which its members differ, which preserves the
guarantee. Tasks compare fingerprints within each bucket and emit a spanning forest instead of all pairs.
"""

from functools import lru_cache, partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hoopworth.llm.documents import (
    ROW_KEY,
    with_row_key,
    make_arrow_udf,
    materialize,
    materialize_with_count,
    to_utf8_bytes,
)
from hoopworth.operators.components import connected_components
from hoopworth.operators.relational import skew_aware_join, union_all

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_ENTRIES_PER_SHARD = 2**11


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (its group's smallest id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Null and blank
    texts have fingerprint zero and are matched like any other. Matching uses only the text, even for rows with
    duplicate or null ids; ``component_id`` is null only if every id in the group is null. No task compares a
    bucket of more than ``bucket_limit`` fingerprints; this limit does not affect the results.
    """
    members = _assign_components(documents, shingle_words, max_distance, bucket_limit)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return skew_aware_join(members, component_ids, ["root"]).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 512,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving the input schema.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the row.
    """
    members = _assign_components(documents, shingle_words, max_distance, bucket_limit)
    min_row_key = F.min(struct(isnull("doc_id").alias("nameless"), "id", "tag"))
    canonical_keys = (
        members.groupBy("root")
        .agg(min_row_key.alias("row"))
        .select("row.tag", "row.id")
    )
    # Duplicate rows are partially removed before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        xxhash64(to_json(col("document").dropFields("text")))
    )
    deduplicated = (
        with_row_key(documents)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return deduplicated.join(canonical_keys, ROW_KEY).select("document.*")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text, after lowercasing ASCII letters.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return signed 64-bit covering masks that all include the bits in ``fixed``.

    For any ``radius`` bit positions outside ``fixed``, at least one mask excludes all of them.
    """
    # Assign unit vectors first, so every mask gains a bit as long as more than ``radius`` positions are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    assignments = list(
        zip((bit for bit in range(64) if not fixed >> bit & 1), cycle(vectors))
    )
    masks = (
        fixed
        | sum(
            1 << bit
            for bit, assigned_vector in assignments
            if (assigned_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 512
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct fingerprints within Hamming distance ``radius``.

    A matching pair may be connected by a path rather than a direct edge.
    """
    if not 0 <= radius < 64 or bucket_limit < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and bucket_limit at least 2 ** radius"
        )
    bucket_keys, edge_dfs = ["bits", "mask"], []
    refine_masks_udf = make_arrow_udf(
        lambda: lru_cache(2**12)(partial(covering_masks, radius)), "array<bigint>"
    )
    common_bits = expr("~(bit_or(fingerprint) ^ bit_and(fingerprint)) AS agreed")
    entries = fingerprints.withColumn(
        "mask", explode(lit(covering_masks(radius)).cast("array<bigint>"))
    )
    while True:
        entries = entries.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS bits"
        )
        bucket_stats = (
            entries.groupBy(*bucket_keys)
            .agg(count("*").alias("size"), common_bits)
            .filter("size > 1")
        )
        entries, n_entries = materialize_with_count(
            skew_aware_join(entries, bucket_stats, bucket_keys)
        )
        edge_dfs.append(
            entries.filter(col("size") <= bucket_limit)
            .withColumn(
                "shard",
                pmod(xxhash64(*bucket_keys), lit(n_entries // _ENTRIES_PER_SHARD + 1)),
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _build_spanning_forest(shard, radius),
                "node long, other long",
            )
        )
        # The same fingerprints can form oversized buckets under several masks, so deduplicate to split them only once.
        oversized_entries = entries.filter(col("size") > bucket_limit).select(
            "fingerprint", "agreed"
        )
        if oversized_entries.isEmpty():
            return union_all(edge_dfs)
        entries = oversized_entries.distinct().select(
            "fingerprint", explode_outer(refine_masks_udf("agreed")).alias("mask")
        )
        entries = materialize(entries.distinct())


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and ``root``, its component's representative fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_arrow_udf(
        lambda: lambda text: compute_simhash(text, shingle_words), "bigint"
    )
    fingerprinted = with_row_key(documents).select(
        *ROW_KEY,
        "document.doc_id",
        simhash_udf(to_utf8_bytes("document.text")).alias("fingerprint"),
    )
    fingerprinted = materialize(fingerprinted)
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, radius, bucket_limit)
    ).withColumnRenamed("node", "fingerprint")
    members = skew_aware_join(fingerprinted, roots, ["fingerprint"], "left")
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))


def _build_spanning_forest(shard: pa.Table, radius: int) -> pa.Table:
    """Union fingerprints that share a bucket and are within ``radius``, and return the node-to-root edges.

    Each pass compares entries at one offset (1, then 2, and so on), vectorized across all buckets.
    """
    shard = shard.sort_by([("mask", "ascending"), ("bits", "ascending")])
    fingerprints = shard["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    has_next_in_bucket = np.append(
        (np.diff(shard["mask"]) == 0) & (np.diff(shard["bits"]) == 0), False
    )
    roots = np.arange(len(nodes))
    left = right = np.arange(len(fingerprints))
    while (is_active := has_next_in_bucket[right]).any():
        left = left[is_active]
        right = right[is_active] + 1
        within_radius = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= radius
        )
        _union_sets(
            roots, node_indices[left[within_radius]], node_indices[right[within_radius]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` node pair in place, with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
