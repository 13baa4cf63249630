"""Find documents that contain an exact or approximate match of a benchmark item.

An item allowed up to ``k`` edits is split into ``k + 1`` pieces. Each edit affects at most one piece, so
every match contains at least one piece exactly. A single Aho-Corasick pass over a text finds the pieces of
all items, and only the text around each hit is verified, using Myers' bit-parallel edit distance ("A Fast
Bit-Vector Algorithm for Approximate String Matching", JACM 1999). The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, size, sort_array, xxhash64

from hoopworth.llm.documents import (
    decode_utf8,
    make_arrow_udf,
    materialize,
    to_utf8_bytes,
)

# Every Python worker builds an automaton that uses about 50x the size of its items in memory.
MAX_BENCHMARK_BYTES = 8 * 2**20

_MATCHES_SCHEMA = "array<struct<edit_distance: int, item_id: bigint>>"


def find_benchmark_matches(
    text_col: str,
    benchmark_df: DataFrame,
    error_rate: float = 0.08,
    min_item_chars: int = 20,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> Column:
    """Return the benchmark items (``item_id``, ``text``) in ``text_col``, sorted by ``edit_distance`` and ``item_id``.

    Both sides are lowercased and runs of whitespace are collapsed to one space. An item matches if some
    substring is within ``floor(error_rate * item length)`` insertions, deletions and substitutions. Null items
    and items shorter than ``min_item_chars`` are ignored, as they are not evidence of leakage. Duplicate
    items count once. Null or empty text has no matches.

    The benchmark is broadcast, so exceeding ``max_benchmark_bytes`` raises ``ValueError``. :func:`drop_contaminated`
    handles a benchmark of any size by processing it in shards.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items_df = _deduplicate_items(benchmark_df)
    if _estimate_size_bytes(items_df) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark exceeds {max_benchmark_bytes} bytes; search it in shards"
        )
    normalized_items = (
        (item_id, normalize_text(item)) for item_id, item in items_df.collect()
    )
    items_bc = benchmark_df.sparkSession.sparkContext.broadcast(
        [
            (item_id, item)
            for item_id, item in normalized_items
            if item and len(item) >= min_item_chars
        ]
    )
    return sort_array(
        make_arrow_udf(
            lambda: PieceIndex(items_bc.value, error_rate).matches, _MATCHES_SCHEMA
        )(to_utf8_bytes(text_col))
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.08,
    shard_bytes: int = MAX_BENCHMARK_BYTES // 2,
) -> DataFrame:
    """Drop rows for which :func:`find_benchmark_matches` finds a match, leaving other rows unchanged.

    The corpus is scanned once per ``shard_bytes`` of benchmark data, so each task holds only one automaton.
    """
    items_df = _deduplicate_items(benchmark_df)
    n_shards = _estimate_size_bytes(items_df) // shard_bytes + 1
    for shard_id in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        remaining_df = materialize(docs_df) if shard_id else docs_df
        docs_df = remaining_df.filter(
            size(find_benchmark_matches("text", shard_df, error_rate)) == 0
        )
    return docs_df


def _deduplicate_items(benchmark_df: DataFrame) -> DataFrame:
    return benchmark_df.select(
        col("item_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).distinct()


def _estimate_size_bytes(items_df: DataFrame, id_bytes: int = 8) -> int:
    return items_df.agg(F.sum(length("text") + id_bytes)).first()[0] or 0


def normalize_text(text: bytes) -> str:
    """Decode, lowercase and collapse whitespace for matching."""
    return " ".join(decode_utf8(text).lower().split())


class PieceIndex:
    """An Aho-Corasick index over the pieces of normalized benchmark items, for single-pass search."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float):
        self._items = items
        self._budgets = [int(len(item) * error_rate) for _, item in items]
        postings_by_piece = defaultdict(list)
        for item_idx, ((_, item), max_edits) in enumerate(zip(items, self._budgets)):
            boundaries = [
                len(item) * piece_idx // (max_edits + 1)
                for piece_idx in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                postings_by_piece[item[start:end]].append((item_idx, end))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def matches(self, content: bytes) -> list[tuple[int, int | None]]:
        """Return (minimum edit distance, item id) for each item found in the text within its edit budget."""
        if not self._items:
            return []
        text = normalize_text(content)
        starts_by_item = defaultdict(set)
        for end_idx, postings in self._automaton.iter(text):
            for item_idx, piece_end in postings:
                starts_by_item[item_idx].add(end_idx + 1 - piece_end)
        candidates = (
            (self._verify(item_idx, text, sorted(starts)), item_idx)
            for item_idx, starts in starts_by_item.items()
        )
        return [
            (distance, self._items[item_idx][0])
            for distance, item_idx in candidates
            if distance <= self._budgets[item_idx]
        ]

    def _verify(self, item_idx: int, text: str, starts: list[int]) -> int:
        """Return the item's minimum edit distance near the candidate start offsets implied by its piece hits."""
        item = self._items[item_idx][1]
        max_edits = self._budgets[item_idx]
        regions: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, 0), start + len(item) + max_edits
            if regions and low <= regions[-1][1]:
                regions[-1][1] = high
            else:
                regions.append([low, high])
        return min(
            substring_edit_distance(item, text[low:high]) for low, high in regions
        )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the dynamic programming table is encoded as two bit vectors: its +1 and -1 vertical deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_or_neg = char_masks[char] | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ full_mask
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1 & full_mask
        vert_pos = horiz_neg << 1 & full_mask | (diag_zero | horiz_pos) ^ full_mask
        vert_neg = horiz_pos & diag_zero
    return min_distance
