"""Rolling hashes of fixed-length windows, and runs of windows that can be shuffled together.

A window's *anchor* is the minimum hash of its shorter sub-windows (Schleimer et al., "Winnowing",
SIGMOD 2003). It depends only on the window's content, so identical windows have the same anchor at any
position. Adjacent windows usually share an anchor, so a single row can represent a whole run of them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, collect_set, lit, struct

from hoopworth.llm.documents import ROW_KEY, with_row_key
from hoopworth.operators.relational import skew_aware_join

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_VALUES_PER_BLOCK = 2**16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class WindowRuns(NamedTuple):
    """The runs found in one block of ``values``; the other arrays have one entry per run.

    A run holds ``size`` windows. It starts at index ``first`` of the block, which is index ``offset`` of
    sequence ``row``. ``places`` counts the occurrences of its anchor, and exceeds 1 only in periodic text.
    """

    values: np.ndarray
    row: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of every window of ``width`` unsigned 64-bit values."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return (
        window_sums
        * _powers(pow(_HASH_BASE, -1, 2**64), len(window_sums))
        * np.uint64(_HASH_BASE)
    )


def iter_anchored_runs(
    sequences: Iterable[np.ndarray], window: int, anchor_width: int
) -> Iterator[WindowRuns]:
    """Assign every window of every sequence to exactly one run, processing blocks of bounded size."""
    chunks, n_buffered = [], 0
    for row, sequence in enumerate(sequences):
        for offset in range(0, len(sequence) - window + 1, _VALUES_PER_BLOCK):
            chunk = sequence[offset : offset + _VALUES_PER_BLOCK + window - 1]
            chunks.append((row, offset, chunk))
            n_buffered += len(chunk)
            if n_buffered >= _VALUES_PER_BLOCK:
                yield _split_into_runs(chunks, window, anchor_width)
                chunks, n_buffered = [], 0
    if chunks:
        yield _split_into_runs(chunks, window, anchor_width)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join ``spans`` (row key, ``start``, ``end``) to each ``document`` as an array, or null if it has none."""
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return skew_aware_join(
        with_row_key(documents), spans_by_row, ROW_KEY, "left"
    ).select("document", "spans")


def merge_spans(spans: Iterable[Mapping[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, maximal half-open intervals."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def total_span_length(spans_col: str) -> Column:
    """Return the total length of the disjoint spans in an array column."""
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_runs(
    chunks: Sequence[tuple[int, int, np.ndarray]], window: int, anchor_width: int
) -> WindowRuns:
    rows, offsets, contents = zip(*chunks)
    values = np.concatenate(contents, dtype=np.uint64)
    bounds = np.cumsum([0, *map(len, contents)])
    starts = bounds[:-1]
    stops = bounds[1:] - window + 1

    # Pack each position into the low 32 bits, so ties for the minimum hash resolve to the leftmost one.
    hashes = rolling_hashes(values, anchor_width)
    packed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = _sliding_minimum(packed_hashes, window - anchor_width + 1)

    run_bounds = np.sort(
        np.concatenate([np.flatnonzero(minima[1:] != minima[:-1]) + 1, starts, stops])
    )
    run_starts = run_bounds[:-1]
    run_sizes = np.diff(run_bounds)
    chunk_idx = np.searchsorted(starts, run_starts, "right") - 1
    is_valid = (run_sizes > 0) & (run_starts < stops[chunk_idx])
    run_starts = run_starts[is_valid]
    run_sizes = run_sizes[is_valid]
    chunk_idx = chunk_idx[is_valid]
    anchors = hashes[minima[run_starts] & _LOW_32_BITS_MASK].view(np.int64)
    run_offsets = run_starts - starts[chunk_idx] + np.array(offsets)[chunk_idx]

    # Periodic text repeats its anchor in every period. Merge such runs, one window length at a time.
    is_continuation = (
        (np.diff(anchors) == 0)
        & (np.diff(chunk_idx) == 0)
        & (np.diff(run_offsets // window) == 0)
    )
    group_starts = np.flatnonzero(np.append(True, ~is_continuation))
    anchor_counts = np.diff(group_starts, append=len(run_starts))
    run_rows = np.array(rows)[chunk_idx[group_starts]]
    return WindowRuns(
        values,
        run_rows,
        run_offsets[group_starts],
        run_starts[group_starts],
        np.add.reduceat(run_sizes, group_starts),
        anchors[group_starts],
        anchor_counts,
    )
