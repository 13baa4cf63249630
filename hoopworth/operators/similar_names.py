"""An exact similarity join for edit distances of at most two that avoids a cross join.

Each name key is split into segments. Two edits affect at most two segments, so a matching key contains
all the others, shifted by a known offset. Keys are joined on hashes of the unedited segments (blocking
signatures) and then compared in full. This is partition-based filtering (Li et al., "Pass-Join", VLDB 2012)
with more segments than strictly needed, so that a shared first name alone does not produce a candidate pair.
The number of signatures per key is independent of its length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

MAX_EDIT_DISTANCE = 2

_N_SEGMENTS = 6
_SEGMENT_PAIRS = list(combinations(range(_N_SEGMENTS), 2))
_LENGTH_DELTAS = (-1, 0, 1)
# A shape holds the indices of two edited segments, followed by the change in length of each.
_UNEDITED_SHAPES = [(first, second, 0, 0) for first, second in _SEGMENT_PAIRS]
_EDITED_SHAPES = [
    (first, second, *length_deltas)
    for first, second in _SEGMENT_PAIRS
    for length_deltas in (
        product(_LENGTH_DELTAS, _LENGTH_DELTAS)
        if second > first + 1
        else product([0], range(-2, 3))
    )
]


def fuzzy_match_name_keys(
    probes_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all fuzzy matches between ``name_key`` and ``candidate`` on equal ``keys``, with their edit ``distance``."""
    # Force a sort-merge join: size estimates ignore the explode, so an automatic broadcast could be far too large.
    pairs_df = _build_blocking_signatures(
        probes_df, keys, "name_key", _EDITED_SHAPES
    ).join(
        _build_blocking_signatures(
            candidates_df, keys, "candidate", _UNEDITED_SHAPES
        ).hint("merge"),
        ["signature", *keys],
    )
    distance = levenshtein("name_key", "candidate", MAX_EDIT_DISTANCE)
    return (
        pairs_df.drop("signature")
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _build_blocking_signatures(
    df: DataFrame, keys: Sequence[str], name_col: str, shapes: Sequence[tuple[int, ...]]
) -> DataFrame:
    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * size div {_N_SEGMENTS})"

    shapes_sql = ", ".join(f"struct{shape}" for shape in shapes)
    prefix = f"left({name_col}, {segment_offset('first')})"
    middle = f"substring({name_col}, {segment_offset('first + 1')} + first_growth + 1, {segment_offset('second')} - {segment_offset('first + 1')})"
    suffix = f"right({name_col}, size - {segment_offset('second + 1')})"
    return (
        df.selectExpr(
            *keys,
            name_col,
            f"inline(array({shapes_sql})) AS (first, second, first_growth, second_growth)",
        )
        .withColumn("size", expr(f"length({name_col}) - first_growth - second_growth"))
        .filter("size >= 0")
        .selectExpr(
            *keys,
            name_col,
            f"xxhash64({', '.join([*keys, prefix, middle, suffix])}, size, first, second) AS signature",
        )
    )
