"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", DCC 2009,
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", CPM 2009.
"""

from functools import partial

import numpy as np


def encode_with_sentinel(text: bytes) -> np.ndarray:
    """Encode each byte as its 1-based rank among the distinct bytes present, and append the sentinel 0."""
    codes = np.frombuffer(text, np.uint8)
    ranks = np.cumsum(np.bincount(codes, minlength=256) > 0)
    ranks = ranks.astype(np.min_scalar_type(ranks[-1]))
    return np.append(ranks.take(codes), ranks.dtype.type(0))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The last symbol must be the only 0."""
    counts = np.bincount(symbols)
    suffix_array = np.empty(len(symbols), np.intp)
    if counts.max() == 1:
        suffix_array[np.cumsum(counts)[symbols] - 1] = np.arange(len(symbols))
        return suffix_array

    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    s_counts = np.bincount(symbols.compress(is_s_type), minlength=len(counts))
    induce = partial(_induced_sort, symbols, is_s_type, counts - s_counts, s_counts)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    _, initial_order = induce(
        lms_positions.take(np.argsort(symbols.take(lms_positions), kind="stable"))
    )
    suffix_array[lms_positions] = np.arange(len(lms_positions))
    names = _name_lms_substrings(
        symbols,
        lms_positions,
        suffix_array.take(initial_order.compress(is_lms.take(initial_order))),
    )
    l_order, s_order = induce(lms_positions.take(build_suffix_array(names)))

    sub_bucket_sizes = np.column_stack([counts - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = l_order, s_order
    return suffix_array


def build_plcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """For each text position, return the common prefix length of its suffix and the preceding one in sorted order."""
    phi = np.empty_like(suffix_array)
    phi[suffix_array] = np.roll(suffix_array, 1)

    # Only compare irreducible positions: if both suffixes are preceded by the same symbol, the match
    # ends at the same offset as the previous position's match.
    match_end = np.arange(len(suffix_array))
    positions = np.flatnonzero(np.roll(symbols, 1) != symbols.take(phi - 1))
    neighbors, length = phi.take(positions), 0
    while len(positions):
        shifted = symbols[length:]
        is_match = shifted.take(positions) == shifted.take(neighbors)
        mismatched = positions.compress(~is_match)
        match_end[mismatched] = mismatched + length
        positions = positions.compress(is_match)
        neighbors = neighbors.compress(is_match)
        length = length + 1
    return np.maximum.accumulate(match_end) - np.arange(len(suffix_array))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Classify suffixes as S-type (True) or L-type (False). A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray,
    smaller: np.ndarray,
    n_larger: np.ndarray,
    n_smaller: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the order of the L-type (larger) suffixes from the LMS seeds, then the S-type (smaller) from those."""
    l_order = _induce_pass(symbols, ~smaller, n_larger, seeds)
    # The second pass mirrors the first. The sentinel has no successor to induce it from, so it is prepended.
    s_mask = np.append(smaller[:-1], False)
    bucket_sizes = np.append(n_smaller[:0:-1], 0)
    seeds = l_order.compress(s_mask.take(l_order - 1))[::-1]
    s_order_desc = _induce_pass(
        len(bucket_sizes) - 1 - symbols, s_mask, bucket_sizes, seeds
    )
    return l_order, np.append(len(symbols) - 1, s_order_desc[::-1])


def _induce_pass(
    symbols: np.ndarray,
    type_mask: np.ndarray,
    bucket_sizes: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Scan the buckets once, appending each suffix's predecessor to its symbol's bucket if it is in ``type_mask``.

    Each bucket has ``bucket_sizes`` slots for induced suffixes, followed by its seeds. All entries before the
    first empty slot are final, so they are processed as one vectorized batch.
    """
    n_seeds = np.bincount(symbols.take(seeds), minlength=len(bucket_sizes))
    bucket_heads = np.cumsum(bucket_sizes + n_seeds) - bucket_sizes - n_seeds
    is_seed = np.repeat(
        np.tile([False, True], len(bucket_sizes)),
        np.column_stack([bucket_sizes, n_seeds]).ravel(),
    )
    slots = np.full(len(is_seed), -1)
    indices = np.arange(len(is_seed))
    slots[is_seed] = seeds

    cursor, lookahead = 0, 256
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        is_empty = batch < 0
        if is_empty[first_empty := is_empty.argmax()]:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        lookahead = 4 * len(batch) + 256
        predecessors = batch - 1
        predecessors = predecessors.compress(type_mask.take(predecessors))
        buckets = symbols.take(predecessors)
        bucket_order = buckets.argsort(kind="stable")
        buckets = buckets.take(bucket_order)
        is_boundary = np.empty(len(buckets) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        unique_buckets = buckets.take(boundaries[:-1])
        offsets = bucket_heads.take(unique_buckets) - boundaries[:-1]
        slots[
            offsets.repeat(boundaries[1:] - boundaries[:-1])
            + indices[: len(predecessors)]
        ] = predecessors.take(bucket_order)
        bucket_heads.put(unique_buckets, offsets + boundaries[1:])
    return slots[~is_seed]


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced string by naming each LMS substring with its dense rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    tied_pairs, offset = np.flatnonzero(~differs), 0
    while len(tied_pairs):
        shifted = symbols[offset:]
        is_mismatch = shifted.take(starts.take(tied_pairs)) != shifted.take(
            starts[1:].take(tied_pairs)
        )
        differs[tied_pairs] = is_mismatch
        offset += 1
        tied_pairs = tied_pairs.compress(
            ~is_mismatch & (lengths.take(tied_pairs) > offset)
        )
    names = np.zeros(len(lms_positions), np.min_scalar_type(np.count_nonzero(differs)))
    names[lms_order[1:]] = np.cumsum(differs)
    return names
