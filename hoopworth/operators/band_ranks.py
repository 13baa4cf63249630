"""NumPy kernels for :mod:`hoopworth.operators.standings`, run on blocks that Spark has partitioned and sorted.

Ranks are passed between stages as *doubled ranks*: the number of members before a value, plus the number up
to and including it, plus one. In this form, counts over disjoint sets of members are additive, and half the
total, rounded down, is the tie-adjusted rank.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_KEY = ("league_id", "season", "centre", "delta", "owner")
GROUP_BLOCK_KEY = (*GROUP_KEY, "block")
TILE_KEY = ("league_id", "season", "part", "block")
SELECTION_KEY = ("league_id", "season", "player", "delta")

# Approximate number of (group, member) pairs materialized per chunk.
_PAIRS_AT_ONCE = 250_000
# A composite sort key stores a rank or rank sum in this many low bits, and the group ID in the bits above.
_VALUE_BITS = 34


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that rows with equal ``keys`` are never split across batches."""
    buffer = None
    for batch in map(pa.table, batches):
        scan_start = 0 if buffer is None else len(buffer) - 1
        buffer = batch if buffer is None else pa.concat_tables([buffer, batch])
        run_ids = _assign_run_ids(buffer[scan_start:], keys)
        if run_ids[-1]:
            split_index = scan_start + run_ids.searchsorted(run_ids[-1])
            yield buffer[:split_index].combine_chunks()
            buffer = buffer[split_index:]
    if buffer is not None:
        yield buffer.combine_chunks()


def rank_in_place(tiles: pa.Table, block_rows: int) -> Iterator[pa.Table]:
    """Run all ranking stages locally for single-block league-seasons, whose payloads need no shuffle."""
    vorp_outputs = rank_by_vorp(tiles, block_rows, compressed=False)
    for stage_output in zip(vorp_outputs, vorp_outputs):
        stage_output = list(
            rank_by_ws(
                _concat_and_sort(stage_output, GROUP_KEY),
                block_rows,
                margin=0,
                compressed=False,
            )
        )
        stage_output = list(
            rank_by_sum(_concat_and_sort(stage_output, GROUP_KEY), compressed=False)
        )
        yield from rank_among_own(_concat_and_sort(stage_output, SELECTION_KEY))


def rank_by_vorp(
    tiles: pa.Table, block_rows: int, compressed: bool = True
) -> Iterator[pa.Table]:
    """Join each group to its members in a VORP block, rank them by VORP, and partition them by win shares.

    Groups are processed in chunks. Each chunk yields two tables: its probes, then its member payloads.
    """
    tiles = _concat_and_sort(
        [_explode_deltas(tiles)], [*TILE_KEY, "centre", "delta", "owner"]
    )
    tile_ids = _assign_run_ids(tiles, TILE_KEY)
    is_member = _has_role(tiles, "member")
    members = np.flatnonzero(is_member)
    non_members = np.flatnonzero(~is_member)
    group_ids = _assign_run_ids(
        tiles.select(GROUP_BLOCK_KEY).take(non_members), GROUP_BLOCK_KEY
    )
    group_starts = non_members[_find_run_starts(group_ids)]
    minutes, centre, delta = (
        tiles[name].to_numpy() for name in ("min", "centre", "delta")
    )
    distinct_minutes = np.unique(minutes[members])
    minute_keys, members = _sort_arrays_by_key(
        _key(tile_ids[members], distinct_minutes.searchsorted(minutes[members])),
        members,
    )
    starts = minute_keys.searchsorted(
        _key(
            tile_ids[group_starts],
            distinct_minutes.searchsorted((centre - delta)[group_starts], "left"),
        )
    )
    stops = minute_keys.searchsorted(
        _key(
            tile_ids[group_starts],
            distinct_minutes.searchsorted((centre + delta)[group_starts], "right"),
        )
    )
    vorp, ws, ws_position, ws_first, ws_last = _to_int_arrays(
        tiles, "vorp_order", "ws_order", "ws_place", "ws_first", "ws_last"
    )
    (shifts,) = _sum_by_group(
        tiles.select(["shift"]).take(non_members), group_ids, "shift"
    )
    is_joiner = _has_role(tiles, "joiner")
    is_probe = _has_role(tiles, "probe")

    for low, high in pairwise(
        [
            *_find_run_starts(np.cumsum(stops - starts) // _PAIRS_AT_ONCE),
            len(group_starts),
        ]
    ):
        chunk = np.arange(*group_ids.searchsorted([low, high]))
        joiners = chunk[is_joiner[non_members[chunk]]]
        probes = chunk[is_probe[non_members[chunk]]]
        member_groups, offsets = _repeat_indices(stops[low:high] - starts[low:high])
        rows = np.concatenate(
            [members[starts[low + member_groups] + offsets], non_members[joiners]]
        )
        member_groups = np.concatenate([member_groups, group_ids[joiners] - low])
        keys, member_groups, rows = _sort_arrays_by_key(
            _key(member_groups, vorp[rows]), member_groups, rows
        )
        ranked_probes = _add_member_rank_counts(
            tiles.take(non_members[probes]),
            "vorp",
            keys,
            group_ids[probes] - low,
            shifts[low:],
        )
        yield _with_columns(
            ranked_probes, block=ws_position[non_members[probes]] // block_rows
        )

        keys, rows, doubled_ranks = _sort_arrays_by_key(
            _key(member_groups, ws_position[rows]),
            rows,
            _compute_doubled_ranks(keys) + shifts[low + member_groups],
        )
        source_group, block, routes = _route_groups_to_blocks(
            tiles, group_starts[low:high], block_rows
        )
        begin, end = (
            keys.searchsorted(_key(source_group, bound * block_rows))
            for bound in (block, block + 1)
        )
        # A member whose tie spans several blocks counts once in each of the tie's other blocks, and twice in later ones.
        count_before = _key(member_groups, ws_last[rows]).searchsorted(
            _key(source_group, block), "left"
        )
        count_through = _key(member_groups, ws_first[rows]).searchsorted(
            _key(source_group, block), "right"
        )
        shift = (
            count_before
            + count_through
            - (end - begin)
            - 2 * keys.searchsorted(_key(source_group, 0))
        )
        payloads = _pack_payloads(
            [vorp[rows], ws[rows], doubled_ranks], begin, end, compressed
        )
        yield _with_columns(routes, shift=shift, parcel=payloads)


def rank_by_ws(
    blocks: pa.Table, block_rows: int, margin: int, compressed: bool = True
) -> Iterator[pa.Table]:
    """Rank each group's members within a win shares block, and partition them by the sum of both ranks.

    Identical members are deduplicated into one weighted entry. Each block also receives the members whose
    rank sum is up to ``margin`` below its lower bound.
    """
    group_ids = _assign_run_ids(blocks, GROUP_BLOCK_KEY)
    is_probe = _has_role(blocks, "probe")
    (shifts,), (member_groups, vorp, ws, vorp_doubled) = _sum_by_group(
        blocks, group_ids, "shift"
    ), _unpack_payloads(blocks, group_ids, 3, compressed)
    keys, member_groups, vorp, ws, vorp_doubled = _sort_arrays_by_key(
        _key(member_groups, ws), member_groups, vorp, ws, vorp_doubled
    )
    ranked_probes = _add_member_rank_counts(
        blocks.drop_columns("parcel").filter(is_probe),
        "ws",
        keys,
        group_ids[is_probe],
        shifts,
    )
    yield _with_columns(
        ranked_probes, block=_sum_ranks(ranked_probes) // (2 * block_rows)
    )

    ws_doubled = _compute_doubled_ranks(keys) + shifts[member_groups]
    # A stable sort makes all duplicates adjacent. It is slower, so use it only for payloads that are shuffled.
    kind = "stable" if compressed else None
    keys, *member_columns = _sort_arrays_by_key(
        _key(member_groups, vorp_doubled // 2 + ws_doubled // 2),
        vorp,
        ws,
        vorp_doubled,
        ws_doubled,
        kind=kind,
    )
    run_starts = _find_run_starts(keys, member_columns[1])
    keys, cumulative_counts = keys[run_starts], np.append(run_starts, len(keys))
    source_group, block, routes = _route_groups_to_blocks(
        blocks, _find_run_starts(group_ids), block_rows
    )
    bounds = (
        0,
        np.maximum(2 * block_rows * block - margin, 0),
        2 * block_rows * (block + 1),
        1 << _VALUE_BITS,
    )
    group_start, begin, end, group_stop = (
        keys.searchsorted(_key(source_group, bound)) for bound in bounds
    )
    payloads = _pack_payloads(
        [
            *(column[run_starts] for column in member_columns),
            np.diff(cumulative_counts),
        ],
        begin,
        end,
        compressed,
    )
    shift = 2 * (cumulative_counts[begin] - cumulative_counts[group_start])
    n_members = cumulative_counts[group_stop] - cumulative_counts[group_start]
    yield _with_columns(routes, shift=shift, n_members=n_members, parcel=payloads)


def rank_by_sum(blocks: pa.Table, compressed: bool = True) -> Iterator[pa.Table]:
    """Add to each probe its group's ``n_members`` and its doubled rank among those members, ordered by rank sum."""
    group_ids = _assign_run_ids(blocks, GROUP_BLOCK_KEY)
    is_probe = _has_role(blocks, "probe")
    shifts, group_sizes = _sum_by_group(blocks, group_ids, "shift", "n_members")
    member_groups, *member_columns = _unpack_payloads(blocks, group_ids, 5, compressed)
    keys, vorp, ws, vorp_doubled, ws_doubled, weights = _sort_arrays_by_key(
        _key(member_groups, member_columns[2] // 2 + member_columns[3] // 2),
        *member_columns,
    )
    cumulative_counts = np.append(0, np.cumsum(weights))

    probes = blocks.drop_columns("parcel").filter(is_probe)
    probe_groups = group_ids[is_probe]
    extras = probes["strays"].combine_chunks()
    rank_sums = _sum_ranks(probes)
    n_extras = extras.value_lengths().to_numpy()
    extra_orders = list(map(np.asarray, extras.flatten().flatten()))
    bounds = (0, np.maximum(rank_sums - 2 * n_extras, 0), rank_sums + 1)
    group_start, low, high = (
        keys.searchsorted(_key(probe_groups, bound)) for bound in bounds
    )
    candidate_counts = cumulative_counts[high] - cumulative_counts[low]
    extra_ends = np.cumsum(n_extras)
    for index in np.flatnonzero(n_extras):
        candidates = slice(low[index], high[index])
        adjusted_sums = 0
        for order, doubled_ranks, extra_order in zip(
            (vorp, ws), (vorp_doubled, ws_doubled), extra_orders
        ):
            sorted_extras = np.sort(
                extra_order[extra_ends[index] - n_extras[index] : extra_ends[index]]
            )
            adjusted_sums += (
                doubled_ranks[candidates]
                + _doubled(sorted_extras, order[candidates])
                - 1
            ) // 2
        candidate_counts[index] = weights[candidates] @ (
            np.sign(rank_sums[index] - adjusted_sums) + 1
        )
    doubled_ranks = (
        shifts[probe_groups]
        + 2 * (cumulative_counts[low] - cumulative_counts[group_start])
        + candidate_counts
        + 1
    )
    yield _with_columns(
        probes, n_members=group_sizes[probe_groups], sum_doubled=doubled_ranks
    )


def rank_among_own(probes: pa.Table) -> Iterator[pa.Table]:
    """Return each selection's lead row, counting its extra players (``strays``) in ``group_size`` and ``sum_doubled``."""
    selection_ids = _assign_run_ids(probes, SELECTION_KEY)
    keys, (doubled_ranks, n_members) = _key(
        selection_ids, _sum_ranks(probes)
    ), _to_int_arrays(probes, "sum_doubled", "n_members")
    # The lead row is already a member, so avoid double-counting it as a probe.
    doubled_ranks = doubled_ranks + _doubled(np.sort(keys), keys) - 2
    group_sizes = n_members + np.bincount(selection_ids)[selection_ids] - 1
    yield _with_columns(
        probes, sum_doubled=doubled_ranks, group_size=group_sizes
    ).filter(probes["lead"].is_valid())


def _explode_deltas(rows: pa.Table) -> pa.Table:
    """Explode ``deltas`` into one row per ``delta``. Member rows have null ``deltas`` and are kept as one row."""
    deltas = rows["deltas"].fill_null([0])
    repeated = rows.drop_columns("deltas").take(pc.list_parent_indices(deltas))
    return _with_columns(repeated, delta=pc.list_flatten(deltas))


def _concat_and_sort(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    rows = pa.concat_tables(tables, promote_options="default").combine_chunks()
    return rows.sort_by([(name, "ascending") for name in keys])


def _key(group_ids: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return (group_ids << _VALUE_BITS) + values


def _sort_arrays_by_key(
    keys: np.ndarray, *columns: np.ndarray, kind: str | None = None
) -> list[np.ndarray]:
    # Fast path: members packed by a single source are already sorted.
    if np.all(keys[:-1] <= keys[1:]):
        return [keys, *columns]
    order = np.argsort(keys, kind=kind)
    return [column[order] for column in (keys, *columns)]


def _doubled(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return each probe's doubled rank among its group's sorted keys. The probe need not be present in ``keys``."""
    group_offsets = keys.searchsorted(_key(probes >> _VALUE_BITS, 0))
    return (
        keys.searchsorted(probes, "left")
        + keys.searchsorted(probes, "right")
        + 1
        - 2 * group_offsets
    )


def _compute_doubled_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each sorted key's doubled rank within its group, using run boundaries to avoid a search per key."""
    run_bounds = np.append(_find_run_starts(keys), len(keys))
    group_ids = keys[run_bounds[:-1]] >> _VALUE_BITS
    group_offsets = keys.searchsorted(_key(np.arange(group_ids.max(initial=0) + 1), 0))
    return np.repeat(
        run_bounds[:-1] + run_bounds[1:] + (1 - 2 * group_offsets)[group_ids],
        np.diff(run_bounds),
    )


def _add_member_rank_counts(
    probes: pa.Table,
    metric: str,
    keys: np.ndarray,
    group_ids: np.ndarray,
    shifts: np.ndarray,
) -> pa.Table:
    """Add the group members' contribution to each probe's doubled rank for ``metric``."""
    order, doubled_ranks = _to_int_arrays(
        probes, f"{metric}_order", f"{metric}_doubled"
    )
    return _with_columns(
        probes,
        **{
            f"{metric}_doubled": doubled_ranks
            + shifts[group_ids]
            + _doubled(keys, _key(group_ids, order))
        },
    )


def _sum_ranks(probes: pa.Table) -> np.ndarray:
    return sum(
        doubled_ranks // 2
        for doubled_ranks in _to_int_arrays(probes, "vorp_doubled", "ws_doubled")
    )


def _route_groups_to_blocks(
    rows: pa.Table, group_starts: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Build one routing row per group and block of its league-season. Groups are given by their first row index."""
    source_group, block = _repeat_indices(
        rows["league_rows"].take(group_starts).to_numpy() // block_rows + 1
    )
    return (
        source_group,
        block,
        _with_columns(
            rows.select([*GROUP_KEY, "league_rows"]).take(group_starts[source_group]),
            block=block,
        ),
    )


def _pack_payloads(
    columns: Sequence[np.ndarray],
    begins: np.ndarray,
    ends: np.ndarray,
    compressed: bool,
) -> pa.Array:
    """Build one payload per range of members. Uncompressed payloads are Arrow views for use within the same task."""
    if not compressed:
        members = pa.StructArray.from_arrays(
            columns, [str(index) for index in range(len(columns))]
        )
        return pa.LargeListViewArray.from_arrays(begins, ends - begins, members)
    matrix = np.stack(columns, axis=1).astype("<u4")
    ranges = zip(begins.tolist(), ends.tolist())
    return pa.array(
        [_compress_members(matrix[begin:end]) for begin, end in ranges], pa.binary()
    )


def _unpack_payloads(
    rows: pa.Table, group_ids: np.ndarray, n_columns: int, compressed: bool
) -> list[np.ndarray]:
    """Unpack the payloads, returning each member's group ID followed by the member columns."""
    if not compressed:
        views = rows["parcel"].chunk(0)
        return [
            np.repeat(group_ids, views.value_lengths().fill_null(0)),
            *map(np.asarray, views.flatten().flatten()),
        ]
    payloads = rows["parcel"].fill_null(b"").to_pylist()
    payloads = [
        payload and _decompress_members(payload, n_columns).tobytes()
        for payload in payloads
    ]
    matrix = np.frombuffer(b"".join(payloads), "<u4").reshape(-1, n_columns)
    member_groups = np.repeat(
        group_ids, np.fromiter(map(len, payloads), np.int64) // (4 * n_columns)
    )
    return [member_groups, *(column.astype(np.int64) for column in matrix.T)]


def _compress_members(members: np.ndarray) -> bytes:
    """Compress one group's members: their order by both metrics, the doubled ranks so far, and an optional weight.

    Ranks are monotonic in order, so they can be sorted and delta-encoded, then realigned on decompression.
    """
    if not len(members):
        return b""
    columns = members[np.argsort(members[:, 0])].T.copy()
    columns[3:4].sort()
    for sorted_columns in (columns[:1], columns[2:4]):
        sorted_columns[:, 1:] = np.diff(sorted_columns)
    # Bytes at the same position in a column are similar, so compress each byte plane separately if it is large enough.
    planes = columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    frames = planes.reshape(-1, len(members)) if len(members) >= 256 else [planes]
    compressed_frames = (
        pa.compress(frame.tobytes(), "zstd", asbytes=True) for frame in frames
    )
    return b"".join([len(members).to_bytes(4, "little"), *compressed_frames])


def _decompress_members(parcel: bytes, n_columns: int) -> np.ndarray:
    """Decompress a payload from :func:`_compress_members`, returning the members in VORP order."""
    n_members = int.from_bytes(parcel[:4], "little")
    planes = np.frombuffer(
        pa.decompress(parcel[4:], 4 * n_columns * n_members, "zstd"), np.uint8
    )
    columns = (
        planes.reshape(n_columns, 4, -1).transpose(0, 2, 1).copy().view("<u4")[:, :, 0]
    )
    for delta_encoded in (columns[:1], columns[2:4]):
        delta_encoded[:] = np.cumsum(delta_encoded, axis=1)
    if n_columns > 3:
        columns[3, np.argsort(columns[1])] = columns[3].copy()
    return columns.T


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _assign_run_ids(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any(
        [pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() for name in keys],
        axis=0,
    )
    return np.append(0, np.cumsum(key_changed, dtype=np.int64))[: len(rows)]


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _sum_by_group(
    rows: pa.Table, group_ids: np.ndarray, *names: str
) -> list[np.ndarray]:
    return [
        np.add.reduceat(column, _find_run_starts(group_ids))
        for column in _to_int_arrays(rows, *names)
    ]


def _to_int_arrays(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].fill_null(0).to_numpy().astype(np.int64) for name in names]


def _has_role(rows: pa.Table, role: str) -> np.ndarray:
    return pc.equal(rows["role"], role).fill_null(False).to_numpy()


def _with_columns(rows: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns)
