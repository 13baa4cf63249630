"""Remove every long byte string that occurs more than once in the corpus, using sharded suffix arrays.

A single suffix array cannot span a cluster, and sharding by document misses repeats across shards.
Texts are therefore split into overlapping *segments*, each holding the windows that share an anchor
(see :mod:`hoopworth.llm.windows`), and segments are partitioned by anchor. All occurrences of a
window then land in the same shard, where they are adjacent in the suffix array.

Anchors are counted before any text is shuffled, because an anchor that occurs only once in the corpus
cannot be part of a repeat. Identical segments are deduplicated and shuffled once, with a copy count.
A skewed anchor, with too many distinct segments for one shard, is split recursively using longer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hoopworth.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    make_arrow_udf,
    materialize,
    materialize_with_count,
    to_utf8_bytes,
)
from hoopworth.llm.induced_sorting import (
    build_plcp_array,
    build_suffix_array,
    encode_with_sentinel,
)
from hoopworth.llm.windows import (
    SPANS_SCHEMA,
    iter_anchored_runs,
    merge_spans,
    with_spans,
)
from hoopworth.operators.relational import skew_aware_join

_SEGMENT_KEY = ["segment", "anchor"]


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, shard_segments: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns each input row as the struct ``document``, the maximal removed byte ``spans`` and the
    ``kept`` bytes, which may start or end mid-character. Matches never cross document boundaries. All
    occurrences are removed, including the first, overlapping ones, and those within one document. Ids do
    not affect matching and may be null. A duplicate row counts as another occurrence of its text. Nothing
    is removed from null or short texts.

    A shard holds about ``shard_segments`` segments of under ``3 * min_bytes`` bytes each; the shard size
    does not affect the results.
    """
    if min_bytes < 1 or shard_segments < 1:
        raise ValueError("min_bytes and shard_segments must be positive")
    spans = _find_repeated_spans(
        select_keyed_texts(documents), min_bytes, max(min_bytes // 4, 1), shard_segments
    )
    text = to_utf8_bytes("document.text")
    remove_spans_udf = make_arrow_udf(
        lambda: _remove_byte_spans, f"spans {SPANS_SCHEMA}, kept binary"
    )
    udf_input = struct(when(col("spans").isNotNull(), text).alias("text"), "spans")
    return (
        with_spans(documents, spans)
        .select("document", remove_spans_udf(udf_input).alias("cut"))
        .select("document", "cut.spans", coalesce("cut.kept", text).alias("kept"))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_width: int, shard_segments: int
) -> DataFrame:
    """Return spans (row key, ``start``, ``end``) that together cover exactly the repeated windows of ``texts``."""
    runs = materialize(
        texts.mapInArrow(
            partial(_extract_segments, window=window, anchor_width=anchor_width),
            "tag long, id long, offset long, length long, anchor long, places long, segment long",
        )
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    occurrences = materialize(
        skew_aware_join(runs, repeated_anchors, ["anchor"]).drop("places")
    )
    segments, n_segments = materialize_with_count(
        _deduplicate_segments(texts, occurrences)
    )

    # An anchor as long as the window has a single segment, which terminates the recursion.
    is_skewed = (col("n_variants") > shard_segments) & lit(anchor_width < window)
    segment_spans = (
        segments.filter(~is_skewed)
        .withColumn(
            "shard", pmod(xxhash64("anchor"), lit(n_segments // shard_segments + 1))
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, window),
            "segment long, anchor long, start long, end long",
        )
    )
    skewed_segments = segments.filter(is_skewed)
    if not skewed_segments.isEmpty():
        # Treat the skewed segments as a separate corpus. Two copies are enough to detect a repeat.
        corpus = skewed_segments.selectExpr(
            "segment AS tag",
            "anchor AS id",
            "text",
            "explode(sequence(1, least(copies, 2)))",
        )
        next_anchor_width = window - (window - anchor_width) // 8
        skewed_spans = _find_repeated_spans(
            corpus.select(*ROW_KEY, "text"), window, next_anchor_width, shard_segments
        )
        # Spans that start within one window length of each other overlap, so they merge into at most two per segment.
        merged_spans = skewed_spans.groupBy(
            *ROW_KEY, expr(f"start div {window:d}")
        ).agg(F.min("start"), F.max("end"))
        segment_spans = segment_spans.union(
            merged_spans.select(*ROW_KEY, "min(start)", "max(end)")
        )

    occurrence_spans = skew_aware_join(occurrences, segment_spans, _SEGMENT_KEY)
    return materialize(
        occurrence_spans.selectExpr(
            *ROW_KEY, "offset + start AS start", "offset + end AS end"
        )
    )


def _deduplicate_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``text``, its ``copies`` count and its anchor's ``n_variants``."""
    variants = occurrences.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("copies"),
        F.min(struct(*ROW_KEY, "offset", "length")).alias("source"),
    )
    variants = materialize(variants.select(*_SEGMENT_KEY, "copies", "source.*"))
    variant_counts = variants.groupBy("anchor").agg(count("*").alias("n_variants"))
    segments_by_row = (
        materialize(skew_aware_join(variants, variant_counts, ["anchor"]))
        .groupBy(*ROW_KEY)
        .agg(
            collect_list(
                struct("offset", "length", *_SEGMENT_KEY, "copies", "n_variants")
            ).alias("wanted")
        )
    )
    return (
        texts.dropDuplicates(ROW_KEY)
        .join(segments_by_row, ROW_KEY)
        .select("text", "wanted")
        .mapInArrow(
            _fetch_segments,
            "segment long, anchor long, copies long, n_variants long, text binary",
        )
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (np.frombuffer(text.as_buffer(), np.uint8) for text in batch["text"])
        for runs in iter_anchored_runs(texts, window, anchor_width):
            block, lengths = (
                runs.values.astype(np.uint8).tobytes(),
                runs.size + window - 1,
            )
            digests = [
                xxh3_64_intdigest(block[start : start + n])
                for start, n in zip(runs.first.tolist(), lengths.tolist())
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(runs.row) for name in ROW_KEY},
                    "offset": runs.offset,
                    "length": lengths,
                    "anchor": runs.anchor,
                    "places": runs.places,
                    "segment": np.array(digests, np.uint64).view(np.int64),
                }
            )


def _fetch_segments(
    batches: Iterator[pa.RecordBatch], texts_at_once: int = 256
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_start in range(0, batch.num_rows, texts_at_once):
            chunk = batch.slice(chunk_start, texts_at_once)
            texts, segments = chunk[
                "text"
            ].to_pylist(), pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            rows = np.repeat(np.arange(len(texts)), chunk["wanted"].value_lengths())
            locations = zip(
                rows, segments["offset"].to_numpy(), segments["length"].to_numpy()
            )
            segment_texts = pa.array(
                [texts[row][start : start + n] for row, start, n in locations],
                pa.binary(),
            )
            yield segments.drop_columns(["offset", "length"]).append_column(
                "text", segment_texts
            )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of each segment that are covered by windows occurring more than once."""
    texts = shard["text"].to_pylist()
    bounds = np.cumsum([0, *map(len, texts)])
    symbols = encode_with_sentinel(b"".join(texts))
    suffix_array = build_suffix_array(symbols)
    window_ids = np.empty_like(suffix_array)
    window_ids[suffix_array] = np.cumsum(
        (build_plcp_array(symbols, suffix_array) < window)[suffix_array]
    )

    # Weight each suffix by its segment's copy count, or by zero if its window crosses the segment boundary.
    weights = np.zeros(len(symbols))
    for start, end, copies in zip(bounds, bounds[1:], shard["copies"].to_numpy()):
        weights[start : end - window + 1] = copies
    repeat_starts = np.flatnonzero(
        (np.bincount(window_ids, weights) > 1)[window_ids] & (weights > 0)
    )

    segment_idx = np.searchsorted(bounds, repeat_starts, "right") - 1
    gapped_starts = repeat_starts + segment_idx
    is_first = np.diff(gapped_starts, prepend=-2) != 1
    is_last = np.diff(gapped_starts, append=-2) != 1
    segment_idx = segment_idx[is_first]
    spans = {
        "start": repeat_starts[is_first] - bounds[segment_idx],
        "end": repeat_starts[is_last] + window - bounds[segment_idx],
    }
    return pa.table(
        {name: shard[name].take(segment_idx) for name in _SEGMENT_KEY} | spans
    )


def _remove_byte_spans(document: dict) -> tuple[list[tuple[int, int]], bytes | None]:
    if document["spans"] is None:
        return [], None
    text = document["text"]
    spans = merge_spans(document["spans"])
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return spans, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
