"""Remove passages that also occur in an earlier document, using Rabin-Karp hashes of word windows.

Every window is hashed and shuffled in runs that share an anchor (see :mod:`hoopworth.llm.windows`),
which costs about ten bytes per window. Spark then finds the first document containing each window. Two
windows are considered equal if both their 64-bit anchors and their 64-bit hashes match.

Hot anchors are salted to avoid skew. Windows are deduplicated within each salt, and only the first document
for each window is then compared across salts, so neither stage has a large group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    length,
    pmod,
    posexplode,
    size,
    sqrt,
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
    to_utf8_bytes,
)
from hoopworth.llm.windows import (
    SPANS_SCHEMA,
    iter_anchored_runs,
    merge_spans,
    rolling_hashes,
    with_spans,
)

# Caps the broadcast list of salted anchors. Any anchor cut by this limit has under 1 / MAX_SALTED_ANCHORS of the runs.
MAX_SALTED_ANCHORS = 500_000

_RUN_SCHEMA = "tag long, id long, offset long, anchor long"


def remove_duplicate_spans(
    documents: DataFrame, window_words: int = 50, group_runs: int = 1000
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Returns each input row as the struct ``document``, the maximal removed ``spans`` as word offsets, and
    the ``kept`` text with its original whitespace. Words are split on ASCII whitespace and compared exactly.
    Windows are matched against the original input. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. A text without spans is unchanged, even if null.

    Anchors with more than ``group_runs`` runs are salted; this threshold does not affect the results.
    """
    if window_words < 1 or group_runs < 1:
        raise ValueError("window_words and group_runs must be positive")
    spans = _find_duplicate_spans(
        select_keyed_texts(documents.filter("doc_id IS NOT NULL")),
        window_words,
        group_runs,
    )
    # Mark the UDF nondeterministic, or a downstream filter would be pushed below it and evaluate it twice per text.
    remove_spans_udf = make_arrow_udf(
        lambda: _remove_word_spans, f"spans {SPANS_SCHEMA}, kept binary"
    ).asNondeterministic()
    udf_input = struct(
        when(col("spans").isNotNull(), to_utf8_bytes("document.text")).alias("text"),
        "spans",
    )
    return (
        with_spans(documents, spans)
        .select("document", remove_spans_udf(udf_input).alias("cut"))
        .select(
            "document",
            "cut.spans",
            coalesce(col("cut.kept").cast("string"), "document.text").alias("kept"),
        )
    )


def drop_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Apply :func:`remove_duplicate_spans` and return the documents with their original columns.

    Documents with all their words removed are dropped. If ``n_chars`` exists, it is updated for modified texts.
    """
    is_unchanged = size("spans") == 0
    document = col("document").withField("text", col("kept"))
    if "n_chars" in documents.columns:
        new_length = length("kept").cast(documents.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(new_length)
        )
    deduplicated = remove_duplicate_spans(documents, window_words).filter(
        is_unchanged | (col("kept") != "")
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def _find_duplicate_spans(texts: DataFrame, window: int, group_runs: int) -> DataFrame:
    """Return spans (row key, ``start``, ``end``) covering exactly the windows that also occur under a smaller id."""
    hot_anchors = (
        texts.mapInArrow(
            partial(_extract_runs, window=window, with_hashes=False), _RUN_SCHEMA
        )
        .groupBy("anchor")
        .agg(count("*").alias("n"))
        .filter(col("n") > group_runs)
        .orderBy(desc("n"), "anchor")
        .limit(MAX_SALTED_ANCHORS)
        .select(
            "anchor", ceil(least(col("n") / group_runs, sqrt("n"))).alias("n_salts")
        )
    )
    runs = (
        texts.mapInArrow(
            partial(_extract_runs, window=window, with_hashes=True),
            f"{_RUN_SCHEMA}, hashes array<long>",
        )
        .join(broadcast(materialize(hot_anchors)), "anchor", "left")
        .withColumn("salt", pmod(xxhash64("tag", "offset"), "n_salts"))
    )

    # These steps share one shuffle. Runs are exploded unless their anchor is unsalted and occurs in only one document.
    by_anchor = Window.partitionBy("anchor", "salt")
    by_hash = Window.partitionBy("hash", "anchor", "salt")
    per_salt_spans = materialize(
        runs.withColumn(
            "shared", F.min("id").over(by_anchor) < F.max("id").over(by_anchor)
        )
        .filter("shared OR salt IS NOT NULL")
        .select(
            *ROW_KEY,
            "anchor",
            "salt",
            "offset",
            posexplode("hashes").alias("step", "hash"),
        )
        .withColumn("later", col("id") > F.min("id").over(by_hash))
        .filter("later OR salt IS NOT NULL")
        .selectExpr(
            *ROW_KEY,
            "anchor",
            "salt",
            "offset + step AS start",
            "if(later, NULL, hash) AS open_hash",
        )
        .groupBy(*ROW_KEY, "anchor", "salt", "open_hash", expr(f"start div {window:d}"))
        .agg(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
        .select(*ROW_KEY, "anchor", "open_hash", "start", "end")
    )
    cross_salt_duplicates = (
        per_salt_spans.filter("open_hash IS NOT NULL")
        .withColumn(
            "first_id", F.min("id").over(Window.partitionBy("open_hash", "anchor"))
        )
        .filter("id > first_id")
        .drop("first_id")
    )
    return (
        per_salt_spans.filter("open_hash IS NULL")
        .unionByName(cross_salt_duplicates)
        .select(*ROW_KEY, "start", "end")
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int, with_hashes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.column_stack([batch[name] for name in ROW_KEY])
        keys, row_indices = np.unique(keys, axis=0, return_index=True)
        texts = batch["text"]
        word_hashes = (
            np.fromiter(
                map(xxh3_64_intdigest, texts[row_index].as_py().split()), np.uint64
            )
            for row_index in row_indices
        )
        for runs in iter_anchored_runs(word_hashes, window, max(window // 5, 1)):
            columns = dict(zip(ROW_KEY, keys[runs.row].T)) | {
                "offset": runs.offset,
                "anchor": runs.anchor,
            }
            if with_hashes:
                list_offsets = np.append(0, np.cumsum(runs.size))
                window_starts = np.repeat(
                    runs.first - list_offsets[:-1], runs.size
                ) + np.arange(list_offsets[-1])
                window_hashes = rolling_hashes(runs.values, window)[window_starts].view(
                    np.int64
                )
                columns["hashes"] = pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), window_hashes
                )
            yield pa.record_batch(columns)


def _remove_word_spans(document: dict) -> tuple[list[tuple[int, int]], bytes | None]:
    """Remove each word span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    if document["spans"] is None:
        return [], None
    text = document["text"]
    spans = merge_spans(document["spans"])
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return spans, (
        remaining_text.rstrip() if boundaries[-2] == len(text) else remaining_text
    )
