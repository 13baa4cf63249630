import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopworth.llm import jobs, plain_sql
from hoopworth.llm.substring_dedup import remove_duplicate_spans, drop_repeated_passages
from hoopworth.llm.windows import iter_anchored_runs, rolling_hashes
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    run_duckdb_query,
)
from tests.support.tables import assert_same_rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_key(
    sequences, window, anchor_width
):
    keys, positions = {}, []
    for runs in iter_anchored_runs(
        [np.array(seq, np.uint64) for seq in sequences],
        window,
        min(anchor_width, window),
    ):
        hashes = rolling_hashes(runs.values, window)
        for row, offset, first, size, anchor in zip(
            runs.row, runs.offset, runs.first, runs.size, runs.anchor
        ):
            for i in range(size):
                content = tuple(sequences[row][offset + i :][:window])
                key = (anchor, hashes[first + i])
                assert keys.setdefault(content, key) == key
                positions.append((row, offset + i))
    assert positions == [
        (row, start)
        for row, seq in enumerate(sequences)
        for start in range(len(seq) - window + 1)
    ]
    assert len(set(keys.values())) == len(keys)


def brute_force_dedup(rows, width):
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    min_doc_ids = {}
    for (doc_id, _), words in zip(rows, tokenized_docs):
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            min_doc_ids[words[start : start + width]] = min(
                doc_id, min_doc_ids.get(words[start : start + width], doc_id)
            )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = range(len(words) - width + 1 if doc_id is not None else 0)
        removed = {
            start + i
            for start in starts
            if min_doc_ids[words[start : start + width]] < doc_id
            for i in range(width)
        }
        n_spans = sum(position - 1 not in removed for position in removed)
        yield doc_id, n_spans, tuple(
            word for position, word in enumerate(words) if position not in removed
        )


def assert_matches_brute_force(spark, rows, width, **options):
    result_df = remove_duplicate_spans(
        make_corpus_df(spark, rows), width, **options
    ).select("document.doc_id", "spans", "kept")
    actual = Counter(
        (doc_id, len(spans), tuple((kept_text or "").encode().split()))
        for doc_id, spans, kept_text in result_df.collect()
    )
    assert actual == Counter(brute_force_dedup(rows, width))


def test_edge_cases_match_brute_force(spark):
    shared_text = generate_text(1, 50)
    rows = [
        (-5, None),
        (0, " \n"),
        (None, shared_text),
        (3, f"{shared_text} and again {shared_text}"),
        (4, "before " + shared_text.replace(" ", "\x0b\t") + "\r\nafter"),
        (5, generate_text(1, 49)),
        (6, shared_text.upper()),
        (7, shared_text.replace(" ", "\N{NO-BREAK SPACE}", 1)),
        (8, generate_text(2, 70)),
        (8, generate_text(2, 70)),
        (9, generate_text(2, 60)),
        (9, generate_text(2, 60)),
        (9, generate_text(3, 60)),
        (2**62, generate_text(4, 70_000) + " " + generate_text(1, 55)),
        (10, " ".join(generate_text(4, 70_000).split()[65_500:65_600])),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 10])
def test_salted_anchors_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (i % 90, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(100)
    ]
    rows += [
        (
            200 - i,
            f"{generate_text(i, 5)} {generate_text(0, 14)} {generate_text(i % 7, 5)}",
        )
        for i in range(60)
    ]
    assert_matches_brute_force(spark, rows, width, group_runs=4)


def test_drop_repeated_passages_preserves_whitespace_and_other_columns(spark):
    texts = [
        "a b c",
        " x\na  b c\ny\n",
        "z\t a b c\n",
        "a b c ",
        None,
        "",
        "  left  alone ",
    ]
    documents_df = make_corpus_df(
        spark, [(doc_id, text, "en", 99) for doc_id, text in enumerate(texts)]
    )
    result_df = drop_repeated_passages(documents_df, 3)
    assert_input_columns_preserved(result_df, documents_df)
    assert sorted(result_df.select("doc_id", "text", "n_chars").collect()) == [
        (0, "a b c", 99),
        (1, " x\ny\n", 5),
        (2, "z", 1),
        (4, None, 99),
        (5, "", 99),
        (6, "  left  alone ", 99),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(plain_sql.SUBSTRING_DEDUP_SQL, sample_dir)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(jobs.substring_dedup(spark, sample_dir), expected)
