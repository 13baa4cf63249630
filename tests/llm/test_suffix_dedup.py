import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopworth.llm import jobs, plain_sql
from hoopworth.llm.induced_sorting import (
    build_plcp_array,
    build_suffix_array,
    encode_with_sentinel,
)
from hoopworth.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_corpus_df, generate_text, run_duckdb_query
from tests.support.tables import assert_same_rows

repetitive_bytes = st.builds(
    lambda chunks, indices: b"".join(chunks[i % len(chunks)] for i in indices),
    st.lists(
        st.lists(st.sampled_from(b"ab\x00\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.integers(0, 3), max_size=30),
)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=200) | repetitive_bytes)
def test_induced_sorting_matches_naive_suffix_sort(text):
    symbols = encode_with_sentinel(text)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[prev_start:], text[start:]]))
        for prev_start, start in zip(suffix_array, suffix_array[1:])
    ]
    assert build_plcp_array(symbols, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = b"\x01" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_brute_force(spark, rows, width, **options):
    result_df = remove_repeated_bytes(
        make_corpus_df(spark, rows), width, **options
    ).select("document.doc_id", "spans", "kept")
    actual = Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result_df.collect()
    )
    assert actual == Counter(brute_force_dedup(rows, width))


def test_edge_cases_match_brute_force(spark):
    shared_text = generate_text(1, 120).replace("é", "e")
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{shared_text[:400]}>"),
        (4, f"[{shared_text[:400]}]"),
        (5, f"({shared_text[:399]})"),
        (6, shared_text[:200]),
        (7, shared_text[200:400]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "äö" * 3000),
        (None, generate_text(2, 200)),
        (None, generate_text(3, 50) + generate_text(2, 100)),
        (0, generate_text(2, 200)),
        (11, generate_text(4, 90)),
        (11, generate_text(4, 90)),
        (11, generate_text(5, 90)),
        (
            12,
            generate_text(6, 30_000) + generate_text(7, 10) + generate_text(6, 12_000),
        ),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_skewed_anchor_split_across_shards_matches_brute_force(spark):
    rng = random.Random(0)
    passage = generate_text(0, 16)
    rows = [
        (
            doc_id,
            generate_text(1 + doc_id % 40, 6)
            + passage[rng.randint(0, 20) : rng.randint(50, 99)]
            + generate_text(doc_id, 9),
        )
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, 64, shard_segments=3)


@pytest.mark.parametrize("width", [1, 13])
def test_two_letter_alphabet_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(spark, [*rows, (30, "c")], width)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(plain_sql.SUFFIX_DEDUP_SQL, sample_dir)
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(jobs.suffix_array_dedup(spark, sample_dir), expected)
