import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopworth.llm import jobs
from hoopworth.llm.decontamination import (
    PieceIndex,
    find_benchmark_matches,
    drop_contaminated,
    substring_edit_distance,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    read_columns,
)

ITEM = generate_text(1, 40)[:99] + "x"
OTHER = generate_text(2, 30)
BENCHMARK = [(1, ITEM), (1, ITEM), (None, OTHER), (3, None), (4, ""), (5, "too short")]


def make_edited_item(n_edits):
    return "".join(
        "#" if i % 11 == 5 and i // 11 < n_edits else char
        for i, char in enumerate(ITEM)
    )


DOCUMENTS = [
    (1, f"before {ITEM.upper().replace(' ', chr(10) + ' ')} after"),
    (2, make_edited_item(8)),
    (3, make_edited_item(9)),
    (4, ITEM[:30] + ITEM[33:60] + "##" + ITEM[60:] + OTHER),
    (None, generate_text(3, 200_000) + ITEM),
    (6, None),
    (7, ""),
    (8, "too short"),
    (8, "too short"),
]


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abéc", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=24), max_size=4),
    st.text("abc", max_size=90),
    st.floats(0, 0.6),
)
def test_piece_index_finds_all_matches_within_max_edit_rate(items, text, max_edit_rate):
    distances = [
        (reference_edit_distance(item, text), item_id)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (distance, item_id)
        for distance, item_id in distances
        if distance <= int(len(items[item_id]) * max_edit_rate)
    ]
    assert sorted(
        PieceIndex(list(enumerate(items)), max_edit_rate).matches(text.encode())
    ) == sorted(expected)


def test_find_benchmark_matches_handles_edge_cases(spark):
    matches_col = find_benchmark_matches(
        "text", make_corpus_df(spark, BENCHMARK, "benchmark")
    )
    actual = [
        matches
        for matches, in make_corpus_df(spark, DOCUMENTS).select(matches_col).collect()
    ]
    assert actual == [
        [(0, 1)],
        [(8, 1)],
        [],
        [(0, None), (5, 1)],
        [(0, 1)],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("shard_bytes", [200, 2**20])
def test_drop_contaminated_keeps_only_clean_documents(spark, shard_bytes):
    documents_df = make_corpus_df(spark, DOCUMENTS)
    clean_df = drop_contaminated(
        documents_df,
        make_corpus_df(spark, BENCHMARK, "benchmark"),
        shard_bytes=shard_bytes,
    )
    assert_input_columns_preserved(clean_df, documents_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 6, 7, 8, 8]


def test_rejects_benchmark_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="in shards"):
        find_benchmark_matches(
            "text",
            make_corpus_df(spark, BENCHMARK, "benchmark"),
            max_benchmark_bytes=100,
        )


def test_job_flags_documents_containing_benchmark_items(spark, medium_sample_dir):
    items = [
        text.lower() for text, in read_columns(medium_sample_dir, "benchmark", "text")
    ]
    documents = read_columns(medium_sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in documents
    }
    rows = jobs.benchmark_decontamination(spark, medium_sample_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.edit_distance == 0 for row in rows} == expected
    )
    assert all(row.contaminated == (row.edit_distance is not None) for row in rows)
