import base64
import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopworth.llm import jobs
from hoopworth.llm.packing import fill_batches, find_optimal_boundaries, plan_batches
from hoopworth.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import make_corpus_df, generate_text, read_columns

ROWS = [
    (1, None),
    (2, ""),
    (None, generate_text(1, 30)),
    (3, generate_text(2, 3000)),
    (
        4,
        " it's   we'll 's \n\n x\N{NO-BREAK SPACE} \N{NO-BREAK SPACE}y \x1c z 12 <|endoftext|> 漢字  ",
    ),
    *[(5, "the same row")] * 40,
    (5, "the same id"),
    *((doc_id, generate_text(doc_id, 1 + doc_id % 23)) for doc_id in range(10, 90)),
]


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def total_padding(histogram, boundaries):
    return sum(
        count * (min(end for end in boundaries if end >= length) - length)
        for length, count in histogram.items()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def assert_valid_plan(plan_rows, n_buckets, token_budget):
    sequences = [row for row in plan_rows if row.n_tokens]
    histogram = Counter(row.n_tokens for row in sequences)
    assert sum(row.n_padding for row in sequences) == total_padding(
        histogram, find_optimal_boundaries(histogram, n_buckets)
    )
    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * length <= token_budget for (_, length), slots in batches.items()
    )
    partial_batch_lengths = [
        length
        for (_, length), slots in batches.items()
        if len(slots) < token_budget // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_batches_contain_each_token_once_regardless_of_partitioning(spark, encode):
    documents_df = make_corpus_df(spark, ROWS)
    tokenizer = Tokenizer(spark)
    plan_df = plan_batches(
        documents_df, tokenizer, max_length=64, n_buckets=4, token_budget=200
    )
    plan_rows = plan_df.collect()
    assert_valid_plan(plan_rows, 4, 200)
    assert sorted(
        (row.doc_id, row.batch_id) for row in plan_rows if not row.n_tokens
    ) == [(1, None), (2, None)]
    assert Counter(
        plan_batches(documents_df.repartition(5), tokenizer, 64, 4, 200).collect()
    ) == Counter(plan_rows)

    batches = fill_batches(plan_df, documents_df, tokenizer, pad_id=-1).collect()
    assert all(len(set(map(len, batch.input_ids))) == 1 for batch in batches)
    packed = [
        (ids[:n], ids[n:])
        for batch in batches
        for ids, n in zip(batch.input_ids, batch.lengths)
    ]
    assert {token for _, padding in packed for token in padding} == {-1}
    encoded_docs = [encode(text or "") for _, text in ROWS]
    expected = Counter(
        tuple(ids[i : i + 64]) for ids in encoded_docs for i in range(0, len(ids), 64)
    )
    assert Counter(tuple(ids) for ids, _ in packed) == expected


def test_job_packs_all_tokens(spark, sample_dir, encode):
    plan_rows = jobs.length_bucket_packing(spark, sample_dir).collect()
    token_counts = Counter()
    assert_valid_plan(plan_rows, 16, 32_768)
    for row in plan_rows:
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        doc_id: len(encode(text))
        for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text")
    }
