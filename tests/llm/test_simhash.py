import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64

from hoopworth.llm import jobs
from hoopworth.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    read_columns,
)

EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \t\n"),
    (6, "One"),
    (7, "one\x0c"),
    (8, "É b"),
    (9, "é b"),
    (None, generate_text(1, 400)),
    (12, generate_text(1, 400) + " more"),
    (12, generate_text(1, 400) + " more"),
    (12, generate_text(2, 40)),
    (None, generate_text(3, 40)),
    (-1, generate_text(4, 40_000)),
    (20, generate_text(4, 39_990)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def near_groups(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_dedup(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = near_groups(set(fingerprints), 3)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_masks_cover_every_three_bit_difference():
    masks = covering_masks(3)
    assert len(masks) == 15 and all(hamming_distance(mask, 0) >= 32 for mask in masks)
    for positions in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in positions) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(3, 512), (3, 8), (1, 2)])
def test_hamming_edge_components_match_all_pairs_comparison(
    spark, radius, bucket_limit
):
    rng, fingerprints = random.Random(radius), set()
    for n_positions, n_flips in [(64, 3), (64, 4), (16, 6), (9, 4)]:
        center, positions = rng.getrandbits(64), rng.sample(range(64), n_positions)
        fingerprints |= {
            (center ^ sum(1 << bit for bit in set(rng.choices(positions, k=n_flips))))
            for _ in range(120)
        }
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, radius, bucket_limit).collect()
    assert edges and find_connected_components(fingerprints, edges) == near_groups(
        fingerprints, radius
    )


def test_edge_cases_match_brute_force(spark):
    assert Counter(
        find_near_duplicate_groups(make_corpus_df(spark, EDGE_CASE_ROWS)).collect()
    ) == Counter(brute_force_dedup(EDGE_CASE_ROWS))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert_input_columns_preserved(deduplicated_df, documents_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 8, 9, 12, 12, None, -1]
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        read_columns(sample_dir, "documents", "doc_id", "text")
    )
    assert Counter(jobs.simhash_dedup(spark, sample_dir).collect()) == Counter(expected)
