import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burnshed.llm.jaccard_join import find_jaccard_groups, find_jaccard_pairs
from burnshed.llm.part_enum import PartEnum
from burnshed.llm.queries import jaccard_components
from burnshed.llm.statements import JACCARD_GROUPS_SQL
from tests.helpers import assert_frames_equal
from tests.llm.samples import (
    documents,
    make_adversarial_corpus,
    make_edge_case_rows,
    rows_of,
    words,
)
from tests.llm.similar import (
    find_similar_pairs_brute_force,
    find_connected_components,
    make_shingles,
)


def compute_signature_sets(scheme, sets):
    signatures, offsets = scheme.signatures(sets)
    return [set(signatures[start:end].tolist()) for start, end in pairwise(offsets)]


def make_random_shingles(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 3_000),
    st.floats(0, 1),
    st.sampled_from(
        [
            PartEnum(0.9),
            PartEnum(0.8, 4, 2),
            PartEnum(0.5, 2, 1),
            PartEnum(0.95, 1, 0),
            PartEnum(0.3),
        ]
    ),
)
def test_sets_at_threshold_share_a_signature(n_shared, split_fraction, scheme):
    numerator, denominator = scheme.ratio
    n_differing = n_shared * (denominator - numerator) // numerator
    # Worst case: evenly spaced differences affect as many PartEnum partitions as possible.
    differing = (
        np.arange(n_differing, dtype=np.uint64)
        * np.uint64((2**64 - 1) // max(n_differing, 1))
    ).view(np.int64)
    shared = make_random_shingles(n_shared, n_shared)
    unique_parts = np.split(differing, [round(split_fraction * n_differing)])
    left, right = compute_signature_sets(
        scheme, [np.concatenate([shared, part]) for part in unique_parts]
    )
    assert left & right or not n_differing


def test_unrelated_sets_rarely_share_a_signature():
    signature_sets = compute_signature_sets(
        PartEnum(), [make_random_shingles(300 + seed % 50, seed) for seed in range(500)]
    )
    assert (
        sum(bool(left & right) for left, right in combinations(signature_sets, 2)) <= 2
    )
    assert max(map(len, signature_sets)) < 300 / 2


@pytest.mark.parametrize("size", [10, 20, 100, 2_000])
def test_links_pairs_at_threshold_but_not_below(size):
    for seed in range(30):
        shingles = make_random_shingles(size, seed)
        for subset_size, expected in (
            (size * 9 // 10, [0, 0]),
            (size * 9 // 10 - 1, [0, 1]),
        ):
            assert (
                PartEnum(0.9)
                .link([shingles, shingles[:subset_size]], np.arange(2), 2)
                .tolist()
                == expected
            )


@pytest.mark.parametrize(("percent", "block_shingles"), [(80, 1_000_000), (90, 30_000)])
def test_groups_match_brute_force(spark, cluster_sized, percent, block_shingles):
    texts = make_adversarial_corpus()
    expected = find_connected_components(
        range(len(texts)), find_similar_pairs_brute_force(texts, percent, 3)
    )
    result = rows_of(
        find_jaccard_groups(
            documents(spark, enumerate(texts)),
            PartEnum(percent / 100),
            3,
            block_shingles,
        )
    )
    assert {row["doc_id"]: row["component_id"] for row in result} == expected
    assert all(
        row["n_shingles"] == len(make_shingles(texts[row["doc_id"]], 3))
        for row in result
    )
    assert {row["component_id"]: row["component_size"] for row in result} == Counter(
        expected.values()
    )


def test_links_and_members_expand_to_all_similar_pairs(spark):
    texts = make_adversarial_corpus()
    links, members = map(
        rows_of,
        find_jaccard_pairs(documents(spark, enumerate(texts)), block_shingles=30_000),
    )
    class_by_doc = {row["doc_id"]: row["class_id"] for row in members}
    similarities = {(row["one"], row["other"]): row["similarity"] for row in links}
    assert len(similarities) == len(links)
    similarities.update({(class_id, class_id): 1 for class_id in class_by_doc.values()})
    actual = {
        pair: similarities.get(tuple(sorted(map(class_by_doc.get, pair))))
        for pair in combinations(range(len(texts)), 2)
    }
    assert {
        pair: value for pair, value in actual.items() if value
    } == find_similar_pairs_brute_force(texts, 90, 3)


def test_link_counts_match_brute_force(spark):
    passage = words(230, 0)
    chain = [" ".join(passage[start : start + 200]) for start in range(0, 30, 6)]
    rows = [
        *enumerate(
            [*chain, *[chain[1]] * 6, "alone", "two words", "Two  words", "", None]
        ),
        (None, chain[4]),
    ]
    rows.append(rows[0])
    degrees = Counter(
        node
        for pair in find_similar_pairs_brute_force([text for _, text in rows], 90, 3)
        for node in pair
    )
    result = (
        find_jaccard_pairs(documents(spark, rows, "n_links"))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (row[0], degrees[index]) for index, row in enumerate(rows)
    )


def test_handles_skew_from_heavily_duplicated_text(spark):
    texts = make_adversarial_corpus()
    texts += [texts[7]] * (len(texts) // 2)
    random.Random(1).shuffle(texts)
    result = rows_of(find_jaccard_groups(documents(spark, enumerate(texts))))
    expected = find_connected_components(
        range(len(texts)), find_similar_pairs_brute_force(texts, 90, 3)
    )
    assert {row["doc_id"]: row["component_id"] for row in result} == expected


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    rows += [
        (200, dict(rows)[99] + " and one more"),
        (None, "ONE"),
        (201, dict(rows)[101]),
        (202, ""),
    ]
    groups = find_connected_components(
        range(len(rows)),
        find_similar_pairs_brute_force([text for _, text in rows], 90, 3),
    )
    expected = []
    for index, (doc_id, text) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member, group in groups.items()
            if group == groups[index]
        ]
        expected.append(
            (
                doc_id,
                len(make_shingles(text, 3)),
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    result = find_jaccard_groups(
        documents(spark, rows, "source", "digest", "owner", "root", "n_shingles")
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_table(spark):
    assert find_jaccard_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("arguments", [(0,), (1.1,), (0.9, 2, 2)])
def test_rejects_invalid_part_enum_parameters(arguments):
    with pytest.raises(ValueError, match="threshold"):
        PartEnum(*arguments)


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_frames_equal(
        jaccard_components(spark, data_dir), corpus_sql(JACCARD_GROUPS_SQL), ["doc_id"]
    )
