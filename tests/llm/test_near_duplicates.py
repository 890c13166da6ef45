import random
import re

import numpy as np
import pytest

from burnshed.llm.components import connected_components
from burnshed.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from burnshed.llm.queries import near_duplicates
from burnshed.llm.sketches import SimilaritySettings, link_block, compute_shingle_sets
from burnshed.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from burnshed.workspace import write_and_reload
from tests.helpers import assert_frames_equal, make_df
from tests.llm.samples import (
    documents,
    make_adversarial_corpus,
    make_edge_case_rows,
    rows_of,
)
from tests.llm.similar import (
    find_similar_pairs_brute_force,
    find_connected_components,
    make_shingles,
)


def cluster_brute_force(texts, threshold_percent):
    return find_connected_components(
        range(len(texts)), find_similar_pairs_brute_force(texts, threshold_percent, 5)
    )


@pytest.mark.parametrize(("percent", "block_shingles"), [(80, 1_000_000), (85, 30_000)])
def test_groups_match_brute_force(spark, cluster_sized, percent, block_shingles):
    texts = make_adversarial_corpus()
    result = rows_of(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)),
            SimilaritySettings(percent / 100),
            block_shingles,
        )
    )
    assert {
        row["doc_id"]: row["component_id"] for row in result
    } == cluster_brute_force(texts, percent)
    assert all(
        row["n_shingles"] == len(make_shingles(texts[row["doc_id"]], 5))
        for row in result
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in result)


def test_links_pairs_at_threshold_but_not_below():
    for size in (20, 40, 100, 2_000):
        for seed in range(40):
            tokens = [f"w{seed}x{i}" for i in range(size + 4)]
            for overlap, expected in (
                (size * 85 // 100, [0, 0]),
                (size * 85 // 100 - 1, [0, 1]),
            ):
                shingle_sets = compute_shingle_sets(
                    [
                        " ".join(tokens).encode(),
                        " ".join(tokens[: overlap + 4]).encode(),
                    ],
                    5,
                )
                assert (
                    link_block(
                        shingle_sets, np.arange(2), 2, SimilaritySettings(0.85)
                    ).tolist()
                    == expected
                )


@pytest.mark.parametrize("task_links", [0, 318, 1_000])
def test_connected_components_on_chain_and_random_edges(spark, task_links):
    rng = random.Random(0)
    chain = rng.sample(range(1_000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(1_000, 1_300), 2) for _ in range(200)),
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    components_df = connected_components(edges_df, task_links)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    colliding_cols = ("row_key", "row", "kept", "hashes", "digest")
    duplicates = [
        (200, dict(rows)[99] + " and one more"),
        (None, "ONE"),
        (201, dict(rows)[101]),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows + duplicates, *colliding_cols)
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        ((*row, *colliding_cols) for row in set(rows)), key=str
    )


def test_deduplication_scans_text_once_without_identical_rows(
    spark, tmp_path, cluster_sized, capsys
):
    docs = write_and_reload(
        documents(spark, enumerate(["a b", "A  b", "c"])), str(tmp_path / "documents")
    )
    deduped_df = drop_near_duplicates(docs)
    deduped_df.explain()
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*text", capsys.readouterr().out)) == 1
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="large enough"):
        SimilaritySettings(threshold=0.3, sketch_size=8)


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_frames_equal(
        near_duplicates(spark, data_dir),
        corpus_sql(NEAR_DUPLICATE_GROUPS_SQL),
        ["doc_id"],
    )
