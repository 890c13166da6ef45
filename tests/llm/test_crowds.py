from functools import partial

from burnshed.llm import crowds
from burnshed.llm.sketches import SimilaritySettings, link_block, compute_shingle_sets
from burnshed.workspace import materialize
from tests.helpers import make_df
from tests.llm.samples import make_near_duplicates


def make_templated_pages(n_pages):
    """Yield synthetic pages of 160 boilerplate words and 50 unique words, each followed by a near-duplicate."""
    boilerplate = " ".join(f"menu{word}" for word in range(160))
    for page in range(n_pages):
        text = (
            f"{boilerplate} {' '.join(f'page{page}word{word}' for word in range(50))}"
        )
        yield from (text, f"{text} updated")


def test_comparison_work_is_linear_for_templated_pages_and_large_cluster(
    spark, monkeypatch
):
    texts = [
        *make_templated_pages(500),
        *dict.fromkeys(map(str.lower, make_near_duplicates(600, 1_200, 4, 0))),
    ]
    shingle_sets = compute_shingle_sets([text.encode() for text in texts], 5)
    rows = [(set_id, len(hashes), hashes) for set_id, hashes in enumerate(shingle_sets)]
    candidates_df = materialize(
        make_df(spark, rows, "set_id long, n_shingles long, hashes array<long>")
    )
    original_link_tiles = crowds.link_tiles
    row_counts = []

    def link_tiles_spy(tiles, link):
        row_counts.append(tiles.count())
        return original_link_tiles(tiles, link)

    monkeypatch.setattr(crowds, "link_tiles", link_tiles_spy)
    links = crowds.link_candidate_sets(
        candidates_df,
        (4, 5),
        partial(link_block, similarity=SimilaritySettings(0.8)),
        100_000,
    ).collect()
    assert {tuple(link) for link in links if link.node < 1_000} == {
        (page + 1, page) for page in range(0, 1_000, 2)
    }
    assert {link.node for link in links if link.root == 1_000} == set(
        range(1_001, len(texts))
    )
    assert sum(row_counts) < 1.1 * len(texts)
