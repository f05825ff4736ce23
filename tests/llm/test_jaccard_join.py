from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    distinct_texts,
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import collect_sorted_rows
from tillhouse.llm import jaccard_join as module
from tillhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tillhouse.llm.prefix_tree import PrefixTree, TokenSet


def similar(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1),
    st.integers(1, 100),
    st.integers(0, 255),
)
def test_prefix_tree_finds_exactly_the_similar_pairs_it_owns(
    sets, percent, owned_token_bits
):
    owned_token_mask = (owned_token_bits >> np.arange(8) & 1).astype(bool)
    tree = PrefixTree(
        [TokenSet(len(tokens), np.array(sorted(tokens))) for tokens in sets],
        range(len(sets)),
    )
    matches = tree.similar(np.arange(len(sets)), percent, owned_token_mask)
    assert sorted(
        (probe, indexed) for indexed, probes in matches for probe in probes
    ) == [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if similar(sets[left], sets[right], percent)
        and owned_token_mask[min(sets[left] & sets[right])]
    ]


def brute_force_jaccard_join(rows, width=5, percent=80):
    shingles = {}
    for doc_id, text in distinct_texts(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        if similar(shingles[left], shingles[right], percent):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def rows():
    """Clusters of incrementally edited documents with shared boilerplate, plus pairs at and just below the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, size in enumerate([90, 25, 6, 2, 1, 1]):
        members = [
            generate_text(cluster_id + 1, 50).split() + generate_text(0, 30).split()
        ]
        for _ in range(size):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
            members.append(words)
        texts += map(" ".join, members)
    vocab = [f"w{i}" for i in range(40)]
    texts += [
        " ".join(words)
        for words in (vocab[:14], vocab[:12], vocab[20:33], vocab[20:31])
    ]
    texts += [
        "Few words",
        "few\t\nWORDS ",
        "few words too",
        "É",
        "é",
        "la " * 9,
        "la " * 5,
        "la " * 4,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (9100, generate_text(9002, 55_000)), *edge_case_rows()]


@pytest.mark.parametrize(
    ("width", "percent", "block_load"), [(5, 80, 500_000), (2, 90, 9000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, rows, width, percent, block_load
):
    result_df = jaccard_join(
        documents(spark, rows, "n_shingles", "component_id"),
        width,
        percent,
        True,
        block_load,
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_join(
        rows, width, percent
    )


def test_dedup_keeps_min_id_per_component_despite_tile_pruning(spark, rows):
    records = collect_records(
        drop_near_duplicates(documents(spark, rows), block_load=4000)
    )
    expected_ids = [
        doc_id
        for doc_id, _, component_id, _ in brute_force_jaccard_join(rows)
        if doc_id == component_id
    ]
    assert sorted(
        row["doc_id"] for row in records
    ) == expected_ids and preserves_extra_columns(records)
    assert 9002 in expected_ids and 9100 not in expected_ids


@pytest.mark.parametrize(("own_words", "classes"), [(1, 1), (15, 400)])
def test_avoids_all_pairs_comparison_for_near_duplicates_and_templated_pages(
    spark, monkeypatch, own_words, classes
):
    def count_tiles(assignments_df, *args):
        tile_counts.extend(
            group.parties * group.blocks
            for group in assignments_df.dropDuplicates(["home"]).collect()
        )
        return original_compare(assignments_df, *args)

    tile_counts = []
    original_compare = module._compare
    monkeypatch.setattr(module, "_compare", count_tiles)
    rows = [
        (
            doc_id,
            generate_text(0, 89) + "".join(f" {doc_id}-{i}" for i in range(own_words)),
        )
        for doc_id in range(400)
    ]
    assert (
        jaccard_join(documents(spark, rows), block_load=10_000)
        .select("component_id")
        .distinct()
        .count()
        == classes
    )
    assert sum(tile_counts) <= 40


def test_empty_corpus_produces_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
