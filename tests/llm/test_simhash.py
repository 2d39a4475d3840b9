import random
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from marketbars.llm.bk_trees import BKForest, build_bk_trees
from marketbars.llm.components import LINK_SCHEMA, connected_components
from marketbars.llm.queries import find_near_duplicates
from marketbars.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from marketbars.llm.tables import read_corpus_table
from marketbars.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_ROWS, documents, prose, split_words


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, radius=3):
    """Label each (id, fingerprint) with the minimum ID in its connected component, comparing all pairs."""
    unvisited, component_ids = {value for _, value in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbours = {
                other
                for other in unvisited
                if ((value ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            component += neighbours
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def make_near_duplicate_fingerprints(count):
    """Generate fingerprints by flipping a few bits of earlier ones, producing chains, clusters and near misses."""
    rng = random.Random(4)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        values.append(
            rng.choice(values[-40:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_trees_have_one_child_per_distance_and_find_all_neighbours(radius):
    values = np.unique(make_near_duplicate_fingerprints(700))
    sizes = np.array([1, 200, len(values) - 201])
    tree_ids = np.repeat([0, 1, 2], sizes)
    parents = build_bk_trees(values, sizes)
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    global_parents = parents + np.array([0, 1, 201])[tree_ids]
    assert len(
        {
            (parent, distances[node, parent])
            for node, parent in enumerate(global_parents)
        }
    ) == len(values)
    actual = [
        pair
        for batch in BKForest(values, parents, sizes).search(values, tree_ids, radius)
        for pair in zip(*batch)
    ]
    expected = values[
        np.argwhere((distances <= radius) & (tree_ids[:, None] == tree_ids))
    ]
    assert sorted(actual) == sorted(map(tuple, expected))


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, leaf) for leaf in range(100, 400)
    ]
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )
    assert sorted(
        connected_components(
            create_small_dataframe(spark, edges, LINK_SCHEMA)
        ).collect()
    ) == sorted(expected.items())


def test_grouping_matches_reference_with_split_shards_and_shuffle_joins(
    spark, no_broadcast
):
    fingerprints = list(
        enumerate([*make_near_duplicate_fingerprints(500).tolist(), *[5] * 300][::-1])
    )
    grouped = group_fingerprints(
        create_small_dataframe(
            spark, fingerprints, "doc_id bigint, fingerprint bigint"
        ),
        tree_size=4,
    )
    assert Counter(map(tuple, grouped.collect())) == reference_connected_components(
        fingerprints
    )


def test_sample_document_groups_match_all_pairs_reference(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    expected = reference_connected_components(
        [(row.doc_id, reference_fingerprint(row.text)) for row in docs]
    )
    actual = sorted(find_near_duplicates(spark, medium_dir).collect())
    assert actual == sorted(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_grouping_matches_reference_for_edge_case_rows(spark, rows):
    grouped = group_near_duplicates(documents(spark, rows, clashing=True)).collect()
    expected = reference_connected_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert (
        Counter(
            (doc_id, value % 2**64, component) for doc_id, value, component in grouped
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(7, 3000)
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (3, text), (2, text + " more"), (4, text.replace("k", "K"))],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, -5, 2, 1000, *range(1003, 1010)]
    )
