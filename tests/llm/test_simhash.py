from collections import Counter
from random import Random

import pytest

from spendsift.llm.hamming_trie import find_spanning_edges, partition_into_subtries
from spendsift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from spendsift.sources.small import literal_table
from tests.llm import brute_force
from tests.llm.builders import (
    assert_extra_columns_preserved,
    collect_multiset,
    make_documents,
    prose,
    with_clashing_columns,
)


def random_similar_hashes(
    rng: Random, size: int, n_bits: int, max_flips: int
) -> set[int]:
    """Generate signed 64-bit hashes clustered around a random base hash.

    Each flips up to `max_flips` bits, sampled from a shared set of `n_bits` positions.
    """
    base_hash = rng.getrandbits(64)
    bit_positions = rng.sample(range(64), n_bits)
    flips = (rng.sample(bit_positions, rng.randint(0, max_flips)) for _ in range(size))
    return {(base_hash ^ sum(1 << bit for bit in flipped)) - 2**63 for flipped in flips}


def table(spark, hashes):
    return literal_table(spark, [(value,) for value in hashes], "fingerprint long")


def collect_simhash_groups(docs, **options):
    rows = near_duplicate_groups(docs, **options).collect()
    return Counter(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in rows
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_components_match_all_pairs_comparison(spark, distance):
    rng = Random(distance)
    hashes = list(
        set().union(
            *(random_similar_hashes(rng, 25, 64, 6) for _ in range(30)),
            {0, -1, 1, -(2**63)},
        )
    )
    edges = list(
        map(tuple, find_spanning_edges(table(spark, hashes), distance).collect())
    )
    pairs = brute_force.find_hamming_pairs(hashes, distance)
    assert brute_force.connected_components(
        hashes, edges
    ) == brute_force.connected_components(hashes, pairs)


def test_splitting_oversized_subtrie_preserves_components(spark, either_size):
    hashes = list(random_similar_hashes(Random(1), 700, 22, 8))
    leaves = partition_into_subtries(table(spark, hashes), 2, max_leaves=40)
    assert max(collect_multiset(leaves, "mask", "prefix").values()) <= 40
    edges = list(
        map(
            tuple, find_spanning_edges(table(spark, hashes), 2, max_leaves=40).collect()
        )
    )
    expected = brute_force.connected_components(
        hashes, brute_force.find_hamming_pairs(hashes, 2)
    )
    assert brute_force.connected_components(hashes, edges) == expected
    assert 10 < len(set(expected.values())) < len(hashes) - 100


def test_dense_cluster_yields_few_edges_and_stays_connected_across_batches(
    spark, tiny_batches
):
    hashes = list(random_similar_hashes(Random(2), 900, 12, 6))
    edges = list(map(tuple, find_spanning_edges(table(spark, hashes), 4).collect()))
    assert (
        len(edges)
        < 5 * len(hashes)
        < len(brute_force.find_hamming_pairs(hashes, 4)) / 10
    )
    assert len(set(brute_force.connected_components(hashes, edges).values())) == 1


def test_transitive_near_duplicates_match_brute_force(spark, either_size):
    words, rows = prose(0, 400).split(), []
    for n in range(60):
        words[n * 6] = f"edit{n}"
        rows += [(500 - n, " ".join(words)), (n, prose(n + 1, 30))]
    expected = brute_force.simhash_groups(rows)
    assert collect_simhash_groups(make_documents(spark, rows)) == Counter(expected)
    simhash_by_id = {doc_id: simhash for doc_id, simhash, _ in expected}
    assert any(
        (simhash ^ simhash_by_id[group_id]).bit_count() > 4
        for _, simhash, group_id in expected
    )


EDGE_CASE_ROWS = [
    *((5, None), (6, ""), (7, " \t\n\v\f\r")),
    *((8, "one"), (9, "One  two\nTHREE"), (10, "one two three")),
    *(
        (11, "É a\xa0b\x1cc"),
        (12, "é a\xa0b\x1cc"),
        (13, "a b c d e"),
        (14, "x " * 70_000 + "y"),
    ),
    *((None, "one"), (None, "only me"), (None, "only me")),
    *((8, "one"), (8, "another text"), (6, "")),
    (15, prose(1, 40_000)),
]


@pytest.mark.parametrize(("shingle_words", "distance"), [(4, 4), (1, 0)])
def test_edge_case_rows_match_brute_force(spark, shingle_words, distance):
    docs = with_clashing_columns(
        make_documents(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
    )
    expected = brute_force.simhash_groups(EDGE_CASE_ROWS, distance, shingle_words)
    assert collect_simhash_groups(
        docs, shingle_words=shingle_words, max_distance=distance
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, either_size):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_extra_columns_preserved(deduplicated)
    expected = [EDGE_CASE_ROWS[n] for n in (0, 3, 4, 6, 7, 8, 9, 11, 14, 16)]
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(expected)


def test_empty_table(spark):
    assert collect_simhash_groups(make_documents(spark, [])) == {}
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
