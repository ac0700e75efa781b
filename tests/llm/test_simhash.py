"""Test SimHash fingerprints, the trie join and connected components against brute force."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from meterhouse.llm import queries
from meterhouse.llm.components import connected_components
from meterhouse.llm.hamming_trie import spanning_links
from meterhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(n_nodes: int, edges) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def groups_by_all_pairs(fingerprints: list[int], max_distance: int) -> list[int]:
    array = np.array(fingerprints, np.uint64)
    adjacency = np.triu(np.bitwise_count(array[:, None] ^ array) <= max_distance, 1)
    return reference_components(len(fingerprints), np.argwhere(adjacency).tolist())


def groups_by_trie(spark, fingerprints: list[int], *trie_args) -> tuple[list[int], int]:
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    index_by_value = {value: i for i, value in enumerate(signed.tolist())}
    edges = spanning_links(
        spark.createDataFrame(pa.table({"fingerprint": signed})), *trie_args
    )
    edges = [(index_by_value[a], index_by_value[b]) for a, b in edges.collect()]
    return reference_components(len(fingerprints), edges), len(edges)


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_links_pairs_at_max_hamming_distance_but_not_beyond(spark, distance):
    rng = random.Random(distance)
    originals = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    variants = [
        flip_random_bits(rng, original, distance + i % 2)
        for i, original in enumerate(originals)
    ]
    fingerprints = sorted({*originals, *variants})
    assert groups_by_trie(spark, fingerprints, distance)[0] == groups_by_all_pairs(
        fingerprints, distance
    )


def test_splitting_oversized_subtrie_preserves_components(spark, either_join):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    variable_bits = range(0, 48, 2)
    fingerprints = sorted(
        {
            flip_random_bits(rng, centre, rng.randrange(24), variable_bits)
            for _ in range(1500)
        }
    )
    expected = groups_by_all_pairs(fingerprints, 4)
    assert 100 < len(set(expected)) < 1000
    assert groups_by_trie(spark, fingerprints, 4, 300)[0] == expected


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    groups, n_edges = groups_by_trie(spark, list(range(4096)), 4)
    assert set(groups) == {0} and n_edges < 5 * 4096


def test_connected_components_of_path_star_and_random_graphs(spark, either_join):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(100, 299)), (70, 70)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = enumerate(reference_components(400, edges))
    assert to_sorted_rows(components_df) == [
        (node, root) for node, root in expected if node != root
    ]


def test_fingerprints_and_groups_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nWORDS ",
        EDGE_CASE_TEXTS[-1] + " and a little more",
    ]
    rows = collect_by_id(
        near_duplicate_groups(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == list(
        map(fingerprint, texts)
    )
    assert [rows[i].component_id for i in range(len(texts))] == [
        0,
        0,
        0,
        *range(3, 10),
        4,
        9,
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = map(prose, range(4))
    ids = [5, 5, 9, None, None, None, 5, 1]
    texts = [a, a, a.upper(), a, b, b, c, d]
    df = with_conflicting_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert set(to_sorted_rows(deduplicated_df.select("doc_id", "text"))) == {
        (5, a),
        (None, b),
        (5, c),
        (1, d),
    }
    assert deduplicated_df.count() == 4
    assert to_sorted_rows(
        near_duplicate_groups(df).filter("doc_id IS NULL").select("component_id")
    ) == [*((5,), (None,), (None,))]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    ids = documents["doc_id"].to_pylist()
    fingerprints = [*map(fingerprint, documents["text"].to_pylist())]
    groups = groups_by_all_pairs(fingerprints, 4)
    assert len(set(groups)) < len(ids)
    assert to_sorted_rows(queries.simhash_groups(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, groups)
    ]
