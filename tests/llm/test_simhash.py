import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lobbyledger.llm import queries
from lobbyledger.llm.gray_index import GrayIndex, gray_rank
from lobbyledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint_documents,
    link_fingerprints,
)
from tests.llm.corpora import documents, sort_rows, prose


def fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance=4):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def make_clustered_fingerprints(n_fingerprints):
    """Generate fingerprints by flipping a few bits of earlier ones, with occasional outliers."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        bits_to_flip = rng.sample(range(64), rng.choice([1, 1, 2, 4, 4, 5, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_for_varied_whitespace_and_lengths(spark, width):
    rng = random.Random(width)
    alphabet = "aZÉ\0\x1c\x85\xa0 \t\n\v\f\r"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(300)]
    rows = list(
        enumerate([*texts, None, "X" * 7_000_000, prose(1, 20_000), "", "last"])
    )
    results = fingerprint_documents(documents(spark, rows), width).collect()
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in results}
    assert fingerprints == {doc_id: fingerprint(text, width) for doc_id, text in rows}


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**40 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_gray_index_pairs_match_brute_force(distance):
    fingerprints = make_clustered_fingerprints(900)
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.array([fp % 3 for fp in fingerprints])
    )
    actual = [
        tuple(sorted(pair))
        for left, right in index.close_pairs(distance)
        for pair in zip(
            index.fingerprints[left].tolist(), index.fingerprints[right].tolist()
        )
    ]
    assert sorted(actual) == sorted(
        p for p in close_pairs(fingerprints, distance) if p[0] % 3 == p[1] % 3
    )


def test_splitting_oversized_groups_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(
        [(node,) for node in signed_fingerprints], "node long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(nodes_df, max_group=20).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints)
    )


def test_simhash_groups_match_brute_force(spark, sample_dir, sample_rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in sample_rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    groups = reference_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints)
    )
    assert max(map(len, groups.values())) > 1

    def get_min_doc_id(member_fp):
        return min(
            (i for i, fp in fingerprints if fp in groups[member_fp] and i is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints
    ]
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 3000) for seed in range(4))
    expected = [
        (2, text_a + " more"),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (7, None),
    ]
    duplicates = [
        (3, text_a),
        (None, text_a),
        (5, text_b),
        (6, text_b),
        (None, text_d),
        (8, " "),
    ]
    actual_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert sort_rows(actual_df.collect()) == sort_rows(
        documents(spark, expected).collect()
    )
