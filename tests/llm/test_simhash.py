from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from quayside.llm.documents import read_table
from quayside.llm.queries import simhash_groups
from quayside.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_rows, create_df


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _near_duplicate_components(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return _connected_components(fingerprints, edges)


def _groups_by_brute_force(rows):
    fingerprints = [(doc_id, _fingerprint(text)) for doc_id, text in rows]
    components = _near_duplicate_components([fp for _, fp in fingerprints], 2)
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 256), (2, 256), (2, 3), (3, 20)]
)
def test_fingerprint_edges_preserve_connected_components(spark, distance, cell_size):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, cell_size).collect()
    assert _connected_components(fingerprints, edges) == _near_duplicate_components(
        fingerprints, distance
    )


def test_edge_case_rows_match_brute_force(spark, like_a_cluster):
    rng = Random(1)
    text = generate_text(rng, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (7, "Aa\tBB"),
        (6, "aa  bb\n"),
        (8, "É b"),
        (9, "é b"),
    ]
    rows += generate_edge_case_rows(rng)
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        _groups_by_brute_force(rows),
    )
    assert {row.component_id for row in actual if row.doc_id in (3, 5, 6, 7)} == {3, 6}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, generate_edge_case_rows(Random(2)))
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n in (900, None, 903, 904, 904, -905, 906)],
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in _groups_by_brute_force(rows)
    ]
    assert_rows(simhash_groups(spark, sample_dir), expected)
