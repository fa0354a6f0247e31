from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm.simhash import (
    to_bit_planes,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_lanes_within_radius,
    simhash_components,
)
from starmart.operators.components import connected_components
from starmart.session import ship_library
from tests.llm.samples import (
    create_docs_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_rows


def reference_fingerprint(text):
    tokens = tokenize_lowercase(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    components = []
    for fp in set(fingerprints):
        is_near = [
            any(((fp ^ other) % 2**64).bit_count() <= radius for other in comp)
            for comp in components
        ]
        merged = {fp}.union(*(comp for comp, near in zip(components, is_near) if near))
        components = [comp for comp, near in zip(components, is_near) if not near] + [
            merged
        ]
    return {fp: comp for comp in components for fp in comp}


def generate_clustered_values(seed, count):
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_counters_match_popcount(radius):
    values = generate_clustered_values(radius, 192)
    rows, blocks = np.divmod(np.arange(192 * 3), 3)
    matches, lanes = find_lanes_within_radius(
        to_bit_planes(values), values[rows], blocks, radius
    )
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert set(zip(rows[matches], blocks[matches] * 64 + lanes)) == set(
        zip(*np.nonzero(distances <= radius))
    )


@pytest.mark.parametrize(("key_blocks", "tile_size"), [(2, 2048), (1, 7)])
def test_bucketing_and_tiling_preserve_components(
    spark, like_a_cluster, key_blocks, tile_size
):
    ship_library(spark)
    fingerprints = generate_clustered_values(key_blocks, 500).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    components = reference_components(fingerprints, 3)
    assert_rows(
        connected_components(
            build_fingerprint_edges(fingerprints_df, 3, key_blocks, tile_size)
        ),
        [(fp, min(comp)) for fp, comp in components.items() if fp != min(comp)],
    )


def test_components_match_brute_force(spark):
    words = generate_text(9, 900).split()
    rows = make_edge_case_rows() + [
        (100 + i, " ".join(words[3 * i :])) for i in range(40)
    ]
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    components = reference_components(fingerprints.values(), 3)

    def min_doc_id_in_component(text):
        ids = [
            doc_id
            for doc_id, other in rows
            if fingerprints[other] in components[fingerprints[text]]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    assert max(map(len, components.values())) > 5
    assert_rows(
        simhash_components(create_docs_df(spark, rows)),
        [
            (doc_id, text, f"{fingerprints[text]:016x}", min_doc_id_in_component(text))
            for doc_id, text in rows
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (4, text + " more"),
        (2, text),
        (2, text),
        (None, text),
        (None, other_text),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, [*rows, (8, None)]))
    assert_rows(collect_rows(deduplicated_df), [(2, text), (None, other_text), (7, "")])
