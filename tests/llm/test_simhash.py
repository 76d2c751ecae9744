"""Test SimHash fingerprints, similar pairs and duplicate groups against brute-force references."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fareloom.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    reference_component_ids,
    with_edge_case_rows,
)
from tests.support import get_final_plan

UINT64_MODULUS = 2**64


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hash_bits)] for bits in zip(*hash_bits)
        ),
        2,
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(1, 512), (2, 512), (2, 3), (3, 512)]
)
def test_finds_all_pairs_within_hamming_distance(session, max_distance, bucket_limit):
    rng = random.Random(7)
    fingerprints = {0, UINT64_MODULUS - 1}
    while len(fingerprints) < 150:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed = sorted(value - UINT64_MODULUS * (value >> 63) for value in fingerprints)
    fingerprints_df = session.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    pairs_df = find_similar_fingerprints(
        fingerprints_df.coalesce(2), max_distance, bucket_limit
    )
    distances = {
        (a, b): ((a ^ b) % UINT64_MODULUS).bit_count()
        for a, b in combinations(signed, 2)
    }
    assert sorted(pairs_df.collect()) == [
        pair for pair, distance in distances.items() if distance <= max_distance
    ]


def test_groups_match_brute_force(session):
    rng = random.Random(8)
    words = generate_text(rng, 600).split()
    texts = [generate_text(rng, 70_000)]
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = with_edge_case_rows(
        [*texts, texts[5].replace(" ", "\t\v").replace("k", "K")]
    )
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = reference_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert len(set(group_ids)) < len(set(fingerprints))

    actual = group_near_duplicates(documents(session, rows)).collect()
    assert sort_rows(
        (doc_id, value % UINT64_MODULUS, group_id) for doc_id, value, group_id in actual
    ) == sort_rows(zip(ids, fingerprints, group_ids))


def test_keeps_exactly_one_row_per_group(session):
    rows = [(4, "a b c"), (2, "A  b c"), (2, "A  b c"), (None, "a b c")]
    rows += [(None, "z"), (6, None), (7, "")]
    deduplicated_df = drop_near_duplicates(documents(session, rows))
    assert check_and_collect(deduplicated_df, "doc_id", "text") == [
        (2, "A  b c"),
        (6, None),
        (None, "z"),
    ]
    # One shuffle for the texts and one for the retained keys.
    assert get_final_plan(deduplicated_df).count("Exchange") == 2


def test_empty_input(session):
    assert group_near_duplicates(documents(session, [])).collect() == []
