import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dockstats.llm import queries, simhash, vantage
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    generate_text,
    stored,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, min(len(words), 1)))
    shingles = [" ".join(words[start : start + 4]) for start in starts]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(fingerprints, close_pairs)
    components_df = queries.simhash_components(spark, sample_dir)
    assert values(components_df, *components_df.columns) == [
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)


def test_fingerprints_match_reference_for_edge_cases_bit_ties_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b  C\nd",
        "two shingles tie on bits",
        generate_text(Random(1), 120_000),
    ]
    fingerprints_df = documents(enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text").alias("bits")
    )
    unsigned = [bits % 2**64 for _, bits in values(fingerprints_df, "doc_id", "bits")]
    assert unsigned == [reference_fingerprint(text) for text in texts]


@pytest.mark.parametrize(("trees", "distance"), [(1, 4), (3, 4), (3, 7)])
def test_finds_all_pairs_within_hamming_distance_across_shards(trees, distance):
    rng = Random(2)

    def flip_bits(fingerprint: int, num_flips: int, positions=range(64)) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    originals = [rng.getrandbits(64) for _ in range(1_500)]
    variants = [
        flip_bits(original, rng.randint(distance - 1, distance + 1))
        for original in originals
    ]
    # These fingerprints are identical in the bits used by the first of three trees.
    cluster = [flip_bits(originals[0], 5, range(1, 64, 3)) for _ in range(1_200)]
    fingerprints = np.unique(np.array(originals + variants + cluster, np.uint64)).view(
        np.int64
    )
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    larger, smaller = np.nonzero(
        (hamming_distances <= distance) & (fingerprints[:, None] > fingerprints)
    )

    fingerprints_df = table("fingerprint long", zip(fingerprints.tolist()))
    pairs_df = vantage.find_close_pairs(
        fingerprints_df, distance, trees=trees, shard_size=900
    )
    assert values(pairs_df, "node", "other") == sorted(
        zip(fingerprints[larger], fingerprints[smaller])
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = Random(3)
    text, other_text, unique_text = (generate_text(rng, 3_000) for _ in range(3))
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, f"{text} ko"),
        (5, other_text),
        (None, unique_text),
    ]
    docs = documents([*rows, (2, None), (1, " ")])
    with settings_applied(spark, NO_BROADCAST_CONF):
        groups = values(simhash.find_near_duplicates(docs), "doc_id", "component_id")
        deduplicated_df = simhash.drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert values(deduplicated_df, "text") == sorted(
            [text, other_text, unique_text, " "]
        )
    assert groups == [
        (1, 1),
        (2, 1),
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (None, 5),
        (None, None),
    ]


def test_empty_input_returns_no_rows():
    assert simhash.drop_near_duplicates(documents([])).isEmpty()
