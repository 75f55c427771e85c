import math

import numpy as np

from dockstats.llm import embeddings
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import NO_BROADCAST_CONF, reference_connected_components, table


def make_embeddings(rows, element_type: str = "double"):
    return table(f"vec_id long, embedding array<{element_type}>", rows)


def collect_groups(df, **options) -> list[tuple]:
    components_df = embeddings.find_similarity_components(df, **options)
    return values(components_df, *components_df.columns)


def test_neighbor_counts_and_components_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(900, 12)) * [3, 3, 2, *[1] * 9]
    cluster = background[0] + rng.normal(scale=0.5, size=(200, 12))
    points = np.vstack(
        [background, cluster, [background[1]] * 300, background[:5] * 4]
    ).astype(np.float32)
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(points)), np.argwhere(is_similar).tolist()
    )

    monkeypatch.setattr(embeddings, "_LEAF_ROWS", 16)
    monkeypatch.setattr(embeddings, "_FAN_OUT", 4)
    with settings_applied(spark, NO_BROADCAST_CONF):
        actual = collect_groups(
            make_embeddings(enumerate(points.tolist()), "float"), block_rows=100
        )
    assert actual == [
        (n, is_similar[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(points))
    ]
    assert 100 < sum(is_kept for *_, is_kept in actual) < 800


def test_handles_edge_case_vectors_and_ids():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    duplicates = [(24, [0.0, 1.0]), (24, [0.0, 1.0]), (None, [0.0, 2.0])]
    assert collect_groups(
        make_embeddings([*enumerate(invalid_vectors), *rows, *duplicates])
    ) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (23, 0, 23, True)],
        *[(24, 2, 24, True), (24, 2, 24, True), (None, 2, 24, False)],
    ]


def test_empty_input_returns_no_groups():
    assert collect_groups(make_embeddings([])) == []


def test_cosine_threshold_is_inclusive():
    unit_vectors = np.array([[1.0, 0.0], [0.5, math.sqrt(0.75)]])
    indices = range(2)
    for threshold, expected_edges in ((0.5, [(0, 1)]), (math.nextafter(0.5, 1), [])):
        matches = embeddings.find_similar_rows(
            unit_vectors, unit_vectors, indices, indices, threshold
        )
        assert [(*a, *b) for a, b, _ in matches] == expected_edges


def test_distinguishes_cosines_within_float32_precision_of_threshold():
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(400, 400)))[0]
    cosines = 0.9 + np.resize([1e-12, -1e-12], (200, 1))
    unit_vectors = np.vstack(
        [basis[:200], cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]]
    )
    matches = embeddings.find_similar_rows(
        unit_vectors, unit_vectors[:, :8], range(400), range(400), 0.9
    )
    edges = [
        (a[row], b[column])
        for a, b, is_similar in matches
        for row, column in np.argwhere(is_similar)
    ]
    assert edges == [(n, n + 200) for n in range(0, 200, 2)]


def test_candidate_pairs_exclude_distant_blocks(spark):
    points_df = spark.range(400).selectExpr(
        "id DIV 10 AS block", "array(id * 1D, 0D) AS point"
    )
    pairs = values(
        embeddings.find_candidate_block_pairs(points_df, 40, 2, epsilon=1.0),
        "left",
        "right",
    )
    assert pairs == [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]
