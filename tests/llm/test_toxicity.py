"""Tests for toxicity scoring. The insults in the small test cases are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockstats.llm import queries, toxicity
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    stored,
    table,
)

INSULTS = ["grumble", "grumbler", "grumbling", "snarf", "zonk"]


def train_model(rows) -> toxicity.ToxicityModel:
    docs = documents((doc_id, text) for doc_id, (text, _) in enumerate(rows))
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    return toxicity.train_toxicity_model(
        docs, table("doc_id long, toxic int", [*labels, (None, 1)])
    )


@pytest.fixture(scope="module")
def model():
    random = Random(1)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(random, 15)} {random.choice(INSULTS)}" for _ in range(4)
        )

    duplicated_text = (
        f"{generate_toxic_text()} quaint harbour {generate_text(random, 300)}"
    )
    return train_model(
        [
            *((generate_text(random, 60), 0) for _ in range(800)),
            *((generate_toxic_text(), 1) for _ in range(80)),
            *((f"{duplicated_text} {generate_text(random, 1)}", 1) for _ in range(100)),
            *[(None, 1), ("", 0), (generate_toxic_text(), None)],
        ]
    )


def test_classifies_held_out_documents(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores = collect_sorted_rows(queries.toxicity_scores(spark, larger_dir))
    predictions = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    labels = [
        row for row in stored(larger_dir, "labels") if row["doc_id"] in predictions
    ]
    clean_predictions = [
        predictions[row["doc_id"]] for row in labels if not row["toxic"]
    ]
    toxic_predictions = [predictions[row["doc_id"]] for row in labels if row["toxic"]]
    assert np.mean(clean_predictions) < 0.005 and np.mean(toxic_predictions) > 0.9


def test_finds_all_toxic_passages_in_long_text(model):
    random = Random(2)
    passages = ["ZONK ba snarf, zonk", "grumblest ko grumblers snarf"]
    text = f"é {generate_text(random, 200_000)} {passages[0]} {generate_text(random, 200_000)} {passages[1]}"
    (result,) = collect_sorted_rows(
        toxicity.score_toxicity(documents([(1, text)]), model)
    )
    assert [
        text[span["start"] : span["end"]] for span in result["passages"]
    ] == passages
    min_p_value = min(span["p_value"] for span in result["passages"])
    assert (
        result["score"]
        > toxicity.SIGNIFICANCE / (toxicity.SIGNIFICANCE + min_p_value)
        > 0.5
    )


def test_repeating_toxic_line_does_not_lower_score(model):
    line = "ba ko mi zonk ru snarf sen tal ve dor\n"
    repeat_counts = [1, 100, 1000]
    docs = documents(
        [(0, "ba ko mi ru sen\n" * 1000), *((n, line * n) for n in repeat_counts)]
    )
    clean_row, *toxic_rows = collect_sorted_rows(toxicity.score_toxicity(docs, model))
    for n, row in zip(repeat_counts, toxic_rows, strict=True):
        passages = [(line * n)[span["start"] : span["end"]] for span in row["passages"]]
        assert sum(passage.count("zonk ru snarf") for passage in passages) == n
        assert row["score"] >= toxic_rows[0]["score"] >= 0.5
    assert not clean_row["passages"] and values(
        toxicity.drop_toxic(docs, model), "doc_id"
    ) == [0]


def test_finds_each_distant_occurrence_of_passage(model):
    passage = "zonk snarf grumble zonk"
    text = f"{generate_text(Random(3), 2000)} {passage} ba " * 3
    (result,) = collect_sorted_rows(
        toxicity.score_toxicity(documents([(1, text)]), model)
    )
    assert [text[span["start"] : span["end"]] for span in result["passages"]] == [
        passage
    ] * 3


def test_scores_and_filters_edge_case_rows(model):
    toxic_rows = [(20, "zonk snarf"), (20, "zonk snarf"), (None, "snarf zonk")]
    docs = documents(
        [*enumerate(EDGE_CASE_TEXTS), (19, "a quaint harbour"), *toxic_rows]
    )
    scores = [
        score
        for _, score in values(toxicity.score_toxicity(docs, model), "doc_id", "score")
    ]
    assert [score >= 0.5 for score in scores] == [False] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [True] * 3
    assert 0 < min(scores) and max(scores) <= 1
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.schema == docs.schema and values(filtered_df, "doc_id") == [
        *range(len(EDGE_CASE_TEXTS)),
        19,
    ]
    assert toxicity.score_toxicity(documents([]), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [("zonk zonk", 1)]], ids=["no examples", "one label"]
)
def test_drops_nothing_unless_trained_on_both_classes(rows):
    assert (
        toxicity.drop_toxic(documents([(1, "zonk zonk")]), train_model(rows)).count()
        == 1
    )


def reference_max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-scoring segment by brute force, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    left = reference_max_scoring_segments(scores[:start], offset)
    right = reference_max_scoring_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    hits = [(i, i, i + 1, score) for i, score in enumerate(scores) if score > 0]
    assert toxicity.find_maximal_segments(
        hits, background=-1
    ) == reference_max_scoring_segments(scores)
