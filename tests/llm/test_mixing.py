from collections import Counter

import pytest
from pyspark.sql.functions import col

from dockstats.llm import mixing, queries
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    collect_sorted_rows,
    stored,
    table,
)


def make_sized_documents(rows):
    """Build a documents DataFrame from (doc_id, size, source) tuples, with size in words."""
    return documents(
        (doc_id, size and "w " * size, None, source) for doc_id, size, source in rows
    )


def make_source_weights(*rows):
    return table("source string, weight double", rows)


def test_sample_corpus_mix_approximates_source_targets(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    ledger = collect_sorted_rows(queries.source_mix(spark, sample_dir))
    assert [row["size"] for row in ledger] == [
        len(doc["text"].encode().split()) for doc in docs
    ]
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted({doc["source"] for doc in docs}))
    }
    words_per_weight = sum(row["size"] for row in ledger) / sum(weights.values())
    for source in weights:
        source_rows = [row for row in ledger if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert source_rows[0]["target"] == pytest.approx(
            weights[source] * words_per_weight
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.03
        )


def test_redistributes_capped_excess_and_upsamples_edge_case_rows(spark):
    # Sources B, a, b, é and null have weights 1, 2, 3, 1, 2. Capping b pushes a over its cap too.
    source_sizes = [("B", 600), ("a", 100), ("b", 10), (None, 290)]
    rows = [(n, 10, source) for source, size in source_sizes for n in range(size // 10)]
    docs = make_sized_documents(
        [*rows, (None, None, "b"), (None, None, "b"), (99, None, "é")]
    )
    with settings_applied(spark, NO_BROADCAST_CONF):
        mix = queries.plan_standard_mix(docs)
        ledger = collect_sorted_rows(mix.ledger())
        sampled_df = mix.apply(docs)
        assert sampled_df.columns == docs.columns
        copy_counts = Counter(values(sampled_df, "source", "doc_id"))
    targets = {row["source"]: row["target"] for row in ledger}
    assert targets == pytest.approx(
        {"B": 670 / 3, "a": 300, "b": 30, "é": 0, None: 1340 / 3}
    )
    assert copy_counts == Counter(
        (r["source"], r["doc_id"]) for r in ledger for _ in range(r["copies"])
    )
    assert Counter(source for source, _ in copy_counts.elements()) == {
        "B": 22,
        "a": 30,
        "b": 9,
        None: 45,
    }
    assert (
        max(count for (_, doc_id), count in copy_counts.items() if doc_id is not None)
        == 3
    )


def test_sample_has_fixed_size_respects_inclusion_probabilities_and_is_deterministic():
    docs = make_sized_documents(
        [*((n, 5, "web") for n in range(6_000)), (-1, 300_000, "unwanted")]
    )

    def sample_doc_ids(df):
        preference = col("doc_id") % 2
        fraction = 0.4 * 30_000 / 330_000
        mix = mixing.plan_mix(
            df, make_source_weights(("web", 1.0)), fraction, preference=preference
        )
        return values(mix.apply(df), "doc_id")

    sampled_ids = sample_doc_ids(docs)
    assert len(sampled_ids) == 2_400
    # The inclusion probabilities are 0.4 plus or minus 0.4 * 0.6 / 2.
    assert sum(n % 2 for n in sampled_ids) / 3_000 == pytest.approx(0.52, abs=0.02)
    assert sample_doc_ids(docs.repartition(3)) == sampled_ids


def test_empty_input_returns_empty_mix():
    mix = queries.plan_standard_mix(documents([]))
    assert mix.ledger().isEmpty() and mix.apply(documents([])).isEmpty()
