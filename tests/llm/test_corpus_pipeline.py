"""Test the pipeline stages on the sample corpus plus synthetic edge cases and duplicates."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from dockstats.sources.scratch import materialize
from tests.llm.corpus import documents, collect_sorted_rows, stored, table


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict[str, list[dict]]:
    sample = stored(sample_dir, "documents")
    labels = stored(sample_dir, "labels")
    clean_docs = [
        sample[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ]
    words = " ".join(doc["text"] for doc in clean_docs if doc["lang"] == "en").split()
    long_text, short_text = (
        " ".join(Random(size).choices(words, k=size)) for size in (60_000, 99)
    )
    synthetic_rows = [
        *[
            (-1, None),
            (-2, ""),
            (-3, "1 2 3"),
            (-4, f"{long_text} you stupid worthless idiot {short_text}"),
        ],
        *[
            (-7, long_text),
            (-7, long_text),
            (-6, long_text),
            (-5, f"{long_text} the"),
            (None, short_text),
        ],
    ]
    docs = documents([tuple(doc.values())[:4] for doc in sample] + synthetic_rows)
    rows_by_stage = {"input": collect_sorted_rows(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        rows_by_stage[name] = collect_sorted_rows(docs)
    return rows_by_stage


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_the_last_do_not_modify_rows(results):
    input_rows = {tuple(row.items()) for row in results["input"]}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert {tuple(row.items()) for row in results[name]} < input_rows


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(results, sample_dir):
    dropped_ids = ids(results["input"]) - ids(results["toxicity"])
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in dropped_ids)
        for row in stored(sample_dir, "labels")
    )
    assert (
        confusion_matrix[0, True] <= 1
        and confusion_matrix[1, True] >= 4 * confusion_matrix[1, False]
    )
    assert [doc_id for doc_id in dropped_ids if doc_id is None or doc_id < 0] == [-4]


def test_language_filter_drops_only_documents_without_a_language(results):
    assert sorted(ids(results["toxicity"]) - ids(results["language_id"])) == [
        -3,
        -2,
        -1,
    ]


def test_deduplication_keeps_one_document_per_group(results):
    deduplicated = results["simhash_near_dedup"]
    assert [ids(deduplicated)[doc_id] for doc_id in (-7, -6, -5, None)] == [1, 0, 0, 1]
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(results["language_id"])
    )


def test_mixing_preserves_word_count_and_all_mixed_documents_are_packed(results):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in results[name])
        for name in ("simhash_near_dedup", "mixing")
    )
    # Allow for the longest document: it is the only large one in its source and is never split.
    assert abs(words_after - words_before) < 30_000 + 0.01 * words_before
    assert set(ids(results["mixing"]).values()) == {1, 2, 3}
    assert ids([row for row in results["packing"] if row["start"] == 0]) == ids(
        results["mixing"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    table("doc_id long, toxic int", []).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "sequences")]
    )
    output_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (
        output_df.columns == ["sequence_id", "input_ids", "piece_lengths"]
        and output_df.isEmpty()
    )
