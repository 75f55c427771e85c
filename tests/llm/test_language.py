"""Test language identification. The small test cases use synthetic languages."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from dockstats.llm import language, queries
from dockstats.llm.words import word_splitter
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    stored,
    within_seconds,
)

SYLLABLES = {"aa": "ba ko mi ru sen", "bb": "sch tz ein ö pf", "cc": "да но жи ку ст"}


def written_in(lang: str, num_words: int, seed: int = 0) -> str:
    return generate_text(Random(seed), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model():
    examples = [
        (n, written_in(lang, 200, n), lang) for lang in SYLLABLES for n in range(1, 6)
    ]
    invalid_examples = [
        (7, None, "dd"),
        (8, "1 2 3", "ee"),
        (9, written_in("aa", 50), None),
    ]
    return language.train_language_model(documents(examples + invalid_examples))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    pairs = list(zip(predictions, stored(sample_dir, "documents"), strict=True))
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.99


def test_segments_multilingual_text_at_language_boundaries(model):
    segment_specs = [("aa", 60), ("bb", 20), ("cc", 1), ("aa", 30)]
    segments = [written_in(*spec) for spec in segment_specs]
    text = ", ".join(segments)
    foreign_word_text = f"{segments[0]} schtzein {segments[3]}"
    docs = documents([(1, text), (2, foreign_word_text)])
    mixed_row, foreign_word_row = collect_sorted_rows(
        language.identify_languages(docs, model)
    )
    spans = [
        (span["lang"], text[span["start"] : span["end"]]) for span in mixed_row["spans"]
    ]
    assert spans == [
        (lang, segment) for (lang, _), segment in zip(segment_specs, segments)
    ]
    assert mixed_row["lang_pred"] == "aa" and 0.7 < mixed_row["score"] < 0.9
    assert len(foreign_word_row["spans"]) == 1


def test_labels_and_filters_edge_case_rows(model):
    long_text = written_in("bb", 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (4, "日本語"),
        (5, long_text),
        (6, "ДАНО"),
        (6, "ДАНО"),
    ]
    docs = documents([*rows, (None, "bakomi")])
    assert model.languages == ["aa", "bb", "cc"]
    labels = values(
        language.identify_languages(docs, model), "doc_id", "lang_pred", "round(score)"
    )
    assert [label[1:] for label in labels] == [
        *[("und", 0.0)] * 4,
        *[("aa", 0.0), ("bb", 1.0), ("cc", 1.0), ("cc", 1.0), ("aa", 1.0)],
    ]
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.schema == docs.schema and values(filtered_df, "doc_id") == [
        5,
        6,
        6,
        None,
    ]
    assert (
        values(language.filter_by_language(docs, model, ["cc"]), "label")
        == ["label"] * 2
    )


def test_drops_unrecognized_text_in_a_known_script(model):
    # Both the gibberish and the unseen language are synthetic.
    gibberish = generate_text(Random(1), 80, " ".join(ascii_lowercase))
    unseen = generate_text(Random(2), 80, "ab ok im ur nes ke ra")
    known = written_in("aa", 80, seed=99)
    docs = documents(
        enumerate([gibberish, unseen, known, f"{known} Xylqwyth {known}", "bako"])
    )
    scores = [
        row["score"]
        for row in collect_sorted_rows(language.identify_languages(docs, model))
    ]
    assert max(scores[:2]) < 0.1 and min(scores[2:]) > 0.9
    assert values(language.filter_by_language(docs, model), "doc_id") == [2, 3, 4]


def test_training_and_inference_handle_empty_input(model):
    empty_model = language.train_language_model(documents([]))
    docs = documents([(1, "word"), (2, "7")])
    assert (
        values(language.identify_languages(docs, empty_model), "lang_pred")
        == ["und"] * 2
    )
    assert values(language.filter_by_language(docs, empty_model), "doc_id") == [1]
    assert language.identify_languages(documents([]), model).isEmpty()


def test_training_raises_when_max_languages_is_exceeded():
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train_language_model(
            documents([(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


@pytest.mark.parametrize("alike", [1, 4, 25])
@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 50.0])
def test_decoded_path_score_matches_reference_viterbi(penalty, alike):
    rng = np.random.default_rng(3)
    text_ids = np.sort(rng.integers(0, 40, 900))
    scores = rng.normal(size=(900, 3)) + 2 * np.eye(3)[np.arange(900) // 9 % 3]
    scores = scores[np.arange(900) // alike * alike]
    path = language.decode_best_path(scores, np.arange(900), text_ids, penalty)
    for rows in (
        np.flatnonzero(text_ids == text_id) for text_id in np.unique(text_ids)
    ):
        best_scores = np.zeros(3)
        for emission_scores in scores[rows]:
            best_scores = emission_scores + np.maximum(
                best_scores, best_scores.max() - penalty
            )
        switches = np.count_nonzero(np.diff(path[rows]))
        assert scores[rows, path[rows]].sum() - penalty * switches == pytest.approx(
            best_scores.max()
        )


def test_decodes_long_run_of_tied_scores_within_time_limit():
    scores = np.array([[0.0, 0.0], [-6.0, 0.0]])
    vocab_indices = np.repeat([1, 0, 1], [1, 3_000_000, 1])
    with within_seconds(15):
        assert language.decode_best_path(
            scores, vocab_indices, np.zeros_like(vocab_indices), 10.0
        ).all()


@settings(deadline=None)
@given(st.lists(st.text("aÉß\u0301 1.\n🙂"), min_size=1))
def test_word_splitter_extracts_runs_of_letters_and_combining_marks(texts):
    words = word_splitter()(pa.array(texts))
    tokens = words.vocabulary.take(words.entry).to_pylist()
    assert list(zip(words.text, words.start, words.end, tokens)) == [
        (text_id, *match.span(), match[0].lower())
        for text_id, text in enumerate(texts)
        for match in regex.finditer(r"\p{M}*\p{L}[\p{L}\p{M}]*", text)
    ]
