"""Language identification for mixed-language texts.

A word's script rules out the languages that do not use it. The remaining candidates are scored on
the word's character n-grams, and Viterbi decoding picks the highest-scoring label sequence, with a
penalty for each language switch. Consecutive words with the same label form a span.

The best trained language may still be a poor fit, so each span is also scored against an
unknown-language class. That class wins if the span's long n-grams score more like random n-grams
than like those in the training data.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from dockstats.llm import texts
from dockstats.llm.sharing import share
from dockstats.llm.words import SCRIPT_COUNT, Words, WordSplitter, word_splitter

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_FEATURES = 2 * _BUCKETS + SCRIPT_COUNT
_MAX_NGRAM_LENGTH = 4
# Languages in one script share most n-grams up to this length, so only longer ones measure fit.
_SHORT_NGRAM = 2
# Interpolation weight of the all-language mean in each language's n-gram distribution.
_SMOOTHING = 0.01
# Caps one word's log-odds against a candidate, so a single unusual name cannot start a new span.
_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1000.0

_RESULT_SCHEMA = """lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string, confidence: double>>"""


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    ngram_scores: np.ndarray  # log-probability by language and n-gram bucket
    least_fit: (
        np.ndarray
    )  # per language, the minimum mean long n-gram score that counts as a fit
    written_in: np.ndarray  # boolean mask by script and language
    split: WordSplitter


def train_language_model(
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_script_share: float = 0.02,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model from per-language n-gram and script counts over all examples.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    A language uses the scripts that account for at least `min_script_share` of its words. The model
    takes 256 kB per language. Raises ValueError if there are more than `max_languages` languages.
    """
    split_words = word_splitter()
    labelled = examples.select(
        col(lang).cast("string").alias("lang"), texts.sanitize_text(text).alias("text")
    ).filter(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the column {lang} holds more than {max_languages} languages")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
        for batch in batches:
            for label in batch["lang"].unique():
                for text_batch in texts.iter_batches(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                ):
                    totals[label.as_py()] += _count_features(split_words(text_batch))
        for label, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            columns = {
                "lang": pa.repeat(label, len(nonzero)),
                "feature": nonzero,
                "n": counts[nonzero],
            }
            yield pa.record_batch(columns)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, feature long, n long"
    )
    feature_counts = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    lang_idx = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _FEATURES))
    counts[lang_idx, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()

    short_counts, long_counts, script_counts = np.hsplit(
        counts, [_BUCKETS, 2 * _BUCKETS]
    )
    ngram_counts = short_counts + long_counts
    lang_totals = ngram_counts.sum(axis=1, keepdims=True)
    mean_probs = (ngram_counts / lang_totals).sum(axis=0) / max(len(languages), 1)

    def to_smoothed_log_probs(freqs: np.ndarray) -> np.ndarray:
        return np.log(
            (1 - _SMOOTHING) * (freqs / lang_totals)
            + _SMOOTHING * (mean_probs + 1 / _BUCKETS)
        )

    scores = to_smoothed_log_probs(ngram_counts)
    # Leave-one-out counts estimate how each n-gram would score in text not seen during training.
    held_out_score = (
        long_counts * to_smoothed_log_probs(np.maximum(ngram_counts - 1, 0))
    ).sum(axis=1) / long_counts.sum(axis=1)
    min_fit = (held_out_score + scores.mean(axis=1)) / 2
    script_mask = script_counts.T / script_counts.sum(axis=1) >= min_script_share
    return LanguageModel(
        languages, scores.astype(np.float32), min_fit, script_mask, split_words
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    doc_id: str = "doc_id",
    text: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Return each row's `doc_id`, primary language `lang_pred`, `score` and language `spans`.

    Spans are zero-based character ranges [`start`, `end`). A language's score is the fraction of
    all letters that fall in its spans and scripts, weighted by span confidence. The primary
    language has the highest score, with ties broken alphabetically.

    Null texts, texts without letters, and all texts under an empty model are labelled `und` with
    score 0. A text written entirely in unsupported scripts also scores 0. Gibberish and unseen
    languages in a known script score near 0, unless they share most of their n-grams with a
    trained language. Rows are labelled independently, even with null or duplicate ids.
    """
    prediction = _predict_languages(docs, model, text, switch_penalty).alias("label")
    return docs.select(col(doc_id).alias("doc_id"), prediction).select(
        "doc_id", "label.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
    text: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Keep rows whose primary language is in `languages` and scores at least `min_score`.

    `languages` defaults to all trained languages. Null texts and texts without letters are dropped.
    An empty model drops only those. Any other model also drops texts that fit none of its
    languages, though a closely related language may pass.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction = _predict_languages(docs, model, text, switch_penalty)
    allowed = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, text: str, penalty: float
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    shared_model = share(docs.sparkSession, model)
    # Scores take memory per word and language, so use smaller batches for more languages.
    batch_bytes = texts.BATCH_BYTES * 8 // max(8, len(model.languages))
    return texts.apply_batch_udf(
        lambda batch: _predict_batch(batch, shared_model.value, penalty),
        _RESULT_SCHEMA,
        text,
        batch_bytes,
    )


def _iter_ngram_hashes(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield vocabulary indices and hash buckets per n-gram length, including word boundaries."""
    code_points, offsets = texts.as_code_points(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    vocab_idx = texts.offsets_to_parent_indices(offsets)
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = code_points[shift:]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
        same_word = vocab_idx[: len(last_chars)] == vocab_idx[shift:]
        yield vocab_idx[shift:][same_word], (
            hashes[same_word] >> (32 - _BUCKET_BITS)
        ).astype(np.intp)


def _count_features(words: Words) -> np.ndarray:
    word_counts = np.bincount(words.entry, minlength=len(words.vocabulary))
    ngrams = _iter_ngram_hashes(words.vocabulary)
    ngram_counts = [
        np.bincount(buckets, word_counts[vocab_idx], _BUCKETS)
        for vocab_idx, buckets in ngrams
    ]
    short_counts = sum(ngram_counts[:_SHORT_NGRAM])
    long_counts = sum(ngram_counts[_SHORT_NGRAM:])
    script_counts = np.bincount(words.scripts, word_counts, SCRIPT_COUNT)
    return np.concatenate([short_counts, long_counts, script_counts]).astype(np.int64)


def _score_vocabulary(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-odds by entry and language against the best candidate and the unknown class."""
    scores, fit_scores = np.zeros((2, len(model.languages), len(words.vocabulary)))
    for ngram_length, (vocab_idx, buckets) in enumerate(
        _iter_ngram_hashes(words.vocabulary), 1
    ):
        ngram_counts = np.bincount(vocab_idx, minlength=len(words.vocabulary))
        for lang_scores, lang_fit, log_probs, min_fit in zip(
            scores, fit_scores, model.ngram_scores, model.least_fit
        ):
            log_likelihood = np.bincount(
                vocab_idx, log_probs[buckets], len(lang_scores)
            )
            lang_scores += log_likelihood / _MAX_NGRAM_LENGTH
            if ngram_length > _SHORT_NGRAM:
                lang_fit += (
                    log_likelihood - min_fit * ngram_counts
                ) / _MAX_NGRAM_LENGTH
    is_candidate = model.written_in[words.scripts].T
    best_scores = scores.max(axis=0, where=is_candidate, initial=scores.min(initial=0))
    # A word in an unsupported script scores 0 for every language, so it favours none.
    fallback = _EXCLUDED_SCORE * is_candidate.any(axis=0)
    scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -_WORD_EVIDENCE), fallback
    )
    return (
        scores.T.copy(),
        (is_candidate * fit_scores.clip(-_WORD_EVIDENCE, _WORD_EVIDENCE)).T,
    )


def _predict_batch(
    batch: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = model.split(batch)
    scores, fit_scores = _score_vocabulary(words, model)
    path = decode_best_path(scores, words.entry, words.text, penalty)
    starts, lengths = _find_label_runs(path, words.text)
    lang_idx = path[starts]
    text_idx = words.text[starts]

    span_scores = np.add.reduceat(scores.take(words.entry, axis=0), starts)
    predicted_idx = np.arange(len(starts)), lang_idx
    # Penalize the unknown class by one word's cap, so an unusual name cannot reject a short text.
    unknown_scores = (
        span_scores[predicted_idx]
        - np.add.reduceat(fit_scores[words.entry, path], starts)
        - _WORD_EVIDENCE
    )
    span_scores = np.column_stack([span_scores, unknown_scores])
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[predicted_idx] / odds.sum(axis=1)
    word_lengths = words.end - words.start
    in_script_letters = (
        word_lengths * model.written_in[words.scripts[words.entry], path]
    )
    support = np.zeros((len(batch), len(model.languages)))
    np.add.at(
        support,
        (text_idx, lang_idx),
        confidence * np.add.reduceat(in_script_letters, starts),
    )
    total_letters = np.bincount(words.text, word_lengths, len(batch))

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = texts.to_struct_array(
        start=words.start[starts],
        end=words.end[starts + lengths - 1],
        lang=labels.take(lang_idx),
        confidence=confidence,
    )
    return texts.to_struct_array(
        lang_pred=labels.take(
            np.where(total_letters > 0, support.argmax(axis=1), len(labels) - 1)
        ),
        score=support.max(axis=1) / np.maximum(total_letters, 1),
        spans=texts.group_by_parent_index(spans, text_idx, len(batch)),
    )


def _find_label_runs(
    labels: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of identical labels within a text."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_idx, prepend=-1))
    return starts, np.diff(starts, append=len(labels))


def decode_best_path(
    scores: np.ndarray, vocab_idx: np.ndarray, text_idx: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label on its text's best path; word i scores `scores[vocab_idx[i]]`.

    If a run of words shares a top label with a total margin above two switch penalties, that label
    is optimal regardless of context. Only the segments between such runs need decoding, and they
    are independent and mostly short. A best path need not switch between adjacent words with
    identical scores, such as words in an unknown script, so those are merged into one step.
    """
    path = scores.argmax(axis=1)[vocab_idx]
    if scores.shape[1] == 1 or not len(path):
        return path
    sorted_scores = np.sort(scores, axis=1)
    margins = (sorted_scores[:, -1] - sorted_scores[:, -2])[vocab_idx]
    starts, lengths = _find_label_runs(path, text_idx)
    ambiguous = np.flatnonzero(
        np.repeat(np.add.reduceat(margins, starts) <= 2 * penalty, lengths)
    )

    emissions = scores[vocab_idx[ambiguous]]
    starts, lengths = _find_label_runs(
        ambiguous - np.arange(len(ambiguous)), text_idx[ambiguous]
    )
    padded_text_idx = np.append(text_idx, -1)
    for boundary, direction in ((starts, -1), (starts + lengths - 1, 1)):
        with_neighbour = boundary[
            padded_text_idx[ambiguous[boundary] + direction]
            == text_idx[ambiguous[boundary]]
        ]
        emissions[
            with_neighbour, path[ambiguous[with_neighbour] + direction]
        ] += penalty
    step_starts = np.union1d(
        starts, np.flatnonzero((emissions[1:] != emissions[:-1]).any(axis=1)) + 1
    )
    decoded = _viterbi(
        np.add.reduceat(emissions, step_starts),
        np.searchsorted(step_starts, starts),
        penalty,
    )
    path[ambiguous] = np.repeat(decoded, np.diff(step_starts, append=len(ambiguous)))
    return path


def _viterbi(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Decode a batch of segments, overwriting emission scores with best path scores in place."""
    lengths = np.diff(starts, append=len(scores))
    starts_by_length = starts[np.argsort(-lengths)]
    num_active = len(starts) - np.cumsum(np.bincount(lengths))
    steps = range(1, lengths.max(initial=0))
    for step in steps:
        rows = starts_by_length[: num_active[step]] + step
        prev_scores = scores[rows - 1]
        scores[rows] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - penalty
        )
    path = scores.argmax(axis=1)
    best_scores = scores.max(axis=1)
    for step in reversed(steps):
        rows = starts_by_length[: num_active[step]] + step
        no_switch_rows = rows[
            scores[rows - 1, path[rows]] >= best_scores[rows - 1] - penalty
        ]
        path[no_switch_rows - 1] = path[no_switch_rows]
    return path
