"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds between toxic and clean documents, under a Dirichlet prior.
Most words score slightly below zero. A single linear scan (Ruzzo and Tompa, 1999) finds all maximal
segments, so a short toxic passage is not diluted by a long text. In clean text, the top segment
score follows an extreme-value distribution (Karlin and Altschul, 1990 and 1993), which gives a
length-adjusted p-value for each passage and a combined p-value for all passages in a text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    uuid,
    xxhash64,
)
from xxhash import xxh64_intdigest

from dockstats.llm import texts
from dockstats.llm.sharing import share
from dockstats.llm.words import Words, WordSplitter, word_splitter
from dockstats.operators.ranking import top_per_group
from dockstats.sources.scratch import materialize

SIGNIFICANCE = 0.002

# Words missing from the lexicon fall back to a prefix lookup, which catches inflected forms.
_STEM_LENGTHS = (7, 6, 5, 4)
# Cap on a single document's contribution to a token's count.
_USES_PER_DOCUMENT = 4
# Minimum log-odds and G statistic (p is about 1e-5) for a token to be included in the lexicon.
_MIN_LOG_ODDS = 2.5
_MIN_EVIDENCE = 18.0
# Prior weight, in observed segments, of the log-odds tail's theoretical decay rate of 1.
_PRIOR_SEGMENTS = 10
# Odd multipliers, one per MinHash function used to detect near-duplicate training examples.
_MINHASHES = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0xD6E8FEB86659FD93,
)

_RESULT_SCHEMA = """score double,
    passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"""


class Segment(NamedTuple):
    """A character span [`start`, `end`) and the sum of its word scores."""

    start: int
    end: int
    log_odds: float


@dataclass(frozen=True)
class Lexicon:
    tokens: pa.Array
    log_odds: np.ndarray
    background: float  # pooled log-odds of all out-of-vocabulary words
    split: WordSplitter

    def segments(self, batch: pa.Array) -> list[tuple[int, list[Segment]]]:
        """Return each text's word count and maximal segments. Repeated words count every time."""
        words = self.split(batch)
        matches = pc.coalesce(
            *(pc.index_in(form, self.tokens) for form in _iter_token_forms(words))
        )
        token_ids = matches.fill_null(-1).to_numpy()[words.entry]
        pos = np.flatnonzero(token_ids >= 0)
        columns = (
            words.text[pos],
            pos,
            words.start[pos],
            words.end[pos],
            self.log_odds[token_ids[pos]],
        )
        segments_by_text = {
            text_idx: find_maximal_segments((hit[1:] for hit in hits), self.background)
            for text_idx, hits in groupby(
                zip(*(col.tolist() for col in columns)), itemgetter(0)
            )
        }
        word_counts = np.bincount(words.text, minlength=len(batch)).tolist()
        return [
            (count, segments_by_text.get(i, [])) for i, count in enumerate(word_counts)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Models clean text as having `rate * exp(-decay * s)` segments per word scoring >= `s`."""

    lexicon: Lexicon
    rate: float
    decay: float

    def judge(
        self, num_words: int, segments: list[Segment], significance: float
    ) -> dict:
        """Return the toxicity score and significant passages of a text with `num_words` words."""
        log_expected = math.log(self.rate * max(num_words, 1))
        p_value, passages, score_sum = 1.0, [], 0.0
        for segment in segments:
            normalized_score = self.decay * segment.log_odds - log_expected
            segment_p_value = -math.expm1(-math.exp(-normalized_score))
            p_value = min(p_value, segment_p_value)
            if segment_p_value <= significance:
                passages.append(segment._asdict() | {"p_value": segment_p_value})
                score_sum += normalized_score
        if (count := len(passages)) > 1:
            log_norm = math.lgamma(count + 1) + math.lgamma(count)
            p_value = min(
                p_value,
                math.exp((count - 1) * math.log(score_sum) - score_sum - log_norm),
            )
        return {"score": significance / (significance + p_value), "passages": passages}


def find_maximal_segments(
    hits: Iterable[tuple[int, int, int, float]], background: float
) -> list[Segment]:
    """Find all maximal scoring segments in time linear in the number of hits.

    Each hit is a (word position, start, end, score) tuple for a word with a positive score.
    All other words score `background`.
    """
    # Each candidate stores the cumulative score before and after it, its span, and the index of
    # the nearest earlier candidate with a lower starting score.
    candidates: list[tuple[float, float, int, int, int]] = []
    total, prev_position = 0.0, -1
    for position, start, end, score in hits:
        low = total + background * (position - prev_position - 1)
        total, prev_position = low + score, position
        lower_idx = len(candidates) - 1
        while lower_idx >= 0:
            other_low, other_high, other_start, _, other_lower_idx = candidates[
                lower_idx
            ]
            if other_low < low:
                if other_high >= total:
                    break
                low, start = other_low, other_start
                del candidates[lower_idx:]
            lower_idx = other_lower_idx
        candidates.append((low, total, start, end, lower_idx))
    return [Segment(start, end, high - low) for low, high, start, end, _ in candidates]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    max_tokens: int = 100_000,
    pseudocount: float = 0.5,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents per label (0 and 1), sampled by id hash.

    The Dirichlet priors add `pseudocount` to each token's count, split in proportion to class size.
    The lexicon keeps the `max_tokens` most discriminative words and stems. A quarter of the clean
    examples is held out to calibrate the null distribution of segment scores.

    Rows with a null id or label, or without letters, do not contribute. An id with conflicting
    labels is treated as toxic. Exact and near duplicates count once. If either class has no
    examples, the lexicon is empty and nothing is flagged as toxic.
    """
    splitter = word_splitter()
    labeled = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")
    )
    labeled = (
        labeled.dropna().groupBy("doc_id").agg((F.max("label") > 0).alias("toxic"))
    )
    toxic, clean = (
        labeled.filter(condition).orderBy(xxhash64("doc_id")).limit(max_examples)
        for condition in ("toxic", "NOT toxic")
    )
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), texts.sanitize_text(text).alias("text")
    )
    examples = _without_copies(
        rows.join(broadcast(toxic.union(clean)), "doc_id"), splitter
    )
    is_holdout = ~F.col("toxic") & (pmod(F.hash("doc_id"), lit(4)) == 0)
    lexicon = _train_lexicon(
        examples.filter(~is_holdout), splitter, max_tokens, pseudocount
    )
    return _calibrate(lexicon, examples.filter(is_holdout))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    doc_id: str = "doc_id",
    text: str = "text",
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` (0 to 1) and significant `passages`.

    A passage is significant if a clean text of the same length would contain one scoring as high
    with probability at most `significance`. The score is at least 0.5 if and only if there is a
    significant passage. Passages are zero-based character spans [`start`, `end`); they are merged
    only when that gives a higher score.

    Null and empty texts get the minimum score and no passages. Rows are scored independently,
    including those with null or duplicate ids.
    """
    prediction = _predict_toxicity(docs, model, text, significance).alias("verdict")
    return docs.select(F.col(doc_id).alias("doc_id"), prediction).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Drop rows with a significant passage. Keeps null and empty texts and does not deduplicate."""
    return docs.filter(
        _predict_toxicity(docs, model, text, significance)["score"] < 0.5
    )


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str, significance: float
) -> Column:
    if not 0 < significance <= 0.5:
        raise ValueError("significance must lie above 0 and at most at 0.5")
    model_bc = share(docs.sparkSession, model)
    span_fields = {"start": pa.int64(), "end": pa.int64()}
    passage_type = pa.struct(
        span_fields | {"log_odds": pa.float64(), "p_value": pa.float64()}
    )
    result_type = pa.struct({"score": pa.float64(), "passages": pa.list_(passage_type)})

    def score_batch(batch: pa.Array) -> pa.Array:
        segmented = model_bc.value.lexicon.segments(batch)
        return pa.array(
            [model_bc.value.judge(*doc, significance) for doc in segmented], result_type
        )

    return texts.apply_batch_udf(score_batch, _RESULT_SCHEMA, text)


def _iter_token_forms(words: Words) -> Iterator[pa.Array]:
    """Yield the vocabulary's token forms in lookup order: full words, then stems, longest first."""
    yield words.vocabulary
    word_lengths = pc.utf8_length(words.vocabulary)
    for stem_length in _STEM_LENGTHS:
        stemmable = pc.if_else(
            pc.greater(word_lengths, stem_length), words.vocabulary, None
        )
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(stemmable, 0, stem_length), "*", ""
        )


def _deduplicate_by_context(words: Words, positions: np.ndarray) -> np.ndarray:
    """Filter `positions` to the first occurrence of each (previous, word, next) trigram per text.

    This keeps a repeated line from counting as new evidence during lexicon training.
    """
    context_hash = words.text[positions]
    for offset in (-1, 0, 1):
        neighbors = np.clip(positions + offset, 0, len(words.text) - 1)
        valid = (neighbors == positions + offset) & (
            words.text[neighbors] == words.text[positions]
        )
        context_hash = context_hash * 0x2545F4914F6CDD1D + np.where(
            valid, words.entry[neighbors], -1
        )
    return positions[np.sort(np.unique(context_hash, return_index=True)[1])]


def _without_copies(examples: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Deduplicate examples by MinHash so benign words in often-copied texts don't appear toxic."""

    def compute_minhashes(batch: pa.Array) -> pa.Array:
        words = splitter(batch)
        vocabulary = texts.as_objects(words.vocabulary.cast(pa.binary()))
        word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
            words.entry
        ]
        shingle_hashes = word_hashes.copy()
        for lag in range(1, 5):
            same_text = words.text[lag:] == words.text[:-lag]
            shingle_hashes[lag:] += (word_hashes[:-lag] >> np.uint64(lag)) * same_text
        minhashes = np.full((len(_MINHASHES), len(batch)), 2**64 - 1, np.uint64)
        for row, multiplier in zip(minhashes, _MINHASHES):
            np.minimum.at(row, words.text, shingle_hashes * np.uint64(multiplier))
        return pa.array(minhashes.view(np.int64).T.tolist(), pa.list_(pa.int64()))

    signature = texts.apply_batch_udf(compute_minhashes, "array<long>", "text").alias(
        "families"
    )
    examples = materialize(examples.select("*", signature, uuid().alias("row")))
    buckets = examples.drop("text").select(
        "*", posexplode("families").alias("hash", "family")
    )
    first_per_bucket = top_per_group(
        buckets, ["toxic", "hash", "family"], ["doc_id", "row"], 1
    )
    deduped_ids = (
        first_per_bucket.groupBy("row")
        .count()
        .filter(F.col("count") == len(_MINHASHES))
        .select("row")
    )
    return examples.join(broadcast(materialize(deduped_ids)), "row", "left_semi")


def _train_lexicon(
    examples: DataFrame, splitter: WordSplitter, max_tokens: int, pseudocount: float
) -> Lexicon:
    def count_tokens_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for text_batch in texts.iter_batches(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    for tokens, freqs in _count_tokens(splitter(text_batch)):
                        label_counts = {
                            "toxic": freqs * is_toxic,
                            "clean": freqs * (not is_toxic),
                        }
                        yield pa.record_batch({"token": tokens} | label_counts)

    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    partial_counts = examples.select("toxic", "text").mapInArrow(
        count_tokens_by_label, "token string, toxic long, clean long"
    )
    counts = materialize(partial_counts.groupBy("token").agg(*sum_exprs))
    class_sizes = (
        counts.filter(~F.col("token").endswith("*")).agg(*sum_exprs).first().asDict()
    )
    if not all(class_sizes.values()):
        return Lexicon(pa.array([], pa.string()), np.empty(0), 0.0, splitter)

    total = sum(class_sizes.values())
    p_pooled = (F.col("toxic") + F.col("clean")) / total
    p_toxic, p_clean = (
        F.col(label) / size + pseudocount / total for label, size in class_sizes.items()
    )
    g_statistic = 2 * sum(
        F.col(label) * log(greatest(label, lit(1)) / (size * p_pooled))
        for label, size in class_sizes.items()
    )
    selected = (
        counts.select(
            "token",
            p_toxic.alias("p"),
            p_clean.alias("q"),
            g_statistic.alias("evidence"),
        )
        .filter(f"ln(p / q) >= {_MIN_LOG_ODDS} AND evidence >= {_MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    tokens = selected["token"].combine_chunks()
    p = selected["p"].to_numpy()
    q = selected["q"].to_numpy()
    # Full words and stems of each length largely overlap, so use the form with the most coverage.
    form_ids = pc.if_else(
        pc.ends_with(tokens, "*"), pc.utf8_length(tokens), 0
    ).to_numpy()
    background_probs = [
        max(1 - np.bincount(form_ids, probs, 1).max(), 1e-9) for probs in (p, q)
    ]
    return Lexicon(
        tokens,
        np.log(p / q),
        math.log(background_probs[0] / background_probs[1]),
        splitter,
    )


def _count_tokens(words: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
    positions = _deduplicate_by_context(words, np.arange(len(words.entry)))
    for form in _iter_token_forms(words):
        encoded = form.dictionary_encode()
        if vocab_size := len(encoded.dictionary):
            ids = encoded.indices.fill_null(-1).to_numpy()[words.entry[positions]]
            pairs, freqs = np.unique(
                (words.text[positions] * vocab_size + ids)[ids >= 0], return_counts=True
            )
            counts = np.bincount(
                pairs % vocab_size, np.minimum(freqs, _USES_PER_DOCUMENT), vocab_size
            )
            yield encoded.dictionary, counts.astype(np.int64)


def _calibrate(lexicon: Lexicon, clean_docs: DataFrame) -> ToxicityModel:
    """Estimate the segment rate in clean texts and the tail decay above the minimum score.

    Add-one smoothing keeps the rate positive when the clean texts contain no segments.
    """

    def compute_stats(batch: pa.Array) -> pa.Array:
        rows = [
            [
                word_count,
                len(segments),
                sum(segment.log_odds - _MIN_LOG_ODDS for segment in segments),
            ]
            for word_count, segments in lexicon.segments(batch)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    stats = clean_docs.select(
        texts.apply_batch_udf(compute_stats, "array<double>", "text").alias("figures")
    )
    totals = stats.select(*(F.sum(F.col("figures")[i]) for i in range(3))).first()
    num_words, num_segments, excess_score = (round(value or 0, 6) for value in totals)
    decay = (num_segments + _PRIOR_SEGMENTS) / (excess_score + _PRIOR_SEGMENTS)
    rate = (num_segments + 1) / (num_words + 1) * math.exp(decay * _MIN_LOG_ODDS)
    return ToxicityModel(lexicon, rate, decay)
