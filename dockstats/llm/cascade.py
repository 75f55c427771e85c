"""Bloom filter cascades: exact membership within a known universe (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third holds the member keys that pass the second, and so on until no false positives
remain. A key is a member if it passes an odd number of levels. This takes about ten bits per member
regardless of key length, so a set that is too large for a broadcast join still fits in each task's
memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or
from xxhash import xxh3_64_intdigest

from dockstats.llm.sharing import share
from dockstats.llm.texts import as_objects
from dockstats.sources.scratch import materialize

MAX_BYTES = 256 << 20

# A level with n probes has a false positive rate of about 1 in 2^n.
_MIN_PROBES = 4
_MIN_WORDS = 16


class CascadeTooLargeError(ValueError):
    """Raised when a cascade would exceed the per-task memory limit."""


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for word_index, bit_mask in _iter_probe_positions(
            keys, len(self.words), self.probes, self.seed
        ):
            matches &= self.words[word_index] & bit_mask != 0
        return matches


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. It is exact for the universe the cascade was built from."""
        encoded = keys.dictionary_encode()
        levels_passed = np.zeros(len(encoded.dictionary), np.int64)
        candidates = np.arange(len(encoded.dictionary))
        for level in self.levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            levels_passed[candidates] += 1
        return (levels_passed % 2 == 1)[encoded.indices.to_numpy()]


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> Cascade:
    """Build a cascade from two DataFrames of non-null `key` strings. Duplicates are allowed.

    The universe is scanned twice, and only the keys that pass the first level are shuffled.
    Raises `CascadeTooLargeError` before collecting a cascade that would exceed `max_bytes`. The
    default limit is enough for over 100 million keys.
    """
    included = materialize(members.select("key").distinct())
    if not (num_keys := included.count()):
        return Cascade(())
    universe_size = universe.select(approx_count_distinct("key")).first()[0]
    levels = [_build_bloom_filter(included, num_keys, universe_size, 0, max_bytes)]
    false_positives = materialize(
        _apply_bloom_filter(universe.select("key"), levels[0]).subtract(included)
    )
    while num_false_positives := false_positives.count():
        remaining_bytes = max_bytes - sum(level.words.nbytes for level in levels)
        levels.append(
            _build_bloom_filter(
                false_positives,
                num_false_positives,
                num_keys,
                len(levels),
                remaining_bytes,
            )
        )
        included, false_positives, num_keys = (
            false_positives,
            materialize(_apply_bloom_filter(included, levels[-1])),
            num_false_positives,
        )
    return Cascade(tuple(levels))


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, num_candidates: int, seed: int, max_bytes: int
) -> BloomFilter:
    """Build a filter sized for about `num_keys` / 16 false positives among the candidate keys."""
    probes = _MIN_PROBES + (num_candidates // num_keys).bit_length()
    num_words = max(_MIN_WORDS, int(num_keys * probes / np.log(2)) // 64 + 1)
    if 8 * num_words > max_bytes:
        raise CascadeTooLargeError(
            f"{num_keys} keys need {8 * num_words} bytes, and {max_bytes} are left"
        )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_index, bit_mask in _iter_probe_positions(
                batch["key"], num_words, probes, seed
            ):
                yield pa.record_batch({"word": word_index, "bits": bit_mask})

    partial_masks = keys.mapInArrow(set_bits, "word long, bits long")
    merged_masks = (
        partial_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return BloomFilter(words, probes, seed)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    shared_filter = share(keys.sparkSession, bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = batch["key"].unique()
            yield pa.record_batch(
                {"key": distinct.filter(shared_filter.value.passes(distinct))}
            )

    return keys.mapInArrow(filter_batches, "key string")


def _iter_probe_positions(
    keys: pa.Array, num_words: int, probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys for each probe, using double hashing."""
    encoded = as_objects(keys.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded, repeat(seed)), np.uint64)
    stride = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(probes):
        bit_index = ((hashes >> np.uint64(16)) % np.uint64(64 * num_words)).astype(
            np.int64
        )
        yield bit_index >> 6, 1 << (bit_index & 63)
        hashes = hashes + stride
