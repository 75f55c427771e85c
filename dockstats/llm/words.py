"""Tokenize texts into words, defined as runs of letters in a single Unicode script."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from dockstats.llm.texts import as_bytes, as_code_points, cut

# Unicode script names. Letters from all unlisted scripts are treated as one additional script.
_SCRIPTS = """
    Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya
    Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Mongolian Hiragana Katakana Han
""".split()
_NO_LETTER, _MARK, _OTHER_LETTER = range(3)
_PROPERTIES = ["M", "L", *(f"Script={name}" for name in _SCRIPTS)]
SCRIPT_COUNT = len(_PROPERTIES) + 1


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order, dictionary-encoded so each is processed only once."""

    vocabulary: pa.Array  # distinct lowercased words
    scripts: np.ndarray  # script id of each vocabulary entry
    entry: np.ndarray  # vocabulary index of each word
    text: np.ndarray  # index of the text containing each word
    start: np.ndarray  # start offset of each word in its text, in characters
    end: np.ndarray  # exclusive end offset of each word in its text, in characters


@dataclass(frozen=True)
class WordSplitter:
    """Tokenizer backed by a run-length encoded lookup table from code point to script."""

    range_scripts: np.ndarray
    range_lengths: np.ndarray

    def __call__(self, texts: pa.Array) -> Words:
        code_points, text_offsets = as_code_points(texts)
        script_ids = np.repeat(self.range_scripts, self.range_lengths).take(code_points)
        # Combining marks and letters shared between scripts attach to the adjacent letters.
        is_word_char = script_ids > _NO_LETTER
        has_script = script_ids > _OTHER_LETTER
        is_boundary = np.zeros(len(code_points) + 1, bool)
        script_changes = (
            has_script[1:] & has_script[:-1] & (script_ids[1:] != script_ids[:-1])
        )
        is_boundary[1:-1] = script_changes | (is_word_char[1:] != is_word_char[:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_scripts = np.maximum.reduceat(script_ids, boundaries[:-1])
        word_runs = np.flatnonzero(run_scripts > _MARK)

        data, _ = as_bytes(texts)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        tokens = cut(data, byte_offsets[boundaries]).take(word_runs).dictionary_encode()
        lowercased = pc.utf8_lower(
            tokens.dictionary.cast(pa.string())
        ).dictionary_encode()
        vocab_indices = lowercased.indices.to_numpy()[tokens.indices.to_numpy()]
        vocab_scripts = np.zeros(len(lowercased.dictionary), np.uint8)
        vocab_scripts[vocab_indices] = run_scripts[word_runs]

        start = boundaries[word_runs]
        end = boundaries[word_runs + 1]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
        )
        text_start = text_offsets[text_indices]
        return Words(
            lowercased.dictionary,
            vocab_scripts,
            vocab_indices,
            text_indices,
            start - text_start,
            end - text_start,
        )


@cache
def word_splitter() -> WordSplitter:
    """Build a splitter from the installed Unicode tables, small enough to ship to executors."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    for script_id, property_name in enumerate(_PROPERTIES, _MARK):
        for match in regex.finditer(rf"\p{{{property_name}}}+", all_chars):
            span = script_ids[match.start() : match.end()]
            span[(script_id <= _OTHER_LETTER) | (span == _OTHER_LETTER)] = script_id
    range_starts = np.append(0, np.flatnonzero(np.diff(script_ids)) + 1)
    return WordSplitter(
        script_ids[range_starts], np.diff(range_starts, append=len(script_ids))
    )
