"""Test license detection. The notices are synthetic, based on standard license wording."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockstats.llm import licenses, queries
from dockstats.llm.signatures import SIGNATURES, parse_signatures
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_rows, stored

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Ich komme mit, Lizenz hin oder her.": [],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "the GNU Lesser General Public Licence": ["lgpl"],
    "GNU Affero General Public License, Version 3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nd/4.0/ or GPLv3": [
        "cc-by-nd",
        "gpl-3.0",
    ],
    "This is not licensed under the Apache License, but under MPL-2.0": ["mpl-2.0"],
    "a permit license, and mit licenseé": [],
}


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_detections(text: str | None, signatures) -> list[tuple]:
    """Match every signature by brute force, then compare all detection pairs for suppression."""
    normalized = "".join(f" {word}" for word in split_words(text))
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
            signature.priority,
        )
        for rule_id, signature in enumerate(signatures)
        for match in re.finditer(f" (?:{signature.pattern})(?![^ ])", normalized)
    ]

    def suppresses(start, end, rule_id, priority, /, *, candidate) -> bool:
        if priority != candidate[3]:
            return (
                priority > candidate[3] and start < candidate[1] and candidate[0] < end
            )
        contains = start <= candidate[0] and candidate[1] <= end
        return contains and ((start, end) != candidate[:2] or rule_id < candidate[2])

    return sorted(
        (*hit[:3], any(suppresses(*other, candidate=hit) for other in hits))
        for hit in hits
    )


def detections(row: dict) -> list[tuple]:
    return [
        (hit["start"], hit["end"], hit["rule"], hit["suppressed"])
        for hit in row["detections"]
    ]


def test_labels_license_notices_and_edge_case_texts():
    texts = [*NOTICES, *EDGE_CASE_TEXTS, " ".join(NOTICES)]
    actual = collect_sorted_rows(licenses.scan_licenses(documents(enumerate(texts))))
    assert [row["labels"] for row in actual[:-1]] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    for row, text in zip(actual, texts, strict=True):
        assert row["n_words"] == len(split_words(text))
        assert detections(row) == reference_detections(text, SIGNATURES)
        assert (row["score"] > 0) == bool(row["labels"])


def test_overlaps_are_resolved_by_priority_containment_and_order():
    low_priority_rules = "first @a b\nsecond a @b\nlong @a b a\nedge b @c\nend @d a"
    rules = [
        *parse_signatures("x", 2, 0.9, "top @c d"),
        *parse_signatures("y", 1, 0.5, low_priority_rules),
    ]
    texts = ["a b", "a b a", "a b c", "b c d a", "c d a b a b c d"]
    actual = collect_sorted_rows(
        licenses.scan_licenses(documents(enumerate(texts)), rules)
    )
    assert [row["labels"] for row in actual[:4]] == [
        ["first"],
        ["long"],
        ["edge", "first"],
        ["top"],
    ]
    assert list(map(detections, actual)) == [
        reference_detections(text, rules) for text in texts
    ]


def test_handles_long_texts_duplicate_rows_and_empty_input():
    long_text = "word " * 300_000 + "zlib license. " * 5_000
    docs = documents([(1, long_text), (2, "WTFPL"), (2, "WTFPL"), (None, "WTFPL")])
    columns = "doc_id", "size(detections)", "detections[0].start"
    actual = values(licenses.scan_licenses(docs), *columns)
    assert actual == [(1, 5_000, 300_000), (2, 1, 0), (2, 1, 0), (None, 1, 0)]
    assert licenses.scan_licenses(documents([])).isEmpty()


def test_counts_base_phrases_at_any_position(spark, sample_dir, tmp_path):
    texts = [
        *(doc["text"] for doc in stored(sample_dir, "documents")),
        *NOTICES,
        *EDGE_CASE_TEXTS,
    ]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        collect_sorted_rows(queries.license_labels(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        words = split_words(text)
        labels_by_offset = {
            start: label
            for phrase, label in queries.BASE_LICENSES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert (row["n_base"], row["first_word"], row["last_word"]) == (
            len(labels_by_offset),
            *offset_bounds,
        )
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:

        @settings(
            max_examples=20,
            deadline=None,
            database=None,
            suppress_health_check=HealthCheck,
        )
        @given(st.from_regex(signature.pattern, fullmatch=True), st.just(signature))
        def assert_contains_keyword(match, rule):
            assert set(match.split(" ")) & set(rule.keywords)

        assert_contains_keyword()
