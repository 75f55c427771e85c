import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from dockstats.llm import quality, queries
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    stored,
    table,
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def generate_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_quality_metrics_match_reference(spark, sample_dir, tmp_path):
    rng = Random(1)
    phrase = generate_distinct_words(15, "r")
    texts = [
        *(doc["text"] for doc in stored(sample_dir, "documents")),
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        *(generate_distinct_words(count) for count in (19, 20)),
        *(f"{phrase} {generate_distinct_words(count)}\t{phrase}" for count in (69, 70)),
        "a\n\n \na\na \na\r\n \n<#>\n<#>",
        *(" ".join(rng.choices("ab", k=60)) for _ in range(20)),
        f"{phrase} {generate_text(rng, 200_000)} {phrase}",
    ]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(queries.document_quality(spark, str(tmp_path)))
    for row, text in zip(actual, texts, strict=True):
        assert (
            *map(row.get, quality.QUALITY_METRICS),
            row["base_failed"],
        ) == reference_quality_metrics(text)
        assert not (row["kept"] and row["base_failed"])

    confusion_matrix = Counter(
        (label["quality"], actual[label["doc_id"]]["kept"])
        for label in stored(sample_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_additional_rules_pass_at_threshold_and_fail_above_it():
    def pad_text(prefix: str, num_words: int) -> str:
        return f"{prefix} {generate_distinct_words(num_words - len(prefix.split()))}"

    cases = {
        "symbols": lambda excess: pad_text("#" * (10 + excess), 20),
        "repeated_lines": lambda excess: "a b c\n" * (3 + excess)
        + generate_distinct_words(40),
        "keyword_list": lambda excess: pad_text(
            " | ".join(map(str, range(7 + excess))), 20
        ),
        "shouting": lambda excess: pad_text(
            generate_distinct_words(10 + excess, "ÉH"), 20
        ),
        "stutter": lambda excess: pad_text("so " * (7 + excess), 20),
        "long_words": lambda excess: pad_text("x" * (353 + excess), 20),
    }
    docs = documents(
        enumerate(
            make_text(excess) for make_text in cases.values() for excess in (0, 1)
        )
    )
    failures = [
        row["failures"]
        for row in collect_sorted_rows(quality.evaluate_quality(docs, "source"))
    ]
    assert failures == [expected for rule in cases for expected in ([], [rule])]


def test_high_failure_rate_drops_valid_pages_unless_host_is_small(spark):
    host_counts = {f"fair{n}": (n % 7, 30) for n in range(40)}
    host_counts |= {"bad": (180, 200), "small": (2, 3), None: (50, 51), "": (50, 51)}
    docs = documents(
        (
            7 if n % 2 else None,
            "short" if n < num_failed else generate_distinct_words(30),
            None,
            host,
        )
        for host, (num_failed, num_docs) in host_counts.items()
        for n in range(num_docs)
    )
    with settings_applied(spark, NO_BROADCAST_CONF):
        valid_df = quality.evaluate_quality(docs, "source").filter("size(failures) = 0")
        outcome_counts = Counter(values(valid_df, "kept", "isnull(host_failure_rate)"))
    baseline_valid_count = sum(30 - n % 7 for n in range(40))
    assert outcome_counts == {
        (True, False): baseline_valid_count + 1,
        (False, False): 20,
        (True, True): 2,
    }


def test_recovers_beta_prior_from_hosts_of_varying_size():
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 40, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        "documents long, failed long", zip(doc_counts.tolist(), failure_counts.tolist())
    )
    assert quality.estimate_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows():
    assert quality.evaluate_quality(documents([]), "source").isEmpty()
