"""License detection with ordered signature rules, implemented in pure Spark SQL.

Each text is tokenized into words. A signature's keywords act as a prefilter: its regular expression
runs only on texts that contain at least one of them. When detections overlap, the more specific
kind of evidence takes precedence, and at equal priority the enclosing match does: "GNU Lesser
General Public License" is LGPL, and not also GPL.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from dockstats.llm.signatures import SIGNATURES, Signature
from dockstats.llm.texts import ascii_lower
from dockstats.sources.scratch import materialize

# After lowercasing A-Z, every ASCII character except a-z and 0-9 is a word separator.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect licenses, returning `doc_id`, `n_words`, `detections`, `labels` and `score` per row.

    A detection covers the zero-based word range [`start`, `end`). It includes the index of its
    `rule` in `signatures` and that rule's `label`, `kind` and `confidence`. It is `suppressed` if
    it overlaps a higher-priority detection or is contained in one of equal priority. Ties go to the
    earlier rule. `labels` holds the sorted labels of unsuppressed detections, and `score` is their
    highest confidence.

    A null or empty text has no words, no labels and a score of 0. Rows are scanned independently,
    even with null or duplicate ids.
    """
    rules = _signatures_to_literal(signatures)
    keywords = sorted({word for signature in signatures for word in signature.keywords})
    words = regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0
    )
    tokenized = docs.select(col(doc_id).alias("doc_id"), words.alias("words"))
    with_keywords = tokenized.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array_intersect("words", split(lit(" ".join(keywords)), " ")).alias("keywords"),
        concat_ws(" ", lit(""), "words").alias("plain"),
    )
    scanned = materialize(
        with_keywords.select(
            "doc_id",
            "n_words",
            _match_rules(rules).alias("matches"),
            monotonically_increasing_id().alias("row"),
        )
    )
    detections = _flag_suppressed_detections(
        _locate_matches(scanned, rules),
        {signature.priority for signature in signatures},
    )
    fields = ("start", "end", "rule", "label", "kind", "confidence", "suppressed")
    detections_by_row = detections.groupBy("row").agg(
        sort_array(collect_list(struct(*fields))).alias("detections")
    )
    all_detections = coalesce("detections", array())
    unsuppressed = F.filter(
        all_detections, lambda x: ~x["suppressed"] & x["label"].isNotNull()
    )
    return scanned.join(detections_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        all_detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score"),
    )


def _signatures_to_literal(signatures: Sequence[Signature]) -> Column:
    """Build an array literal of rules. Each pattern includes the space before its first word."""
    rules = [
        signature._asdict()
        | {"rule": index, "pattern": f" (?:{signature.pattern})(?![^ ])"}
        for index, signature in enumerate(signatures)
    ]
    schema = """array<struct<rule: int, label: string, kind: string, priority: int,
        confidence: double, keywords: array<string>, pattern: string>>"""
    return from_json(lit(json.dumps(rules)), schema)


def _match_rules(rules: Column) -> Column:
    """Return, per matching rule, the word counts of its matches and of the gaps around them."""
    normalized_text = col("plain")
    keywords = col("keywords")

    def count_words(parts: Column) -> Column:
        return transform(
            parts,
            lambda part: octet_length(part) - octet_length(replace(part, lit(" "))),
        )

    def matches_rule(rule: Column) -> Column:
        return arrays_overlap(rule["keywords"], keywords) & regexp_like(
            normalized_text, rule["pattern"]
        )

    def measure_matches(rule: Column) -> Column:
        return struct(
            rule["rule"].alias("rule"),
            count_words(split(normalized_text, rule["pattern"])).alias("gap"),
            count_words(regexp_extract_all(normalized_text, rule["pattern"], 0)).alias(
                "length"
            ),
        )

    # Also checking `plain` stops Spark from inlining it and re-concatenating the words per rule.
    is_candidate = (size(keywords) > 0) & (normalized_text != "")
    return when(is_candidate, transform(F.filter(rules, matches_rule), measure_matches))


def _locate_matches(scanned: DataFrame, rules: Column) -> DataFrame:
    """Return one row per match, with its word offsets and rule metadata."""
    matches = (
        scanned.select("row", inline("matches"))
        .select("row", "rule", posexplode(arrays_zip("gap", "length")))
        .select("row", "rule", "pos", "col.*")
        .filter(col("length").isNotNull())
        .repartition("row")
    )
    running_window = Window.partitionBy("row", "rule").orderBy("pos")
    end = F.sum(col("gap") + col("length")).over(running_window)
    rule_fields = ("label", "kind", "priority", "confidence")
    return matches.withColumn("end", end).select(
        "row",
        "rule",
        (col("end") - col("length")).alias("start"),
        "end",
        *(rules[name][col("rule")].alias(name) for name in rule_fields),
    )


def _flag_suppressed_detections(
    detections: DataFrame, priorities: set[int]
) -> DataFrame:
    """Add `suppressed` using forward and backward window scans to avoid pairwise comparisons."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    sort_keys = (start, -end, col("rule"))
    window = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy(*sort_keys)
    following = window.orderBy(*(key.desc() for key in sort_keys))
    suppressed = lit(False)
    for level in sorted(priorities):
        contained = F.max(when(priority == level, end)).over(preceding) >= end
        overlapped = (F.max(when(priority > level, end)).over(preceding) > start) | (
            F.min(when(priority > level, start)).over(following) < end
        )
        suppressed = when(
            (priority == level) & (contained | overlapped), True
        ).otherwise(suppressed)
    return detections.withColumn("suppressed", suppressed)
