"""URL allowlist and blocklist filtering using Bloom filter cascades instead of a join.

A rule's key is its host concatenated with its path. A URL can only match the few keys formed from a
suffix of its host and a prefix of its path, so all lookup keys for a corpus are known in advance.
One cascade over that universe gives an exact membership test for rule keys, and a second cascade
over the rules distinguishes allow rules from block rules.

If the cascades are too large to broadcast, matching falls back to a join with the same result.
"""

import logging
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    when,
)

from dockstats.llm import texts
from dockstats.llm.cascade import (
    MAX_BYTES,
    Cascade,
    CascadeTooLargeError,
    build_cascade,
)
from dockstats.llm.groups import join_lookup_table
from dockstats.llm.sharing import share
from dockstats.sources.scratch import materialize

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if none."""
    return texts.ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if none."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(texts.sanitize_text(url), "://([^/?#]*)([^?#]*)", group)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    page_id: str = "page_id",
    url: str = "url",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule` and `verdict`.

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken
    by the longer host. Unmatched URLs get `default`. A port or username is treated as part of the
    host. Cascades larger than `max_bytes` are not broadcast, which affects performance only.

    Null URLs and URLs without `://` have an empty host and path. Rows are evaluated independently,
    including those with null or duplicate ids. Rules without a host or verdict are ignored, a null
    path is treated as empty, and a rule with conflicting verdicts resolves to block.
    """
    evaluated = _apply_rules(
        pages, rules, default, url, col(page_id).alias("page_id"), max_bytes
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Keep only the rows that `evaluate_urls` allows."""
    evaluated = _apply_rules(
        pages, rules, default, url, struct("*").alias("row"), max_bytes
    )
    return evaluated.filter(col("verdict") == ALLOW).select("row.*")


def _apply_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str,
    url: str,
    passthrough: Column,
    max_bytes: int,
) -> DataFrame:
    rules = materialize(_aggregate_rules_by_key(rules))
    parsed = pages.select(
        passthrough, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    keyed_pages = parsed.withColumn("keys", _candidate_keys(rules))
    try:
        evaluated = _match_with_cascades(keyed_pages, rules, max_bytes)
    except CascadeTooLargeError as exc:
        log.warning("joining the rules, as their cascade is too large: %s", exc)
        evaluated = _match_with_joins(keyed_pages, rules)
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    return evaluated.select(*parsed.columns, "decision.rule", verdict)


def _match_with_cascades(
    keyed_pages: DataFrame, rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Add a `decision` struct with the longest `rule` among each row's `keys` and its `verdict`."""
    rule_cascade = build_cascade(
        rules, keyed_pages.select(explode("keys").alias("key")), max_bytes
    )
    allow_cascade = build_cascade(rules.filter("NOT blocks"), rules, max_bytes)
    cascades_bc = share(keyed_pages.sparkSession, (rule_cascade, allow_cascade))

    @arrow_udf("rule string, verdict string")
    def match_rule(keys: pa.Array) -> pa.Array:
        return _match_longest_rule(keys, *cascades_bc.value)

    return keyed_pages.withColumn("decision", match_rule("keys"))


def _match_with_joins(keyed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Salted-join fallback for `_match_with_cascades`. Evaluates each distinct key list once."""
    with_join_key = keyed_pages.withColumn("case", to_json("keys"))
    distinct_keys = materialize(with_join_key.select("case", "keys").distinct())
    candidates = distinct_keys.select("case", posexplode("keys").alias("place", "key"))
    matches = join_lookup_table(
        candidates, rules.select("key", "blocks"), "key", "case"
    ).dropna(subset="blocks")
    verdict = when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict")
    precedence = struct(F.length("key"), -col("place"))
    decision = max_by(struct(col("key").alias("rule"), verdict), precedence)
    decisions = materialize(matches.groupBy("case").agg(decision.alias("decision")))
    return join_lookup_table(
        with_join_key, decisions, "case", struct("*").cast("string")
    )


def _aggregate_rules_by_key(rules: DataFrame) -> DataFrame:
    """Return one row per `key` with a `blocks` flag, host label count `labels` and `path_length`."""
    host = texts.ascii_lower(texts.sanitize_text("host"))
    path = regexp_replace(texts.sanitize_text("path"), "^(?=[^/])", "/")
    return (
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys, longest host first.

    There is one key per rule shape (host label count, path length) that the URL is long enough for.
    """
    shapes = rules.select(collect_set(struct("labels", "path_length"))).first()[0]
    shapes_sql = ", ".join(
        f"array({labels}, {length})" for labels, length in sorted(shapes, reverse=True)
    )
    return expr(f"""transform(
            filter(
                CAST(array({shapes_sql}) AS array<array<int>>),
                shape -> shape[1] <= length(path)
                    AND substring_index(host, '.', 1 - shape[0]) != host),
            shape -> substring_index(host, '.', -shape[0]) || left(path, shape[1]))""")


def _match_longest_rule(
    keys: pa.Array, rule_cascade: Cascade, allow_cascade: Cascade
) -> pa.StructArray:
    flat_keys = keys.flatten()
    match_indices = np.flatnonzero(rule_cascade.contains(flat_keys))
    matched_keys = flat_keys.take(match_indices)
    row_indices = np.repeat(np.arange(len(keys)), keys.value_lengths())[match_indices]
    longest_first = np.argsort(-pc.utf8_length(matched_keys).to_numpy(), kind="stable")
    matched_rows, first_indices = np.unique(
        row_indices[longest_first], return_index=True
    )
    rule = matched_keys.take(longest_first[first_indices])
    verdict = pc.if_else(allow_cascade.contains(rule), ALLOW, BLOCK)
    rule_indices = pc.index_in(np.arange(len(keys)), pa.array(matched_rows))
    return texts.to_struct_array(
        rule=rule.take(rule_indices), verdict=verdict.take(rule_indices)
    )
