"""Tests for URL filtering. All URLs are synthetic."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from dockstats.llm import urls
from dockstats.llm.cascade import MAX_BYTES, CascadeTooLargeError, build_cascade
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import NO_BROADCAST_CONF, table
from tests.plans import get_physical_plan

RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "a.test", "/xy"),
    ("allow", "b.a.test", "/"),
    ("block", "spam.test", None),
    *[("allow", "both.test", "/"), ("block", "both.test", "/")],
    *[("block", None, "/"), (None, "test", "/")],
]


def pages(rows):
    return table("page_id long, url string", rows)


def test_applies_longest_matching_rule_without_join(spark):
    long_path = "/en/" + "x" * 1_000_000
    cases = {
        "http://M.Example.NET/en/a?b/#c": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        f"x://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://net?u=http://a.net/": ("net", "", None, "allow"),
        "http://Éa.net:80/": ("Éa.net:80", "/", None, "allow"),
        "http://a.test/xyz": ("a.test", "/xyz", "a.test/xy", "block"),
        "http://b.a.test/xyz": ("b.a.test", "/xyz", "b.a.test/", "allow"),
        "http://spam.test": ("spam.test", "", "spam.test", "block"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        **dict.fromkeys([None, "", "example.net/", "://"], ("", "", None, "allow")),
    }
    pages_df = pages(enumerate(cases))
    rules_df = urls.create_rule_table(spark, RULES)
    result_df = urls.evaluate_urls(pages_df, rules_df)
    assert [row[1:] for row in values(result_df, *result_df.columns)] == list(
        cases.values()
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)

    with settings_applied(spark, NO_BROADCAST_CONF):
        joined_df = urls.evaluate_urls(pages_df, rules_df, max_bytes=0)
        assert values(joined_df, *joined_df.columns) == values(
            result_df, *result_df.columns
        )
        assert "Join" in get_physical_plan(
            joined_df
        ) and "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 0])
def test_large_rule_set_matches_brute_force(spark, max_bytes):
    random = Random(3)
    hosts = [
        ".".join(labels) for n in (1, 2, 3, 4) for labels in product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(letters) for n in range(5) for letters in product("x/", repeat=n)
    ]
    host_paths = list(product(hosts, paths))
    rules = [
        (random.choice([urls.ALLOW, urls.BLOCK]), *host_path)
        for host_path in random.sample(host_paths, 300)
    ]
    inputs = host_paths + [rules[0][1:]] * 2_000

    def match_brute_force(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, urls.ALLOW)

    pages_df = pages(
        (page_id, f"x://{host}{path}") for page_id, (host, path) in enumerate(inputs)
    )
    with settings_applied(spark, NO_BROADCAST_CONF):
        result_df = urls.evaluate_urls(
            pages_df, urls.create_rule_table(spark, rules), max_bytes=max_bytes
        )
        actual = values(result_df, "page_id", "rule", "verdict")
    assert actual == [
        (page_id, *match_brute_force(*host_path))
        for page_id, host_path in enumerate(inputs)
    ]


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 0])
def test_drop_blocked_preserves_rows_with_null_and_duplicate_ids(spark, max_bytes):
    pages_df = pages(
        [(1, "x://a.org/"), (1, "x://a.org/"), (None, "x://a.org/"), (2, "x://a.net/")]
    )
    rules_df = urls.create_rule_table(spark, [("allow", "org", "")])
    allowed_df = urls.drop_blocked(pages_df, rules_df, urls.BLOCK, max_bytes=max_bytes)
    assert allowed_df.columns == pages_df.columns
    assert values(allowed_df, "page_id", "host") == [
        (1, "host"),
        (1, "host"),
        (None, "host"),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert urls.evaluate_urls(
        pages([]), urls.create_rule_table(spark, RULES[:1])
    ).isEmpty()
    result_df = urls.evaluate_urls(
        pages([(1, "x://a.net/")]), urls.create_rule_table(spark, [])
    )
    assert values(result_df, "rule", "verdict") == [(None, "allow")]


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    def make_keys(*range_args):
        return spark.range(*range_args, numPartitions=2).selectExpr(
            "'key ' || id AS key"
        )

    cascade = build_cascade(make_keys(0, 40_000, 7), make_keys(0, 30_000, 1))
    is_member = cascade.contains(pa.array([f"key {n}" for n in range(30_000)]))
    assert is_member.nonzero()[0].tolist() == list(range(0, 30_000, 7))
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 40_000 / 7
    with pytest.raises(CascadeTooLargeError, match="100 are left"):
        build_cascade(make_keys(0, 1_000, 1), make_keys(0, 10, 1), max_bytes=100)
