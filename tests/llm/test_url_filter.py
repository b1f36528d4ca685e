"""Tests for URL rule matching and precedence. All hosts are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan, add_conflicting_columns
from tests.support import create_df
from tonevol.llm import url_filter
from tonevol.llm.url_filter import MAX_BROADCAST_BYTES, judge_urls

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/es/", "block"),
    ("shop.test", "/es/help", "allow"),
    ("shop.test", "/en/1", "block"),
    ("spam.invalid", None, "block"),
    ("tie.test", "/a", "allow"),
    ("tie.test", "/a", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("shop.test", "/es/x", None),
]
CASES = {
    "https://shop.test/es/x": ("shop.test", "/es/x", "shop.test/es/", "block"),
    "http://A.B.SHOP.test/es/helpdesk?q=/": (
        "a.b.shop.test",
        "/es/helpdesk",
        "shop.test/es/help",
        "allow",
    ),
    "http://shop.test/en/123#top": ("shop.test", "/en/123", "shop.test/en/1", "block"),
    "http://shop.test/ES/": ("shop.test", "/ES/", "test/", "allow"),
    "http://workshop.test/es/": ("workshop.test", "/es/", "test/", "allow"),
    "http://shop.test.invalid/es/": ("shop.test.invalid", "/es/", None, "allow"),
    "http://shop.test?next=http://x/es/": ("shop.test", "", None, "allow"),
    "http://É.spam.invalid": ("É.spam.invalid", "", "spam.invalid", "block"),
    "http://tie.test/a"
    + "/b" * 50_000: ("tie.test", "/a" + "/b" * 50_000, "tie.test/a", "block"),
    "shop.test/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def apply_url_rules(spark, rows, rules=RULES, **options):
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )
    return judge_urls(
        pages_df,
        create_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, max_broadcast_bytes):
    result_df = apply_url_rules(
        spark, enumerate(CASES), max_broadcast_bytes=max_broadcast_bytes
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(CASES.values())
    assert not any(
        slow_operator in get_physical_plan(result_df)
        for slow_operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_verdicts_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(depth + 1)))

    def brute_force_match(host, path):
        matches = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matches, default=(0, "allow", None))[:0:-1]

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [generate_host_and_path(5) for _ in range(1_000)]
    result_df = apply_url_rules(
        spark,
        enumerate(f"https://{host.upper()}{path}?q=/x" for host, path in urls),
        rules,
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        brute_force_match(*url) for url in urls
    ]


def test_generates_lookup_digests_only_for_applicable_rule_shapes(spark):
    urls_df = create_df(spark, [("a.test", "/ab")], "host string, path string")
    rule_shapes = [
        [num_labels, path_length]
        for num_labels in range(1, 7)
        for path_length in range(9)
    ]
    digests_df = url_filter._generate_lookup_digests(urls_df, rule_shapes)
    assert digests_df.count() == digests_df.distinct().count() == 2 * 4


def test_short_hash_collisions_do_not_affect_verdicts(spark, monkeypatch):
    monkeypatch.setattr(
        url_filter, "_short_hash", lambda: F.length("digest").alias("short_hash")
    )
    assert [
        row[1:] for row in sorted(apply_url_rules(spark, enumerate(CASES)).collect())
    ] == list(CASES.values())


def test_handles_duplicate_rows_null_ids_and_empty_rules(spark):
    rows = [
        (1, "a://spam.invalid/"),
        (1, "a://spam.invalid/"),
        (1, "a://b.test/"),
        (None, "a://spam.invalid"),
    ]
    assert sorted(row.verdict for row in apply_url_rules(spark, rows).collect()) == [
        "allow",
        "block",
        "block",
        "block",
    ]
    assert [
        row.verdict
        for row in apply_url_rules(spark, rows, [], default="block").collect()
    ] == ["block"] * 4
