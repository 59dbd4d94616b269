"""Tests for URL filtering against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.queries import url_verdicts
from shelfcast.llm.url_filter import compile_rules, drop_blocked, classify_urls
from tests.builders import settings
from tests.llm.corpora import (
    ascii_lower,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Example.COM", "/de/", "block"),
    ("b.example", "/x", "allow"),
    ("example", "/xyz", "block"),
    ("both.example", None, "allow"),
    ("both.example", "", "block"),
    ("net", "/", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("org", "/", None),
]
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    "example.net/de/": ("", "", None, "allow", None),
    "file:///net/": ("", "/net/", None, "allow", None),
    "HTTP://A.Example.NET/de/?q=/en/": (
        "a.example.net",
        "/de/",
        "net/",
        "block",
        "net/",
    ),
    "x://example.net/en/#/": (
        "example.net",
        "/en/",
        "example.net/en/",
        "allow",
        "example.net/en/",
    ),
    "x://example.net/EN/": ("example.net", "/EN/", "net/", "block", "net/"),
    "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block", "net/"),
    "x://planet/": ("planet", "/", None, "allow", None),
    "x://a.org/?to=http://a.net/": ("a.org", "/", None, "allow", None),
    "x://ÄB.net/ü\n": ("Äb.net", "/ü\n", "net/", "block", "net/"),
    "x://example.com/de": ("example.com", "/de", None, "allow", None),
    "x://b.example/xyz": ("b.example", "/xyz", "b.example/x", "allow", "b.example/x"),
    "x://both.example": ("both.example", "", "both.example", "block", "both.example"),
    "x://a.net?/": ("a.net", "", None, "block", "net/"),
    "x://u@example.com.:80/de/": (
        "u@example.com.:80",
        "/de/",
        None,
        "block",
        "example.com/de/",
    ),
}


def build_rules(spark, rules, **options):
    return compile_rules(
        table(spark, rules, "host string, path string, verdict string"), **options
    )


def build_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id bigint, url string")


@pytest.fixture(scope="module")
def rules(spark):
    return build_rules(spark, RULES)


def reference_match_rule(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{ascii_lower(host)}".endswith(f".{rule_host}")
        and path.startswith(path_prefix)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_parses_and_classifies_urls(spark, rules):
    rows = classify_urls(build_pages_df(spark, EXPECTED_VERDICTS), rules).collect()
    assert {row.url: row[2:] for row in rows} == EXPECTED_VERDICTS


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolves_prefix_collisions_with_broadcast_and_salted_joins(
    spark, broadcast_limit
):
    rng = random.Random(11)

    def random_host(min_labels):
        return (
            ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 5)))
            + ".test"
        )

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rule_rows = [
        (random_host(2), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"https://{random_host(1)}{random_path()}{rng.choice(['', '?x/', '#y'])}"
        for _ in range(2000)
    ]
    urls += [f"https://{rule_rows[0][0]}{rule_rows[0][1]}"] * 1000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        classified_df = classify_urls(
            build_pages_df(spark, urls), build_rules(spark, rule_rows, prefix_bytes=1)
        )
        rows = classified_df.orderBy("page_id").collect()
        assert ("salt" in get_physical_plan(classified_df)) == (broadcast_limit == "-1")

    assert [(row.rule, row.verdict) for row in rows] == [
        reference_match_rule(url, rule_rows) for url in urls
    ]
    assert 300 < sum(row.rule is None for row in rows) < 1700


def test_classifies_very_long_urls(spark, rules):
    urls = [
        f"x://{'a.' * 200_000}example.net/en{'/' * 200_000}",
        f"x://{'.' * 200_000}net/",
    ]
    classified_df = classify_urls(build_pages_df(spark, urls), rules).orderBy("page_id")
    assert [row.rule for row in classified_df.collect()] == ["example.net/en/", "net/"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, rules):
    rows = [(None, "x://a.org/"), (None, "x://a.org/"), (1, "x://a.net/"), (1, None)]
    existing_columns = {
        name: lit("mine") for name in ("HOST", "verdict", "section", "lot", "winner")
    }
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string")
    ).withColumns(existing_columns)

    classified_df = classify_urls(pages_df, rules)
    assert sorted(row.verdict for row in classified_df.collect()) == ["allow"] * 3 + [
        "block"
    ]
    assert len(classified_df.columns) == len(pages_df.columns) + 3
    allowed_df = drop_blocked(pages_df, rules)
    assert allowed_df.schema == pages_df.schema
    assert [row.verdict for row in allowed_df.collect()] == ["mine"] * 3
    assert drop_blocked(pages_df.drop("page_id"), rules, default="block").isEmpty()


def test_handles_empty_pages_and_empty_rules(spark, rules):
    assert classify_urls(build_pages_df(spark, []), rules).collect() == []
    (row,) = classify_urls(
        build_pages_df(spark, ["x://a.net/"]), build_rules(spark, [])
    ).collect()
    assert row[2:] == ("a.net", "/", None, "allow", None)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="'deny'"):
        build_rules(spark, [("net", "/", "deny")])


def test_query_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_physical_plan(url_verdicts(spark, sample_dir))
    assert not re.search("html|hashpartitioning|Python", plan)
