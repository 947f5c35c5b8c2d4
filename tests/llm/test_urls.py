"""Test URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

import pytest

from tests.llm.corpus import to_multiset
from tracelake.llm.urls import apply_url_rules, create_rule_table

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "HTTP://A.B?x=/a#/b",
    "x://a.b#/a",
    "http://aa.b/a",
    "http://É.a.b:80/a",
    "http://.b./a\nb",
    "http://a/?to=http://b/a",
    "http://" + "a." * 20_000 + "b/" + "a" * 50_000,
]


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string").coalesce(3)


def create_session_with_ranges(spark, n_ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_ranges)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_verdicts_match_reference(spark, n_ranges):
    rng = random.Random(n_ranges)
    spark = create_session_with_ranges(spark, n_ranges)

    def generate_host_and_path(max_length):
        host = ".".join(
            rng.choices(["a", "b", "a-b", "aa", "ü"], k=rng.randint(1, max_length))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(90)
    ]
    urls = [
        *enumerate("https://" + "".join(generate_host_and_path(4)) for _ in range(500)),
        *[(None, url) for url in EDGE_CASE_URLS] * 2,
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/a", None)]
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "host string, path string, verdict string"
    ).coalesce(2)
    verdicts_df = apply_url_rules(
        create_pages_df(spark, urls).selectExpr(
            "*", "1 AS host", "2 AS key", "3 AS page"
        ),
        rules_df,
    )
    actual_df = verdicts_df.select(
        "page_id", "key", "page", "host", "path", "rule", "verdict"
    )
    assert to_multiset(actual_df) == to_multiset(
        (page_id, 2, 3, *reference_verdict(url, rules)) for page_id, url in urls
    )


def test_hot_url_is_spread_across_range_partitions(spark):
    spark = create_session_with_ranges(spark, 8)
    skewed_df = create_pages_df(
        spark, ((page_id, "http://hot.example.net/") for page_id in range(800))
    )
    verdicts_df = apply_url_rules(
        skewed_df, create_rule_table(spark, [("block", "NET")])
    ).selectExpr("spark_partition_id()", "verdict")
    assert (
        set(to_multiset(verdicts_df))
        == {(partition_id, "block") for partition_id in range(8)}
        and max(to_multiset(verdicts_df).values()) < 160
    )


@pytest.mark.parametrize(("bare_hosts", "n_blocked"), [(False, 1), (True, 4)])
def test_ignores_userinfo_port_and_trailing_dot_only_with_bare_hosts(
    spark, bare_hosts, n_blocked
):
    # The usernames and password are dummy values.
    hosts = [
        "a.b",
        "a.b:80",
        "www.a.b.",
        "user:p@ss@a.b.:8080",
        "a.b@c.d",
        "a.b:80@c.d",
        "a.b.c",
    ]
    pages_df = create_pages_df(
        spark, ((page_id, f"http://{host}/") for page_id, host in enumerate(hosts))
    )
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, [("block", "a.b/")]), bare_hosts=bare_hosts
    )
    assert {row.host for row in verdicts_df.collect() if row.verdict == "block"} == set(
        hosts[:n_blocked]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rule_table(spark, [])
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        create_pages_df(spark, [(1, "http://a/")]),
        create_rule_table(spark, []),
        default="block",
    )
    assert unmatched_df.first().verdict == "block"
