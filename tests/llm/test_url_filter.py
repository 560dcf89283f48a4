"""Test URL rule matching, and check link scores against dense power iteration."""

import random

import numpy as np
import pytest

from tallyshed.llm.link_trust import propagate_trust
from tallyshed.llm.recipe import build_url_rules
from tallyshed.llm.url_filter import extract_host_links, classify_urls
from tests.compare import assert_rows_equal, get_max_partition_fraction
from tests.llm.corpus import with_conflicting_columns

LINKS_SCHEMA = "host string, target string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, frame):
    cases = [
        (
            "https://A.Example.ORG/es/1?x=/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#a",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://bare.org?/es/", "bare.org", "", None, "allow"),
        ("http://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("ftp://Ü.com:80/de/\n", "Ü.com:80", "/de/\n", None, "allow"),
        (
            "x://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        frame([case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(
        pages_df, build_url_rules(spark), frame([], LINKS_SCHEMA), steps=1
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_hosts_without_a_rule_are_classified_by_links(frame):
    html_by_host = {
        "good": '<a href="https://friend/x"><A class=x HREF=//Paper/><a href="/relative">',
        "friend": "<a href='http://good/'>",
        "paper": '<a href="http://friend"><a href="http://feeder">',
        "farm": '<a href="http://bad/"><a href="http://good/">',
        "feeder": '<a href="http://farm/">',
        "bad": '<a href="http://victim/">',
        "victim": '<a data-href="http://bad/">',
        "island": None,
    }
    rows = [(f"http://{host}/", html) for host, html in html_by_host.items()]
    pages_df = frame(
        rows + [(None, '<a href="http://bad/">')], "url string, html string"
    )
    rules = [("allow", "good", "/"), ("block", "BAD", None)]
    rules += [("block", None, "/"), (None, "farm", "")]
    classified_df = classify_urls(
        pages_df, frame(rules, RULES_SCHEMA), extract_host_links(pages_df), steps=4
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "rule")
    assert_rows_equal(blocked_df, [("bad", "bad"), ("farm", None), ("feeder", None)])


def test_one_blocked_path_does_not_make_an_allowed_host_a_blocked_seed(spark, frame):
    urls = [f"http://a.com/{path}" for path in ("fr/1", "fr/2", "de/1", "en/1")]
    urls += [f"http://b.com/{path}" for path in ("de/1", "en/1")]
    pages_df = frame([(url,) for url in urls], "url string")
    unmatched_df = classify_urls(
        pages_df, build_url_rules(spark), frame([], LINKS_SCHEMA), steps=0
    ).filter("rule IS NULL")
    assert_rows_equal(
        unmatched_df.select("host", "verdict"), [("a.com", "allow"), ("b.com", "block")]
    )


def test_scores_match_personalised_pagerank_in_both_directions(frame, no_broadcasts):
    rng, num_hosts = random.Random(5), 300
    links = [
        (rng.randrange(num_hosts - 50), rng.randrange(num_hosts)) for _ in range(700)
    ]
    links += [(0, host) for host in range(num_hosts)] + [
        (host, 1) for host in range(num_hosts - 50)
    ]
    seeds = np.zeros((num_hosts, 2))
    seeds[[0, 7], 0], seeds[[1, 9], 1] = (1, 3), (2, 2)

    def compute_pagerank(edges, restart):
        matrix = np.zeros((num_hosts, num_hosts))
        matrix[tuple(zip(*edges))] = 1
        np.fill_diagonal(matrix, 0)
        matrix[matrix.sum(axis=1) == 0] = rank = restart = restart / restart.sum()
        for _ in range(200):
            rank = 0.7 * restart + 0.3 * rank @ (
                matrix / matrix.sum(axis=1, keepdims=True)
            )
        return rank

    link_rows = [(str(host), str(target)) for host, target in links * 2] + [
        (None, "1"),
        ("1", None),
    ]
    seed_rows = [(str(host), *map(float, row)) for host, row in enumerate(seeds)]
    seed_rows.append((None, 1.0, None))
    seeds_df = frame(seed_rows, "host string, trusted double, blocked double")
    rows = propagate_trust(
        frame(link_rows, LINKS_SCHEMA), seeds_df, damping=0.3, steps=10
    ).collect()
    scores = (
        np.array([row[1:] for row in sorted(rows, key=lambda row: int(row.host))])
        / num_hosts
    )
    assert scores[:, 0] == pytest.approx(compute_pagerank(links, seeds[:, 0]), abs=1e-5)
    reversed_links = [link[::-1] for link in links]
    assert scores[:, 1] == pytest.approx(
        compute_pagerank(reversed_links, seeds[:, 1]), abs=1e-5
    )


def test_tied_rules_block_and_empty_inputs_are_handled(frame):
    tied_rules_df = frame([("allow", "a", "/"), ("block", "a", "/")], RULES_SCHEMA)
    pages_df = frame([("http://a/",)], "url string")
    empty_links_df = frame([], LINKS_SCHEMA)
    assert (
        classify_urls(pages_df, tied_rules_df, empty_links_df, steps=0).first().verdict
        == "block"
    )
    assert (
        classify_urls(pages_df, frame([], RULES_SCHEMA), empty_links_df, steps=0)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(
        pages_df.limit(0), tied_rules_df, empty_links_df, steps=1
    ).isEmpty()


def test_skewed_host_with_map_column_is_spread_across_partitions(
    spark, frame, no_broadcasts
):
    pages_df = spark.range(30_000).selectExpr(
        "'http://a.org/' || id AS url", "map(1, 2) AS extra"
    )
    classified_df = classify_urls(
        pages_df, build_url_rules(spark), frame([], LINKS_SCHEMA), steps=0
    )
    assert get_max_partition_fraction(classified_df.filter("rule = 'org/'")) < 0.35
