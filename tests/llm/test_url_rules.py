from __future__ import annotations

import itertools
import re

import pytest

from quadmill.llm.queries import URL_RULES
from quadmill.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.support import rows, table


def judged(spark, urls, rules, **options):
    pages = table(
        spark,
        [(n, url, "extra", "extra") for n, url in urls],
        "page_id bigint, url string, host string, rule string",
    )
    return rows(apply_url_rules(pages, table(spark, rules, RULE_SCHEMA), **options))


def test_example_urls_match_expected_rules(either_session):
    cases = {
        "http://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\n1": ("org", "/fr/\n1", "org/fr/", "allow"),
        "http://É.org?/fr/": ("É.org", "", None, "allow"),
        "http://"
        + "a." * 9000
        + "net"
        + "/b" * 9000: ("a." * 9000 + "net", "/b" * 9000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(enumerate(cases))
    assert judged(either_session, urls + urls[:1], URL_RULES) == [
        (n, *cases[url]) for n, url in urls
    ]


def test_prefix_collisions_and_tied_rules_match_brute_force(spark):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=count)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/y/z"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (*host_path, "block" if n % 2 else "allow")
        for n, host_path in enumerate(host_paths[::3])
    ] + [(None, "/", "block")]

    def match_by_brute_force(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + path_prefix),
                action,
                len(rule_host),
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, action in rules[:-1]
            if re.search(rf"(^|\.){re.escape(rule_host)}$", host)
            and path.startswith(path_prefix)
        ]
        _, action, _, rule = max(matches, default=(0, "block", 0, None))
        return host, path, rule, action

    urls = [(n, f"https://{host}{path}") for n, (host, path) in enumerate(host_paths)]
    expected = [
        (n, *match_by_brute_force(*host_path)) for n, host_path in enumerate(host_paths)
    ]
    assert judged(spark, urls, rules, prefix_bytes=1, default="block") == expected


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), ([(1, "http://a.net/")], [])])
def test_empty_tables(spark, urls, rules):
    assert judged(spark, urls, rules) == [(1, "a.net", "/", None, "allow")][: len(urls)]
