"""Test URL rules and host reputation. All URLs and labels are synthetic."""

import re

import pytest

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.queries_sql import URL_RULE_MATCHES
from sievemill.llm.url_filter import ALLOW, BLOCK, Reputation, Rule, filter_urls
from tests.llm.corpus import preserves_extra_columns, with_extra_columns
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

OUTCOME_SCHEMA = "url string, is_bad boolean"


def make_pages_df(spark, urls):
    return create_local_df(spark, [[url] for url in urls], "url string")


@pytest.fixture(scope="module")
def reputation(spark) -> Reputation:
    counts = {
        f"{subdomain}.site{i}.org": (1, 19)
        for i in range(20)
        for subdomain in ("www", "blog")
    }
    counts |= {f"h{i}.spam.co.uk": (19, 1) for i in range(5)} | {
        f"shop{i}.co.uk": (1, 39) for i in range(9)
    }
    counts |= {
        "hacked.site0.org": (200, 0),
        "unlucky.site1.org": (2, 0),
        "10.0.0.1": (30, 0),
    }
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_good) in counts.items()
        for i in range(n_bad + n_good)
    ]
    rows += [
        (None, True),
        ("no scheme", True),
        ("http://unlucky.site1.org/", None),
    ] * 50
    return Reputation.fit(
        with_extra_columns(create_local_df(spark, rows, OUTCOME_SCHEMA), "name", "host")
    )


def test_applies_longest_matching_rule_and_leaves_edge_case_urls_unmatched(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", ALLOW),
        "http://M.Example.COM/en/Ü?q=/x#y": (
            "m.example.com",
            "/en/Ü",
            "example.com/en/",
            BLOCK,
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", BLOCK),
        "http://a.net/ES/"
        + "x" * 100_000: ("a.net", "/ES/" + "x" * 100_000, None, ALLOW),
        "http://É.com?to=http://a.net/es/": ("É.com", "", None, ALLOW),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "a.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_extra_columns(
        make_pages_df(spark, [*cases, *cases]),
        "name",
        "share",
        "evidence",
        "_salt",
        "verdict",
    )
    empty_reputation = Reputation.fit(create_local_df(spark, [], OUTCOME_SCHEMA))
    verdicts_df = filter_urls(pages_df, queries.URL_RULES, empty_reputation)
    assert preserves_extra_columns(verdicts_df, "name", "share", "evidence", "_salt")
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *cases[url]) for url in cases] * 2,
    )
    assert filter_urls(make_pages_df(spark, []), [], empty_reputation).collect() == []


def test_blocks_by_host_or_domain_reputation_unless_rule_overrides(spark, reputation):
    expected_verdicts = {
        "http://hacked.site0.org/": BLOCK,
        "http://me@hacked.site0.org.:8080/": BLOCK,
        "http://new.spam.co.uk/": BLOCK,
        "http://10.0.0.1/": BLOCK,
        "http://tie.org/": BLOCK,
        "http://h1.spam.co.uk/ok/": ALLOW,
        "http://www.site0.org/": ALLOW,
        "http://unlucky.site1.org/": ALLOW,
        "http://new.co.uk/": ALLOW,
        "http://99.9.0.1/": ALLOW,
        "http://new.example/": ALLOW,
    }
    rules = [
        Rule(ALLOW, "spam.co.uk", "/ok/"),
        Rule(ALLOW, "tie.org"),
        Rule(BLOCK, "tie.org"),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, expected_verdicts), rules, reputation
    )
    assert dict(verdicts_df.select("url", "verdict").collect()) == expected_verdicts


def test_posterior_at_each_level_shrinks_towards_parent(reputation):
    bad_rate = reputation.overall_share
    levels = [
        ("suffix", "org", 242, 1002),
        ("domain", "site1.org", 4, 42),
        ("host", "unlucky.site1.org", 2, 2),
    ]
    for level, name, n_bad, n in levels:
        bad_rate = (n_bad + reputation.strengths[level] * bad_rate) / (
            n + reputation.strengths[level]
        )
        assert {
            row[0]: row.bad_share for row in reputation.posteriors[level].collect()
        }[name] == pytest.approx(bad_rate)


def test_query_matches_sql_and_uses_no_python_udfs(spark, tables):
    verdicts_df = queries.url_verdicts(spark, tables)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_matches_df, URL_RULE_MATCHES, tables)
