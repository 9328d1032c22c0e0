"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from showtally.llm.host_reputation import (
    UrlRule,
    beta_lower_bound,
    fit_reputation,
    classify_urls,
    parse_host,
)
from showtally.llm.queries import URL_RULES
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_executed_plan, tuples

OUTCOMES = "url string, bad boolean"
PAGES = "page_id bigint, url string"


def make_host_outcomes(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [(f"https://{host}/{n}", n < num_bad) for n in range(num_bad + num_good)]


@pytest.fixture(scope="module")
def uninformed(spark):
    return fit_reputation(
        make_df(spark, OUTCOMES, [(None, True), ("http://a.test/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, uninformed):
    cases = {
        "X://W.Example.ORG/es/1?a=/b#c": (
            "w.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\n://x": ("É.com", "/de/\n://x", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://com/fr/"
        + "x" * 10**6: ("com", "/fr/" + "x" * 10**6, "com/fr/", "allow"),
    }
    pages = make_df(spark, PAGES, [*enumerate(cases)] * 2)
    classified = classify_urls(
        with_conflicting_columns(pages, "host", "name", "rule"), uninformed, URL_RULES
    )
    actual = tuples(classified, "page_id", "host", "path", "rule", "verdict")
    assert actual == sorted(
        [(n, *expected) for n, expected in enumerate(cases.values())] * 2
    )
    assert "Python" not in get_executed_plan(classified)


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, uninformed):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    pages = make_df(spark, PAGES, [(None, "http://a.test/")])
    assert tuples(classify_urls(pages, uninformed, rules), "verdict") == [("block",)]
    assert classify_urls(make_df(spark, PAGES, []), uninformed).isEmpty()


def test_parse_host_extracts_registered_domain_and_suffix(spark):
    cases = {
        "a.b.example.com": ("a.b.example.com", "example.com", "com"),
        "me@www.example.co.uk.:8080": ("www.example.co.uk", "example.co.uk", "co.uk"),
        "192.0.2.7": ("192.0.2.7", "192.0.2.7", ""),
        "localhost": ("localhost", "localhost", "localhost"),
    }
    hosts = make_df(spark, "name string", [(name,) for name in cases])
    assert dict(tuples(hosts.select("name", parse_host(F.col("name"))))) == cases


def get_host_verdicts(spark, extra_outcomes: list[tuple], *hosts: str) -> list:
    """Classify ``hosts`` after fitting on a bad domain, a good domain and ``extra_outcomes``."""
    rows = [
        row
        for n in range(30)
        for row in make_host_outcomes(f"h{n}.spam.test", 18 + n % 3, 2)
    ]
    rows += [
        row
        for n in range(30)
        for row in make_host_outcomes(f"h{n}.fine.test", n % 3, 20)
    ]
    reputation = fit_reputation(make_df(spark, OUTCOMES, rows + extra_outcomes))
    pages = make_df(
        spark, PAGES, [(n, f"http://{host}/") for n, host in enumerate(hosts)]
    )
    return sorted(classify_urls(pages, reputation).collect())


def test_low_volume_hosts_shrink_to_prior_of_homogeneous_domain(spark):
    extra_outcomes = make_host_outcomes("unlucky.fine.test", 2, 0) + make_host_outcomes(
        "lucky.spam.test", 0, 2
    )
    expected = {
        "unlucky.fine.test": "allow",
        "new.fine.test": "allow",
        "lucky.spam.test": "block",
        "new.spam.test": "block",
        "new.other.test": "allow",
        "new.example": "allow",
    }
    assert {
        row.host: row.verdict
        for row in get_host_verdicts(spark, extra_outcomes, *expected)
    } == expected


def test_high_volume_hosts_override_domain_prior_without_skewing_it(spark):
    extra_outcomes = make_host_outcomes(
        "rogue.fine.test", 3000, 100
    ) + make_host_outcomes("honest.spam.test", 2, 200)
    hosts = ("rogue.fine.test", "honest.spam.test", "new.fine.test")
    bad_host, good_host, unseen_host = get_host_verdicts(spark, extra_outcomes, *hosts)
    assert (bad_host.verdict, good_host.verdict) == (
        "block",
        "allow",
    ) and unseen_host.bad_share < 0.2


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(20, rng.beta(3, 7, size=1500))
    outcomes_by_host = (
        make_host_outcomes(f"h{n}.a.test", bad, 20 - bad)
        for n, bad in enumerate(bad_counts.tolist())
    )
    reputation = fit_reputation(
        make_df(
            spark, OUTCOMES, [row for outcomes in outcomes_by_host for row in outcomes]
        )
    )
    assert reputation.strengths["host"] == pytest.approx(10, rel=0.2)


@pytest.mark.parametrize(("bad", "good"), [(8, 2), (15, 15), (200, 40)])
def test_lower_bound_approximates_beta_quantile(spark, bad, good):
    bound = beta_lower_bound(F.lit(bad / (bad + good)), F.lit(bad + good), 0.95)
    quantile = np.quantile(np.random.default_rng(0).beta(bad, good, 200_000), 0.05)
    assert spark.range(1).select(bound).first()[0] == pytest.approx(quantile, abs=0.035)
