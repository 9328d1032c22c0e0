"""Rule-based URL filtering that falls back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model of the share of bad pages. A host's prior is
centred on its registered domain, a domain's on its suffix, and a suffix's on the overall share. The
prior strength at each level is estimated from labelled pages. Only DataFrame operations are used.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.text import bind
from showtally.operators.joins import join_lookup
from showtally.workspace import materialize

# Common multi-label public suffixes. Pass the full Public Suffix List for complete coverage.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("host", "domain", "suffix")

# Prior strength as a pseudo-count of pages: minimum, maximum, and default when data is too sparse.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 20.0
_FULL_WEIGHT_PAGES = 50


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors for the share of bad pages.

    ``tables`` maps each level (host, domain, suffix) to a DataFrame with the name and a struct of
    the posterior ``mean`` and ``weight`` in pages. ``strengths`` holds each level's prior strength.
    """

    tables: dict[str, DataFrame]
    strengths: dict[str, float]
    overall: float
    suffixes: Collection[str]


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def parse_host(host: Column, suffixes: Collection[str] = COMPOUND_SUFFIXES) -> Column:
    """Parse a host into a struct of ``host``, registered ``domain`` and public ``suffix``.

    User info, port and trailing dot are stripped. An IP address is its own domain, and all IP
    addresses share the empty suffix.
    """
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)

    def parse_levels(name: Column) -> Column:
        def split_at(num_labels: int) -> Column:
            domain, suffix = (
                F.substring_index(name, ".", -n) for n in (num_labels + 1, num_labels)
            )
            return F.struct(
                name.alias("host"), domain.alias("domain"), suffix.alias("suffix")
            )

        ip_struct = F.struct(
            name.alias("host"), name.alias("domain"), F.lit("").alias("suffix")
        )
        parsed = F.when(name.rlike(r"^(\[.*|[0-9.]+)$"), ip_struct)
        for num_labels in range(max_labels, 1, -1):
            candidate_suffix = F.substring_index(name, ".", -num_labels)
            parsed = parsed.when(candidate_suffix.isin(*suffixes), split_at(num_labels))
        return parsed.otherwise(split_at(1))

    return bind(
        F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", ""),
        parse_levels,
    )


def fit_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Reputation:
    """Fit the model on the rows of ``outcomes`` with a host in ``url`` and a non-null ``bad`` flag.

    When counts are rolled up, each host's contribution to its domain is limited to about the prior
    strength, so one large host cannot skew its siblings. Duplicate rows are all counted. With no
    outcomes, every host gets the uninformative share of 0.5.
    """
    pages = (
        outcomes.select(extract_host("url").alias("name"), "bad")
        .dropna()
        .where("name != ''")
    )
    counts = pages.groupBy("name").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")
    )
    sites = counts.select(
        F.inline(F.array(parse_host(F.col("name"), suffixes))), "pages", "bad"
    )
    sites = sites.withColumn("everything", F.lit(""))

    keys = [*_LEVELS, "everything"]
    level_counts = {}
    strengths = {}
    for i, (level, parent) in enumerate(pairwise(keys)):
        agg_exprs = [
            F.sum(name).cast("double").alias(name) for name in ("pages", "bad")
        ]
        level_counts[level] = materialize(sites.groupBy(*keys[i:]).agg(*agg_exprs))
        strength = strengths[level] = _estimate_prior_strength(
            level_counts[level], parent
        )
        discount = (strength + 1) / (strength + F.col("pages"))
        sites = level_counts[level].withColumns(
            {c: F.col(c) * discount for c in ("pages", "bad")}
        )
    total_pages, bad_pages = sites.agg(F.sum("pages"), F.sum("bad")).first()
    overall_share = ((bad_pages or 0) + 0.5) / ((total_pages or 0) + 1)

    tables = {}
    for parent, level in pairwise(reversed(keys)):
        df = level_counts[level]
        prior = F.lit(overall_share)
        if parent in tables:
            df = join_lookup(df, tables[parent], parent)
            prior = F.col(f"{parent}_share.mean")
        weight = F.col("pages") + strengths[level]
        mean = (F.col("bad") + strengths[level] * prior) / weight
        tables[level] = df.select(
            level, _beta_struct(mean, weight).alias(f"{level}_share")
        )
    return Reputation(tables, strengths, overall_share, suffixes)


def _beta_struct(mean: Column, weight: Column) -> Column:
    return F.struct(mean.alias("mean"), weight.alias("weight"))


def _estimate_prior_strength(child_counts: DataFrame, parent_col: str) -> float:
    """Estimate prior strength from overdispersion among siblings (Kleinman's moment estimator).

    Weights are capped at ``_FULL_WEIGHT_PAGES`` so that no large child dominates the estimate.
    """
    weight = F.least("pages", F.lit(_FULL_WEIGHT_PAGES))
    share = F.col("bad") / F.col("pages")
    total = F.sum(weight)
    mean = F.sum(weight * share) / total

    def expected_sum_squares(factor: Column) -> Column:
        return (
            mean
            * (1 - mean)
            * (F.sum(weight * factor) - F.sum(weight**2 * factor) / total)
        )

    sum_squares = F.sum(weight * share**2) - total * mean**2
    sampling_factor = 1 / F.col("pages")
    parent_stats = child_counts.groupBy(parent_col).agg(
        (sum_squares - expected_sum_squares(sampling_factor)).alias("excess"),
        expected_sum_squares(1 - sampling_factor).alias("scale"),
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if (scale or 0) < 1:
        return _DEFAULT_PRIOR
    correlation = max(excess / scale, 1 / (_STRONGEST_PRIOR + 1))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)


def beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound with the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(mean * (1 - mean) * weight + z * z / 4)
    return (mean * weight + z * z / 2 - margin) / (weight + z * z)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per row.

    The longest matching rule applies, with ties broken by the longer host and then in favour of
    blocking. If no rule matches, a page is blocked when ``bad_share_bound``, the lower confidence
    bound on the host's share of bad pages, exceeds ``max_bad_share``. A host with no labelled pages
    falls back to the ``bad_share`` of its domain, then of its suffix, with higher uncertainty.

    A URL that is null or lacks ``://`` has an empty host and path and is treated as an unknown
    host. Duplicate rows and null ids are classified like any other row, extra columns are ignored,
    and empty input produces an empty result.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("name"), extract_path("url").alias("path")
    )
    names = urls.select("name").distinct()
    hosts = names.select(
        "name", F.inline(F.array(parse_host(F.col("name"), reputation.suffixes)))
    )
    hosts = materialize(hosts).withColumn(
        "share", _beta_struct(F.lit(reputation.overall), F.lit(_WEAKEST_PRIOR))
    )
    for level in reversed(_LEVELS):
        # Add the variance of the parent's estimate to the variance among its children.
        weight = 1 / (1 / F.col("share.weight") + 1 / reputation.strengths[level])
        share = F.coalesce(f"{level}_share", _beta_struct(F.col("share.mean"), weight))
        hosts = join_lookup(hosts, reputation.tables[level], level, "left").withColumn(
            "share", share
        )
    bound = beta_lower_bound(F.col("share.mean"), F.col("share.weight"), confidence)
    hosts = hosts.select(
        "name", F.col("share.mean").alias("bad_share"), bound.alias("bound")
    )

    scored_urls = join_lookup(urls, hosts, "name").withColumn("fit", _match_rule(rules))
    reputation_verdict = F.when(F.col("bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return scored_urls.select(
        "page_id",
        F.col("name").alias("host"),
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        F.col("bound").alias("bad_share_bound"),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    def build_match_expr(rule: UrlRule) -> Column:
        host = rule.host.lower()
        host_matches = (F.col("name") == host) | F.col("name").endswith(f".{host}")
        fields = F.lit(host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(build_match_expr, sorted(rules, key=precedence, reverse=True)), no_match
    )
