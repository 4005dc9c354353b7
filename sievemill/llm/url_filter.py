"""URL filtering that applies static allow/block rules first, then falls back to host reputation.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's prior is centred on
its suffix, and the suffix's on all labelled pages. The shrinkage strength at each level is estimated from the data by
the method of moments. A page is blocked on reputation only if the lower bound of its host's posterior exceeds the
threshold, so a few noisy labels do not block a host, while an unseen host on a consistently bad domain is blocked
immediately.

All logic uses native DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from sievemill.llm.columns import stash_columns, alias_columns, restore_columns
from sievemill.llm.storage import stored
from sievemill.llm.text import lower_ascii
from sievemill.operators.lookup import join_dimension

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. Pass the full Public Suffix List for exact registered domains.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "host")
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
# Prior strength as a pseudo-count of pages: its bounds, and the default when there are too few labels to estimate it.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Reputation:
    """Posterior mean (`bad_share`) and weight (`evidence`) for every labelled suffix, domain and host."""

    overall_share: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]
    suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
    ) -> "Reputation":
        """Fit the model on `url` and boolean `is_bad`. Every row is counted unless its host or label is missing."""
        pages = outcomes.select(
            parse_url_parts(col("url"))["host"].alias("name"),
            col("is_bad").cast("boolean"),
        )
        pages = pages.filter((col("name") != "") & col("is_bad").isNotNull())
        pages_by_host = pages.groupBy(
            *alias_columns(_parse_host_hierarchy(col("name"), suffixes))
        )
        counts = stored(
            pages_by_host.agg(count("*").alias("n"), count_if("is_bad").alias("n_bad")),
            "host-outcomes",
        )

        n, n_bad = counts.agg(F.sum("n"), F.sum("n_bad")).first()
        overall_share = ((n_bad or 0) + 0.5) / ((n or 0) + 1)
        counts = counts.withColumn("prior", lit(overall_share))
        strengths = {}
        posteriors = {}
        for level in _LEVELS:
            group_counts = counts.groupBy(level, "prior").agg(
                F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
            )
            strengths[level] = _estimate_prior_strength(group_counts)
            evidence = col("n") + strengths[level]
            posterior_mean = (col("n_bad") + strengths[level] * col("prior")) / evidence
            posterior = group_counts.select(
                level, posterior_mean.alias("bad_share"), evidence.alias("evidence")
            )
            posteriors[level] = stored(posterior, f"{level}-reputation")
            priors = posteriors[level].select(level, col("bad_share").alias("prior"))
            counts = counts.drop("prior").join(priors, level)
        return cls(overall_share, strengths, posteriors, suffixes)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `bad_share` and `evidence` by joining on `host`, salting skewed hosts by `url`.

        An unlabelled host, domain or suffix falls back to the prior from its parent level.
        """
        hosts = df.select(col("host").alias("name")).distinct()
        hosts = hosts.withColumns(_parse_host_hierarchy(col("name"), self.suffixes))
        hosts = hosts.withColumns(
            {"share": lit(self.overall_share), "weight": lit(_MIN_STRENGTH)}
        )
        for level in _LEVELS:
            # An unseen child's uncertainty combines its parent's uncertainty with the variance among its siblings.
            inherited_weight = 1 / (1 / col("weight") + 1 / self.strengths[level])
            score_columns = {
                "share": coalesce("bad_share", "share"),
                "weight": coalesce("evidence", inherited_weight),
            }
            hosts = (
                hosts.join(self.posteriors[level], level, "left")
                .withColumns(score_columns)
                .drop("bad_share", "evidence")
            )
        host_scores = stored(hosts.select("name", "share", "weight"), "host-scores")

        pages = stash_columns(df, name=col("host"), salt_source=col("url"))
        scored_pages = join_dimension(pages, host_scores, "name", row_id="salt_source")
        return restore_columns(
            scored_pages, bad_share=col("share"), evidence=col("weight")
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    reputation: Reputation,
    max_bad_share: float = 0.5,
    z: float = 1.645,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` to each row, based on its `url`.

    The longest matching rule determines the verdict, and block rules win ties. If no rule matches, a page is blocked
    when the lower bound, `z` standard deviations below the posterior mean, exceeds `max_bad_share`. A URL that is null
    or lacks `://` gets an empty host and path, matches no rule and is scored as an unseen host.
    """
    parsed_pages = stash_columns(pages, url=col("url"), **parse_url_parts(col("url")))
    host = col("host")
    path = col("path")
    bad_share = col("bad_share")
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_matches = (
        when(rule.fits(host, path), lit([rule.host + rule.path, rule.verdict]))
        for rule in rules_by_priority
    )
    rule = coalesce(*rule_matches, lit(None).cast("array<string>"))

    lower_bound = greatest(
        lit(0.0),
        bad_share - z * sqrt(bad_share * (1 - bad_share) / (col("evidence") + 1)),
    )
    verdict = coalesce(
        rule[1], when(lower_bound > max_bad_share, BLOCK).otherwise(ALLOW)
    )
    scored_pages = reputation.attach(parsed_pages)
    return restore_columns(
        scored_pages,
        host=host,
        path=path,
        rule=rule[0],
        verdict=verdict,
        bad_share=bad_share,
        bad_share_bound=lower_bound,
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` (from the first `://` to `/`, `?` or `#`) and `path` (up to `?` or `#`)."""
    host, path = (
        regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def _parse_host_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the public suffix, registered domain and hostname, stripping user info, port and trailing dot.

    For an IP address, all three are the address itself.
    """
    hostname = regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    n_suffix_labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = substring_index(hostname, ".", -n_labels).isin(*suffixes)
        n_suffix_labels = when(is_public_suffix, n_labels).otherwise(n_suffix_labels)

    def extract_last_labels(n_labels: Column) -> Column:
        is_ip_address = hostname.rlike(r"\A(\[.*|[0-9.]+)\z")
        return when(is_ip_address, hostname).otherwise(
            call_function("substring_index", hostname, lit("."), -n_labels)
        )

    return {
        "suffix": extract_last_labels(n_suffix_labels),
        "domain": extract_last_labels(n_suffix_labels + 1),
        "host": hostname,
    }


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate a level's prior strength m by the method of moments.

    The number of bad pages out of n has the beta-binomial variance n p (1 - p) (1 + (n - 1) / (m + 1)).
    """
    n, prior = col("n"), col("prior")
    dispersion = (col("n_bad") - n * prior) ** 2 / (n * prior * (1 - prior))
    overdispersion, degrees_of_freedom = (
        group_counts.filter(n > 1).agg(F.sum(dispersion - 1), F.sum(n - 1)).first()
    )
    if not degrees_of_freedom:
        return _DEFAULT_STRENGTH
    return (
        min(max(degrees_of_freedom / overdispersion - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if overdispersion > 0
        else _MAX_STRENGTH
    )
