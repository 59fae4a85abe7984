"""URL filtering in pure Spark SQL, using explicit rules with empirical-Bayes host reputation as the fallback.

A host's bad-page rate has a hierarchical beta prior: the host is shrunk towards its registered domain, the domain
towards its public suffix, and the suffix towards the global rate. Each level's prior strength is estimated from its
between-group variance. A host is blocked only if its posterior lower bound exceeds the threshold, so the filter is
robust both to a few bad pages under a reputable domain and to new hosts under a bad one.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.materialise import materialise
from newsgraph.operators.skew import join_lookup

# Common multi-label public suffixes. For any other host, the suffix is the last label.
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
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Prior weight, in pages: the minimum, the default when a level has too little data to estimate it, and the maximum.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 10.0
_FIRMEST_PRIOR = 1000.0


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds ``max_bad_share`` with probability at least ``confidence``."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _host_and_parent_domains(host: Column) -> Column:
    """Return the host and all its parent domains, longest first. DNS names have at most 127 labels."""
    depth = F.least(F.size(F.split(host, r"\.")), F.lit(127))
    return F.transform(
        F.sequence(depth, F.lit(1)),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )


def _with_domain_and_suffix(hosts: DataFrame, policy: ReputationPolicy) -> DataFrame:
    """Add each host's ``suffix`` and registered ``domain``. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    domains = _host_and_parent_domains(hostname)
    compound_pos = F.array_position(
        F.transform(domains, lambda parent: parent.isin(*policy.compound_suffixes)),
        True,
    )
    suffix_pos = (
        F.when(compound_pos > 0, compound_pos).otherwise(F.size(domains)).cast("int")
    )
    suffix = F.get(domains, suffix_pos - 1)
    domain = F.get(domains, F.greatest(suffix_pos - 2, F.lit(0)))
    return hosts.withColumns(
        {
            "suffix": F.when(is_ip, "").otherwise(suffix),
            "domain": F.when(is_ip, hostname).otherwise(domain),
        }
    )


def _aggregate_page_counts(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_prior_weight(hosts: DataFrame, depth: int) -> float:
    """Estimate the beta-binomial precision of one level's groups within their parents by the method of moments."""
    parent_stats = (
        _aggregate_page_counts(hosts.filter("pages > 0"), *_LEVELS[: depth + 1])
        .groupBy(*_LEVELS[:depth])
        .agg(
            F.expr("sum(bad) / sum(pages) AS share"),
            F.expr(
                "sum(pow(bad, 2) / pages) - pow(sum(bad), 2) / sum(pages) AS scatter"
            ),
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(pages) - sum(pow(pages, 2)) / sum(pages) AS reach"),
        )
    )
    excess, max_excess = parent_stats.selectExpr(
        "sum(scatter - share * (1 - share) * freedom)",
        "sum(share * (1 - share) * (reach - freedom))",
    ).first()
    if max_excess is None or max_excess < 1:
        return _DEFAULT_PRIOR
    return (
        _FIRMEST_PRIOR
        if excess <= 0
        else min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _FIRMEST_PRIOR)
    )


def host_reputation(
    urls: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the reputation of every host in ``urls`` (``url``) or ``outcomes`` (``url``, boolean ``bad``).

    Returns ``host``, ``domain``, ``suffix``, the counts of labelled ``pages`` and ``bad`` pages, the posterior mean
    ``bad_share`` and its normal-approximation ``lower_bound``. Null outcomes are treated as unlabelled. Each level's
    update excludes the pages of the child level to avoid double counting.
    """
    labelled = outcomes.select("url", F.col("bad").cast("int")).unionByName(
        urls.select("url"), True
    )
    counts = [F.count("bad").alias("pages"), F.count_if(F.col("bad") > 0).alias("bad")]
    hosts = materialise(
        _with_domain_and_suffix(
            labelled.groupBy(url_host("url").alias("host")).agg(*counts), policy
        )
    )
    total_pages, total_bad = (
        count or 0 for count in _aggregate_page_counts(hosts).first()
    )

    stats = hosts.withColumns({"host_pages": F.col("pages"), "host_bad": F.col("bad")})
    for level in _LEVELS[:-1]:
        stats = join_lookup(
            stats,
            _aggregate_page_counts(hosts, level).toDF(
                level, f"{level}_pages", f"{level}_bad"
            ),
            [level],
        )
    mean = F.lit((total_bad + 1) / (total_pages + 2))
    variance = F.lit(0.25 / (total_pages + 3))
    for depth, (level, child) in enumerate(
        zip(_LEVELS, [*_LEVELS[1:], None], strict=True)
    ):
        pages, bad = (
            F.col(f"{level}_{c}") - (F.col(f"{child}_{c}") if child else 0)
            for c in ("pages", "bad")
        )
        weight = _estimate_prior_weight(hosts, depth)
        mean = (weight * mean + bad) / (weight + pages)
        # Propagate the parent's uncertainty in proportion to the prior's contribution to the posterior.
        variance = (
            mean * (1 - mean) / (weight + pages + 1)
            + variance * (weight / (weight + pages)) ** 2
        )
    lower_bound = F.greatest(
        mean - NormalDist().inv_cdf(policy.confidence) * F.sqrt(variance), F.lit(0.0)
    )
    return stats.select(
        *reversed(_LEVELS),
        "pages",
        "bad",
        mean.alias("bad_share"),
        lower_bound.alias("lower_bound"),
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, sorted by precedence."""
    valid_rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        _ascii_lower("host").alias("name"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    domains = hosts.select(
        "host", F.explode(_host_and_parent_domains(F.col("host"))).alias("name")
    )
    rule_text = F.concat("name", "prefix")
    rule = F.struct(
        F.length(rule_text),
        F.length("name"),
        "verdict",
        "prefix",
        rule_text.alias("text"),
    )
    sorted_rules = F.sort_array(F.collect_list(rule), asc=False).alias("rules")
    return (
        join_lookup(domains, valid_rules.distinct(), ["name"])
        .groupBy("host")
        .agg(sorted_rules)
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``lower_bound`` columns based on ``url``.

    Each row of ``rules`` (``host``, ``path``, ``verdict``: allow or block) matches its host and all subdomains by path
    prefix. The longest match wins; ties prefer the longer host, then block. If no rule matches, ``rule`` is null and
    the verdict falls back to :func:`host_reputation`. A null URL, or one without ``://``, has an empty host and path.
    A null rule path is treated as empty, and rules without a host or verdict are ignored. Duplicate rows are preserved.
    If ``outcomes`` is empty, only rules can block. Empty input returns no rows. Existing columns with the output names
    are overwritten.
    """
    reputation = materialise(
        host_reputation(pages, outcomes, policy).select(
            "host", "bad_share", "lower_bound"
        )
    )
    hosts = reputation.join(_rules_by_host(reputation, rules), "host", "left")
    parsed = pages.select(
        F.struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    matched_rule = F.get(
        F.filter("rules", lambda rule: F.startswith("path", rule["prefix"])), 0
    )
    reputation_verdict = F.when(
        F.col("lower_bound") > policy.max_bad_share, "block"
    ).otherwise("allow")
    classified = join_lookup(parsed, hosts, ["host"], "left").withColumn(
        "fitting", matched_rule
    )
    verdict = F.coalesce("fitting.verdict", reputation_verdict)
    classified = classified.withColumns(
        {"rule": F.col("fitting.text"), "verdict": verdict}
    )
    output_cols = ["host", "path", "rule", "verdict", "bad_share", "lower_bound"]
    return classified.withColumn("row", F.col("row").dropFields(*output_cols)).select(
        "row.*", *output_cols
    )
