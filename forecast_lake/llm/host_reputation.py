"""Empirical Bayes reputation scores for web hosts, using only DataFrame operations.

Each host's bad-page rate is modelled as a draw from a beta distribution centred on the rate of its
registered domain. Domain rates are likewise centred on the public suffix, and suffix rates on the
whole crawl. The prior strength at each level is estimated from the data. Hosts with many labelled
pages are thus scored mostly on their own data, while those with few or none shrink toward the rate
of related hosts.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.joins import salted_join
from forecast_lake.scratch import materialize

# Common two-label public suffixes, under which the third label is the registered name.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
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
    "github.io",
    "gov.uk",
    "org.uk",
)
_LEVELS = (("host", "domain"), ("domain", "suffix"), ("suffix", "crawl"))

# Prior strength is a pseudo-count, measured in pages.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 100.0


def compute_host_reputation(
    outcomes: DataFrame,
    z: float = 1.645,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Score each ``host`` from the ``bad`` labels of its pages (true, false, or null if unlabelled).

    Returns ``host``, the ``pages``, ``labelled`` and ``bad`` counts, the posterior mean
    ``bad_rate``, and ``bad_rate_bound``: a lower credible bound ``z`` posterior standard deviations
    below the mean. If no pages are labelled, every rate is 0.5.
    """
    nodes = outcomes.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    domain, suffix = domain_and_suffix(F.col("host"), multi_label_suffixes)
    nodes = nodes.withColumns({"domain": domain, "suffix": suffix, "crawl": F.lit("")})

    # Bottom-up pass. Pages within a node are correlated, so its counts are down-weighted when
    # rolled up to the parent. The prior strength caps the contribution of even the largest host.
    levels = []
    for depth, (_, parent) in enumerate(_LEVELS):
        nodes = materialize(nodes)
        strength = _estimate_prior_strength(nodes, parent)
        nodes = nodes.withColumn(
            "weight", (strength + 1) / (strength + F.col("labelled"))
        )
        levels.append((nodes, strength))
        nodes = nodes.groupBy(*[ancestor for _, ancestor in _LEVELS[depth:]]).agg(
            F.count("*").alias("children"),
            *[
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in ("labelled", "bad")
            ],
        )

    # Top-down pass. A node's prior is its parent's posterior, excluding the node's own evidence.
    posteriors = nodes.withColumns(
        {"alpha": F.col("bad") + 1, "total": F.col("labelled") + 2}
    )
    for (level, parent), (nodes, strength) in reversed(
        list(zip(_LEVELS, levels, strict=True))
    ):
        n_children = F.col("children").alias("kin")
        parents = materialize(posteriors.select(parent, "alpha", "total", n_children))
        prior_mean = (F.col("alpha") - F.col("weight") * F.col("bad")) / (
            F.col("total") - F.col("weight") * F.col("labelled")
        )
        posteriors = salted_join(
            nodes, parents, [parent], count="kin", spread=F.col(level)
        ).withColumns(
            {
                "alpha": strength * prior_mean + F.col("bad"),
                "total": strength + F.col("labelled"),
            }
        )

    mean = F.col("alpha") / F.col("total")
    stddev = F.sqrt(mean * (1 - mean) / (F.col("total") + 1))
    return posteriors.select(
        "host",
        "pages",
        "labelled",
        "bad",
        F.round(mean, 9).alias("bad_rate"),
        F.round(F.greatest(mean - z * stddev, F.lit(0.0)), 9).alias("bad_rate_bound"),
    )


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def domain_and_suffix(
    host: Column, multi_label_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix.

    An IP address is treated as a domain with an empty suffix.
    """
    hostname = normalize_host(host)
    is_ip_address = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")
    has_multi_label_suffix = F.substring_index(hostname, ".", -2).isin(
        list(multi_label_suffixes)
    )

    def last_labels(count: int) -> Column:
        extended, default = (
            F.substring_index(hostname, ".", -n) for n in (count + 1, count)
        )
        return F.when(has_multi_label_suffix, extended).otherwise(default)

    return (
        F.when(is_ip_address, hostname).otherwise(last_labels(2)),
        F.when(is_ip_address, "").otherwise(last_labels(1)),
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta prior's strength from the overdispersion among sibling nodes.

    Uses the method of moments for the beta-binomial: the chi-square statistic exceeds its
    degrees of freedom in proportion to the intraclass correlation, ``1 / (strength + 1)``.
    """
    n = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    rate = F.sum(bad) / F.sum(n)
    dof = F.count("*") - 1
    sum_of_squares = F.sum(bad * bad / n) - F.sum(bad) * rate
    parent_stats = (
        nodes.filter(n > 0)
        .groupBy(parent)
        .agg(
            (sum_of_squares - dof * rate * (1 - rate)).alias("excess"),
            ((F.sum(n) - F.sum(n * n) / F.sum(n) - dof) * rate * (1 - rate)).alias(
                "scale"
            ),
        )
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-9:
        return _DEFAULT_PRIOR
    if excess <= 0:
        return _STRONGEST_PRIOR
    return round(min(max(scale / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6)
