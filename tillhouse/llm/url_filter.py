"""Classify URLs with allow/block rules, falling back to host link-graph scores when no rule matches.

Hosts whose URLs are mostly allowed by the rules are trusted seeds, and mostly blocked hosts are blocked seeds. Trust
propagates along links by personalised PageRank (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, VLDB 2004), and
distrust along reversed links (Anti-TrustRank; Krishnan and Raj, AIRWeb 2006). Only built-in Spark functions are used.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import skew_aware_join, materialize, sanitize_text
from tillhouse.operators.combine import union_all

ALLOW, BLOCK = "allow", "block"
# Maximum number of rules per domain to inline into each of its URL rows. Only affects performance.
MAX_INLINE_RULES = 64

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A page can reference another host through an href or an email address.
_HREF_HOST_PATTERN = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
_EMAIL_HOST_PATTERN = r"@(?<=\w@)([A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z])"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.2,
    damping: float = 0.85,
    max_iterations: int = 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and may be of any size. A rule matches URLs on its host
    and all subdomains by path prefix. The longest rule takes precedence, and block rules win ties.
    An unmatched URL is blocked if its host's distrust exceeds its trust by at least ``threshold``. Both scores are
    relative to an initial mass of 1 per seed.

    A URL that is null or has no ``://`` gets an empty host and path, no rule and zero scores, and is allowed. Null
    HTML has no links. Every row is classified, including duplicates, and empty input gives empty output. Input
    columns with the same name as an added column are replaced.
    """
    host, path = _parse_host_and_path(F.col("url"))
    urls = pages.select(host.alias("host"), path.alias("path")).filter(
        F.col("host") != ""
    )
    edges = materialize(extract_host_edges(pages))
    # Classify uncrawled link targets by their root path, because blocked sites are rarely crawled.
    crawled = materialize(urls.select("host").distinct())
    uncrawled = (
        edges.select(F.col("target").alias("host"))
        .distinct()
        .join(crawled, "host", "left_anti")
    )
    urls = urls.union(uncrawled.withColumn("path", F.lit("/")))
    host_rules, url_rules = _find_matching_rules(crawled.union(uncrawled), urls, rules)
    urls_with_rules = skew_aware_join(
        skew_aware_join(urls, host_rules, ["host"]), url_rules, ["host", "path"]
    )
    scores = propagate_trust(
        edges, _select_seed_hosts(urls_with_rules), damping, max_iterations
    )

    hosts = materialize(host_rules.join(scores, "host", "full"))
    enriched = skew_aware_join(
        pages.select(
            F.struct("*").alias("page"), host.alias("host"), path.alias("path")
        ),
        hosts,
        ["host"],
    )
    enriched = skew_aware_join(enriched, url_rules, ["host", "path"])
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    fallback_verdict = F.when(distrust - trust >= threshold, BLOCK).otherwise(ALLOW)
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": _highest_priority_rule()["rule"],
        "verdict": F.coalesce(_highest_priority_rule()["verdict"], fallback_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    input_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    return enriched.select(
        [column.alias(name) for name, column in (input_columns | added_columns).items()]
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rule_array = F.array([F.struct([F.lit(value) for value in rule]) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-loops."""
    target_arrays = [
        F.regexp_extract_all("html", F.lit(pattern))
        for pattern in (_HREF_HOST_PATTERN, _EMAIL_HOST_PATTERN)
    ]
    source, _ = _parse_host_and_path(F.col("url"))
    links = pages.select(
        source.alias("source"), F.explode(F.array_union(*target_arrays)).alias("target")
    )
    return (
        links.withColumn("target", _lowercase_ascii(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, max_iterations: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds`` (``host``, ``verdict``).

    Each seed starts with a mass of 1. In each iteration, a host splits the mass it just received, scaled by
    ``damping``, evenly among its neighbours. A host's total mass is proportional to its personalised PageRank, but
    unlike a probability it does not shrink as the graph grows. Both directions are propagated in the same joins.
    """
    node_key = ["verdict", "host"]
    forward_edges = edges.select(F.lit(ALLOW), "source", "target")
    reverse_edges = edges.select(F.lit(BLOCK), "target", "source")
    all_edges = forward_edges.union(reverse_edges).toDF(*node_key, "onward")
    all_edges = materialize(
        skew_aware_join(
            all_edges,
            materialize(all_edges.groupBy(node_key).agg(F.count("*").alias("degree"))),
            node_key,
        )
    )
    frontiers = [
        materialize(seeds.select(node_key).distinct().withColumn("mass", F.lit(1.0)))
    ]
    while len(frontiers) <= max_iterations and not frontiers[-1].isEmpty():
        contributions = skew_aware_join(
            all_edges, frontiers[-1], node_key, "inner"
        ).groupBy("verdict", F.col("onward").alias("host"))
        frontiers.append(
            materialize(
                contributions.agg(
                    F.sum(damping * F.col("mass") / F.col("degree")).alias("mass")
                )
            )
        )

    def sum_mass(verdict: str) -> Column:
        """Sum the mass for ``verdict``, rounding so that summation order cannot move a host across the threshold."""
        return F.round(
            F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)), 9
        )

    return (
        union_all(frontiers)
        .groupBy("host")
        .agg(sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust"))
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lowercase_ascii(host), path


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _find_matching_rules(
    hosts: DataFrame, urls: DataFrame, rules: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each host's inline ``rules`` in priority order and each URL's best non-inline match (``unlisted``).

    Hosts inherit rules from parent domains. A domain's rules are inlined unless it has more than ``MAX_INLINE_RULES``.
    URLs under larger domains are instead joined to the rules on path prefix, once per distinct prefix length.
    """
    domain = _lowercase_ascii(F.col("host"))
    prefix = sanitize_text("path")
    rule_name = F.concat(domain, prefix)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        prefix.alias("path"),
    )
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        domain.alias("domain"), prefix.alias("prefix")
    )
    rules = materialize(rules.agg(F.max(rule).alias("rule")))
    domain_stats = rules.groupBy("domain").agg(
        F.count("*").alias("size"), F.collect_set(F.length("prefix")).alias("lengths")
    )
    large_domains = materialize(domain_stats.filter(F.col("size") > MAX_INLINE_RULES))

    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.lit(max_labels))
    parent_domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    exploded_domain = F.explode(F.array_distinct(parent_domains)).alias("domain")

    inline_rules = materialize(
        skew_aware_join(rules, large_domains, ["domain"], "left_anti")
    )
    host_matches = skew_aware_join(
        hosts.select("host", exploded_domain), inline_rules, ["domain"], "inner"
    )
    host_rules = host_matches.groupBy("host").agg(
        F.sort_array(F.collect_list("rule"), asc=False).alias("rules")
    )

    lookup_urls = skew_aware_join(
        urls.select("host", "path", exploded_domain), large_domains, ["domain"], "inner"
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    url_matches = skew_aware_join(
        lookup_urls.withColumn("prefix", F.explode(prefixes)),
        rules,
        ["domain", "prefix"],
        "inner",
    )
    return materialize(host_rules), materialize(
        url_matches.groupBy("host", "path").agg(F.max("rule").alias("unlisted"))
    )


def _highest_priority_rule() -> Column:
    return F.greatest(
        F.get(
            F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
        ),
        "unlisted",
    )


def _select_seed_hosts(urls_with_rules: DataFrame) -> DataFrame:
    """Return the hosts where the rules assign the same ``verdict`` to more than half of the URLs."""
    verdicts = urls_with_rules.select(
        "host", _highest_priority_rule()["verdict"].alias("verdict")
    )
    majority_exprs = [
        F.when(2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    return (
        verdicts.groupBy("host")
        .agg(F.coalesce(*majority_exprs).alias("verdict"))
        .filter("verdict IS NOT NULL")
    )
