"""Filter pages by URL using explicit rules, falling back to the host's reputation in the link graph.

Trust propagates forward along links from trusted hosts (Gyongyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked hosts to the hosts that link to them (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Both are personalised PageRanks, computed together by joins on the host edges.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import fill_null, total
from viewtide.llm.support.text import ascii_lower
from viewtide.operators.skew import join_aggregate, join_lookup
from viewtide.workspace import materialize_to_scratch

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as adult, gambling, pharmacy, advertising or spam when they appear as a whole word in its name.
BLOCKED_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_HOST_PATTERN = "://([^/?#]*)"
_PATH_PATTERN = "://[^/?#]*([^?#]*)"
# Captures the host of an anchor with an absolute or scheme-relative URL, unless its rel is nofollow, sponsored or ugc.
_LINKED_HOST_PATTERN = (
    r"(?i)<a(?=\s)(?![^<>]*\srel\s*+=\s*+[\"']?[\w ]*\b(?:nofollow|sponsored|ugc)\b)"
    r"[^<>]*?\shref\s*+=\s*+[\"']?\s*+(?:https?:)?//([^/?#\"'\s<>]+)"
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_distrust: float = 0.2,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked, ignoring extra columns.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, the host's ``trust`` and
    ``distrust`` to within ``tolerance``, and ``decided_by``, which is ``rule``, ``seed``, ``links`` or ``default``.
    Among rules of equal length, the first takes precedence. A page with no matching rule is blocked if its host's
    distrust exceeds both ``max_distrust`` and its trust; ties are allowed.

    ``seeds`` is a table of any size that marks each ``host`` as ``trusted`` or not; a host listed as both is untrusted.
    An unlisted host becomes a blocked seed if its name contains one of ``blocked_words`` or the rules block most of its
    pages, and otherwise a trusted seed if they allow most. A host seen only as a link target is classified by its root
    path.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and is allowed. Null or
    empty HTML has no links, and long HTML is not truncated. Duplicate rows and null ids are classified like any other
    row, and empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        "html",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    with_rules = _add_matching_rule(parsed, rules)
    edges = materialize_to_scratch(build_host_edges(parsed))
    link_targets = _add_matching_rule(
        edges.select(F.col("target").alias("host"), F.lit("/").alias("path")), rules
    )
    inferred_seeds = _infer_seeds(with_rules, link_targets, blocked_words)
    host_scores = propagate_trust(
        edges,
        (
            inferred_seeds
            if seeds is None
            else _apply_seed_overrides(inferred_seeds, seeds)
        ),
        damping,
        tolerance,
    )
    scored = join_lookup(with_rules.drop("html"), host_scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = F.col("distrust") > F.greatest("trust", F.lit(max_distrust))
    verdict = F.coalesce("ruling", F.when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    decided_by = (
        F.when(F.isnotnull("ruling"), "rule")
        .when(F.col("trusted") != is_distrusted, "seed")
        .when(F.col("trust") + F.col("distrust") > 0, "links")
        .otherwise("default")
        .alias("decided_by")
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust", decided_by
    )


def extract_host(url: str) -> Column:
    """Extract the lowercased host: the text after the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(fill_null(url, ""), _HOST_PATTERN, 1))


def extract_path(url: str) -> Column:
    """Extract the path: the text after the host up to a ``?`` or ``#``."""
    return F.regexp_extract(fill_null(url, ""), _PATH_PATTERN, 1)


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build distinct ``(source, target)`` edges between different hosts from each page's ``host`` and ``html``."""
    targets = F.explode_outer(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1))
    )
    links = pages.filter(F.col("host") != "").select(
        F.col("host").alias("source"), targets.alias("target")
    )
    return (
        links.withColumn("target", ascii_lower("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` (``host``, ``trusted``).

    Every seed starts with a mass of 1. In each iteration a host splits ``damping`` times the mass it just received
    evenly among its neighbours, and its score is the total mass received. This is the power series of personalised
    PageRank, scaled so that thresholds are independent of the number of seeds. Iteration stops once the mass left to
    propagate, summed over all hosts, is within ``tolerance``. ``trusted`` is null for non-seed hosts.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance must be positive"
        )
    forward_arcs = edges.select(
        F.lit(True).alias("trusted"), F.col("source").alias("host"), "target"
    )
    arcs = forward_arcs.union(edges.select(F.lit(False), "target", "source"))
    arc_weights = arcs.groupBy("trusted", "host").agg(
        (damping / F.count("*")).alias("share")
    )
    arcs = materialize_to_scratch(
        join_aggregate(arcs, arc_weights, ["trusted", "host"])
    )
    frontiers = [
        materialize_to_scratch(
            seeds.select("trusted", "host", F.lit(1.0).alias("mass"))
        )
    ]
    while (
        frontiers[-1].agg(total("mass")).first()[0] * damping / (1 - damping)
        > tolerance
    ):
        contributions = arcs.join(frontiers[-1], ["trusted", "host"]).groupBy(
            "trusted", F.col("target").alias("host")
        )
        frontiers.append(
            materialize_to_scratch(
                contributions.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
            )
        )
    trusted, mass = F.col("trusted"), F.col("mass")
    scores = total(F.when(trusted, mass)).alias("trust"), total(
        F.when(~trusted, mass)
    ).alias("distrust")
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("host")
        .agg(*scores)
        .join(frontiers[0].drop("mass"), "host", "left")
    )


def _add_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path``, and its ``ruling``; both are null if none matches."""
    rule_name = rule_verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(matches, rule.host + rule.path)
        rule_verdict = rule_verdict.when(matches, rule.verdict)
    return urls.withColumns({"rule": rule_name, "ruling": rule_verdict})


def _infer_seeds(
    pages: DataFrame, link_targets: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Infer seed hosts and their ``trusted`` flag from rule verdicts and blocked words, before any propagation."""
    is_crawled = F.col("crawled")

    def has_majority(verdict: str) -> Column:
        has_verdict = F.col("ruling").eqNullSafe(verdict).cast("int")
        return (
            F.coalesce(F.avg(F.when(is_crawled, has_verdict)), F.avg(has_verdict)) > 0.5
        )

    crawled_pages = pages.select("host", "ruling", F.lit(True).alias("crawled")).filter(
        F.col("host") != ""
    )
    hosts = crawled_pages.union(
        link_targets.select("host", "ruling", F.lit(False))
    ).groupBy("host")
    hosts = hosts.agg(
        has_majority(ALLOW).alias("allowed"), has_majority(BLOCK).alias("blocked")
    )
    is_blocked = F.col("blocked")
    if blocked_words:
        is_blocked |= F.col("host").rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, blocked_words))})(?![a-z])"
        )
    return hosts.filter(is_blocked | F.col("allowed")).select(
        "host", (~is_blocked).alias("trusted")
    )


def _apply_seed_overrides(inferred_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    valid_seeds = (
        seeds.select(ascii_lower("host").alias("host"), "trusted")
        .dropna()
        .filter(F.col("host") != "")
    )
    overrides = valid_seeds.groupBy("host").agg(F.bool_and("trusted").alias("trusted"))
    return overrides.union(inferred_seeds.join(overrides, "host", "left_anti"))
