"""Classify URLs with allow and block rules, falling back to the host's link-graph reputation if no rule matches.

The rules seed two personalised PageRanks over the host link graph. Trust propagates forward from allowed hosts,
because good hosts seldom link to bad ones (TrustRank: Gyöngyi et al., VLDB 2004). Distrust propagates backward
from blocked hosts, because it is mostly bad hosts that link to them (Krishnan and Raj, AIRWeb 2006).
Only the DataFrame API is used, and pages are reduced to host names before any shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from shelfweld.llm.steps import (
    find_hot_keys,
    filter_by_group,
    salted_join,
    store,
    stored,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Number of iterations that reuse one shuffle of the links before the scores are materialized.
_ITERATIONS_PER_STEP = 5


class UrlRule(NamedTuple):
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TrustPropagation:
    """A host is blocked if its ``suspicion``, distrust / (distrust + trust + goodwill), exceeds ``max_suspicion``.

    Trust and distrust each sum to 1 over all hosts. ``goodwill`` is a smoothing term, given as a fraction of the
    mean trust per host; it prevents a tiny distrust score from blocking an otherwise unknown host.
    """

    damping: float = 0.85
    iterations: int = 20
    goodwill: float = 0.25
    max_suspicion: float = 0.5


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    propagation: TrustPropagation | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule``, ``verdict`` and host scores per input row.

    ``links`` has ``source, target, weight``, as returned by ``extract_host_links``. A null URL or one without ``://``
    has an empty host and path. It is allowed by default, as is any host with no rule or link evidence. Block rules
    win ties between rules of equal length. Duplicate rows and rows with a null id are classified like any other.
    """
    propagation = propagation or TrustPropagation()
    host = extract_host(pages[url_col]).alias("host")
    path = _extract_url_part(pages[url_col], 2).alias("path")
    rule_matches = store(
        pages.select(pages[id_col].alias("page_id"), host, path).withColumn(
            "fit", _longest_matching_rule(rules)
        )
    )
    seeds = store(
        rule_matches.groupBy("host").agg(
            count("*").alias("n_pages"),
            expr("count_if(fit.verdict = 'allow') / count(*) AS trust"),
            expr("count_if(fit.verdict = 'block') / count(*) AS distrust"),
        )
    )
    scored_pages = salted_join(
        rule_matches,
        score_hosts(seeds, links, propagation),
        ["host"],
        find_hot_keys(seeds, ["host"], "n_pages"),
    )
    graph_verdict = when(
        col("suspicion") > propagation.max_suspicion, "block"
    ).otherwise("allow")
    verdict = coalesce("fit.verdict", graph_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "fit.rule", verdict, "trust", "distrust", "suspicion"
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``source, target, weight`` host edges, weighted by the number of linking pages. Null HTML has no links."""
    targets = array_distinct(
        transform(
            regexp_extract_all(pages[html_col], lit(_LINKED_HOST_PATTERN)), _lower_ascii
        )
    )
    edges = pages.select(
        extract_host(pages[url_col]).alias("source"), explode(targets).alias("target")
    )
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))


@stored
def score_hosts(
    seeds: DataFrame, links: DataFrame, propagation: TrustPropagation
) -> DataFrame:
    """Return ``host, trust, distrust, suspicion`` for each host in ``seeds``.

    The ``trust`` and ``distrust`` columns of ``seeds`` are seed weights. Hosts that appear only as link targets are
    included in the random walks. Self-links and links with a missing host are ignored.
    """
    seed_scores = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (forward, score)"
    ).filter("score > 0")
    transitions = _transition_probabilities(
        links.filter(
            "source != target AND source != '' AND target != '' AND weight > 0"
        )
    )
    hot_keys = find_hot_keys(
        transitions.select("forward", "host", "n_rows").distinct(), ["forward", "host"]
    )
    scores = seed_scores
    for n_completed in range(
        0, 0 if transitions.isEmpty() else propagation.iterations, _ITERATIONS_PER_STEP
    ):
        for _ in range(min(_ITERATIONS_PER_STEP, propagation.iterations - n_completed)):
            contributions = salted_join(
                transitions, scores, ["forward", "host"], hot_keys
            ).select(
                "next_host",
                "forward",
                col("score") * col("chance") * propagation.damping,
            )
            scores = (
                seed_scores.union(contributions)
                .groupBy("forward", "host")
                .agg(F.sum("score").alias("score"))
            )
        scores = store(scores)

    # A random walk that reaches a dangling node restarts at a seed. This scales all scores uniformly, so it is
    # enough to normalize them to a sum of 1 at the end.
    score_aggs = expr("sum(IF(forward, score, 0)) AS trust"), expr(
        "sum(IF(forward, 0, score)) AS distrust"
    )
    totals = scores.agg(*score_aggs).first().asDict()
    normalized = {
        name: coalesce(name, lit(0.0)) / (total or 1.0)
        for name, total in totals.items()
    }
    smoothing = propagation.goodwill / max(seeds.count(), 1)
    suspicion = coalesce(
        try_divide("distrust", col("distrust") + col("trust") + smoothing), lit(0.0)
    )
    hosts = seeds.select("host").join(
        scores.groupBy("host").agg(*score_aggs), "host", "left"
    )
    return hosts.withColumns(normalized).withColumn("suspicion", suspicion)


@stored
def _transition_probabilities(links: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from ``host`` to ``next_host`` for both walk directions."""
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (forward, host, next_host)"
    edges = store(links.selectExpr(bidirectional_expr, "weight"))
    with_totals = filter_by_group(
        edges, ["forward", "host"], F.sum("weight").alias("total"), having="true"
    )
    return with_totals.selectExpr(
        "forward", "host", "next_host", "weight / total AS chance", "n_rows"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching the ``host`` and ``path`` columns and its ``verdict``, or null."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
