from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfweld.llm.jobs import URL_RULES
from shelfweld.llm.url_filter import (
    TrustPropagation,
    UrlRule,
    extract_host_links,
    classify_urls,
    score_hosts,
)
from tests.llm.corpora import count_rows_by_columns
from tests.support import create_df


def run_url_filter(spark, rows, rules):
    pages_df = create_df(spark, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "fit", "source", "salt", "verdict"], lit("mine"))
    )
    return classify_urls(
        pages_df, extract_host_links(pages_df), rules, TrustPropagation(iterations=5)
    )


def test_rules_handle_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/es/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://net/fr/" + "a" * 50_000,
            "net",
            "/fr/" + "a" * 50_000,
            "net/fr/",
            "block",
        ),
        ("http://É.org?u=http://a.net/es/", "É.org", "", None, "allow"),
        ("http://a.net:80/es/\nb", "a.net:80", "/es/\nb", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(
        spark, [(None, url, None) for url, *_ in cases], URL_RULES
    )
    assert count_rows_by_columns(
        result_df, "host", "path", "rule", "verdict"
    ) == Counter(case[1:] for case in cases)


def test_handles_empty_input_and_empty_rule_list(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert list(
        count_rows_by_columns(
            run_url_filter(spark, [(1, "http://a.org/", "")], []), "rule", "verdict"
        )
    ) == [(None, "allow")]


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark, everything_hot
):
    # Synthetic host link graph.
    link_targets = {
        "good": "news",
        "news": "spam",
        "farm": "spam",
        "feeder": "farm",
        "spam": "victim",
        "victim": "victim",
    }
    html_template = '<A class=x HREF="HTTPS://{}.Test/p">'
    rows = [
        (page_id, f"http://{host}.test/", html_template.format(link_targets[host]))
        for page_id, host in enumerate([*link_targets] * 3)
    ]
    result_df = run_url_filter(
        spark, rows, [UrlRule("allow", "good.test"), UrlRule("block", "spam.test")]
    )
    assert set(
        count_rows_by_columns(result_df.filter("verdict = 'block'"), "host")
    ) == {("spam.test",), ("farm.test",), ("feeder.test",)}
    assert result_df.count() == len(rows)


def test_host_scores_match_the_linear_system_solution(spark, everything_hot):
    rng = np.random.default_rng(1)
    n_hosts = 25
    damping = 0.4
    weights = rng.integers(1, 5, (n_hosts, n_hosts)) * (
        rng.random((n_hosts, n_hosts)) < 0.1
    )
    seed_scores = rng.random((2, n_hosts)) * (rng.random((2, n_hosts)) < 0.2)
    edges = [
        (f"h{source}", f"h{target}", int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    seeds = [(f"h{host}", *seed_scores[:, host].tolist()) for host in range(n_hosts)]
    scores_df = score_hosts(
        create_df(spark, seeds, "host string, trust double, distrust double"),
        create_df(spark, edges, "source string, target string, weight bigint"),
        TrustPropagation(damping, iterations=12),
    )
    scores_by_host = {row.host: row for row in scores_df.collect()}
    np.fill_diagonal(weights, 0)
    for column, adjacency, seed_vector in zip(
        ("trust", "distrust"), (weights, weights.T), seed_scores, strict=True
    ):
        restart_probs = seed_vector / seed_vector.sum()
        out_weights = adjacency.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_weights > 0, adjacency / np.maximum(out_weights, 1), restart_probs
        )
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T,
            (1 - damping) * restart_probs,
        )
        assert [
            scores_by_host[f"h{host}"][column] for host in range(n_hosts)
        ] == pytest.approx(expected, abs=1e-5)
