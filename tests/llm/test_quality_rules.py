from collections import Counter

import numpy as np
import pytest

from shelfweld.llm import jobs
from shelfweld.llm.quality_rules import (
    drop_rejected,
    fit_beta_prior,
    evaluate_documents,
)
from shelfweld.llm.steps import store
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)
from tests.support import create_df, read_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_stats_match_brute_force_on_edge_case_rows(spark):
    expected = Counter(
        (doc_id, *brute_force.compute_text_stats(text))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        count_rows_by_columns(
            evaluate_documents(create_documents_df(spark, make_edge_case_rows())),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []


def test_each_rule_flags_its_violation(spark):
    # Synthetic texts, keyed by the rules they are designed to fail.
    texts = {
        (): generate_text(0, 20),
        ("too_short",): generate_text(0, 19),
        (
            "repeated_passages",
        ): f"{generate_text(1, 10)} {generate_text(2, 30)} {generate_text(1, 10)}",
        ("repeated_lines",): "\n".join(
            f"{generate_text(line, 9)}\nmore\nmore\nmore" for line in range(9)
        ),
        ("symbols",): generate_text(3, 40).replace(" ", " | "),
        ("shouting",): generate_text(4, 40).upper(),
        ("few_letters",): " ".join(map(str, range(40))),
    }
    evaluated_df = evaluate_documents(
        create_documents_df(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts.values())]
        )
    )
    expected = Counter(
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(texts)
    )
    assert (
        count_rows_by_columns(evaluated_df, "doc_id", "failed_rules", "kept")
        == expected
    )


def test_high_failure_rate_blocks_a_host_only_with_enough_documents(
    spark, everything_hot
):
    host_stats = {f"good{host}": (host % 4, 20) for host in range(30)}
    host_stats |= {
        "https://www.Farm:80/a": (45, 50),
        "unlucky": (2, 3),
        None: (9, 10),
        " ": (9, 10),
    }
    doc_specs = [
        (host, index < n_failed)
        for host, (n_failed, n_docs) in host_stats.items()
        for index in range(n_docs)
    ]
    rows = [
        (doc_id, "junk" if should_fail else generate_text(doc_id, 30), host)
        for doc_id, (host, should_fail) in enumerate(doc_specs)
    ]
    docs_df = create_documents_df(spark, rows)
    evaluated_df = evaluate_documents(docs_df)
    assert set(count_rows_by_columns(evaluated_df.filter("host_blocked"), "host")) == {
        ("farm",)
    }
    assert 0.15 < evaluated_df.filter("host = 'unlucky'").first().host_rate < 0.6
    expected_df = docs_df.filter(
        "text != 'junk' AND source IS DISTINCT FROM 'https://www.Farm:80/a'"
    )
    assert count_rows_by_columns(drop_rejected(docs_df)) == count_rows_by_columns(
        expected_df
    )


def test_drop_rejected_matches_evaluation_without_shuffling_text(spark, everything_hot):
    rows = [
        (*row, None if index % 3 else "web")
        for index, row in enumerate(make_edge_case_rows())
    ]
    docs_df = store(
        create_documents_df(spark, rows).selectExpr("*", "map('lang', 'xx') AS counts")
    )
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_rows_by_columns(filtered_df, "doc_id") == count_rows_by_columns(
        evaluate_documents(docs_df).filter("kept"), "doc_id"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_beta_prior_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts))).tolist(),
            strict=True,
        )
    )
    assert fit_beta_prior(
        create_df(spark, host_stats, "n_docs bigint, n_failed bigint")
    ) == pytest.approx((3, 12), rel=0.1)


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_folder):
    results_by_doc = {
        row.doc_id: row
        for row in jobs.host_quality_rules(spark, sample_folder).collect()
    }
    labelled_results = [
        (label["quality"], results_by_doc[label["doc_id"]])
        for label in read_rows(sample_folder, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_results
                if quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for quality, row in labelled_results if not quality]) < 0.1
