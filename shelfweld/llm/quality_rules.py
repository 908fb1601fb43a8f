"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is blocked entirely. The raw failure rate is noisy for hosts with few
documents, so it is shrunk towards the mean of all hosts using a beta prior fitted to the corpus (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    var_samp,
    when,
)

from shelfweld.llm.steps import (
    find_hot_keys,
    select_id_and_text,
    salted_join,
    store,
    stored,
    to_utf8_bytes,
)
from shelfweld.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from shelfweld.llm.texts import Columns, TextBatch, map_texts, text_udf

# Failure conditions, as SQL predicates over the counts from ``text_statistics``.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines >= 10 AND 100 * n_dup_lines > 70 * n_lines",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "n_upper > n_lower + n_non_ascii",
    "few_letters": "100 * (n_upper + n_lower + n_non_ascii) < 50 * word_chars",
}

# Minimum and maximum prior strength, in pseudo-documents. The maximum applies when host rates do not differ.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)

_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def evaluate_documents(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, text counts, ``failed_rules``, ``host_rate``, ``host_blocked`` and ``kept`` per input row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most ``max_host_rate``.
    Hosts are normalized with ``extract_domain``. If the host is null or blank, only the rules apply.
    Null text is treated as empty. Duplicate rows and rows with a null id are evaluated and counted as usual.
    """
    texts = select_id_and_text(
        docs, id_col, text_col, extract_domain(docs[host_col]).alias("host")
    )
    with_counts = map_texts(
        texts, _compute_text_counts, f"doc_id long, host string, {_COUNT_FIELDS}"
    )
    checked = store(with_counts.withColumn("failed_rules", _failed_rule_names(rules)))
    host_rates = host_failure_rates(checked)
    # Recount, because ``host_rates`` excludes the null host, which can also be a hot key.
    hot_keys = find_hot_keys(checked.groupBy("host").count(), ["host"], "count")
    return (
        salted_join(
            checked, host_rates.select("host", "host_rate"), ["host"], hot_keys, "left"
        )
        .withColumn(
            "host_blocked", coalesce(col("host_rate") > max_host_rate, lit(False))
        )
        .withColumn("kept", expr("size(failed_rules) = 0 AND NOT host_blocked"))
    )


def extract_domain(source: Column) -> Column:
    """Lowercase a URL, host or source name and strip the scheme, ``www.``, port and path. Return null if empty."""
    normalized = lower(trim(source.cast("string")))
    return nullif(
        regexp_extract(
            normalized, r"\A(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)", 1
        ),
        lit(""),
    )


def drop_rejected(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, with all columns. Each is evaluated separately.

    Joining the results back by id would shuffle the whole corpus. Instead, only the blocked hosts are taken from
    them, and a second scan reapplies the rules. No text is shuffled as long as Spark can broadcast those hosts.
    """
    evaluated = evaluate_documents(
        docs, rules, max_host_rate, id_col, text_col, host_col
    )
    host_counts = store(evaluated.groupBy("host", "host_blocked").count())
    counts = text_udf(
        lambda _, texts: compute_text_statistics(texts),
        _COUNT_FIELDS,
        text=to_utf8_bytes(docs[text_col]),
    )
    host = extract_domain(docs[host_col]).alias("host")
    document = struct(docs["*"]).alias("document")
    with_counts = docs.select(counts.alias("counts"), host, document).select(
        "counts.*", "host", "document"
    )
    passed_docs = with_counts.filter(size(_failed_rule_names(rules)) == 0).select(
        "host", "document"
    )
    blocked_hosts = store(host_counts.filter("host_blocked").select("host"))
    hot_keys = find_hot_keys(host_counts, ["host"], "count")
    salt_cols = [col("document")[name] for name in (id_col, text_col)]
    return salted_join(
        passed_docs, blocked_hosts, ["host"], hot_keys, "anti", salt_cols
    ).select("document.*")


@stored
def host_failure_rates(checked: DataFrame) -> DataFrame:
    """Aggregate ``host, failed_rules`` rows into ``host, n_docs, n_failed`` and the posterior mean ``host_rate``."""
    host_counts = store(
        checked.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    return host_counts.withColumn(
        "host_rate", (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally, so that a very large host cannot dominate the prior. With mean ``m`` and correlation
    ``r = 1 / (alpha + beta + 1)``, the observed rate over ``n`` documents has variance
    ``m (1 - m) (1/n + r (1 - 1/n))``, which is solved for ``r``.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, sampling_noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean = mean or 0.0
    if variance is None or mean in (0, 1) or sampling_noise == 1:
        strength = min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
    return mean * strength, (1 - mean) * strength


def _failed_rule_names(rules: Mapping[str, str]) -> Column:
    """Build an array column with the names of the rules that a row's counts fail."""
    names = (when(expr(rule), name) for name, rule in rules.items())
    return array_compact(array(*names)).cast("array<string>")


def _compute_text_counts(rows: pa.RecordBatch, texts: TextBatch) -> Columns:
    return {name: rows[name] for name in ("doc_id", "host")} | compute_text_statistics(
        texts
    )
