"""Pairwise column associations and data quality alerts for a table.

Associations are computed from sparse contingency tables over all values, with marginal totals aggregated and
joined back.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnull,
    least,
    lit,
    when,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from shelfweld.functions.values import missing_to_null
from shelfweld.operators import profiling
from shelfweld.operators.skew import lookup_join
from shelfweld.operators.updates import union_all, union_with_label
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import materialize, materialize_all

# Number of equal-width bins for numeric columns. Text columns use one category per distinct value.
N_NUMERIC_BINS = 20

# Alert name -> (reported value, trigger condition), as SQL expressions over a column profile.
COLUMN_ALERTS = {
    "missing": ("n_missing / n_rows", "n_missing > 0.05 * n_rows"),
    "constant": ("n_distinct", "n_distinct = 1"),
    "unique": ("n_distinct", "n_distinct = n_rows"),
    "high_cardinality": ("n_distinct", "top_rows IS NOT NULL AND n_distinct > 50"),
    # The top value's share is more than halfway between a uniform share and 100%.
    "dominant_value": (
        "top_rows / (n_rows - n_missing)",
        "top_rows > (1 + even_share) / 2 * (n_rows - n_missing)",
    ),
    "zeros": ("n_zeros / n_rows", "n_zeros > 0.05 * n_rows"),
}
STRONG_ASSOCIATION_THRESHOLD = 0.5


def association_report(df: DataFrame) -> DataFrame:
    """Report associations and alerts as ``section, metric, column_name, other_column, value, n_rows``.

    - ``association``: Cramer's V for two columns, over the ``n_rows`` rows where both are present.
    - ``missing_correlation``: the correlation between two columns' missing-value indicators.
    - ``missing_pattern``: the fraction of rows missing exactly the listed columns.
    - ``alert``: one of ``COLUMN_ALERTS``, ``duplicate_rows`` or ``strong_association``.
    """
    column_profile, frequent_values, table_profile = run_concurrently(
        df.sparkSession,
        lambda: materialize(profiling.column_profile(df)),
        lambda: materialize(profiling.get_frequent_values(df, 1)),
        lambda: materialize(profiling.table_profile(df)),
    )
    cell_counts = materialize(_contingency_tables(df, column_profile))
    associations = materialize(_with_column_names(_cramers_v(cell_counts), df))
    association_alerts = associations.filter(
        col("value") > STRONG_ASSOCIATION_THRESHOLD
    ).withColumn("metric", lit("strong_association"))
    duplicate_alerts = table_profile.filter("duplicate_rows > 0").selectExpr(
        "'duplicate_rows' AS metric", "duplicate_rows / n_rows AS value", "n_rows"
    )
    sections = {
        "association": associations,
        "missing_correlation": _with_column_names(
            _missing_correlation(cell_counts), df
        ),
        "missing_pattern": missing_patterns(df),
        "alert": union_all(
            _column_alerts(column_profile, frequent_values, table_profile),
            duplicate_alerts,
            association_alerts,
        ),
    }
    report = union_with_label("section", sections)
    return report.select(
        "section", "metric", "column_name", "other_column", "value", "n_rows"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return the row count and share for each combination of missing columns, listed in ``column_name``."""
    missing_columns = concat_ws(
        ", ", *(when(isnull(missing_to_null(field)), field.name) for field in df.schema)
    )
    patterns = df.groupBy(missing_columns.alias("column_name")).agg(
        count("*").alias("n_rows")
    )
    return patterns.withColumns(
        {"metric": lit("share"), "value": col("n_rows") / df.agg(count("*")).scalar()}
    )


def _contingency_tables(df: DataFrame, column_profile: DataFrame) -> DataFrame:
    """Count rows (``n``) by categories ``a, b`` for each numbered column ``pair``. Missing values map to null."""
    ranges = {
        row.column_name: (row.min_value or 0.0, row.max_value or 0.0)
        for row in column_profile.collect()
    }

    def encode_category(field: StructField) -> Column:
        value = missing_to_null(field)
        if isinstance(field.dataType, NumericType):
            low, high = ranges[field.name]
            code = least(
                width_bucket(value, lit(low), lit(high), N_NUMERIC_BINS),
                lit(N_NUMERIC_BINS),
            )
        else:
            code = xxhash64(value)
        return when(value.isNotNull(), code)

    pair_exprs = [
        f"{pair}, codes[{a}], codes[{b}]"
        for pair, (a, b) in enumerate(combinations(range(len(df.columns)), 2))
    ]
    code_counts = df.groupBy(
        array(*map(encode_category, df.schema)).alias("codes")
    ).count()
    cells = code_counts.selectExpr(
        "count", f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (pair, a, b)"
    )
    return cells.groupBy("pair", "a", "b").agg(F.sum("count").alias("n"))


def _with_column_names(pair_metrics: DataFrame, df: DataFrame) -> DataFrame:
    """Replace the ``pair`` index with the names of its two columns."""
    first, second = (
        get(lit(list(names)), "pair")
        for names in zip(*combinations(df.columns, 2), strict=True)
    )
    return pair_metrics.withColumns(
        {"column_name": first, "other_column": second}
    ).drop("pair")


def _cramers_v(cell_counts: DataFrame) -> DataFrame:
    """Compute Cramer's V with Bergsma's bias correction, which avoids spurious associations in sparse tables.

    The result is null if either column is constant or has only unique values, as the table is then uninformative.
    """
    non_null_cells = cell_counts.dropna()
    row_totals, column_totals = materialize_all(
        *(
            non_null_cells.groupBy("pair", side).agg(F.sum("n").alias(f"n_{side}"))
            for side in "ab"
        )
    )
    with_marginals = lookup_join(
        lookup_join(non_null_cells, row_totals, ["pair", "a"]),
        column_totals,
        ["pair", "b"],
        keys_of=non_null_cells,
    )
    terms = union_all(
        with_marginals.selectExpr("pair", "n", "n / n_a * n / n_b AS term"),
        row_totals,
        column_totals,
    )
    pair_stats = terms.groupBy("pair").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(term) - 1 AS phi2"),
        *(expr(f"count({side}) - 1D AS free_{side}") for side in "ab"),
    )
    corrected = pair_stats.selectExpr(
        "pair",
        "n_rows",
        "greatest(0, phi2 - try_divide(free_a * free_b, n_rows - 1)) AS phi2",
        *(
            f"free_{side} * (1 - try_divide(free_{side}, n_rows - 1)) AS free_{side}"
            for side in "ab"
        ),
    )
    value_expr = (
        "sqrt(try_divide(least(phi2, free_a, free_b), least(free_a, free_b))) AS value"
    )
    return corrected.selectExpr("pair", "'cramers_v' AS metric", value_expr, "n_rows")


def _missing_correlation(cell_counts: DataFrame) -> DataFrame:
    missing_rates = cell_counts.groupBy("pair").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(IF(a IS NULL, n, 0)) / sum(n) AS p_a"),
        expr("sum(IF(b IS NULL, n, 0)) / sum(n) AS p_b"),
        expr("sum(IF(a IS NULL AND b IS NULL, n, 0)) / sum(n) AS p_both"),
    )
    phi = "try_divide(p_both - p_a * p_b, sqrt(p_a * (1 - p_a) * p_b * (1 - p_b)))"
    return missing_rates.selectExpr(
        "pair", "'phi' AS metric", f"{phi} AS value", "n_rows"
    )


def _column_alerts(
    column_profile: DataFrame, frequent_values: DataFrame, table_profile: DataFrame
) -> DataFrame:
    top_value_counts = frequent_values.filter("position = 1").selectExpr(
        "column_name", "n_rows AS top_rows"
    )
    column_stats = column_profile.join(
        top_value_counts, "column_name", "left"
    ).withColumns(
        {
            "n_rows": table_profile.select("n_rows").scalar(),
            "even_share": expr("try_divide(1, n_distinct)"),
        }
    )
    alert_exprs = ", ".join(
        f"'{name}', IF({condition}, double({value}), NULL)"
        for name, (value, condition) in COLUMN_ALERTS.items()
    )
    alerts = column_stats.filter("n_rows > 0").selectExpr(
        "column_name",
        "n_rows",
        f"stack({len(COLUMN_ALERTS)}, {alert_exprs}) AS (metric, value)",
    )
    return alerts.filter("value IS NOT NULL")
