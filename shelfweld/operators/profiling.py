"""Data profiling operators that accept any DataFrame and return their results as DataFrames.

Unless stated otherwise, *missing* means null, an empty string or a non-finite number. Whitespace-only
strings and the string ``NaN`` are not considered missing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    row_number,
    sha2,
    split,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from shelfweld.functions.cells import cell_count
from shelfweld.functions.text import Text, split_and_strip_words
from shelfweld.functions.values import MISSING_MARKER, named, missing_to_null
from shelfweld.operators.ordering import with_row_numbers, with_running_total
from shelfweld.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A single task merges all partial sketches, so cap the number of scan tasks regardless of table size.
MAX_SKETCHES = 4096


def get_text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_by_label(
    df: DataFrame,
    label_col: str,
    aggregates_by_label: Mapping[object, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per key of ``aggregates_by_label``, with the key in ``label_col`` and its named aggregates.

    All aggregates are computed in a single pass. Unlike ``groupBy``, this returns rows even for an empty input.
    """
    structs = (
        struct(
            lit(key).alias(label_col),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        for key, aggregates in aggregates_by_label.items()
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column, with ``column_name`` and its named aggregates."""
    return aggregate_by_label(
        df, "column_name", {field.name: build_aggregates(field) for field in df.schema}
    )


def count_missing_per_row(df: DataFrame) -> Column:
    """Return an expression that counts the missing values in each row."""
    return sum(isnull(missing_to_null(field)).cast("long") for field in df.schema)


def complete_rows(df: DataFrame) -> DataFrame:
    """Return rows with no missing values. Null checks are applied separately to allow predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in df.columns)
    ).filter(count_missing_per_row(df) == 0)


def table_profile(df: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, missing cells, duplicate rows and complete rows.

    Rows are compared by SHA-256 digest, so the shuffle carries a 32-byte hash instead of the full row.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    values = [
        (
            missing_to_null(f) + 0
            if isinstance(f.dataType, NumericType)
            else missing_to_null(f)
        )
        for f in df.schema
    ]
    digest = unhex(sha2(to_json(struct(*values)), 256))
    row_counts = df.groupBy(digest, count_missing_per_row(df).alias("missing")).agg(
        count("*").alias("copies")
    )
    totals = row_counts.selectExpr(
        "sum(copies) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        "sum(copies * missing) AS missing_cells",
        "sum(copies - 1) AS duplicate_rows",
        "sum(copies) FILTER (WHERE missing = 0) AS complete_rows",
    )
    return totals.fillna(0).selectExpr(
        "*", "try_divide(100D * complete_rows, n_rows) AS complete_pct"
    )


def completeness(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of non-null values, empty strings and ``NaN`` strings.

    ``complete_pct`` is the percentage of the table's rows that contain no nulls.
    """
    n_rows = count("*")
    has_no_nulls = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))
    complete_pct = try_divide(count_if(has_no_nulls) * 100.0, n_rows)

    def build_aggregates(field: StructField) -> dict[str, Column]:
        text = (
            named(field.name) if isinstance(field.dataType, StringType) else lit(None)
        )
        return {
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": n_rows,
            "n_non_null": count(named(field.name)),
            "n_empty": count_if(text == ""),
            "n_nan_text": count_if(text == MISSING_MARKER),
            "complete_pct": complete_pct,
        }

    return aggregate_per_column(df, build_aggregates)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact missing counts, distinct counts and summary statistics for each column.

    Statistics describe the value for numeric columns and the string length otherwise. Quartiles come
    from a running total over the sorted distinct measures, so unlike Spark's ``percentile`` they never
    collect a column's values in a single task.
    """
    distribution = materialize(_compute_measure_distribution(df))
    summary = materialize(
        distribution.groupBy("column_name").agg(
            expr("sum(n_rows) FILTER (WHERE measure IS NULL) AS n_missing"),
            expr("sum(n_values) FILTER (WHERE measure IS NOT NULL) AS n_distinct"),
            expr("sum(n_rows) FILTER (WHERE measure = 0) AS n_zeros"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
            expr(
                "sum(measure * n_rows) / sum(n_rows) FILTER (WHERE measure IS NOT NULL) AS mean_value"
            ),
        )
    )
    ranked = with_running_total(
        distribution.dropna(), ["column_name", "measure"], "n_rows", "rank_after"
    )
    bounds = ranked.groupBy("column_name").agg(
        expr("min(rank_after - n_rows) AS start"), F.sum("n_rows").alias("n")
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = f"{probability}D * (n - 1)"
        lower = f"min(measure) FILTER (WHERE rank_after - start > floor({rank}))"
        upper = f"min(measure) FILTER (WHERE rank_after - start > ceil({rank}))"
        return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")

    # Both broadcast tables have one row per column.
    dispersion_stats = (
        ranked.join(broadcast(bounds), "column_name")
        .join(broadcast(summary.select("column_name", "mean_value")), "column_name")
        .groupBy("column_name")
        .agg(
            expr(
                "sqrt(try_divide(sum(n_rows * pow(measure - mean_value, 2)), sum(n_rows) - 1)) AS std_dev"
            ),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )
    columns_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    profile = columns_df.join(summary, "column_name", "left").join(
        dispersion_stats, "column_name", "left"
    )
    return profile.fillna(0, ["n_missing", "n_distinct", "n_zeros"])


def approximate_text_profile(df: DataFrame) -> DataFrame:
    """Estimate distinct counts and length quantiles per text column in one pass, using fixed-size sketches.

    The distinct count has a standard error of 0.4%, and the quantile rank error is at most 0.1%.
    """

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = named(field.name)
        # Hash each value first because the HLL sketch ignores empty strings.
        hll_sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 16)
        length_quantiles = percentile_approx(
            length(value).cast("long"), [0.5, 0.99], 1000
        )
        return {
            "n_values": count(value),
            "approx_distinct": hll_sketch_estimate(hll_sketch),
            "median_length": get(length_quantiles, 0),
            "p99_length": get(length_quantiles, 1),
        }

    return aggregate_per_column(
        df.select(*map(named, get_text_columns(df))).coalesce(MAX_SKETCHES),
        build_aggregates,
    )


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Find each text column's non-null values that occur in at least ``min_share`` of rows, with ``approx_rows``.

    Runs in one pass with a Misra-Gries sketch per column, without shuffling the values. The count error is at
    most a tenth of ``min_share`` times the row count, and values below half of ``min_share`` are never reported.
    """
    max_reported = math.ceil(2 / min_share) + 1
    max_tracked = math.ceil(30 / min_share)

    def build_aggregates(field: StructField) -> dict[str, Column]:
        return {
            "top": expr(f"approx_top_k(`{field.name}`, {max_reported}, {max_tracked})"),
            "n_rows": count("*"),
        }

    counts = aggregate_per_column(df.coalesce(MAX_SKETCHES), build_aggregates).select(
        "column_name", "n_rows", inline("top")
    )
    heavy_hitters = counts.filter(
        isnotnull("item") & (col("count") >= col("n_rows") * (0.75 * min_share))
    )
    return heavy_hitters.selectExpr(
        "column_name", "item AS value", "count AS approx_rows"
    )


def get_frequent_values(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of each text column, with their ``share`` of the table's rows."""
    values = df.unpivot(
        [], [named(name) for name in get_text_columns(df)], "column_name", "value"
    ).filter("value != ''")
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n_rows"))
    # Spark applies the window limit before the shuffle, so no single task receives all of a column's values.
    position = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n_rows"), "value")
    )
    top_k = counts.withColumn("position", position).filter(col("position") <= k)
    share = col("n_rows") / df.agg(count("*")).scalar()
    return top_k.select(
        "column_name", "position", "value", "n_rows", share.alias("share")
    )


def count_tokens(df: DataFrame) -> DataFrame:
    """Return ``n_occurrences`` and ``share`` per text column, ``kind`` (``character`` or ``word``) and ``token``."""
    values = df.unpivot(
        [], [named(name) for name in get_text_columns(df)], "column_name", "value"
    ).filter("value != ''")
    tokens_by_kind = create_map(
        lit("character"),
        split("value", ""),
        lit("word"),
        split_and_strip_words("value"),
    )
    token_arrays = values.select(
        "column_name", explode_outer(tokens_by_kind).alias("kind", "tokens")
    )
    tokens = token_arrays.select(
        "column_name", "kind", explode("tokens").alias("token")
    )
    counts = materialize(
        tokens.groupBy(*tokens.columns).agg(count("*").alias("n_occurrences"))
    )
    # The broadcast table has two rows per column.
    totals = counts.groupBy("column_name", "kind").agg(
        F.sum("n_occurrences").alias("total")
    )
    with_totals = counts.join(broadcast(totals), ["column_name", "kind"])
    return with_totals.selectExpr(*counts.columns, "n_occurrences / total AS share")


def compute_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram of finite values, including empty bins. A constant column yields one bin."""
    values = df.select(
        missing_to_null(df.schema[column]).cast("double").alias("value")
    ).dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    n_bins = 0 if min_value is None else 1 if min_value == max_value else bins
    min_value, span = (min_value, max_value - min_value) if n_bins else (0.0, 0.0)
    bin_index = least(
        floor(try_divide((col("value") - min_value) * float(bins), lit(span))),
        lit(n_bins - 1),
    )
    counts = values.groupBy(bin_index.alias("id")).count()

    def compute_bin_edge(index: Column) -> Column:
        return index * span / bins + min_value

    return (
        df.sparkSession.range(n_bins)
        .join(counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            compute_bin_edge(col("id")).alias("lower_edge"),
            compute_bin_edge(col("id") + 1).alias("upper_edge"),
            zeroifnull("count").alias("n_rows"),
        )
    )


def count_format_patterns(
    df: DataFrame, masks: Mapping[str, Callable[[Text], Column]]
) -> DataFrame:
    """Count the format patterns in each column, returning ``column_name, mask, pattern, n_rows``."""
    pattern_structs = (
        struct(
            lit(column).alias("column_name"),
            lit(name).alias("mask"),
            mask(named(column)).alias("pattern"),
        )
        for column in df.columns
        for name, mask in masks.items()
    )
    patterns = df.select(array(*pattern_structs).alias("masked")).select(
        inline_outer("masked")
    )
    return patterns.groupBy(*patterns.columns).agg(count("*").alias("n_rows"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and their ``position`` by descending frequency."""
    duplicates = materialize(
        df.groupBy(*keys).agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    return with_row_numbers(duplicates, [desc("n_rows"), *map(asc_nulls_last, keys)])


def cell_count_histogram(
    lines: DataFrame, expected: int, line: str = "line"
) -> DataFrame:
    """Count lines by number of CSV cells, with ``fewer``, ``exact`` and ``more`` totals relative to ``expected``."""
    counts = lines.groupBy(cell_count(line).alias("n_cells")).agg(
        count("*").alias("n_lines")
    )
    width_status = (
        when(col("n_cells") < expected, "fewer")
        .when(col("n_cells") > expected, "more")
        .otherwise("exact")
    )
    return counts.withColumn("fit", width_status).withColumn(
        "fit_lines", F.sum("n_lines").over(Window.partitionBy("fit"))
    )


def _compute_measure_distribution(df: DataFrame) -> DataFrame:
    """Count rows and distinct values per column and measure (numeric value or string length, null if missing)."""

    def build_cell_struct(field: StructField) -> Column:
        value = missing_to_null(field)
        if isinstance(field.dataType, NumericType):
            measure = value
            distinct_key = lit(None).cast("string")
        else:
            # The length and digest are enough to identify a long string, so the full text is not needed.
            text = value.cast("string")
            measure = length(text)
            distinct_key = when(length(text) > 64, sha2(text, 256)).otherwise(text)
        return struct(
            lit(field.name).alias("column_name"),
            measure.cast("double").alias("measure"),
            distinct_key.alias("identity"),
        )

    cells = df.select(array(*map(build_cell_struct, df.schema)).alias("cells")).select(
        inline_outer("cells")
    )
    value_counts = cells.groupBy("column_name", "measure", "identity").count()
    return value_counts.groupBy("column_name", "measure").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_values")
    )
