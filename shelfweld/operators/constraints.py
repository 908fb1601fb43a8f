"""Key and length constraint checks that report violations as ``bad_value, n_rows`` instead of failing a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, length

from shelfweld.operators.updates import union_with_label


class DataError(ValueError):
    """Raised when data violates a constraint that a job must enforce."""


def primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return null or duplicate key values."""
    return _cast_bad_value_to_string(
        _value_counts(df, column).filter("bad_value IS NULL OR n_rows > 1")
    )


def foreign_key_violations(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Return non-null values with no matching key in the parent table."""
    parent_values = parent.select(col(parent_key).alias("bad_value"))
    return _cast_bad_value_to_string(
        _value_counts(df.filter(isnotnull(column)), column).join(
            parent_values, "bad_value", "anti"
        )
    )


def length_violations(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return values longer than ``max_length`` code points."""
    return _value_counts(df.filter(length(column) > max_length), column)


def build_violation_report(**violations_by_rule: DataFrame) -> DataFrame:
    """Union the violations of several rules, using each keyword name as the ``rule`` label."""
    return union_with_label("rule", violations_by_rule)


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise a ``DataError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("bad_value")).agg(count("*").alias("n_rows"))


def _cast_bad_value_to_string(violations: DataFrame) -> DataFrame:
    return violations.withColumn("bad_value", col("bad_value").cast("string"))
