"""DataFrame equivalents of the SQL ALTER, UPDATE, INSERT and MERGE statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from shelfweld.operators.ordering import with_row_numbers
from shelfweld.operators.skew import lookup_join, anti_join


def project_to_schema(
    df: DataFrame, schema: Mapping[str, str], **overrides: Column
) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to its types.

    Keyword arguments override existing columns of the same name. Missing columns are filled with nulls.
    """
    column_exprs = {**{name: col(name) for name in df.columns}, **overrides}
    return df.select(
        *(
            column_exprs.get(name, lit(None)).cast(schema[name]).alias(name)
            for name in schema
        )
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending a column that identifies the source of each row."""
    return union_all(
        *(df.select(lit(name).alias(label_column), "*") for name, df in dfs.items())
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match ``condition``. All assignments are evaluated against the original values."""
    update_exprs = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return df.withColumns(update_exprs)


def update_from(
    df: DataFrame, changes: DataFrame, on: Sequence[str], flag_column: str = "updated"
) -> DataFrame:
    """Overwrite columns with the values in ``changes``, including nulls, and flag the matched rows.

    ``changes`` must have one row per key.
    """
    value_columns = [name for name in changes.columns if name not in on]
    joined = lookup_join(
        df, changes.select(*on, struct(*value_columns).alias("_change")), on, "left"
    )
    flagged = joined.withColumn(flag_column, isnotnull("_change"))
    updated = update_where(
        flagged,
        col(flag_column),
        {name: col("_change")[name] for name in value_columns},
    )
    return updated.select(*df.columns, flag_column)


def flag_members(
    df: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    flag_column: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean column marking rows whose key exists in ``members``, which may have duplicate keys."""
    keys = members.select(*on).distinct().withColumn(flag_column, lit(True))
    return lookup_join(df, keys, on, "left", keys_of).select(
        *df.columns, isnotnull(flag_column).alias(flag_column)
    )


def get_latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, dropping the ``order_by`` column."""
    values = struct(*(name for name in df.columns if name not in (key, order_by)))
    return (
        df.groupBy(key)
        .agg(max_by(values, order_by).alias("_latest"))
        .select(key, "_latest.*")
    )


def upsert_by_key(
    target: DataFrame, changes: DataFrame, key: str, id_column: str = "id"
) -> DataFrame:
    """Upsert ``changes`` into ``target``, updating all matched rows and inserting unmatched changes with new ids.

    ``changes`` must have one row per non-null key and is read more than once. The ``action`` column marks each
    row as ``kept``, ``updated`` or ``inserted``. Reapplying the same changes leaves the data unchanged.
    """
    existing = update_from(target, changes, [key], "_updated")
    existing = existing.withColumn(
        "action", when(col("_updated"), "updated").otherwise("kept")
    ).drop("_updated")
    max_id = target.agg(F.max(id_column)).first()[0] or 0
    new_rows = anti_join(changes, target, key)
    inserted = with_row_numbers(
        new_rows, [key], id_column, start=max_id + 1
    ).withColumn("action", lit("inserted"))
    return union_all(existing, inserted)


def diff_by_key(
    before: DataFrame, after: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Compare two tables by key, setting ``change`` to ``added``, ``removed``, ``updated`` or ``kept`` for each row.

    ``key`` must be unique in both and is compared null-safely. Doubles within ``tolerance`` count as equal.
    Removed rows carry their old values; all other rows carry their new values.
    """
    value_columns = [name for name in after.columns if name not in key]
    old, new = (
        df.select(struct(*key).alias("key"), struct(*value_columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )

    def is_unchanged(name: str) -> Column:
        old_value = col("old")[name]
        new_value = col("new")[name]
        if not isinstance(after.schema[name].dataType, DoubleType):
            return old_value.eqNullSafe(new_value)
        return old_value.eqNullSafe(new_value) | (
            F.abs(old_value - new_value) <= tolerance
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(reduce(and_, map(is_unchanged, value_columns)), "kept")
        .otherwise("updated")
    )
    diff = old.join(new, "key", "full").withColumns(
        {"change": change_type, "shown": coalesce("new", "old")}
    )
    return diff.select("key.*", "change", "shown.*")
