"""DataFrame steps shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfweld.operators.sizing import (
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_for_parallelism,
)
from shelfweld.session import default_setting
from shelfweld.sources.scratch import materialize_result

# A join key with more rows than this is salted.
HOT_ROWS = 50_000
# Maximum number of hot keys. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 1024
# Spark's minimum scan split size. Less input than this per core leaves cores idle.
_SPLIT_BYTES = 4 << 20


def stored[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Materialize a step's result in the shared checkpoint directory, and free its intermediates and shuffle files.

    Losing an executor then recomputes at most one step, and only one step's shuffle files are on disk at a time.
    Also lets AQE choose a shuffled hash join over a sort-merge join when every build-side partition is small.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark: SparkSession = args[0].sparkSession
        with (
            default_setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
            ),
            default_setting(
                spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
            ),
        ):
            return materialize_result(lambda: step(*args, **kwargs))

    return wrapper


@stored
def store(df: DataFrame) -> DataFrame:
    return df


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` as UTF-8 bytes and ``extra_cols``, to avoid column name collisions."""
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        to_utf8_bytes(docs[text_col]).alias("text"),
        *extra_cols,
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(texts, "doc_id")
        if estimate_size_bytes(docs) < n_cores * _SPLIT_BYTES
        else texts
    )


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def text_version(text: Column) -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return F.hash(to_utf8_bytes(text))


def doc_version_condition(doc_id: Column, text: Column, results: DataFrame) -> Column:
    """Build the condition that joins a document to ``results`` on ``doc_id`` (null-safe) and ``version``."""
    return doc_id.eqNullSafe(results["doc_id"]) & (
        text_version(text) == results["version"]
    )


def find_hot_keys(
    counts: DataFrame, on: Sequence[str], n_rows: str = "n_rows"
) -> list[int]:
    """Return the hashes of the keys that ``salted_join`` should salt, given a table of row counts per key."""
    hot_keys = (
        counts.filter(col(n_rows) > HOT_ROWS).orderBy(desc(n_rows)).limit(MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in hot_keys.select(xxhash64(*on)).collect()]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
    salt_cols: Sequence[Column] = (),
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys and replicating their lookup rows per salt.

    The salt is a hash of ``salt_cols`` (default: all columns), so it is deterministic across task retries.
    """
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    is_hot = expr(
        f"xxhash64({', '.join(on)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
    )
    n_salts = when(is_hot, min(get_shuffle_partitions(rows), MAX_SALTS)).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", pmod(F.hash(*salt_cols or rows.columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def filter_by_group(
    rows: DataFrame, on: Sequence[str], *aggregates: Column, having: str = "n_rows > 1"
) -> DataFrame:
    """Return the rows whose group satisfies ``having``, with the group size ``n_rows`` and ``aggregates`` added.

    Unlike a window function, this never forces a whole group into one task. ``rows`` is scanned twice.
    """
    groups = store(
        rows.groupBy(*on).agg(count("*").alias("n_rows"), *aggregates).filter(having)
    )
    return salted_join(rows, groups, on, find_hot_keys(groups, on))
