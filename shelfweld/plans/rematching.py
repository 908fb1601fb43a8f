"""Job that resets previous match results and reruns matching in the same staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfweld.functions.text import as_column
from shelfweld.operators.best_match import with_best_book
from shelfweld.operators.matching import prepare_link_sources, exact_links
from shelfweld.operators.skew import lookup_join
from shelfweld.operators.updates import flag_members
from shelfweld.plans.inputs import read_catalogs
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import scratch_scope
from shelfweld.sources.tables import read_table
from shelfweld.sources.warehouse import Warehouse

_MATCH_COLUMNS = (
    "l2_id",
    "l1_id",
    "sim",
    "isbn AS l2_isbn",
    "book_title AS l2_book_title",
)


@scratch_scope()
def reset_and_rematch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the match state, then match each edition to the first book with an identical title that lists its author.

    The state consists of the ``title_matches`` table, its copy ``title_matches_scratch`` and the per-id ``matched``
    flags in ``l1_flags`` and ``l2_flags``. If no state exists yet, it is seeded from the manually confirmed pairs.
    Unmatched editions are included in the output.
    """
    warehouse = Warehouse(spark, output_dir)
    matches_table = warehouse.table("title_matches")
    scratch_table = warehouse.table("title_matches_scratch")
    books, editions = read_catalogs(spark, data_dir)

    def write_flags(side: str, source: DataFrame, pairs: DataFrame) -> None:
        ids = pairs.select(col(f"{side}_id").alias("id"))
        warehouse.table(f"{side}_flags").replace(
            flag_members(source.select("id"), ids, ["id"], "matched")
        )

    def refresh_flags() -> None:
        pairs = matches_table.read()
        run_concurrently(
            spark,
            partial(write_flags, "l1", books, pairs),
            partial(write_flags, "l2", editions, pairs),
        )

    def reset_state() -> None:
        if not matches_table.exists():
            confirmed = read_table(spark, data_dir, "pair_reviews").filter("same_book")
            scratch_table.replace(
                matches_table.replace(
                    _filter_existing_pairs(confirmed, books, editions)
                )
            )
            refresh_flags()
        matches_table.empty()
        scratch_table.drop()
        refresh_flags()

    def match_editions() -> DataFrame:
        left, right = prepare_link_sources(
            books, editions, carry=["isbn", "book_title"], title_key=as_column
        )
        return with_best_book(exact_links(left, right), right, "left").selectExpr(
            *_MATCH_COLUMNS
        )

    _, new_matches = run_concurrently(spark, reset_state, match_editions)
    matches_table.commit(rows=new_matches)
    refresh_flags()
    return matches_table.read()


def _filter_existing_pairs(
    pairs: DataFrame, books: DataFrame, editions: DataFrame
) -> DataFrame:
    distinct_pairs = pairs.selectExpr("l1_id", "l2_id", "1D AS sim").distinct()
    pairs_with_book = lookup_join(
        distinct_pairs,
        books.selectExpr("id AS l1_id"),
        ["l1_id"],
        "semi",
        keys_of=pairs,
    )
    valid_pairs = lookup_join(
        pairs_with_book,
        editions.withColumnRenamed("id", "l2_id"),
        ["l2_id"],
        keys_of=pairs,
    )
    return valid_pairs.selectExpr(*_MATCH_COLUMNS)
