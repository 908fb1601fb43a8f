"""Jobs that build and report on the unified catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, current_timestamp, desc, lit, when

from shelfweld.operators import fusion, repair, works
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.catalog_quality import branch_quality
from shelfweld.operators.constraints import (
    DataError,
    foreign_key_violations,
    length_violations,
    primary_key_violations,
    require_empty,
    build_violation_report,
)
from shelfweld.operators.fusion import CompactMatches
from shelfweld.operators.matching import LinkSource
from shelfweld.operators.ordering import top_k
from shelfweld.operators.ratings import (
    compute_average_ratings,
    rating_totals,
    join_averages,
)
from shelfweld.operators.resolution import cluster_records
from shelfweld.operators.updates import union_with_label
from shelfweld.plans.cleaning import write_reviewed_lines
from shelfweld.plans.inputs import read_catalogs
from shelfweld.plans.loading import load_books, load_editions, load_ratings
from shelfweld.plans.ratings import write_rating_averages
from shelfweld.session import run_concurrently
from shelfweld.sources.schemas import BOOK_FIELDS, CATALOG_SCHEMA
from shelfweld.sources.scratch import materialize, scratch_scope
from shelfweld.sources.tables import resolve_raw_input_path, read_raw_input, read_tables
from shelfweld.sources.text_files import write_csv
from shelfweld.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def store_match_table(
    books: DataFrame,
    editions: DataFrame,
    warehouse: Warehouse,
    keyed_books: LinkSource | None = None,
) -> CompactMatches:
    """Link the sources and overwrite the ``matches`` table if the result satisfies its key constraints.

    Pass ``keyed_books`` to reuse an existing ``LinkSource`` for the books.
    """

    def validate_keys(matches: CompactMatches) -> None:
        violations = build_violation_report(
            l1_primary_key=primary_key_violations(matches.books, "id"),
            l2_primary_key=primary_key_violations(matches.editions, "id"),
            l1_foreign_key=foreign_key_violations(matches.paired_ids(), "l1_id", books),
            l2_foreign_key=foreign_key_violations(
                matches.paired_ids(), "l2_id", editions
            ),
        )
        require_empty(violations, "The match table breaks its key constraints")

    return warehouse.matches.replace_matches(
        CompactMatches.between(books, editions, keyed_books), validate_keys
    )


def write_catalog(
    matches: CompactMatches, rating_averages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the ``catalog`` table and report overlong ISBNs in ``long_isbns`` without dropping their rows.

    Editions flagged as ``delivered`` have no source id, so their ``l2_id`` is null.
    """

    def validate_row_count(catalog: DataFrame) -> None:
        match_entries = catalog.filter("branch != 'ratings_only'")
        expected, actual = run_concurrently(
            warehouse.spark, matches.n_decided, match_entries.count
        )
        if actual != expected:
            raise DataError(
                f"Attaching the averages turned {expected} entries into {actual}"
            )

    entries = fusion.build_unified_catalog(
        matches.decided_rows(), rating_averages, matches.editions
    )
    if "delivered" in matches.editions.columns:
        # Rows inserted by an upsert get higher ids than all existing rows.
        max_source_id = (
            matches.editions.filter("NOT delivered").agg(F.max("id")).first()[0]
        )
        entries = entries.withColumn(
            "l2_id", when(col("l2_id") <= max_source_id, col("l2_id"))
        )
    catalog = warehouse.table("catalog").replace(
        fusion.with_unique_id(entries), validate_row_count
    )
    warehouse.table("long_isbns").replace(
        length_violations(catalog, "isbn", fusion.MAX_ISBN_LENGTH)
    )
    return catalog


@scratch_scope()
def build_match_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the match table: all candidate pairs with both records' fields, plus all unpaired books."""
    match_rows = store_match_table(
        *read_catalogs(spark, data_dir), Warehouse(spark, output_dir)
    ).rows()
    require_empty(
        primary_key_violations(match_rows, "id"),
        "The ids of the match table are not unique",
    )
    return match_rows


@scratch_scope()
def fuse_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: link both catalogs, average the ratings and write one unified catalog.

    A book with only unverified pairs counts as neither linked nor unpaired, so it is excluded.
    ``lost_records`` lists those books, and ``fuse_catalog_lossless`` keeps them.
    """
    books, editions, ratings = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings"
    )
    warehouse = Warehouse(spark, output_dir)
    matches, rating_averages = run_concurrently(
        spark,
        lambda: store_match_table(books, editions, warehouse),
        lambda: write_rating_averages(ratings, warehouse),
    )
    return write_catalog(matches, rating_averages, warehouse)


@scratch_scope()
def fuse_catalog_lossless(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``lossless_catalog`` table, keeping books with only unverified pairs as single-source entries."""
    books, editions, ratings = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings"
    )

    def validate_completeness(catalog: DataFrame) -> None:
        missing_ids = {
            "l1": fusion.find_unpaired_ids(books, catalog, "l1_id").toDF("id"),
            "l2": fusion.find_unpaired_ids(editions, catalog, "l2_id").toDF("id"),
        }
        require_empty(
            union_with_label("source", missing_ids),
            "Some books did not reach the catalog",
        )

    pairs = materialize(MatchCascade(books, editions).verified_pairs())
    matches = fusion.with_record_fields(
        materialize(fusion.with_unpaired(pairs, books, editions, pairs)),
        books,
        editions,
    )
    entries = fusion.with_unique_id(
        fusion.build_unified_catalog(
            matches, compute_average_ratings(ratings), editions
        )
    )
    return (
        Warehouse(spark, output_dir)
        .table("lossless_catalog")
        .replace(entries, validate_completeness)
    )


def catalog_from_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline, from the three raw input files to the catalog and its CSV export."""
    paths = (
        resolve_raw_input_path(spark, data_dir, name)
        for name in ("l1_lines", "l2_book_lines", "l2_rating_lines")
    )
    return integrate_deliveries(spark, *paths, output_dir)


@scratch_scope()
def integrate_deliveries(
    spark: SparkSession,
    book_path: str,
    edition_path: str,
    rating_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the three raw input files, link and fuse them, and export the catalog as ``catalog_csv``.

    Each completed stage appends its row count to the ``stages`` table. Rerunning with the same
    ``output_dir`` skips the stages listed there, so use a new directory for new input files.
    """
    warehouse = Warehouse(spark, output_dir)
    run_stage = partial(_run_stage_once, warehouse.table("stages"))
    get_reviewed_lines = cache(
        lambda: materialize(
            repair.review_lines(read_raw_input(spark, book_path, "l1_lines"))
        )
    )

    def read_output(name: str) -> DataFrame:
        return warehouse.table(name).read()

    def prepare_books() -> None:
        run_stage(
            "reviewed_lines",
            lambda: write_reviewed_lines(get_reviewed_lines(), warehouse).count(),
        )
        run_stage(
            "l1_books", lambda: load_books(get_reviewed_lines(), warehouse).count()
        )

    def prepare_editions() -> None:
        run_stage(
            "l2_books",
            lambda: load_editions(
                read_raw_input(spark, edition_path, "l2_book_lines"), warehouse
            ).count(),
        )

    def prepare_ratings() -> None:
        run_stage("l2_ratings", lambda: load_ratings(rating_path, warehouse).count())
        run_stage(
            "rating_averages",
            lambda: write_rating_averages(read_output("l2_ratings"), warehouse).count(),
        )

    def export_catalog() -> int:
        with warehouse.table("catalog_csv").new_commit() as commit_dir:
            write_csv(read_output("catalog").select("id", *CATALOG_SCHEMA), commit_dir)
        return read_output("catalog").count()

    run_concurrently(spark, prepare_books, prepare_editions, prepare_ratings)
    run_stage(
        "matches",
        lambda: store_match_table(
            read_output("l1_books"), read_output("l2_books"), warehouse
        ).n_rows(),
    )
    run_stage(
        "catalog",
        lambda: write_catalog(
            warehouse.matches.matches(), read_output("rating_averages"), warehouse
        ).count(),
    )
    run_stage("catalog_csv", export_catalog)
    return read_output("catalog")


@scratch_scope()
def consolidate_works(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated catalog with one entry per work (a cluster of records connected by links or shared ISBNs).

    Each field takes its most frequent value, and ratings are aggregated across the work's ISBNs. The ``works``
    table is overwritten together with its ``crosswalk`` part, which maps every source book to its work.
    """
    books, editions, ratings = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings"
    )
    crosswalk = materialize(
        works.build_crosswalk(
            cluster_records(MatchCascade(books, editions, carry=["isbn"])), editions
        )
    )
    entries = works.consolidate(crosswalk, books, editions, rating_totals(ratings))
    return (
        Warehouse(spark, output_dir)
        .table("works")
        .replace(entries, crosswalk=crosswalk)
    )


def top_rated_books(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-rated books that appear in both catalogs.

    The top ``k`` entries come from the top ``k`` linked editions, so only those are paired and joined to book details.
    """
    books, editions, ratings = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings"
    )
    cascade = MatchCascade(books, editions, carry=["isbn", "book_title"])
    links = cascade.verified_links
    linked_editions = materialize(cascade.right.members(links))
    rated_editions = join_averages(
        linked_editions, compute_average_ratings(ratings)
    ).filter("avg_rating IS NOT NULL")
    rating_order = [desc("avg_rating"), "l2_id"]
    top_edition_links = links.join(
        broadcast(rated_editions.orderBy(*rating_order).limit(k)), "l2_group"
    )
    # A group's id is its lowest member id, so the top k pairs also come from the top k links.
    top_links = top_edition_links.orderBy(*rating_order, "l1_group").limit(k)
    top_pairs = top_k(
        cascade.left.rows.join(broadcast(top_links), cascade.left.identity),
        [*rating_order, "l1_id"],
        k,
    )
    detail_columns = [name for name in BOOK_FIELDS if name != "title"]
    enriched = books.withColumnRenamed("id", "l1_id").join(
        broadcast(top_pairs), "l1_id"
    )
    return enriched.selectExpr(
        "position",
        "l1_id",
        "l2_id",
        "isbn",
        "book_title AS title",
        *detail_columns,
        "avg_rating",
    )


def catalog_branch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness metrics for each of the four branches of the fused catalog."""
    books, editions, ratings = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings"
    )
    return branch_quality(
        books, editions, materialize(compute_average_ratings(ratings))
    )


def _run_stage_once(stages: Table, name: str, store: Callable[[], int]) -> None:
    if stages.commits(name):
        log.info("Stage %s is already finished", name)
        return
    summary = stages.spark.range(1).select(
        lit(name), lit(store()).cast("long"), current_timestamp()
    )
    stages.commit(name, rows=summary.toDF("stage", "n_rows", "finished_at"))
    log.info("Finished stage %s", name)
