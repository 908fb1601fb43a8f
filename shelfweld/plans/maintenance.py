"""Jobs that incrementally update stored tables from newly delivered files.

Each job starts from its table in ``output_dir`` if it exists, and from the source table otherwise. A table's
``files`` part is committed with its rows and tracks the files already ingested, so rerunning a job on the same
delivery is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfweld.operators import fusion
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.matching import BOOK_LINK_SPEC, LinkSpec, LinkSource
from shelfweld.operators.ratings import (
    compute_average_ratings,
    mean_rating,
    rating_totals,
)
from shelfweld.operators.updates import (
    diff_by_key,
    flag_members,
    get_latest_per_key,
    upsert_by_key,
    union_all,
    union_with_label,
    update_where,
)
from shelfweld.plans.catalog import write_catalog, store_match_table
from shelfweld.plans.inputs import read_catalogs
from shelfweld.plans.loading import delivered_editions, delivered_ratings
from shelfweld.session import run_concurrently
from shelfweld.sources.schemas import EDITION_SCHEMA
from shelfweld.sources.scratch import materialize, scratch_scope
from shelfweld.sources.tables import read_lines, read_table
from shelfweld.sources.warehouse import SNAPSHOT, Warehouse

_OLD_ID_EXPR = "IF(action = 'inserted', NULL, id) AS old_id"
_SUM_COLUMNS = ("n_ratings", "n_added", "rating_sum")


def upsert_l2_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered edition files into the ``l2_books`` table, keeping the latest record for each ISBN.

    The ``delivered`` column flags editions inserted by a delivery. The ``refused_files`` and ``without_isbn``
    parts report rejected files and records with no ISBN.
    """
    table = Warehouse(spark, output_dir).table("l2_books")
    stored = table.read_parts() or {"rows": read_table(spark, data_dir, "l2_books")}
    delivery = delivered_editions(
        read_lines(spark, data_dir, "l2_book_lines", stored.get("files"))
    )
    incoming = materialize(delivery["rows"])
    changes = materialize(
        get_latest_per_key(incoming.filter("isbn IS NOT NULL"), "isbn", order_by="id")
    )
    previously_delivered = (
        col("delivered") if "delivered" in stored["rows"].columns else lit(False)
    )
    merged = materialize(upsert_by_key(stored["rows"], changes, "isbn"))
    table.replace(
        merged.withColumn(
            "delivered", previously_delivered | (col("action") == "inserted")
        ).drop("action"),
        files=_union_with_stored(delivery["files"], stored.get("files")),
        refused_files=delivery["refused_files"],
        without_isbn=_union_with_stored(
            incoming.filter("isbn IS NULL"), stored.get("without_isbn")
        ),
    )
    return merged.selectExpr(_OLD_ID_EXPR, *EDITION_SCHEMA, "action")


def merge_catalog_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current average ratings into the ``catalog`` table by ISBN."""
    table = Warehouse(spark, output_dir).table("catalog")
    catalog = (
        table.read() if table.exists() else read_table(spark, data_dir, "old_catalog")
    )
    averages = materialize(
        compute_average_ratings(read_table(spark, data_dir, "l2_ratings")).dropna()
    )
    merged = upsert_by_key(catalog, averages, "isbn")
    if "branch" in catalog.columns:
        merged = update_where(
            merged, col("action") == "inserted", {"branch": lit("ratings_only")}
        )
    table.replace(merged.drop("action"))
    return merged.selectExpr(_OLD_ID_EXPR, "isbn", "title", "avg_rating", "action")


@scratch_scope()
def refresh_rating_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``rating_totals`` table from late-arriving rating files.

    The table stores sums and counts alongside the averages, so earlier ratings do not need to be reread.
    """
    table = Warehouse(spark, output_dir).table("rating_totals")
    stored = table.read_parts() or {
        "rows": table.replace(
            _compute_initial_totals(read_table(spark, data_dir, "l2_ratings"))
        )
    }
    delivery = delivered_ratings(
        read_lines(spark, data_dir, "l2_rating_lines", stored.get("files"))
    )
    new_totals = rating_totals(delivery["rows"]).withColumn("n_added", col("n_ratings"))
    totals = (
        union_all(stored["rows"], new_totals)
        .groupBy("isbn")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return table.replace(
        totals.select("*", mean_rating()),
        files=_union_with_stored(delivery["files"], stored.get("files")),
        refused_files=delivery["refused_files"],
    ).drop("rating_sum")


@scratch_scope()
def relink_after_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``pairs`` table with delivered editions and return the added and withdrawn pairs.

    Only new editions are linked, using the link spec the table was built with. Stored pairs remain valid, except
    for the fuzzy matches of a book that now has an exact match. ``origin`` indicates whether ``l2_id`` is a
    ``stored`` id or a ``delivered`` line number.
    """
    table = Warehouse(spark, output_dir).table("pairs")
    books, editions = read_catalogs(spark, data_dir)
    parts = table.read_parts()
    spec = (
        LinkSpec.from_row(parts["rules"].first())
        if "rules" in parts
        else BOOK_LINK_SPEC
    )

    def get_or_create_pairs() -> DataFrame:
        pairs = (
            parts["rows"]
            if parts
            else table.replace(MatchCascade(books, editions, spec).pairs())
        )
        return (
            pairs
            if "origin" in pairs.columns
            else pairs.withColumn("origin", lit("stored"))
        )

    def load_new_editions() -> dict[str, DataFrame]:
        return delivered_editions(
            read_lines(spark, data_dir, "l2_book_lines", parts.get("files"))
        )

    stored, delivery = run_concurrently(spark, get_or_create_pairs, load_new_editions)
    cascade = MatchCascade(
        books,
        materialize(delivery["rows"]),
        spec,
        already_matched=stored.filter("stage = 'exact'"),
    )
    added = materialize(cascade.pairs().withColumn("origin", lit("delivered")))
    flagged = flag_members(
        stored, added.filter("stage = 'exact'"), ["l1_id"], "now_matched"
    )
    is_superseded = expr("stage = 'fuzzy' AND now_matched")
    changes = union_with_label(
        "change", {"added": added, "withdrawn": flagged.filter(is_superseded)}
    )
    return table.commit(
        SNAPSHOT,
        rows=union_all(flagged.filter(~is_superseded).drop("now_matched"), added),
        changes=changes.select(
            "l1_id", "origin", "l2_id", "change", "stage", "sim", "authors_match"
        ),
        rules=spec.as_table(spark),
        files=_union_with_stored(delivery["files"], parts.get("files")),
        refused_files=delivery["refused_files"],
    )["changes"]


@scratch_scope()
def catalog_after_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply delivered edition and rating files to the stored sources, rebuild the catalog, and return the diff.

    The first run stores the sources and their catalog; later runs need only the two deliveries in ``data_dir``.
    Every entry in the old or new catalog is labeled ``added``, ``removed``, ``updated`` or ``kept``. Editions
    inserted by a delivery have no source id, so their entries have a null ``l2_id`` and are identified by ISBN.
    """
    warehouse = Warehouse(spark, output_dir)
    books, editions, totals, catalog = map(
        warehouse.table, ("l1_books", "l2_books", "rating_totals", "catalog")
    )

    def read_ratings() -> DataFrame:
        return read_table(
            spark,
            warehouse.folder if warehouse.table("l2_ratings").exists() else data_dir,
            "l2_ratings",
        )

    def prepare_book_source() -> LinkSource:
        stored = (
            books.read()
            if books.exists()
            else books.replace(read_table(spark, data_dir, "l1_books"))
        )
        return LinkSource.of(stored, "l1", BOOK_LINK_SPEC)

    def link_stored_sources() -> fusion.CompactMatches:
        return store_match_table(books.read(), editions.read(), warehouse, keyed_books)

    def build_catalog(matches: fusion.CompactMatches) -> DataFrame:
        return write_catalog(
            matches, totals.read().select("isbn", "avg_rating"), warehouse
        )

    def upsert_and_link() -> fusion.CompactMatches:
        with scratch_scope():
            upsert_l2_books(spark, data_dir, warehouse.folder)
        return link_stored_sources()

    keyed_books, *_ = run_concurrently(
        spark,
        prepare_book_source,
        lambda: editions.exists()
        or editions.replace(read_table(spark, data_dir, "l2_books")),
        lambda: totals.exists()
        or totals.replace(_compute_initial_totals(read_ratings())),
    )
    previous_catalog = (
        catalog.read() if catalog.exists() else build_catalog(link_stored_sources())
    )
    matches, _ = run_concurrently(
        spark,
        upsert_and_link,
        lambda: refresh_rating_averages(spark, data_dir, warehouse.folder),
    )
    return diff_by_key(
        previous_catalog.drop("id"), build_catalog(matches).drop("id"), fusion.ENTRY_KEY
    )


def _compute_initial_totals(ratings: DataFrame) -> DataFrame:
    return (
        rating_totals(ratings)
        .withColumn("n_added", lit(0).cast("long"))
        .select("isbn", *_SUM_COLUMNS, mean_rating())
    )


def _union_with_stored(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    return rows if stored is None else stored.unionByName(rows)
