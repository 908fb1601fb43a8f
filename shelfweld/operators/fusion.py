"""Build the match table from linked pairs, and the unified catalog from the match table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfweld.functions.text import alnum_key
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.matching import LinkSource
from shelfweld.operators.ordering import with_row_numbers
from shelfweld.operators.ratings import join_averages
from shelfweld.operators.skew import expand_pairs, lookup_join, anti_join
from shelfweld.operators.updates import union_all
from shelfweld.session import run_concurrently
from shelfweld.sources.schemas import (
    BOOK_FIELDS,
    CATALOG_SCHEMA,
    EDITION_SCHEMA,
    REVIEWED_BOOK_SCHEMA,
)

CATALOG_COLUMNS = ("branch", "l1_id", "l2_id", *CATALOG_SCHEMA)
# Composite key of a catalog entry, compared with null-safe equality.
ENTRY_KEY = ("branch", "l1_id", "l2_id", "isbn")
MAX_ISBN_LENGTH = 13


class CompactMatches(NamedTuple):
    """A lossless representation of the match table that avoids quadratic growth on common titles.

    Each pair of similar ``titles`` implies the cross product of its ``l1_members`` and ``l2_members``,
    so only the ``verified`` pairs are stored explicitly. Each record's payload is stored once, in
    ``books`` or ``editions``, rather than repeated for every pair.
    """

    verified: DataFrame
    titles: DataFrame
    l1_members: DataFrame
    l2_members: DataFrame
    books: DataFrame
    editions: DataFrame

    @classmethod
    def between(
        cls,
        books: DataFrame,
        editions: DataFrame,
        prepared_books: LinkSource | None = None,
    ) -> CompactMatches:
        cascade = MatchCascade(prepared_books or books, editions)
        titles = cascade.fuzzy_titles
        verified, *members = run_concurrently(
            books.sparkSession,
            cascade.verified_pairs,
            lambda: cascade.fuzzy_members(cascade.left).select("l1_id", "l1_key"),
            lambda: cascade.fuzzy_members(cascade.right).select("l2_id", "l2_key"),
        )
        return cls(verified, titles, *members, books, editions)

    def rows(self) -> DataFrame:
        """Build the match table: every pair with both payloads, plus unpaired records. Ids are deterministic."""
        pair_key = ["l1_id", "l2_id"]
        fuzzy_pairs = expand_pairs(
            self.titles, self.l1_members, ["l1_key"], self.l2_members, ["l2_key"]
        )
        unverified = fuzzy_pairs.select(*pair_key, "sim").join(
            self.verified, pair_key, "anti"
        )
        numbered = with_row_numbers(
            union_all(self._decided(), unverified), pair_key, "id"
        )
        return with_record_fields(numbered, self.books, self.editions)

    def decided_rows(self) -> DataFrame:
        """Return the ``rows`` included in the catalog (verified pairs and unpaired records), without row ids."""
        return with_record_fields(
            self._decided(), self.books, self.editions, keys_of=self.verified
        )

    def n_decided(self) -> int:
        return self._decided().count()

    def n_rows(self) -> int:
        """Count the ``rows`` without generating them."""
        n_fuzzy_pairs = self.titles.agg(expr("sum(n_left * n_right)")).first()[0] or 0
        return (
            self.n_decided()
            + n_fuzzy_pairs
            - self.verified.filter("stage = 'fuzzy'").count()
        )

    def paired_ids(self) -> DataFrame:
        """Return every ``l1_id`` and ``l2_id`` that appears in a pair. The result may contain duplicates."""
        return union_all(self.verified, self.l1_members, self.l2_members).select(
            "l1_id", "l2_id"
        )

    def _decided(self) -> DataFrame:
        return with_unpaired(
            self.verified, self.books, self.editions, self.paired_ids()
        )


def find_unpaired_ids(source: DataFrame, pairs: DataFrame, id_column: str) -> DataFrame:
    return anti_join(source.select(col("id").alias(id_column)), pairs, id_column)


def with_unpaired(
    pairs: DataFrame, books: DataFrame, editions: DataFrame, paired_ids: DataFrame
) -> DataFrame:
    """Return the pairs plus one row for each book or edition whose id is not in ``paired_ids``."""
    unpaired_ids = find_unpaired_ids(books, paired_ids, "l1_id"), find_unpaired_ids(
        editions, paired_ids, "l2_id"
    )
    return union_all(
        pairs.select("l1_id", "l2_id", "sim", "authors_match"), *unpaired_ids
    )


def with_record_fields(
    matches: DataFrame,
    books: DataFrame,
    editions: DataFrame,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join book and edition fields onto pairs and unpaired rows. ``keys_of`` is used to detect skewed ids.

    The wide book rows are joined once, as the last step, so descriptions are shuffled only once.
    """
    left = books.selectExpr(
        *(f"{name} AS l1_{name}" for name in ("id", *REVIEWED_BOOK_SCHEMA))
    )
    right = editions.selectExpr(
        *(f"{name} AS l2_{name}" for name in ("id", *EDITION_SCHEMA))
    )
    with_edition = lookup_join(
        matches.filter("l2_id IS NOT NULL"), right, ["l2_id"], keys_of=keys_of
    )
    with_book_id = union_all(
        with_edition.filter("l1_id IS NOT NULL"), matches.filter("l2_id IS NULL")
    )
    with_book = lookup_join(
        with_book_id, left, ["l1_id"], keys_of=matches if keys_of is None else keys_of
    )
    is_pair = isnotnull("sim")
    return union_all(with_book, with_edition.filter("l1_id IS NULL")).select(
        *(["id"] if "id" in matches.columns else []),
        "l1_id",
        "l2_id",
        "sim",
        "authors_match",
        when(is_pair, col("l1_correct")).alias("l1_correct"),
        *(f"l1_{name}" for name in BOOK_FIELDS),
        *(f"l2_{name}" for name in EDITION_SCHEMA),
        when(is_pair, alnum_key("l1_authors")).alias("l1_author_clean"),
        when(is_pair, alnum_key("l2_book_author")).alias("l2_author_clean"),
    )


def match_branch() -> Column:
    """Return the catalog branch for a match table row, or null for an unverified pair."""
    return (
        when(col("authors_match"), "linked")
        .when(isnull("l2_id"), "l1_only")
        .when(isnull("l1_id"), "l2_only")
    )


def build_unified_catalog(
    matches: DataFrame, avg_ratings: DataFrame, editions: DataFrame
) -> DataFrame:
    """Build the unified catalog, without deduplication.

    A ``linked`` entry takes its ISBN and title from the edition and other fields from the book. ``l1_only`` and
    ``l2_only`` entries use their own source's fields. A rated ISBN with no matching edition is ``ratings_only``.
    """
    has_book = isnotnull("l1_id")
    has_edition = isnotnull("l2_id")
    fields = {
        "branch": match_branch(),
        "isbn": col("l2_isbn"),
        **{name: col(f"l1_{name}") for name in BOOK_FIELDS},
        "title": when(has_edition, col("l2_book_title")).otherwise(col("l1_title")),
        "authors": when(has_book, col("l1_authors")).otherwise(col("l2_book_author")),
    }
    entries = (
        matches.withColumns(fields)
        .select("l1_id", "l2_id", *fields)
        .filter("branch IS NOT NULL")
    )
    # Entries without an ISBN, which hold most of the text, bypass the join and its shuffle.
    with_ratings = join_averages(entries.filter("isbn IS NOT NULL"), avg_ratings)
    unmatched_ratings = anti_join(avg_ratings, editions, "isbn")
    ratings_only = unmatched_ratings.withColumn("branch", lit("ratings_only"))
    return union_all(with_ratings, entries.filter("isbn IS NULL"), ratings_only).select(
        *CATALOG_COLUMNS
    )


def with_unique_id(df: DataFrame) -> DataFrame:
    """Prepend a unique, non-consecutive ``id`` column. Needs no shuffle, but ids are stable only once materialized."""
    return df.select(monotonically_increasing_id().alias("id"), "*")
