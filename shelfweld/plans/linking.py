"""Record linkage jobs that match L1 books to L2 editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfweld.functions.similarity import trigram_similarity
from shelfweld.functions.text import alnum_key
from shelfweld.operators import author_rules, matching, resolution
from shelfweld.operators.best_match import (
    with_best_book,
    best_candidates,
    build_title_indexes,
)
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.matching import LinkSpec
from shelfweld.operators.ordering import top_k
from shelfweld.operators.similarity_join import TrigramJoin
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.skew import lookup_join
from shelfweld.plans.inputs import read_catalogs
from shelfweld.sources.scratch import materialize, materialize_all, scratch_scope
from shelfweld.sources.tables import read_table
from shelfweld.sources.warehouse import Warehouse


@scratch_scope()
def link_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
    guarded: bool = False,
) -> DataFrame:
    """Link the catalogs by exact title and author, then fuzzy match the remaining titles and verify their authors.

    Overwrites the ``pairs`` table. Its ``l1_books`` and ``l2_books`` parts hold the source rows with their
    title key and an exact-match flag, and ``rules`` holds the settings used.
    """
    books, editions = read_catalogs(spark, data_dir)
    cascade = MatchCascade(
        books, editions, LinkSpec(title_threshold=threshold, guarded=guarded)
    )
    return (
        Warehouse(spark, output_dir)
        .table("pairs")
        .replace(
            cascade.pairs(),
            rules=cascade.spec.as_table(spark),
            l1_books=cascade.flag_source(books, cascade.left),
            l2_books=cascade.flag_source(editions, cascade.right),
        )
    )


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on title key equality and author containment (the first cascade stage only)."""
    return _find_exact_pairs(spark, data_dir, LinkSpec())


def match_exact_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on title key equality and author containment, guarding against empty keys and accidental wildcards."""
    return _find_exact_pairs(spark, data_dir, LinkSpec(guarded=True))


def match_two_fields(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Match on title key similarity and author key containment or similarity, then score the raw values."""
    left, right = matching.prepare_link_sources(
        *read_catalogs(spark, data_dir), carry=["title", "book_title"]
    )
    title_pairs = matching.find_similar_titles(left, right, threshold)
    links = matching.link_by_author_rule(
        title_pairs, left, right, author_rules.verified(threshold)
    )
    scored = links.withColumn(
        "author_sim", trigram_similarity("l1_author", "l2_author")
    )
    title_sim = trigram_similarity("title", "book_title").alias("title_sim")
    return matching.expand_links_to_rows(scored, left, right).select(
        "l1_id", "l2_id", title_sim, "author_sim"
    )


def best_match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each edition to the lowest-id book that shares its title key and lists its author."""
    books, editions = read_catalogs(spark, data_dir)
    left, right = matching.prepare_link_sources(books, editions, carry=["book_title"])
    best_matches = materialize(with_best_book(matching.exact_links(left, right), right))
    with_titles = lookup_join(
        best_matches, books.selectExpr("id AS l1_id", "title"), ["l1_id"]
    )
    return with_titles.selectExpr(
        "l2_id", "l1_id", "n_candidates", "title AS l1_title", "book_title AS l2_title"
    )


def best_match_fuzzy(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Match each edition to the book with the most similar raw title among those that list its author."""
    spec = LinkSpec(title_threshold=threshold)
    return best_candidates(
        *build_title_indexes(*read_catalogs(spark, data_dir), spec), spec
    )


def similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find all book-edition pairs with similar title keys, with no false negatives."""
    return _find_similar_title_pairs(spark, data_dir, TrigramJoin(threshold))


def similarity_join_approx(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Run an approximate title similarity join, using four join rows per title regardless of its length.

    Scores are exact and equal keys always match. The false negative rate is 5% for very long titles right
    at the threshold, and much lower for shorter or more similar titles.
    """
    return _find_similar_title_pairs(
        spark, data_dir, TrigramJoin(threshold, approximate=True)
    )


def similarity_preview(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    titles: int = 1000,
    weakest: int = 100,
) -> DataFrame:
    """Preview a threshold cheaply by returning the lowest-scoring matches among each catalog's first titles."""
    left, right = _read_title_keys(spark, data_dir)
    samples = materialize_all(
        left.filter("l1_key != ''").orderBy("l1_key", "l1_id").limit(titles),
        right.filter("l2_key != ''").orderBy("l2_key", "l2_id").limit(titles),
    )
    pairs = TrigramJoin(threshold).rows(*samples, "l1_key", "l2_key")
    ranked = top_k(pairs, ["sim", "l1_id", "l2_id"], weakest)
    return ranked.select("position", "l1_id", "l2_id", "l1_key", "l2_key", "sim")


def near_duplicate_books(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find near-duplicate books with similar title keys and the same non-empty author key."""
    books = repartition_for_parallelism(
        read_table(spark, data_dir, "l1_books").select("id", "title", "authors"), "id"
    )
    books_with_authors = books.filter(col("authors").rlike("[A-Za-z0-9]"))
    keyed = materialize(
        books_with_authors.withColumns(
            {"key": alnum_key("title"), "authors": alnum_key("authors")}
        )
    )
    left, right = (
        keyed.toDF(f"id_{side}", f"title_{side}", "authors_key", f"key_{side}")
        for side in "ab"
    )
    pairs = TrigramJoin(threshold, block=["authors_key"]).rows(
        left, right, "key_a", "key_b"
    )
    return pairs.filter("id_a < id_b").selectExpr(
        "id_a", "id_b", "sim", "title_a = title_b AS same_title"
    )


def cluster_linked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into works using connected components over verified pairs and shared ISBNs."""
    return resolution.cluster_records(
        MatchCascade(*read_catalogs(spark, data_dir), carry=["isbn"])
    )


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the verified links to a one-to-one crosswalk between the catalogs, best pairs first."""
    return resolution.match_one_to_one(MatchCascade(*read_catalogs(spark, data_dir)))


def _find_exact_pairs(spark: SparkSession, data_dir: str, spec: LinkSpec) -> DataFrame:
    left, right = matching.prepare_link_sources(
        *read_catalogs(spark, data_dir), spec, carry=["isbn"]
    )
    pairs = matching.expand_links_to_rows(
        matching.exact_links(left, right, spec), left, right
    )
    return pairs.selectExpr("l1_id", "l2_id", "l1_key AS title_key", "isbn")


def _find_similar_title_pairs(
    spark: SparkSession, data_dir: str, join: TrigramJoin
) -> DataFrame:
    left, right = materialize_all(*_read_title_keys(spark, data_dir))
    return join.rows(left, right, "l1_key", "l2_key").select("l1_id", "l2_id", "sim")


def _read_title_keys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    def select_title_key(source: DataFrame, title_col: str, side: str) -> DataFrame:
        return (
            repartition_for_parallelism(source.select("id", title_col), "id")
            .select("id", alnum_key(title_col))
            .toDF(f"{side}_id", f"{side}_key")
        )

    books, editions = read_catalogs(spark, data_dir)
    return select_title_key(books, "title", "l1"), select_title_key(
        editions, "book_title", "l2"
    )
