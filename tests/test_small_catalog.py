"""Test the catalog jobs on a synthetic dataset small enough to compute the expected results by hand."""

import pytest

from shelfweld.plans import (
    catalog,
    link_quality,
    maintenance,
    profiling,
    ratings,
    rematching,
)
from shelfweld.sources.warehouse import Warehouse
from tests.support import collect_multiset, stopped_at, write_tables

LONG_TITLE = "The quick brown fox jumps over lazy dogs"
BOOKS = [
    (1, True, "Dune", "Sand", "['Frank Herbert']", "Ace", "1965", "['Fiction']"),
    (2, True, "Emma", None, "['Jane Austen']", None, "1815", None),
    (3, False, "Poems", None, "['Ann Lee']", None, None, None),
    (4, True, LONG_TITLE, "NaN", "['Bo B. Birch']", "", None, None),
]
EDITIONS = [
    (11, "001", "DUNE!", "frank herbert"),
    (12, "002", "Dune", "Frank Herbert"),
    (13, "003", "Poems", "Someone Else"),
    (14, "004", "Ulysses", "James Joyce"),
    # The two title keys have 34 and 33 trigrams and share 32, giving a Jaccard similarity of 32/35.
    (15, None, LONG_TITLE[:-1], "Bo B Birch"),
]
RATINGS = [
    ("1", "001", "10"),
    ("2", "001", "0"),
    ("1", "002", "8"),
    ("1", "003", "n/a"),
    ("1", "999", "7.5"),
]


def make_line_rows(file_name, first_line_no, *records):
    return [
        (first_line_no + offset, file_name, line)
        for offset, line in enumerate(["header", *records])
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        l1_books=BOOKS,
        l2_books=EDITIONS,
        l2_ratings=RATINGS,
        pair_reviews=[(1, 2, 14, True), (2, 1, 99, True)],
        l2_book_lines=make_line_rows(
            "b1", 1, "005,Emma,Jane Austen", "004,Ulysses,J. Joyce"
        ),
        l2_rating_lines=make_line_rows("r1", 1, "3,002,4"),
    )


def test_fused_catalog_includes_all_four_branches(spark, data):
    assert set(
        collect_multiset(
            catalog.fuse_catalog(spark, data).drop(
                "id", "publisher", "publisheddate", "categories"
            )
        )
    ) == {
        ("linked", 1, 11, "001", "DUNE!", "Sand", "['Frank Herbert']", 5.0),
        ("linked", 1, 12, "002", "Dune", "Sand", "['Frank Herbert']", 8.0),
        ("linked", 4, 15, None, LONG_TITLE[:-1], "NaN", "['Bo B. Birch']", None),
        ("l1_only", 2, None, None, "Emma", None, "['Jane Austen']", None),
        ("l2_only", None, 14, "004", "Ulysses", None, "James Joyce", None),
        ("ratings_only", None, None, "999", None, None, None, 7.5),
    }


def test_same_title_with_different_authors_is_reported_as_lost(spark, data):
    assert set(collect_multiset(link_quality.lost_records(spark, data))) == {
        ("l1", 3, "Poems", 1, 1.0, 0),
        ("l2", 13, "Poems", 1, 1.0, 1),
    }


def test_highest_threshold_excludes_fuzzy_title_match(spark, data):
    expected = [(80, 4, 3, 4, 3), (85, 4, 3, 4, 3), (90, 4, 3, 4, 3), (95, 3, 2, 3, 2)]
    assert (
        sorted(collect_multiset(link_quality.threshold_sweep(spark, data))) == expected
    )


def test_ratings_are_aggregated_across_editions(spark, data):
    assert sorted(collect_multiset(ratings.pooled_book_ratings(spark, data))) == [
        (1, 2, 3, 6.0),
        (4, 0, 0, None),
    ]


def test_consolidates_works_and_writes_crosswalk(spark, data, tmp_path):
    works = catalog.consolidate_works(spark, data, tmp_path).drop(
        "publisheddate", "categories"
    )
    assert sorted(collect_multiset(works)) == [
        ("l1", 1, 1, 2, "DUNE!", "Sand", "['Frank Herbert']", "Ace", 2, 3, 6.0),
        ("l1", 2, 1, 0, "Emma", None, "['Jane Austen']", None, 0, 0, None),
        ("l1", 3, 1, 0, "Poems", None, "['Ann Lee']", None, 0, 0, None),
        ("l1", 4, 1, 1, LONG_TITLE[:-1], None, "['Bo B. Birch']", None, 0, 0, None),
        ("l2", 13, 0, 1, "Poems", None, "Someone Else", None, 1, 0, None),
        ("l2", 14, 0, 1, "Ulysses", None, "James Joyce", None, 1, 0, None),
    ]
    crosswalk = collect_multiset(
        Warehouse(spark, tmp_path).table("works").read("crosswalk")
    )
    assert crosswalk.total() == 9 and {
        ("l2", 12, "002", "l1", 1),
        ("l1", 2, None, "l1", 2),
    } <= set(crosswalk)


def test_incremental_deliveries_recover_from_failure_and_are_idempotent(
    spark, data, tmp_path
):
    def apply_delivery(data_dir):
        changes = maintenance.catalog_after_delivery(
            spark, data_dir, tmp_path / "out"
        ).filter("change != 'kept'")
        return set(
            collect_multiset(
                changes.select(
                    "change",
                    "branch",
                    "l1_id",
                    "l2_id",
                    "isbn",
                    "authors",
                    "avg_rating",
                )
            )
        )

    with stopped_at("catalog", commit=2):
        apply_delivery(data)
    assert apply_delivery(data) == {
        ("removed", "l1_only", 2, None, None, "['Jane Austen']", None),
        ("added", "linked", 2, None, "005", "['Jane Austen']", None),
        ("updated", "l2_only", None, 14, "004", "J. Joyce", None),
        ("updated", "linked", 1, 12, "002", "['Frank Herbert']", 6.0),
    }
    next_delivery_dir = write_tables(
        tmp_path / "later",
        l2_book_lines=make_line_rows("b2", 4, "004,Ulysses,Joyce"),
        l2_rating_lines=make_line_rows("r2", 3, "3,005,9"),
    )
    assert apply_delivery(next_delivery_dir) == {
        ("updated", "linked", 2, None, "005", "['Jane Austen']", 9.0),
        ("updated", "l2_only", None, 14, "004", "Joyce", None),
    }
    assert apply_delivery(data) == set()


def test_rematching_clears_state_from_failed_run(spark, data, tmp_path):
    warehouse = Warehouse(spark, tmp_path)

    def get_matched_ids(side):
        return {
            row.id
            for row in warehouse.table(f"{side}_flags")
            .read()
            .filter("matched")
            .collect()
        }

    with stopped_at("title_matches", commit=2):
        rematching.reset_and_rematch(spark, data, tmp_path)
    assert list(collect_multiset(warehouse.table("title_matches_scratch").read())) == [
        (14, 2, 1.0, "004", "Ulysses")
    ]
    assert (get_matched_ids("l1"), get_matched_ids("l2")) == ({2}, {14})
    for _ in range(2):
        result = rematching.reset_and_rematch(spark, data, tmp_path).select(
            "l2_id", "l1_id"
        )
        assert sorted(collect_multiset(result).elements()) == [
            (11, None),
            (12, 1),
            (13, None),
            (14, None),
            (15, None),
        ]
    assert (get_matched_ids("l1"), get_matched_ids("l2")) == ({1}, {11, 12, 13, 14, 15})
    assert not warehouse.table("title_matches_scratch").exists()


def test_published_profile_counts_equal_averages_as_one_distinct_value(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        l2_ratings=[("1", "01", "0.1"), ("2", "01", "0.2"), ("1", "1", "0.15")],
    )
    profile = {
        row.column_name: row
        for row in profiling.publish_fused_catalog(spark, data_dir).collect()
    }
    assert (
        profile["avg_rating"].n_distinct,
        profile["isbn"].n_distinct,
        profile["title"].n_missing,
    ) == (1, 2, 2)
    assert (profile["isbn"].first_half_rows, profile["isbn"].second_half_rows) == (1, 1)


def test_tokenizes_author_names_words_and_characters(spark, tmp_path):
    rows = [
        {
            "id": 1,
            "authors": """['Lee, A', "O'Neil", ' Lee, A ', 'NaN', 'open "x"]""",
            "avg_rating": 0.0,
        },
        {
            "id": 2,
            "authors": "O'Neil",
            "avg_rating": 9.0,
            "title": "(Él) él's --\n📗📗",
        },
        {
            "id": 3,
            "authors": " O'Neil ",
            "avg_rating": float("nan"),
            "categories": "[]",
        },
    ]
    data_dir = write_tables(tmp_path, old_catalog=rows)
    assert sorted(
        collect_multiset(ratings.author_and_category_ratings(spark, data_dir))
    ) == [
        ("authors", "Lee, A", 1, 1, 0.0),
        ("authors", "O'Neil", 3, 2, 4.5),
    ]
    tokens = (
        profiling.profile_words_and_characters(spark, data_dir)
        .filter("column_name = 'title'")
        .collect()
    )
    assert {row.token for row in tokens if row.kind == "word"} == {"él", "él's", "📗📗"}
    assert [(row.n_occurrences, row.share) for row in tokens if row.token == "📗"] == [
        (2, 2 / 15)
    ]
