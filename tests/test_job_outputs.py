"""Tests for job outputs, failure recovery and idempotency. The malformed records are synthetic."""

import csv
import shutil
from pathlib import Path

import pytest

from shelfweld.operators import author_rules
from shelfweld.operators.constraints import DataError
from shelfweld.plans import (
    catalog,
    catalog_sql,
    cleaning,
    linking,
    maintenance,
    profiling,
    tables,
)
from shelfweld.sources.schemas import BOOK_FIELDS, L1_HEADER
from shelfweld.sources.tables import read_table
from shelfweld.sources.text_files import read_csv
from shelfweld.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_multiset,
    read_rows,
    stopped_at,
    write_tables,
    read_output_lines,
)

BOOK_LINES = [
    L1_HEADER,
    ' "A, ""B""", pad ,[x],,1999, ',
    "",
    "Dune,Sand, spice,[a],Ace,1965,[b]",
    "Emma,,[j],Ace,,1815",
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


@pytest.fixture
def text_data(tmp_path):
    """Create a data directory whose raw inputs are CSV files."""
    contents = {
        "l1_lines.csv": BOOK_LINES,
        "l2_book_lines.csv/good.csv": ["ISBN,Book-Title,Book-Author", "007,Emma,NA"],
        "l2_book_lines.csv/torn.csv": [
            "ISBN,Book-Title,Book-Author",
            "1,a,b",
            '2,"a,b',
            "",
        ],
        "l2_rating_lines.csv/first.csv": [
            "User-ID,ISBN,Book-Rating",
            "1,007,8",
            "1,007,8",
        ],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    return str(tmp_path)


def test_reviewed_file_has_all_lines_in_order_and_is_replaced_on_rerun(
    spark, odd_data, text_data, warehouse
):
    reviewed_rows = sorted(
        cleaning.review_raw_lines(spark, odd_data, warehouse.folder).collect()
    )
    assert read_output_lines(warehouse.table("reviewed_lines").current(), "txt") == [
        row.reviewed for row in reviewed_rows
    ]
    cleaning.review_raw_lines(spark, text_data, warehouse.folder)
    expected = [
        f"{flag},{line.strip()}" for flag, line in zip("01000", BOOK_LINES, strict=True)
    ]
    assert (
        read_output_lines(warehouse.table("reviewed_lines").current(), "txt")
        == expected
    )


def test_repaired_file_preserves_quotes_commas_and_spaces(spark, text_data, warehouse):
    cleaning.repair_raw_lines(spark, text_data, warehouse.folder)
    assert list(
        csv.reader(
            read_output_lines(warehouse.table("repaired_records").current(), "csv")
        )
    ) == [
        list(BOOK_FIELDS),
        ['A, "B"', " pad ", "[x]", "", "1999", ""],
        ["Dune", "Sand, spice", "[a]", "Ace", "1965", "[b]"],
        ["Emma", "", "[j]", "Ace", "1815", ""],
    ]


def test_quarantine_accounts_for_every_record(spark, text_data, warehouse):
    cleaning.quarantine_and_reload(spark, text_data, warehouse.folder)
    output = warehouse.table("screened_lines")
    assert read_output_lines(f"{output.current()}/kept_lines", "txt") == [
        BOOK_LINES[1].strip()
    ]
    assert len(read_output_lines(f"{output.current()}/cleaned_records", "csv")) == 2
    assert set(collect_multiset(output.read("quarantine"))) == {
        (4, "too_wide", BOOK_LINES[3]),
        (5, "digit_end", BOOK_LINES[4]),
    }
    assert tuple(output.read("row_counts").first()) == (3, 1)


def test_pair_counts_are_reported_per_title_normalization_level(
    spark, sample_data, warehouse
):
    level_counts = collect_multiset(
        cleaning.merge_cleaned_lines(
            spark, str(sample_data / "sf0.01"), warehouse.folder
        ).select("level")
    )
    report = {
        row.level: row for row in warehouse.table("title_form_pairs").read().collect()
    }
    assert {(level,): row.new_pairs for level, row in report.items()} == level_counts
    assert report["no_punct"].n_pairs == level_counts.total()


def test_sources_are_stored_with_title_key_and_matched_flag(spark, odd_data, warehouse):
    exact_pairs = (
        linking.link_cascade(spark, odd_data, warehouse.folder)
        .filter("stage = 'exact'")
        .collect()
    )
    for source in ("l1", "l2"):
        stored_df = warehouse.table("pairs").read(f"{source}_books")
        assert collect_multiset(
            stored_df.drop("title_key", "matched")
        ) == collect_multiset(read_table(spark, odd_data, f"{source}_books"))
        assert {row.id for row in stored_df.filter("matched").collect()} == {
            pair[f"{source}_id"] for pair in exact_pairs
        }


@pytest.mark.parametrize("crowded_pairs", [author_rules.CROWDED_TITLE_PAIRS, 10])
def test_fuse_catalog_writes_full_match_table(
    spark, odd_data, warehouse, monkeypatch, crowded_pairs
):
    monkeypatch.setattr(author_rules, "CROWDED_TITLE_PAIRS", crowded_pairs)
    assert_matches_sql(
        catalog.fuse_catalog(spark, odd_data, warehouse.folder),
        catalog_sql.FUSED_CATALOG,
        odd_data,
    )
    assert_matches_sql(
        warehouse.table("matches").read(), catalog_sql.MATCH_TABLE, odd_data
    )


def test_all_pairs_for_skewed_title_are_stored_compactly(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        l1_lines=[(i, f"Poems,Verse,['A{i}'],,,") for i in range(501)],
        l2_book_lines=[(i, "file", f"{i},Poems,B{i}") for i in range(501)],
    )
    assert catalog.catalog_from_raw_files(spark, data_dir, warehouse.folder).isEmpty()
    count_exprs = (
        "count(DISTINCT id)",
        "count(DISTINCT l1_id, l2_id)",
        "count(l1_description)",
        "count(l2_isbn)",
    )
    assert set(warehouse.table("matches").read().selectExpr(*count_exprs).first()) == {
        501 * 500
    }
    assert (
        warehouse.table("stages").read().filter("stage = 'matches'").first().n_rows
        == 501 * 500
    )
    assert max(part.count() for part in warehouse.matches.matches()) == 501


def test_relinking_reuses_stored_match_rules(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        l1_books=[{"id": 1, "title": "Emma", "authors": "['Jane']"}],
        l2_book_lines=[
            (1, "file", "header"),
            (2, "file", "1,Emma,%"),
            (3, "file", "2,Emma,Jane"),
        ],
    )
    linking.link_cascade(spark, data_dir, warehouse.folder, guarded=True)
    assert [
        row.l2_id
        for row in maintenance.relink_after_delivery(
            spark, data_dir, warehouse.folder
        ).collect()
    ] == [3]


def test_catalog_pipeline_resumes_and_skips_completed_stages(
    spark, odd_data, warehouse
):
    with stopped_at("l2_ratings", after_marking=True):
        catalog.catalog_from_raw_files(spark, odd_data, warehouse.folder)
    with stopped_at("catalog"):
        catalog.catalog_from_raw_files(spark, odd_data, warehouse.folder)
    result_df = catalog.catalog_from_raw_files(spark, odd_data, warehouse.folder)
    assert_matches_sql(result_df, catalog_sql.CATALOG_OF_RAW_FILES, odd_data)
    assert collect_multiset(
        catalog.catalog_from_raw_files(spark, odd_data, warehouse.folder)
    ) == collect_multiset(result_df)

    stages = collect_multiset(
        warehouse.table("stages").read().select("stage", "n_rows")
    )
    table_names = (
        "l1_books",
        "l2_books",
        "l2_ratings",
        "rating_averages",
        "matches",
        "catalog",
    )
    row_counts = {name: warehouse.table(name).read().count() for name in table_names}
    row_counts["reviewed_lines"] = len(
        read_output_lines(warehouse.table("reviewed_lines").current(), "txt")
    )
    row_counts["catalog_csv"] = read_csv(
        spark, warehouse.table("catalog_csv").current()
    ).count()
    assert stages == dict.fromkeys(row_counts.items(), 1)
    assert collect_multiset(warehouse.table("long_isbns").read()) == collect_multiset(
        result_df.filter("length(isbn) > 13").groupBy("isbn").count()
    )


def test_catalog_is_not_published_if_averages_join_fans_out(
    spark, sample_data, warehouse
):
    data_dir = str(sample_data / "sf0.001")
    catalog.fuse_catalog(spark, data_dir, warehouse.folder)
    matches = warehouse.matches.matches()
    averages_df = warehouse.table("rating_averages").read()
    with pytest.raises(DataError, match="averages"):
        catalog.write_catalog(matches, averages_df.union(averages_df), warehouse)
    assert len(warehouse.table("catalog").history()) == 1


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (maintenance.upsert_l2_books, "l2_books", ["id"]),
        (maintenance.merge_catalog_ratings, "catalog", ["id"]),
        (maintenance.refresh_rating_averages, "rating_totals", ["isbn"]),
        (maintenance.relink_after_delivery, "pairs", ["l1_id", "origin", "l2_id"]),
        (tables.swap_misplaced_dates, "l1_books", ["id"]),
    ],
)
def test_table_updates_are_idempotent_and_atomic(
    spark, odd_data, warehouse, job, table, key
):
    job(spark, odd_data, warehouse.folder)
    stored_df = warehouse.table(table).read()
    snapshot = stored_df.toArrow()
    assert stored_df.select(*key).distinct().count() == snapshot.num_rows
    with stopped_at(table):
        job(spark, odd_data, warehouse.folder)
    assert_tables_equal(warehouse.table(table).read().toArrow(), snapshot)
    job(spark, odd_data, warehouse.folder)
    assert_tables_equal(warehouse.table(table).read().toArrow(), snapshot)


def test_exported_halves_are_sorted_by_id_and_match_source_profile(
    spark, odd_data, warehouse
):
    report_df = profiling.profile_exported_halves(spark, odd_data, warehouse.folder)
    entries = read_rows(odd_data, "old_catalog")
    assert set(
        collect_multiset(report_df.select("column_name", "data_type", "n_non_null"))
    ) == {
        (
            name,
            "double" if name == "avg_rating" else "string",
            sum(row[name] not in (None, "") for row in entries),
        )
        for name in ("isbn", *BOOK_FIELDS, "avg_rating")
    }

    export_dir = warehouse.table("catalog_halves").current()
    ids = sorted(row["id"] for row in entries)
    for half, expected_ids in {
        1: ids[: len(ids) // 2],
        2: ids[len(ids) // 2 :],
    }.items():
        written_ids = []
        for part in sorted(
            Path(export_dir.removeprefix("file:"), f"half={half}").glob("part-*.csv")
        ):
            with part.open(newline="", encoding="utf-8") as file:
                written_ids += [int(row["id"]) for row in csv.DictReader(file)]
        assert written_ids == expected_ids
    csv_profile_df = profiling.profile_catalog(spark, odd_data, csv_dir=export_dir)
    assert collect_multiset(csv_profile_df) == collect_multiset(
        profiling.profile_catalog(spark, odd_data)
    )
