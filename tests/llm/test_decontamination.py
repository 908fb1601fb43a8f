from collections import Counter

from shelfweld.llm import decontamination, jobs
from shelfweld.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)
from tests.support import create_df, read_rows


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [(1, generate_text("passage", 70))] * 2 + [
        (2, None),
        (3, "?!"),
        (4, "One."),
        (None, generate_text(5, 120)),
    ]
    docs_df = create_documents_df(spark, make_edge_case_rows())
    matches_df = find_benchmark_items(docs_df, create_benchmark_df(spark, items))
    assert count_rows_by_columns(matches_df, "doc_id", "item_id") == Counter(
        set(brute_force.find_contained_items(make_edge_case_rows(), items, 0.5))
    )
    clean_rows = [
        row
        for row in make_edge_case_rows()
        if not any(brute_force.find_contained_items([row], items, 0.5))
    ]
    assert count_rows_by_columns(
        drop_contaminated(docs_df, matches_df)
    ) == count_rows_by_columns(create_documents_df(spark, clean_rows))


def test_rows_with_null_or_duplicate_ids_are_flagged_by_their_own_text(spark):
    item_text = generate_text("item", 30)
    null_id_item_text = generate_text("unnamed", 30)
    clean_text = generate_text("clean", 30)
    docs_df = create_documents_df(
        spark,
        [
            (None, item_text),
            (None, clean_text),
            (1, item_text),
            (1, item_text),
            (1, clean_text),
            (2, null_id_item_text),
            (3, None),
        ],
    )
    matches_df = find_benchmark_items(
        docs_df, create_benchmark_df(spark, [(7, item_text), (None, null_id_item_text)])
    )
    expected = [
        (None, (7,), 1),
        (None, (), 0),
        (1, (7,), 1),
        (1, (7,), 1),
        (1, (), 0),
        (2, (None,), 1),
        (3, (), 0),
    ]
    assert count_rows_by_columns(flag_contaminated(docs_df, matches_df)) == Counter(
        expected
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_benchmark_items(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_containment_is_exact_and_ignores_case_and_punctuation(spark):
    item_text = "what is the name of the river that flows through the old town of"
    rows = [
        (
            1,
            f"{generate_text(1, 20_000)} What is the NAME of the river,\nthat flows through the old town of {generate_text(2, 900)}",
        ),
        (2, "so what is the name of the river that flows here"),
        (3, "so what is the name of the river that here"),
    ]
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows), create_benchmark_df(spark, [(7, item_text)])
    )
    assert sorted(
        count_rows_by_columns(matches_df, "doc_id", "item_id", "containment")
    ) == [(1, 7, 1.0), (2, 7, 0.5)]


def test_items_shorter_than_a_shingle_match_within_but_not_across_documents(spark):
    # Synthetic benchmark items and documents.
    items = [
        (1, "Zorb"),
        (2, "red fox"),
        (3, "Red, fox!"),
        (4, "the red fox"),
        (5, "the red fox ran"),
        (6, "fox red"),
    ]
    rows = [
        (1, f"{generate_text(1, 300)} The RED fox ran, red fox"),
        (2, "so the red"),
        (3, "fox zorb"),
        (4, "red fox"),
    ]
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows).coalesce(1), create_benchmark_df(spark, items)
    )
    expected = [
        (1, 2, 1),
        (1, 3, 1),
        (1, 4, 1),
        (1, 5, 1),
        (3, 1, 1),
        (4, 2, 1),
        (4, 3, 1),
    ]
    assert count_rows_by_columns(
        matches_df, "doc_id", "item_id", "containment"
    ) == Counter(expected)


def test_recall_on_edited_items_of_varying_length_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WEIGHT", 25_000)
    items = [
        (item_id, generate_text(f"item {item_id}", 5 + item_id**2 // 100))
        for item_id in range(200)
    ]
    rows = [
        (
            item_id,
            f"{generate_text(item_id, 7 * item_id)} {apply_random_edits(text, item_id, text.count(' ') // 8)} {generate_text(-item_id, 50)}",
        )
        for item_id, text in items
    ]
    actual = set(
        count_rows_by_columns(
            find_benchmark_items(
                create_documents_df(spark, rows), create_benchmark_df(spark, items)
            ),
            "doc_id",
            "item_id",
        )
    )
    expected = set(brute_force.find_contained_items(rows, items, 0.5))
    assert 100 < len(expected) < 200
    assert actual == expected


def test_job_matches_brute_force_on_sample_data(spark, sample_folder, sample_texts):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_folder, "benchmark")
    ]
    n_items_by_doc = Counter(
        doc_id
        for doc_id, _ in brute_force.find_contained_items(sample_texts, items, 0.5)
    )
    expected = Counter(
        (doc_id, doc_id in n_items_by_doc, n_items_by_doc[doc_id])
        for doc_id, _ in sample_texts
    )
    assert (
        count_rows_by_columns(
            jobs.benchmark_contamination(spark, sample_folder),
            "doc_id",
            "contaminated",
            "n_items",
        )
        == expected
    )
