import csv
import random
from pathlib import Path

import pytest

from shelfweld.operators.loading import with_inferred_types
from shelfweld.sources import scratch
from shelfweld.sources.text_files import (
    read_csv,
    read_text_lines,
    write_csv,
    write_text_lines,
)
from shelfweld.sources.warehouse import Warehouse
from tests.odd_tables import TEXTS, generate_malformed_lines
from tests.support import collect_multiset, create_df, stopped_at, read_output_lines


def test_table_replace_is_atomic(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "a folder").table("numbers")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(3))
    with stopped_at("numbers"):
        table.replace(spark.range(4))
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(5), check=lambda df: df.count() / 0)
    assert table.read().count() == 3

    table.replace(table.read().filter("id > 0"))
    assert (table.read().count(), first_snapshot.count()) == (2, 3)


def test_table_append_truncate_and_drop(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("numbers")
    table.drop()
    for size in (2, 3):
        table.commit(rows=spark.range(size), notes=spark.range(1).toDF("note"))
    assert (table.read().count(), table.read_last().count()) == (5, 3)
    table.empty()
    assert (
        table.read().count(),
        table.read("notes").count(),
        table.read("notes").columns,
    ) == (0, 0, ["note"])
    table.commit(rows=spark.range(4))
    assert table.read().count() == 4
    table.drop()
    assert not table.exists()
    table.commit(rows=spark.range(1).toDF("other"))
    assert table.read().collect()[0].asDict() == {"other": 0}


def test_file_names_are_relative_to_delivery_directory(spark, tmp_path):
    delivery_dir = tmp_path / "a delivery"
    delivery_dir.mkdir()
    (delivery_dir / "100% a+b.csv").write_text("line\n")
    for path in (delivery_dir, delivery_dir / "100% a+b.csv"):
        assert list(collect_multiset(read_text_lines(spark, str(path)))) == [
            (1, "100% a+b.csv", "line")
        ]


def test_scratch_scope_removes_only_its_own_intermediates(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_storage_dir(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        scoped_dirs = [
            get_storage_dir(df)
            for df in scratch.materialize_all(spark.range(1), spark.range(2))
        ]
        output_dir = get_storage_dir(
            Warehouse(spark).table("kept").replace(spark.range(1))
        )
    assert (
        unscoped_dir.exists()
        and output_dir.exists()
        and not any(path.exists() for path in scoped_dirs)
    )
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    lines = generate_malformed_lines(random.Random(12), 3000)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines[:100]).encode()
    )
    (tmp_path / "in" / "b.csv").write_bytes(
        "".join(f"{line}\n" for line in lines[100:]).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines_df = read_text_lines(spark, str(tmp_path / "in"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(collect_multiset(lines_df.drop("file_name"))) == list(
        enumerate(lines, 1)
    )

    write_text_lines(lines_df.repartition(7), "line", "line_no", str(tmp_path / "out"))
    assert read_output_lines(str(tmp_path / "out"), "txt") == lines


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    rng = random.Random(13)
    random_texts = [
        "".join(rng.choices('a,"\\\n\r \t#\x00\x01📗', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (text, i, rng.choice(random_texts))
        for i, text in enumerate([*TEXTS, "y" * 120_000, *random_texts])
    ]
    df = create_df(spark, rows, "first string, id bigint, last string").coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert set(collect_multiset(read_csv(spark, str(tmp_path / "out"), df.schema))) == {
        (a or None, b, c) for a, b, c in rows
    }
    with next((tmp_path / "out").glob("part-*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert list(csv.reader(file)) == [
            df.columns,
            *([a or "", str(b), c] for a, b, c in rows),
        ]


def test_read_csv_with_schema_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), "x int, y int").collect()


def test_type_inference_keeps_identifiers_as_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b"ISBN,n,mean.x,word,none\r\n007,1,1.0E-4,NaN,\r\n08,NA,3,NaN,\r\n"
    )
    raw_df = read_csv(spark, str(tmp_path / "in.csv"))
    typed_df = with_inferred_types(raw_df, text_columns=["ISBN"], null_words=["NA"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert set(collect_multiset(typed_df)) == {
        ("007", 1, 0.0001, "NaN", None),
        ("08", None, 3.0, "NaN", None),
    }
