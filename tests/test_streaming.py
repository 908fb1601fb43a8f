import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfweld.sources.warehouse import Warehouse
from shelfweld.streaming import feeds, feeds_sql, runner
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    add_table_file,
    create_df,
    read_rows,
    stopped_at,
)

STREAM_CASES = [
    (
        feeds.stream_rating_averages,
        "rating_feed",
        "feed_averages",
        feeds_sql.FEED_AVERAGES,
    ),
    (
        feeds.stream_daily_rating_quality,
        "rating_feed",
        "daily_rating_quality",
        feeds_sql.DAILY_RATING_QUALITY,
    ),
    (feeds.stream_repair_lines, "l1_lines", "repaired_feed", feeds_sql.REPAIR_COUNTS),
    (feeds.stream_link_editions, "l2_books", "edition_links", feeds_sql.EDITION_LINKS),
]


@pytest.mark.parametrize(
    ("job", "source", "output", "sql"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, odd_data, tmp_path, job, source, output, sql
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for static_table in {"l1_books", "l2_books"} - {source}:
        add_table_file(data_dir, static_table, "all", read_rows(odd_data, static_table))
    rows = read_rows(odd_data, source)
    random.Random(14).shuffle(rows)
    add_table_file(data_dir, source, "first", rows[0::3])
    add_table_file(data_dir, source, "second", rows[1::3])

    with stopped_at(output, after_marking=True):
        job(spark, data_dir, output_dir, files_per_batch=1)
    with stopped_at(output):
        job(spark, data_dir, output_dir, files_per_batch=1)
    add_table_file(data_dir, source, "late", rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), sql, data_dir
    )
    assert len(Warehouse(spark, output_dir).table(output).history()) == 3
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


def test_every_record_is_either_repaired_or_quarantined(spark, odd_data, tmp_path):
    counts = feeds.stream_repair_lines(spark, odd_data, str(tmp_path)).collect()
    table = Warehouse(spark, tmp_path).table("repaired_feed")
    assert table.read("quarantine").count() == sum(
        row.n_records for row in counts if row.parse_stage == "none"
    )
    assert table.read().count() == sum(
        row.n_records for row in counts if row.parse_stage != "none"
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    add_table_file(data_dir, "l1_lines", "first", [(1, "Dune,,,,,")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feeds.stream_repair_lines, spark, data_dir, interval="200 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_table_file(data_dir, "l1_lines", "second", [(2, "Emma,,,,,")])
            while sum(progress.numInputRows for progress in query.recentProgress) < 2:
                query.processAllAvailable()
        finally:
            query.stop()
        assert list(collect_multiset(future.result())) == [("csv", True, 2, 0)]


def test_upserts_are_compacted_into_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "COMMITS_PER_SNAPSHOT", 2)
    table = runner.MergeOnReadTable(Warehouse(spark, tmp_path).table("latest"), "key")
    expected = {}
    for value, keys in enumerate(
        [["a", None], ["a", "b"], ["c"], [None], ["b"], ["c"]]
    ):
        table.upsert(
            create_df(spark, [(key, value) for key in keys], "key string, value int"),
            f"batch-{value}",
        )
        expected.update(dict.fromkeys(keys, value))
        assert collect_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
