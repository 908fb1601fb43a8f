"""Check that physical plans read only the required data. The session config already rejects joins without a join key."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfweld.plans import linking, maintenance, ratings, tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for columns in scans for name in re.findall(r"(\w+)#", columns)}


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate result materialized during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_linking_prunes_columns_and_avoids_expensive_operators(
    spark, odd_data, stored_plans
):
    result = linking.one_to_one_links(spark, odd_data)
    all_plans = "\n".join([*stored_plans, get_physical_plan(result)])
    assert {"title", "authors"} <= get_scanned_columns(all_plans)
    assert not {"description", "publisher", "isbn"} & get_scanned_columns(all_plans)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", all_plans
    )


def test_delivery_computes_book_keys_once_for_both_catalogs(
    spark, odd_data, stored_plans
):
    maintenance.catalog_after_delivery(spark, odd_data)
    assert (
        sum(
            "title" in get_scanned_columns(plan) and "l1_key#" in plan
            for plan in stored_plans
        )
        == 1
    )


def test_ratings_are_partially_aggregated_before_shuffle(spark, odd_data):
    plan = get_physical_plan(ratings.edition_average_ratings(spark, odd_data))
    assert "user_id" not in get_scanned_columns(plan)
    assert re.search(
        r"Exchange hashpartitioning\(isbn.*\n.*HashAggregate.*partial_sum", plan
    )


def test_slice_rows_pushes_down_id_range_filter(spark, odd_data):
    assert "GreaterThanOrEqual(id," in get_physical_plan(
        tables.slice_rows(spark, odd_data)
    )


@pytest.mark.parametrize("job", [tables.assign_ids, tables.sort_catalog])
def test_row_numbering_avoids_window_and_single_partition(spark, odd_data, job):
    assert not re.search(
        "Window|SinglePartition", get_physical_plan(job(spark, odd_data))
    )
