import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from shelfweld.operators import ordering
from tests.support import collect_multiset, create_df


@pytest.fixture
def rows(spark):
    rng = random.Random(9)
    keys = rng.sample(range(-500, 500), 201)
    records = [
        (key, rng.choice(["hot", "hot", str(key % 40)]), rng.randrange(5))
        for key in keys
    ]
    return create_df(
        spark, records, "id bigint, tag string, weight bigint"
    ).repartition(5)


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Disable AQE partition coalescing so these small tables keep multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_and_deterministic(rows):
    numbered_df = ordering.with_row_numbers(rows, [desc("tag"), "id"], start=10)
    expected_df = rows.withColumn(
        "position", row_number().over(Window.orderBy(desc("tag"), "id")) + 9
    )
    assert collect_multiset(numbered_df) == collect_multiset(expected_df)
    assert collect_multiset(numbered_df.filter("weight = 2")) == collect_multiset(
        expected_df.filter("weight = 2")
    )
    assert collect_multiset(
        numbered_df.union(numbered_df).coalesce(1)
    ) == collect_multiset(expected_df.union(expected_df))


def test_duplicate_sort_keys_are_split_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "id DIV 8000 AS value"
    )
    numbered_df = ordering.with_row_numbers(duplicates_df, ["value"])
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 8001))
    assert numbered_df.select(spark_partition_id()).distinct().count() >= 4


def test_running_total(rows):
    result = sorted(
        ordering.with_running_total(rows, ["id"], "weight", "total").collect()
    )
    assert [row.total for row in result] == list(
        accumulate(row.weight for row in result)
    )


def test_ranks_within_small_and_large_groups(rows, either_limits):
    expected_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("tag").orderBy("id"))
    )
    assert collect_multiset(
        ordering.rank_within(rows, ["tag"], ["id"], "rank")
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(("start", "stop"), [(0, 3), (190, 300), (500, 600), (7, 7)])
def test_pagination_matches_list_slicing(rows, either_limits, start, stop):
    ids = sorted(row.id for row in rows.collect())
    page_df = ordering.page(rows, "id", start, stop).select("position", "id")
    assert sorted(collect_multiset(page_df)) == list(enumerate(ids))[start:stop]


@pytest.mark.parametrize(
    ("n_rows", "parts", "expected"),
    [(5, 2, [1, 1, 2, 2, 2]), (1, 2, [2]), (4, 3, [1, 2, 3, 3])],
)
def test_split_contiguous_assigns_remainder_to_later_parts(
    spark, n_rows, parts, expected
):
    split_df = ordering.split_contiguous(spark.range(0, 7 * n_rows, 7), "id", parts)
    assert [row.part for row in sorted(split_df.collect())] == expected
