import random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from shelfweld.operators import skew
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.joins import anti_join, join_on_key
from shelfweld.operators.link_reports import match_funnel
from shelfweld.operators.matching import SourceColumns, LinkSpec
from shelfweld.operators.ratings import (
    compute_average_ratings,
    with_correlated_average,
    join_averages,
)
from shelfweld.operators.updates import update_from, update_where
from shelfweld.sources.tables import read_tables
from tests.support import collect_multiset, create_df


@pytest.fixture
def sides(spark):
    rng = random.Random(8)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefgh")
    left = create_df(
        spark,
        [(rng.choice([*keys, "left only"]), rng.randrange(9)) for _ in range(90)],
        "key string, x int",
    )
    return left, create_df(
        spark,
        [(rng.choice(keys), rng.randrange(9)) for _ in range(40)],
        "key string, y int",
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_tiled_join_equals_plain_join(sides, tiny_limits):
    assert skew.SkewedKeys.between(*sides, ["key"])
    assert collect_multiset(skew.pair_join(*sides, ["key"])) == collect_multiset(
        sides[0].join(sides[1], "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_equals_plain_join(sides, tiny_limits, how):
    assert collect_multiset(skew.lookup_join(*sides, ["key"], how)) == collect_multiset(
        sides[0].join(sides[1], "key", how)
    )


def test_hot_keys_beyond_limit_are_still_joined(sides, tiny_limits, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    assert collect_multiset(skew.pair_join(*sides, ["key"])) == collect_multiset(
        sides[0].join(sides[1], "key")
    )


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    left, right = (
        spark.range(3000, numPartitions=1).selectExpr(
            "id DIV 3000 AS key", f"id AS {name}"
        )
        for name in "xy"
    )
    assert get_max_partition_fraction(skew.pair_join(left, right, ["key"])) < 0.3


def test_match_funnel_counts_skewed_title_without_materializing_pairs(spark):
    n_rows = 40_000
    authors_df = spark.range(n_rows).selectExpr(
        "id", "'Poems' AS title", "md5(string(id)) AS name"
    )
    books_df = authors_df.selectExpr("id", "title", "concat('[', name, ']') AS authors")
    editions_df = authors_df.selectExpr(
        "id",
        "name AS isbn",
        "title AS book_title",
        "IF(id < 10, name, reverse(name)) AS book_author",
    )
    counts = match_funnel(
        MatchCascade(books_df, editions_df, carry=["isbn"]), editions_df.limit(0)
    ).first()
    assert (counts.exact_pairs, counts.fuzzy_pairs, counts.verified_pairs) == (
        10,
        (n_rows - 10) ** 2,
        10,
    )


def test_cascade_supports_custom_columns_and_guards_against_false_matches(spark):
    schema = "k bigint, name string, by string"
    left = create_df(
        spark,
        [(1, "???", "[Ann]"), (2, "Dune", "[Frank]"), (3, "Emma", "[Jane]")],
        schema,
    )
    right = create_df(
        spark, [(1, "!!", "Ann"), (2, "Dune", "%"), (3, "EMMA", "jane")], schema
    )
    columns = SourceColumns("k", "name", "by")
    for guarded, expected in {False: {1, 2, 3}, True: {3}}.items():
        pairs_df = MatchCascade(
            left, right, LinkSpec(columns, columns, guarded=guarded)
        ).verified_pairs()
        assert {row.l1_id for row in pairs_df.collect()} == expected


def test_null_safe_join_is_opt_in(sides):
    left = sides[0]
    right = sides[1].withColumnRenamed("key", "other")
    for nulls_equal, condition in {False: "key = other", True: "key <=> other"}.items():
        joined_df = join_on_key(left, right, "key", "other", nulls_equal=nulls_equal)
        assert collect_multiset(joined_df) == collect_multiset(
            left.join(right, expr(condition))
        )


@pytest.mark.parametrize("others", ["true", "key IS NOT NULL", "false"])
def test_null_aware_anti_join_equals_not_in(spark, sides, others):
    left, right = sides[0], sides[1].filter(others)
    expected_df = spark.sql(
        "SELECT * FROM {left} WHERE key NOT IN (SELECT key FROM {right})",
        left=left,
        right=right,
    )
    assert collect_multiset(
        anti_join(left, right, "key", null_aware=True)
    ) == collect_multiset(expected_df)


def test_updates_preserve_unmatched_rows(spark):
    target_df = create_df(
        spark, [("a", 1), ("a", 2), ("b", None), (None, 4)], "key string, x int"
    )
    assert set(
        collect_multiset(update_where(target_df, col("x") > 1, {"x": lit(0)}))
    ) == {("a", 1), ("a", 0), ("b", None), (None, 0)}
    updates_df = create_df(
        spark, [("a", None), (None, 9), ("z", 9)], "key string, x int"
    )
    expected = {("a", None, True): 2, ("b", None, False): 1, (None, 4, False): 1}
    assert collect_multiset(update_from(target_df, updates_df, ["key"])) == expected


def test_correlated_average_equals_aggregate_then_join(spark, odd_data):
    editions_df, ratings_df = read_tables(spark, odd_data, "l2_books", "l2_ratings")
    joined_df = join_averages(editions_df, compute_average_ratings(ratings_df)).select(
        *editions_df.columns, "avg_rating"
    )
    assert collect_multiset(
        with_correlated_average(editions_df, ratings_df)
    ) == collect_multiset(joined_df)
