import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfweld.operators.associations import association_report
from shelfweld.operators.profiling import (
    column_profile,
    find_heavy_hitters,
    compute_histogram,
    table_profile,
)
from shelfweld.plans import profiling
from tests.support import collect_multiset, create_df, read_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_data, odd_data, empty_data):
    return {"sample": str(sample_data / "sf0.1"), "odd": odd_data, "empty": empty_data}[
        request.param
    ]


def test_approximate_profile_is_within_error_bounds(spark, folder):
    tables = {name: read_rows(folder, name) for name in profiling.SOURCE_TABLES}
    profile = profiling.profile_sources_approx(spark, folder).collect()
    assert len(profile) == 12
    for column in profile:
        values = [
            row[column.column_name]
            for row in tables[column.table_name]
            if row[column.column_name] is not None
        ]
        lengths = np.array([len(value) for value in values])
        assert column.n_values == len(values)
        assert column.approx_distinct == pytest.approx(len(set(values)), rel=0.02)
        for quantile, length in {
            0.5: column.median_length,
            0.99: column.p99_length,
        }.items():
            if not values:
                assert length is None
                continue
            assert length in lengths
            assert (lengths < length).sum() <= (quantile + 0.002) * len(values) + 1
            assert (lengths <= length).sum() >= (quantile - 0.002) * len(values) - 1


def test_frequent_keys_are_within_error_bounds(spark, folder):
    ratings = read_rows(folder, "l2_ratings")
    exact_counts = Counter(
        (name, row[name])
        for row in ratings
        for name in ("isbn", "user_id")
        if row[name] is not None
    )
    approx_counts = {
        (name, value): count
        for name, value, count in profiling.frequent_keys_approx(
            spark, folder
        ).collect()
    }
    tolerance = 0.001 * len(ratings)
    assert {
        key for key, count in exact_counts.items() if count >= 2 * tolerance
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= tolerance and abs(exact_counts[key] - count) <= tolerance
        for key, count in approx_counts.items()
    )


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    df = spark.range(1_000_000).selectExpr(
        "IF(id % 500 = 0, 'frequent', string(id)) AS key"
    )
    (heavy_hitter,) = find_heavy_hitters(df, 0.002).collect()
    assert (
        heavy_hitter.value == "frequent"
        and heavy_hitter.approx_rows == pytest.approx(2000, abs=200)
    )


def test_duplicate_detection_treats_missing_values_as_equal(spark):
    rows = [("a", None, 0.0), ("a", "", -0.0), (None, "a", 0.0), ("", "a", 0.0)]
    rows += [("b", "b", float("nan")), ("b", "b", None), (" ", "NaN", 1.0)]
    profile = table_profile(
        create_df(spark, rows, "x string, y string, z double")
    ).first()
    assert (profile.duplicate_rows, profile.missing_cells, profile.complete_rows) == (
        3,
        6,
        1,
    )


def test_single_value_has_one_bin_and_null_stddev(spark):
    df = create_df(spark, [(2.5,), (None,)], "x double")
    assert list(collect_multiset(compute_histogram(df, "x", 50))) == [(0, 2.5, 2.5, 1)]
    assert list(collect_multiset(column_profile(df))) == [
        ("x", 1, 1, 0, 2.5, 2.5, 2.5, None, 2.5, 2.5, 2.5)
    ]


def corrected_cramers_v(x, y):
    observed = pd.crosstab(x, y).to_numpy()
    n = observed.sum()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    dof = np.array(observed.shape) - 1
    phi2 = ((observed - expected) ** 2 / expected).sum() / n - dof.prod() / (n - 1)
    return np.sqrt(max(phi2, 0) / (dof - dof**2 / (n - 1)).min())


def test_association_report_detects_known_patterns(spark):
    rng = random.Random(15)
    rows = []
    for _ in range(1500):
        genre = rng.choice("abc")
        shelf = genre.upper() if rng.random() < 0.8 else rng.choice(["A", "B", None])
        rows.append(
            (
                genre,
                shelf,
                rng.choice("xy"),
                "same",
                rng.choice([0.0, 5.0, 9.0]) if shelf else None,
            )
        )
    columns = ["genre", "shelf", "coin", "fixed", "price"]
    pandas_df = pd.DataFrame(rows, columns=columns)
    schema = "genre string, shelf string, coin string, fixed string, price double"
    report = association_report(create_df(spark, rows, schema))
    metrics = {
        (row.metric, row.column_name, row.other_column): row.value
        for row in report.collect()
    }

    for col_a, col_b in [("genre", "shelf"), ("genre", "coin"), ("shelf", "price")]:
        assert metrics["cramers_v", col_a, col_b] == pytest.approx(
            corrected_cramers_v(pandas_df[col_a], pandas_df[col_b])
        )
    assert metrics["cramers_v", "genre", "fixed"] is None
    assert metrics["phi", "shelf", "price"] == pytest.approx(1)
    assert metrics["share", "shelf, price", None] == pytest.approx(
        pandas_df["shelf"].isna().mean()
    )
    assert set(
        collect_multiset(
            report.where("section = 'alert'").select("metric", "column_name")
        )
    ) == {
        ("strong_association", "genre"),
        ("constant", "fixed"),
        ("missing", "shelf"),
        ("missing", "price"),
        ("zeros", "price"),
        ("duplicate_rows", None),
    }


def test_associations_include_all_distinct_values(spark):
    rng = random.Random(18)
    rows = [
        (f"name {i % 200}", f"code {i * 7 % 200}", f"lot {rng.randrange(200)}")
        for i in range(10_000)
    ]
    report = association_report(
        create_df(spark, rows, "name string, code string, lot string")
    )
    cramers_v = {
        (row.column_name, row.other_column): row.value
        for row in report.where("metric = 'cramers_v'").collect()
    }
    assert cramers_v["name", "code"] == pytest.approx(1)
    assert cramers_v["name", "lot"] < 0.03


def test_missing_value_patterns_cover_all_catalog_rows(spark, folder):
    report = profiling.profile_associations(spark, folder).collect()
    pattern_row_count = sum(
        row.n_rows for row in report if row.section == "missing_pattern"
    )
    assert pattern_row_count == len(read_rows(folder, "old_catalog"))
    assert all(
        0 <= row.value <= 1 + 1e-9
        for row in report
        if row.section == "association" and row.value is not None
    )
