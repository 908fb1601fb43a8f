"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfweld.operators import author_rules, ordering, similarity_join, skew
from shelfweld.sources import files
from shelfweld.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def lower_skew_thresholds(monkeypatch):
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "TILE_SIDE", 2)
    monkeypatch.setattr(skew, "SLICE_ROWS", 3)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", -1)
    for module in (skew, similarity_join):
        monkeypatch.setattr(module, "is_broadcast", lambda *table: False)
    monkeypatch.setattr(author_rules, "CROWDED_TITLE_PAIRS", 3)
    monkeypatch.setattr(ordering, "MAX_TOP_K", 5)


@contextmanager
def stopped_at(table, commit=1, after_marking=False):
    """Inject a failure into a table's n-th commit, after all its files are written, and expect the block to raise."""
    create_marker = files.create_marker
    marker_paths = []

    def create_marker_or_fail(spark, path):
        marker_paths.extend([path] if f"/{table}/" in path else [])
        should_fail = marker_paths[commit - 1 : commit] == [path]
        if after_marking or not should_fail:
            create_marker(spark, path)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "create_marker", create_marker_or_fail)
        yield


def read_output_lines(output_dir, suffix):
    """Return the lines of a directory's part files, ordered by file name."""
    parts = sorted(Path(output_dir.removeprefix("file:")).glob(f"part-*.{suffix}"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def create_arrow_table(rows, column_types):
    """Build an Arrow table from tuples in schema order or from dicts, where missing columns become null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, rows, ddl):
    column_types = dict(column.split() for column in ddl.split(","))
    return spark.createDataFrame(create_arrow_table(rows, column_types))


def write_tables(data_dir, **tables):
    """Write all input tables to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, column_types in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), column_types),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def add_table_file(data_dir, table, file_name, rows):
    """Add a Parquet file to a table directory, using an atomic rename so readers never see a partial file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table]), path / "_arriving")
    (path / "_arriving").rename(path / f"{file_name}.parquet")


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_multiset(df):
    """Collect a DataFrame's rows into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def assert_tables_equal(actual, expected):
    """Compare the column names, types and rows of two Arrow tables, ignoring row order and float rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_values_equal, a, b))
        for a, b in zip(actual_rows, expected_rows, strict=True)
    ):
        extra = Counter(map(repr, actual_rows))
        missing = Counter(map(repr, expected_rows))
        extra, missing = list(extra - missing), list(missing - extra)
        diff_sample = f"surplus: {extra[:4]!s:.1500}\nlacking: {missing[:4]!s:.1500}"
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}\n{diff_sample}"
        )


def assert_matches_sql(df, sql, data_dir):
    """Compare a DataFrame with the SQL result. A leading ``id`` the SQL omits need only be unique and non-null."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    if actual.column_names == ["id", *expected.column_names]:
        ids = actual["id"].to_pylist()
        assert None not in ids and len(set(ids)) == len(ids)
        actual = actual.drop_columns("id")
    assert_tables_equal(actual, expected)


def _get_sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
