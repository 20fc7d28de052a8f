"""Test utilities, including assertions that compare Spark results with DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pytest

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(result, sql, data_dir):
    """Assert that ``result`` has the same column names, types and rows (in any order) as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def read_csv(csv_dir):
    part_dfs = [
        pd.read_csv(path, keep_default_na=False, na_values=[""])
        for path in Path(csv_dir).glob("part-*")
    ]
    return pd.concat(part_df for part_df in part_dfs if len(part_df))


def final_plan(result):
    """Execute ``result`` and return its physical plan, including subqueries but excluding AQE initial plans."""
    result.collect()
    lines, initial_plan_depth = [], math.inf
    for line in result._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else math.inf
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def configured(spark, settings):
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def interrupted(owner, step):
    """Simulate a crash by patching ``owner.step`` to raise, and assert that the block fails with that error."""
    failure_patch = mock.patch.object(
        owner, step, side_effect=RuntimeError("made-up stop")
    )
    with failure_patch, pytest.raises(Exception, match="made-up stop"):
        yield


def delete_checkpoint_commit(stream_dir, batch_id):
    """Delete a fully applied batch's commit files so the stream replays it, as after a crash just before commit."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(stream_dir, "checkpoint", "commits", filename).unlink()


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted, tolerance):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(
            map(_is_close, got, wanted, [tolerance] * len(got))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return got == wanted
